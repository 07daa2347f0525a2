"""Operators and jobs that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``jobs`` applies them to a folder of tables.
"""
