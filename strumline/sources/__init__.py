"""Readers for stored tables, file listings and the shipped inference log."""
