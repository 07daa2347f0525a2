"""strumline: Spark jobs for a labelled image catalog and the classifier that scores it.

The package is organised by what the code is:

* ``functions``  - Column expressions (paths, image headers, scores, times, ids).
* ``sources``    - readers for the stored tables, file listings and the shipped log.
* ``operators``  - DataFrame -> DataFrame operators (catalog merge, profiling,
  event validation, dataset splits, monitoring aggregates, ...).
* ``plans``      - ready-made jobs that read a data folder and return a result.
* ``streaming``  - Structured Streaming versions of the ingest, scoring and
  monitoring jobs.
"""

__version__ = "0.1.0"
