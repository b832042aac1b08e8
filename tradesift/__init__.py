"""Validation and analysis of versioned trade messages on Apache Spark.

The package loads JSON-lines trade files with whole-file quarantine, types the
payloads, gives every message one of seven dispositions, keeps a current-state
table and an append-only rejection log, expires matured trades, runs
data-quality checks and produces status, exposure and alert reports.  Every
step is a DataFrame transformation, so the work is planned by Catalyst and
scales out with the cluster.
"""

__version__ = "0.1.0"
