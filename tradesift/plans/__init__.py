"""Runs that write: ingestion, builds, expiry, retention and the daily run."""
