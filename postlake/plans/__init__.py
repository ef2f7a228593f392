"""Batch jobs and reports, each a function of (spark, data folder) returning a DataFrame."""
