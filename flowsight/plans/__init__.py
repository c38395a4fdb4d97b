"""Batch jobs of (spark, data folder): flow reports, data quality, messages and models."""
