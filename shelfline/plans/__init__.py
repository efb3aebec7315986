"""Batch ETL jobs for cleaning, loading and table maintenance."""
