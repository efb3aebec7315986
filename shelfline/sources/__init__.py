"""Readers for raw JSON snapshots, cleaned Parquet folders and named tables in a data folder."""
