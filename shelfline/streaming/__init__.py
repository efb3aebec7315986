"""Structured Streaming jobs. All retain late-arriving rows and recover after a restart.

Jobs that need their full history keep it in a date-partitioned table rather than executor state,
so each micro-batch reads only the affected partitions.
"""
