"""Models fitted on the staged products. Spark runs the full data scans; only model parameters and
fixed-size aggregates are ever collected into a single process."""
