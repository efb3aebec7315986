"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

- Null text is treated as an empty string.
- Each input row produces one output row and keeps all its columns. An input column with the same
  name as an output column is overwritten. Packing, search, mining and the archive index define
  their own rows and schemas.
- When "earlier" or "smallest" is determined by id, null ids sort last.
- Empty input produces an empty result with the usual schema.
- A task processes a few megabytes at a time, or a single text if that is larger.
- Intermediate tables are checkpointed to `spark.checkpoint.dir`, so losing an executor only
  requires retrying the tasks it was running.
"""
