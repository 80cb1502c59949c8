"""Structured Streaming jobs that keep lakehouse tables up to date.

Each job takes a streaming DataFrame and a checkpoint directory, and returns the started query. By
default it processes all available input and stops; pass `every="5 minutes"` to keep it running. Its
tables are created at startup, even if no data has arrived. `folder_load` takes a landing directory
instead of a DataFrame, and `batch_log` logs the micro-batches of any stream.

No job uses a watermark, because corrections and files may arrive months late and must still be
processed. State that grows with the data is stored in tables; Spark's state store holds only
aggregates per calendar period. Every batch is idempotent, so a restart neither loses nor duplicates
data.
"""
