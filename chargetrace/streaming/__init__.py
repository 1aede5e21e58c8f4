"""Structured Streaming jobs that ingest Parquet files from landing folders.

Each job processes the available files in micro-batches and stops. Rerunning it with the same output folder resumes from
the checkpoint. Data can arrive arbitrarily late, so no watermark is used to drop it.

Each batch writes only changed rows, tagged with its ``batch_id``. Where these supersede earlier rows, the job's module
provides a function to read the table's current state.
"""
