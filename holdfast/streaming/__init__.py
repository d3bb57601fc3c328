"""Structured Streaming jobs over incoming Parquet files.

Each job takes `(spark, data_dir, output_dir, every)`. By default it processes all available files, stops and
returns its output table; the next run with the same `output_dir` resumes from the checkpoint. If `every` is set
to a trigger interval, such as "1 minute", the job keeps running.
"""
