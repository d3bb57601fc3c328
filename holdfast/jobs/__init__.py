"""Batch jobs that write results.

Each job takes `(spark, data_dir, output_dir)` and returns its main result. Output names match the inputs
of downstream jobs, so a whole pipeline can use one directory for both input and output. If `output_dir`
is omitted, the job writes to a new directory under `spark.checkpoint.dir`.
"""
