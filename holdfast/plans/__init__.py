"""Built-in reports. Each takes `(spark, data_dir)`, reads its input tables and returns a DataFrame."""
