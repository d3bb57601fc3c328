"""Read inputs and write outputs on any file system that Spark can access."""
