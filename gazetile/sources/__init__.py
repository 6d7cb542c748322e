"""Input readers and output stores. Paths may be on any file system accessible to Spark."""
