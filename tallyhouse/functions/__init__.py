"""Column expressions shared by all jobs. None triggers a Spark action or uses a Python UDF."""
