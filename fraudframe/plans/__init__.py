"""End-to-end jobs, each a function ``(spark, data_dir) -> DataFrame``."""
