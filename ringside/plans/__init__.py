"""Jobs over a folder of stored tables: each takes ``(spark, source_dir)``."""
