"""End-to-end jobs, one module per domain. Every query function takes ``(spark, tables_dir)``."""
