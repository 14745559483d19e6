"""End-to-end jobs. Each job function takes ``(spark, tables_dir, ...)`` and returns a
DataFrame; ``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``."""
