"""End-to-end jobs. Each public job takes ``(spark, folder)``, where ``folder``
holds the stored tables as ``<name>.parquet``, and returns a DataFrame."""
