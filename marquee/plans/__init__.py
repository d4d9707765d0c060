"""End-to-end jobs taking ``(spark, base_dir)`` and returning a DataFrame."""
