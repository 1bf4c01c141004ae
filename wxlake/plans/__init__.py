"""End-to-end jobs over a warehouse folder: each takes ``(spark, warehouse_root)``."""
