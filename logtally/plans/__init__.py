"""End-to-end jobs. Each job has a DataFrame form and a ``(spark, tables_dir)`` form."""
