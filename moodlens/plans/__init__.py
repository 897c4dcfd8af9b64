"""Jobs over a folder of input tables: each takes ``(spark, data_dir)`` and
returns the DataFrame it computes (reading back what it wrote, for jobs that
write)."""
