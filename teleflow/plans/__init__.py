"""Named reports and jobs built from the operators.

Report functions take ``(spark, tables_dir)`` where ``tables_dir`` holds the
project's Parquet tables; job functions take input and output paths.
"""
