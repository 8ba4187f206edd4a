"""Jobs over a data folder of raw tables.

Every job takes ``(spark, data_dir)`` - ``data_dir`` holds one Parquet table
per raw input - and returns a DataFrame. Jobs that store a table write it
below the session's shared checkpoint folder, check it, and return the table
read back, so the caller's plan starts from the stored files.
"""
