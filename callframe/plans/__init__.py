"""End-to-end jobs and named queries over a folder of tables.

Each query function takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns a DataFrame. Checking SQL constants (DuckDB dialect, tables registered
as views under their names) sit beside the queries they state.
"""
