"""callframe: Spark-native cleaning, KPIs and quality reporting for dialer call detail records.

Sub-packages:

* ``functions`` - column expressions (null cells, strict parsing, text cleaning, rounding).
* ``sources``   - readers and writers: export lines, delimited files, Parquet tables.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning, KPIs, anomalies,
  quality, profiling, loading, the KPI view).
* ``plans``     - end-to-end jobs and named queries over a folder of tables.
* ``streaming`` - Structured Streaming jobs: file-by-file ingest and live KPIs.
"""

__version__ = "0.1.0"
