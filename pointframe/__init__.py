"""pointframe: time-series point processing on Apache Spark.

Line-protocol ingest with quarantine of bad lines, point reshaping, time bucketing,
downsampling with write-back, series analytics, line-protocol export and the streaming
counterparts, all expressed as DataFrame / Spark SQL / Structured Streaming jobs.

Layout:
  sources    reading stored tables and raw line-protocol records
  functions  column expressions (time scaling, escaping, number text, key ordering)
  operators  DataFrame -> DataFrame building blocks
  plans      named jobs over a folder of tables, one per published query
  streaming  Structured Streaming versions of ingest, export and rollups
"""

__version__ = "0.1.0"
