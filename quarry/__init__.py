"""quarry: batch, streaming and MLlib jobs for comment, page-view, weather,
web-log, order and graph data, written as plain Spark DataFrame code.

Layout:
  sources/    declared schemas, file and table readers, sinks
  functions/  column expressions shared by the jobs (tokenizer, log pattern, colour maths)
  operators/  DataFrame -> DataFrame jobs, one module per data domain
  plans/      table-level jobs: read the named tables of a data folder, run an operator
  streaming/  Structured Streaming jobs (regression over a message stream, log ingest)
  ml/         MLlib pipelines for colour classification and temperature forecasting
"""

__version__ = "0.1.0"
