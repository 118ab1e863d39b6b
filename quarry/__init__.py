"""quarry: batch and streaming analytics jobs written as Spark DataFrame plans.

Subpackages:

* ``functions`` - column expressions shared by the operators (Java-style string
  splitting, trimming, UTF-16 lengths, strict integer parsing).
* ``sources`` - readers and writers for Parquet tables, text, CSV, JSON, Avro
  and file-backed streams.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks grouped by domain
  (tables, text, graph, web logs, windows, alerts, sessions, accounts,
  sketches, recommendations).
* ``streaming`` - Structured Streaming jobs with checkpoints.
* ``plans`` - complete jobs that read a folder of Parquet tables and return a
  result DataFrame.
"""

__version__ = "0.1.0"
