"""Complete jobs over a warehouse folder of Parquet tables.

Each job is a function ``(spark, root) -> DataFrame`` that reads the tables it
needs from ``root`` and returns its result lazily.  Jobs whose input arrives
as raw files (CSV, text, JSON, Avro) take those paths instead.  Module-level
``*_SQL`` constants state the same results in plain SQL over tables of the
same names; the tests run them on DuckDB as an independent check.
"""
