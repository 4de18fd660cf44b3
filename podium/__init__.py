"""podium: refine athlete biographies and event results with Spark, in batch and as a stream.

The package turns raw exports (landing CSV files, Parquet zones, JDBC tables and a JSON
message log) into cleaned silver tables and grouped statistics. Every operator is a
DataFrame function built from Spark's own column functions, so Catalyst plans, prunes and
pushes down the work, and the same code runs on a laptop and on a cluster.

Sub-packages:

* ``functions``  column expressions (text cleaning, number and date parsing, JSON codec)
* ``operators``  DataFrame transforms (refine, join, grouped statistics, ranking, graphs)
* ``sources``    readers and writers (Parquet zones, landing CSV, JDBC, message logs)
* ``plans``      whole jobs that read a folder of tables and return a result
* ``streaming``  Structured Streaming jobs over the message log
"""

__all__ = ["schemas", "workspace"]
