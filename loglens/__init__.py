"""Web-server log analytics on Apache Spark.

Subpackages:

* ``loglens.sources``: text folders, Parquet tables and message streams in and out.
* ``loglens.functions``: column expressions for JSON records and event time.
* ``loglens.operators``: parsing, validation, windows and rollups over DataFrames.
* ``loglens.plans``: the batch jobs, and runs of them over a folder of tables.
* ``loglens.streaming``: the streaming jobs and their exactly-once sinks.
"""

__version__ = "0.1.0"
