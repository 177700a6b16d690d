"""Named queries over a folder of Parquet tables, each with the signature ``(spark, folder)``.

Queries never modify their input. A query that runs a write job sends the output to the
application's scratch directory, which exists only until the application exits. To persist the
output, call the job in ``epiledger.plans`` directly.

Each ``*_sql`` module implements the queries of the matching PySpark module in DuckDB SQL, and the
tests compare their results.
"""
