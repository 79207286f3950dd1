"""Predefined queries with the signature ``query(spark, data_dir)`` over a directory of the standard Parquet tables.

Queries that write data use a new directory under ``spark.checkpoint.dir``; call the job in
``ratecast.plans`` or ``ratecast.streaming`` to choose the output path. The ``*_sql`` modules define
equivalent queries in DuckDB SQL, and the tests compare the results.
"""
