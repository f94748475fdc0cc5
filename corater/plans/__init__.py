"""End-to-end queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write tables or models take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain
unoptimized DuckDB SQL reference implementations, which the tests compare with the Spark results.
"""
