"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame, using that `DataFolder`'s settings.
Queries that publish files write to a new directory under ``spark.checkpoint.dir``; call the
underlying job directly to choose the output directory. The ``*_sql`` modules contain reference
implementations in DuckDB SQL, which the tests compare the queries against.
"""
