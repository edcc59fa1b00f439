"""Named queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write tables use their own scratch warehouse and never modify the input directory.
The ``*_sql`` modules define the expected results in DuckDB SQL for the tests.
"""
