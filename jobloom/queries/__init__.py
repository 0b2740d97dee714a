"""Built-in queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries run the library's jobs with default settings. Those that write never modify the input tables:
they operate on a clone or a copy in a new directory under `spark.checkpoint.dir`.

Most queries have an equivalent DuckDB SQL definition in an adjacent NAME.sql file; see `definitions`.
"""
