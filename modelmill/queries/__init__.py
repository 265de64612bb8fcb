"""Built-in jobs and reports for the shop and subscription tables.

Each query takes a SparkSession and the source table directory and returns a DataFrame. Queries that persist data
write to a new store under ``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with equivalent
DuckDB SQL, and the tests compare their results.
"""
