"""Jobs: each function takes a SparkSession and a data folder and returns a DataFrame.

Modules also hold, as top-level constants, reference SQL in DuckDB's dialect
that states what a job returns over the same tables (registered as views
under their table names). The tests compare jobs with them.
"""
