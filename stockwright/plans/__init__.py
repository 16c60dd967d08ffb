"""Named queries. Each is a function that takes a SparkSession and a data folder and returns a DataFrame.

Queries that write tables or documents do so in a new folder under ``spark.checkpoint.dir``. To choose the
output path, call the underlying job or use the command line.
"""
