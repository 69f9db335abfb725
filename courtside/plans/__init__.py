"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. To choose the output
path, call the job in ``courtside.jobs`` or ``courtside.streaming`` instead. Queries that can be expressed
in plain SQL have a reference implementation alongside them in ``<name>.sql`` (see ``definitions``).
"""
