"""Whole jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir, ...parameters)`` and returns a DataFrame.
Jobs that store output (edge tables, quarantines, round checkpoints) write it
below the shared folder named by ``spark.checkpoint.dir``.
"""
