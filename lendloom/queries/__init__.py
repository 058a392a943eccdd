"""Predefined queries over a folder of Parquet tables, each called as ``query(spark, data_dir)``.

Queries write their output to a new folder under ``spark.checkpoint.dir``. To choose the folder,
call the job in ``lendloom.plans`` or ``lendloom.streaming`` instead. Each ``*_sql`` module is an
independent DuckDB SQL reference implementation of its sibling module, and the tests compare the two.
"""
