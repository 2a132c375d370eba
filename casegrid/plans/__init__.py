"""Whole queries: functions of ``(spark, tables_dir)`` returning a DataFrame.

Each one reads the landed tables it needs from ``tables_dir`` (one
``<name>.parquet`` per table) and composes operators. Parameters of the
dashboard queries (day, k, province, group, cutoff) are keyword arguments
with the dashboard's defaults.
"""
