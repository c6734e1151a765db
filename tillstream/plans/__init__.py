"""Read-only query plans for reports.

Functions that take ``(spark, data_dir)`` run a report on the stored tables. Aggregations shared
with the streaming jobs take and return DataFrames.
"""
