"""Batch jobs that maintain stored tables. Each can be interrupted at any point and rerun.

Entry points taking ``(spark, data_dir)`` run a job on the raw tables, write to a new scratch
directory and return the output.
"""
