"""Jobs that read the backlog tables from a folder and run the operators.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame; jobs that produce reports also write them to an output folder.
"""
