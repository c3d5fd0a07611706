"""Predefined queries: functions that take `(spark, data_dir)` and run a job over the tables in a data folder.

Jobs write to a new scratch folder, so the data folder is never modified.
Queries that can be expressed in SQL have a reference `.sql` file of the same name next to them; see `sql`.
"""
