"""Named jobs: each reads the raw tables from a folder and composes operators.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame, except
where a job must write (marts, exports, incremental state); those write below
the session's shared folder and return what they wrote.
"""
