"""Built-in jobs that run on a directory of the tables defined in `tagcrate.schema.TABLE_SCHEMAS`.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write data also take an
`output` directory, which defaults to a new path in the shared staging directory. Streaming and
incremental jobs resume when rerun with the same `output`; other jobs fail rather than overwrite it.

Unless a job documents otherwise, duplicate rows are counted separately, strings are compared
exactly, empty strings are ordinary values, and an album is keyed by a non-null artist and a
non-null album title.
"""
