"""Entry points: one function per job, taking ``(spark, tables_folder)``.

``tables_folder`` holds one Parquet dataset per input table (``watch_log.parquet``,
``title_lookups.parquet``, ...). Jobs that write use a new folder under the session's
checkpoint directory (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
