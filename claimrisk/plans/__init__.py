"""End-to-end jobs over a folder of claims tables.

Every job is a function ``job(spark, tables_dir) -> DataFrame`` that reads the
Parquet tables it needs from ``tables_dir`` and returns its result lazily.
Jobs that write tables (claims build, modelling table, lift table, registry)
write under a fresh folder inside the session's ``spark.checkpoint.dir``.
Where a job's result can be stated in SQL, the module keeps that statement as
a constant next to the job, for testing against another engine.
"""
