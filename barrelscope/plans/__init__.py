"""End-to-end jobs over a folder of stored tables.

Each job is a function ``(spark, root) -> DataFrame``: it reads the tables it needs from
``root`` and returns its result lazily (jobs that persist a table write it under the shared
folder named by ``spark.checkpoint.dir`` and return the stored copy).
"""
