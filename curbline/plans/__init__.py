"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that persist data write to a new directory under ``spark.checkpoint.dir`` unless ``output``
is given. If a job's result can be expressed in SQL, a reference query follows its definition; the
tests run that query in DuckDB and compare the results.
"""
