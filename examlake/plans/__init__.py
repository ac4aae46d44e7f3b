"""Job definitions, organised as one package per dataset.

Entry points take ``(spark, data_dir)``, run a job on the tables in that directory, write any output
to a new directory under ``spark.checkpoint.dir``, and return the result. The other functions take
DataFrames, paths and database settings, so they can be used with your own sources and sinks.
"""
