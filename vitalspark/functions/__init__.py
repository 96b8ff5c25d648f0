"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation.  The only Python on
executors is Unicode NFKC normalisation and URL resolution (vectorised pandas
UDFs) and the HTML tokenizer in :mod:`vitalspark.functions.html`.
"""
