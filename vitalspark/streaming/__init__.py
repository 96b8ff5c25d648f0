"""Structured Streaming versions of the incremental jobs.

Sources are folders that receive Parquet files as data arrives; each job reads them
with a declared schema and keeps its progress in a checkpoint folder, so a restart
resumes where it stopped.  Spark's own means keep results right when a micro-batch is
repeated after a failure:

* tables with one row per key (monthly sums, latest readings, first articles) are streaming
  aggregations, whose changed rows are appended and read by their newest state;
* records and catalogue changes go through Spark's Parquet sink, which lists each
  micro-batch's files once.
"""
