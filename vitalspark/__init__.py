"""vitalspark: a Spark-native warehouse and data-quality toolkit for public-health data.

The package turns raw collected tables (statistical exports, registry API
records, fetched web pages, weather readings, catalogue tables) into cleaned
layers, summary layers, dashboard chart tables and quality reports.

Layout:

* ``functions`` - column expressions (text, dates, numbers, URLs, classifiers,
  HTML parsing) that stay inside Spark's JVM wherever possible.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (deduplication,
  lookups, reshaping, quality profiles, catalogue maintenance).
* ``sources`` - readers and writers (raw text tables, registry JSON, CSV
  exports, hand-off CSV, JDBC).
* ``plans`` - the jobs: each takes ``(spark, tables_dir)`` and returns the
  job's result as a DataFrame, writing its layers where the job calls for it.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]


def _ship_by_value() -> None:
    """Send this package's functions and classes to executors inside the task (by value), so
    Python workers run them without the package being installed on every machine."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
