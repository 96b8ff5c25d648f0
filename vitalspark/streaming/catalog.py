"""Streaming catalogue maintenance: changes arrive late and more than once.  Each is kept
once as it came, and the current catalogue follows from all of them in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalspark.operators.catalog import merge_changes
from vitalspark.plans.catalog import CATALOG_CHANGE_MERGE_SQL
from vitalspark.streaming.sinks import read_landing, start

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("resource_id", T.LongType()),
    T.StructField("op", T.StringType()), T.StructField("changed_at", T.TimestampType()),
    T.StructField("resource_name", T.StringType()), T.StructField("resource_status", T.StringType()),
    T.StructField("security_level", T.StringType()), T.StructField("record_count", T.LongType()),
])


def start_change_stream(spark: SparkSession, landing: str, checkpoint: str, changes: str,
                        available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each arriving change once to the table of changes at ``changes``."""
    arriving = read_landing(spark, landing, CHANGE_SCHEMA, files_per_trigger)
    return start(arriving.writeStream.format("parquet").option("path", changes), checkpoint, available_now)


def current_catalog(resources: DataFrame, changes: str) -> DataFrame:
    """The catalogue ``resources`` with all changes that have arrived so far."""
    return merge_changes(resources, resources.sparkSession.read.parquet(changes))


# Expected final catalogue (DuckDB SQL over the whole input): the batch change merge.
CHANGE_STREAM_SQL = CATALOG_CHANGE_MERGE_SQL
