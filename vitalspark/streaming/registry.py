"""Streaming registry ingestion: parse records as they are fetched; parsed records and
quarantined (unparsable) records each land exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalspark.plans.registry import READ_REGISTRY_RECORDS_SQL
from vitalspark.sources.registry import main_id, parse_payloads
from vitalspark.streaming.sinks import read_landing, start

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("payload", T.StringType()),
])


def start_ingest(spark: SparkSession, landing: str, checkpoint: str, target: str,
                 available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Write each record once below ``target``, parsed and unparsable ones in partitions of their own."""
    records = parse_payloads(read_landing(spark, landing, PAYLOAD_SCHEMA, files_per_trigger)).select(
        "record_id", "source", "fetched_at", main_id().alias("main_id"), F.when(~F.col("parsed"), F.col("payload")).alias("payload"), "parsed")
    return start(records.writeStream.format("parquet").partitionBy("parsed").option("path", target), checkpoint, available_now)


def read_parsed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).where("cast(parsed as boolean)").select("record_id", "source", "fetched_at", "main_id")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).where("not cast(parsed as boolean)").select("record_id", "source", "fetched_at", "payload")


# Expected final parsed table (DuckDB SQL over the whole input).
INGEST_STREAM_SQL = "SELECT record_id, source, main_id FROM (" + READ_REGISTRY_RECORDS_SQL + ") WHERE parsed"
