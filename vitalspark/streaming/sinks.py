"""Keyed tables maintained by a stream.

Spark's state store holds the current row of every key.  Each micro-batch appends the rows
that it changed, with its number.  A micro-batch repeated after a failure appends the same
rows again, and readers take one row per key, so nothing is lost or counted twice.

State grows with the number of keys.  For more keys than fit in the executors' memory, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitalspark.plans.layers import newest_rows


def read_landing(spark: SparkSession, landing: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that arrive in ``landing``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that stops when all present files are read, or that looks for new ones twice a minute."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def start_keyed(rows: DataFrame, checkpoint: str, target: str, available_now: bool) -> StreamingQuery:
    """Append every changed row of ``rows``, a streaming aggregation, to the keyed table at ``target``."""
    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("append").parquet(target)

    return start(rows.writeStream.outputMode("update").foreachBatch(append), checkpoint, available_now)


def read_keyed(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The current row of every key of the table at ``target``."""
    return newest_rows(spark.read.parquet(target), keys, "batch")
