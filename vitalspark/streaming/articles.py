"""Streaming article deduplication: collected articles arrive in fetch order; the table
keeps, per normalised URL, the row with the least ``crawl_seq`` seen so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark.functions.urls import is_http_url, without_fragment
from vitalspark.plans.articles import KEEP_FIRST_URL_SQL
from vitalspark.streaming.sinks import read_keyed, read_landing, start_keyed

# An article without a valid URL is a key of its own, so that all of them are kept with a reason.
KEYS = ["url", "reason", "rejected_seq"]


def start_first_url(spark: SparkSession, landing: str, schema, checkpoint: str, target: str,
                    available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the first article of every URL, and every article without a valid URL, in the table at ``target``."""
    articles = read_landing(spark, landing, schema, files_per_trigger)
    valid = F.coalesce(is_http_url("source_url"), F.lit(False))
    reason = F.when(F.col("source_url").isNull(), "missing_url").when(~valid, "not_http_url")
    keyed = articles.select(F.when(valid, without_fragment("source_url")).otherwise(F.col("source_url")).alias("url"),
                            reason.alias("reason"), F.when(~valid, F.col("crawl_seq")).alias("rejected_seq"),
                            F.struct("crawl_seq", "title", "fetched_at").alias("article"))
    return start_keyed(keyed.groupBy(*KEYS).agg(F.min("article").alias("article")), checkpoint, target, available_now)


def read_first_url(spark: SparkSession, target: str) -> DataFrame:
    """(url, crawl_seq, title, fetched_at) of the first article of every URL."""
    return read_keyed(spark, target, KEYS).where("reason is null").select("url", "article.*")


def read_rejected(spark: SparkSession, target: str) -> DataFrame:
    """(crawl_seq, source_url, reason) of the articles without a valid URL."""
    return read_keyed(spark, target, KEYS).where("reason is not null").select("article.crawl_seq", F.col("url").alias("source_url"), "reason")


# Expected final table (DuckDB SQL over the whole input): the batch first-URL rule.
FIRST_URL_STREAM_SQL = KEEP_FIRST_URL_SQL
