"""What the corpus operators share: loading, word splitting and training folds."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.tables import load

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
FOLDS = 5
#: Of how many classes a sample is drawn at most.
MAX_CLASSES = 200
#: How many times more ids than needed are ranked, as hashes are not spread evenly.
SPARE = 4
#: A task works on so many texts before it passes their results on.
TEXTS_AT_ONCE = 500


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return load(spark, tables_dir, "documents", list(columns) or None)


def few_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches, few at a time: what is made of a text can take many times its memory."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.iloc[start:start + TEXTS_AT_ONCE]


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def bind(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no model may learn from.  A NULL id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def sample_ids(rows: DataFrame, key: str, limit: int, by: str | None = None, seed: int = 7) -> DataFrame:
    """At most ``limit`` ids of each class of ``by`` as (id, class), the same ones on every run: those with the least hash.

    Only ids are read.  Most are left out by their hash alone, so the task that ranks a
    class gets few more than it keeps, however large the class is.  NULL ids and
    classes have no part, nor have classes beyond the ``MAX_CLASSES`` largest.
    """
    rows = rows.select(F.col(key).alias("id"), (F.col(by) if by else F.lit(0)).alias("class")).where("id is not null and class is not null")
    sizes = rows.groupBy("class").agg(F.approx_count_distinct("id").alias("ids")).orderBy(F.desc("ids"), "class").limit(MAX_CLASSES)
    order = F.xxhash64("id", F.lit(seed))
    share = SPARE * limit / F.col("ids")
    few = rows.join(F.broadcast(sizes), "class").where(F.shiftrightunsigned(order, 33) < share * (1 << 31)).select("id", "class").distinct()
    place = F.row_number().over(Window.partitionBy("class").orderBy(order, "id"))
    return few.withColumn("place", place).where(F.col("place") <= limit).select("id", "class")


def fetch_sample(rows: DataFrame, key: str, ids: DataFrame, column: str) -> DataFrame:
    """(id, class, ``column``) of the sampled ``ids``, one row for each; only these rows leave their tasks."""
    found = rows.select(F.col(key).alias("id"), column).where(F.col(column).isNotNull())
    return found.join(F.broadcast(ids), "id").groupBy("id", "class").agg(F.min(column).alias(column))
