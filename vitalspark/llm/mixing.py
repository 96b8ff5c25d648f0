"""Mixing the sources of a corpus to target weights.

Every source gets a share of the corpus's words in proportion to its weight, but
no more than ``max_epochs`` times what it has.  Sources above that limit are
clamped, and what they leave over is shared among the others by weight, until no
source is above its limit.

A target is met with whole repetitions of a source's documents and one partial
one.  The partial repetition takes documents in a seeded random order up to a
cut-off, so each document's count follows from its own hash and its source's row
in the plan.  Reruns agree, and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.llm.corpus import WORD, read_documents
from vitalspark.operators.dedup import dense_rank_ids
from vitalspark.session import cut_lineage

CYCLE = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0


def draw(doc_id: Column, text: Column, seed: int) -> Column:
    """A document's place in its source's random order; copies of a row share it."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def hash_range(drawn: Column) -> Column:
    """One of 4,096 ranges of the random order, in which a partial repetition's cut-off is first looked for."""
    return F.shiftrightunsigned(drawn, 52)


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources in code-point order, NULL last."""
    ranked = dense_rank_ids(sources.distinct(), [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, cycle)), ((F.col("place") - 1) % len(cycle) + 1).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def fill_targets(sizes: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight) by capped water-filling.

    The targets add up to all words.  Each round is one aggregation that returns a
    single row.  A source without words, or with a weight of 0 or NULL, gets 0.
    """
    limit = F.col("source_size") * max_epochs
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    level, clamped = 0.0, -1
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = limit <= weight * level
        row = sizes.agg(F.sum(F.when(full, limit)).alias("used"), F.sum(F.when(~full, weight)).alias("weights"),
                        F.count(F.when(full, True)).alias("clamped")).first()
        if row.clamped == clamped or not row.weights:
            return sizes.withColumn("target", F.least(limit, weight * level) if row.weights else F.when(weight > 0, limit).otherwise(0.0))
        clamped = row.clamped
        level = (total - (row.used or 0.0)) / row.weights


def plan_mix(sizes: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: its size, target, whole repetitions and the cut-off of the partial one.

    ``sizes`` has one row per document (source, size, draw) and should be materialised.
    Documents are summed by source and hash range first, so a hot source costs no
    more than any other; only the range that holds the cut-off is put in order.
    """
    by_range = cut_lineage(sizes.groupBy("source", hash_range(F.col("draw")).alias("range")).agg(F.sum("size").alias("size")))
    totals = by_range.groupBy("source").agg(F.sum("size").alias("source_size"))
    wanted = fill_targets(cut_lineage(totals.join(weights, totals.source.eqNullSafe(weights.source), "left")
                                      .select(totals.source, "source_size", "weight")), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = (wanted.withColumn("whole", F.floor(epochs))
              .withColumn("partial", F.col("target") - F.col("whole") * F.col("source_size")).alias("w"))

    ordered = Window.partitionBy("source").orderBy("range")
    reached = by_range.withColumn("before", F.sum("size").over(ordered) - F.col("size"))
    edge = (reached.alias("r").join(wanted, F.col("r.source").eqNullSafe(F.col("w.source")))
            .where("before <= partial and partial < before + size")
            .select("w.source", "range", "before", "partial"))
    inside = (sizes.alias("s").join(edge.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source")) & (hash_range(F.col("s.draw")) == F.col("e.range")))
              .select("e.source", "e.range", "before", "partial", "s.size", "s.draw"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("draw")) + F.col("before")
    # A document is taken if at least half of it lies below the target.
    last = (inside.withColumn("end", running).where(F.col("end") - F.col("size") / 2 <= F.col("partial"))
            .groupBy("source").agg(F.max("draw").alias("last")))
    return (wanted.join(edge.select("source", "range").alias("e"), F.col("w.source").eqNullSafe(F.col("e.source")), "left")
            .join(last.alias("l"), F.col("w.source").eqNullSafe(F.col("l.source")), "left")
            .select("w.source", "source_size", "target", "whole", F.col("range").alias("cut_range"), F.col("last").alias("cut_draw")))


def repetitions(drawn: Column) -> Column:
    """How often the mix takes a document, from its draw and its source's row of the plan, called ``p``."""
    drawn_range = hash_range(drawn)
    extra = (F.when(drawn_range < F.col("p.cut_range"), 1)
             .when((drawn_range == F.col("p.cut_range")) & (drawn <= F.col("p.cut_draw")), 1).otherwise(0))
    return (F.coalesce("p.whole", F.lit(0)) + extra).cast("long")


def documents_with_size(docs: DataFrame, seed: int) -> DataFrame:
    """(doc_id, source, size in words, draw), materialised; a NULL text has no words."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return cut_lineage(docs.select("doc_id", "source", size.alias("size"), draw(F.col("doc_id"), F.col("text"), seed).alias("draw")))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = MAX_EPOCHS, seed: int = 11) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with its own columns.

    ``weights`` has (source, weight); without it the sources weigh 5, 2, 1 in turn.
    An empty corpus gives an empty mix.
    """
    sizes = documents_with_size(docs, seed)
    plan = plan_mix(sizes, weights or cyclic_weights(sizes.select("source")), max_epochs).alias("p")
    times = repetitions(draw(F.col("d.doc_id"), F.col("d.text"), seed))
    return (docs.alias("d").join(plan, F.col("d.source").eqNullSafe(F.col("p.source")))
            .select(F.struct("d.*").alias("row"), F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*"))


def mixed_words(spark: SparkSession, tables_dir: str, seed: int = 11) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    sizes = documents_with_size(read_documents(spark, tables_dir, "doc_id", "text", "source"), seed)
    plan = plan_mix(sizes, cyclic_weights(sizes.select("source"))).alias("p")
    return (sizes.alias("s").join(plan, F.col("s.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * repetitions(F.col("draw"))).alias("taken")))
