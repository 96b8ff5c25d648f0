"""Finding near-duplicate embeddings with random hyperplanes.

In each of several tables a vector's bucket is the signs of its products with
random hyperplanes.  Vectors that share a bucket are compared by exact cosine.
Equal vectors are joined beforehand and counted with their number of copies.

A large bucket is dealt out in blocks, and each pair of blocks is compared in a
task of its own.  Blocks return sums and component labels, one row per vector;
pairs are never written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.components import connect
from vitalspark.session import cut_lineage
from vitalspark.tables import load

TABLES, BITS = 40, 12
THRESHOLD = 0.9
#: Vectors of a bucket that are compared at once.
BLOCK = 1000


def as_unit(vector) -> np.ndarray | None:
    """The vector in double precision at length 1; None if it has no direction or a part is missing."""
    if vector is None or not len(vector):
        return None
    exact = np.array(vector, np.float64)
    with np.errstate(over="ignore"):
        scale = np.abs(exact).max()
    if not np.isfinite(scale) or scale == 0:
        return None
    exact = exact / scale
    return exact / np.linalg.norm(exact)


def hash_vectors(vectors: DataFrame, tables: int, bits: int) -> DataFrame:
    """(vec_id, key, embedding, codes): a fingerprint of each usable vector and its bucket in every table."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(bits)
        for batch in batches:
            keys, codes = [], []
            for vector in batch["embedding"]:
                unit = as_unit(vector)
                if unit is None:
                    keys.append(None)
                    codes.append(None)
                    continue
                size = len(unit)
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((size, tables * bits))
                signs = (unit @ planes[size] > 0).reshape(tables, bits)
                keys.append(xxhash.xxh3_128_digest(np.array(vector, np.float64).tobytes()))
                codes.append((signs @ weights).astype(np.int32))
            yield batch.assign(key=keys, codes=codes)

    return vectors.select("vec_id", "embedding").mapInPandas(
        run, f"vec_id bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}, key binary, codes array<int>")


def whole_groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted batches cut at the ends of groups of equal ``by``, each with the bounds of its groups."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        starts = np.flatnonzero((batch[by] != batch[by].shift()).any(axis=1))
        if len(starts) > 1:
            yield batch.iloc[:starts[-1]], starts
        held = batch.iloc[starts[-1]:].reset_index(drop=True) if len(starts) else None
    if held is not None:
        yield held, np.array([0, len(held)])


def compare_groups(rows: pd.DataFrame, bounds: np.ndarray, threshold: float) -> pd.DataFrame:
    """For the vectors of each block pair: copies they link with there, and the least row they reach."""
    units = [as_unit(v) for v in rows["embedding"]]
    parts, copies, codes = rows["part"].to_numpy(), rows["copies"].to_numpy(), np.stack(rows["codes"].to_numpy())
    tables, across = rows["table"].to_numpy(), (rows["first"] != rows["second"]).to_numpy()
    links, roots = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for start, end in zip(bounds[:-1], bounds[1:]):
        block = np.stack(units[start:end])
        near = np.triu(block @ block.T >= threshold, 1)
        if across[start]:
            near &= parts[start:end, None] != parts[None, start:end]
        a, b = np.nonzero(near)
        # A pair that also shares the bucket of an earlier table has been counted there.
        new = np.ones(len(a), bool)
        for earlier in range(tables[start]):
            new &= codes[a + start, earlier] != codes[b + start, earlier]
        a, b = a[new] + start, b[new] + start
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        changed = len(a) > 0
        while changed:
            before = roots[start:end].copy()
            np.minimum.at(roots, a, roots[b])
            np.minimum.at(roots, b, roots[a])
            changed = (roots[start:end] != before).any()
    keys, linked = rows["key"].to_numpy(), links > 0
    return pd.DataFrame({"key": keys[linked], "links": links[linked], "root": keys[roots[linked]]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tables: int = TABLES, bits: int = BITS) -> DataFrame:
    """The near-duplicate group of each vector: (vec_id, n_links, component_id, kept).

    Vectors are linked at a cosine of ``threshold`` or more.  NULL and zero vectors
    and those with NULL or non-finite parts are linked with nothing, as are vectors
    of different lengths.  ``component_id`` is the least id reached.  With 40 tables
    of 12 signs, a pair at a cosine of exactly 0.9 is found in 998 of 1,000 cases, a
    closer one more often.
    """
    rows = cut_lineage(hash_vectors(vectors, tables, bits))
    classes = cut_lineage(rows.where("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id"),
        F.any_value("embedding").alias("embedding"), F.any_value("codes").alias("codes"))
        .withColumn("size", F.size("embedding")))

    placed = classes.select("key", "size", F.posexplode("codes").alias("table", "code"))
    bucket = ["size", "table", "code"]
    full = placed.groupBy(*bucket).count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("key"), blocks).cast("int")
    dealt = (placed.join(full, bucket).withColumns({"part": part, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
             .withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")}))
    order = [*bucket, "first", "second"]
    ready = (dealt.join(classes.select("key", "copies", "embedding", "codes"), "key")
             .select(*order, "part", "key", "copies", "embedding", "codes")
             .repartition(*order).sortWithinPartitions(*order))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in whole_groups(batches, order):
            yield compare_groups(rows, bounds, threshold)

    found = cut_lineage(ready.mapInPandas(compare, "key binary, links bigint, root binary"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    linked = connect(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    grouped = (classes.select("key", "copies", "least_id").join(links, "key", "left").join(linked, F.col("key") == F.col("id"), "left")
               .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "least_id",
                       F.coalesce("component", "key").alias("component")))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    result = rows.select("vec_id", "key").join(grouped.join(least, "component").select("key", "links", "component_id"), "key", "left")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.col("vec_id").eqNullSafe(component).alias("kept"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(load(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
