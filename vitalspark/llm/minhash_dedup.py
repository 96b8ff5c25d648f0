"""Finding near-duplicate texts with HyperMinHash registers.

A text is the set of its word shingles.  A register keeps the number of leading
zeros of the least hash and a few bits after them.  Texts that agree in every
register of a band are compared: first by an estimate, and then exactly, on the
full sets.

Bands take the least hash under each of 128 hash functions.  The estimate takes
the least hash in each of 2,048 buckets, which describes a short text almost
completely.  Those registers are folded into 1,024 parity bits, and the estimate
is corrected for registers that meet in one bit.

Equal sets are joined beforehand, so a group of copies counts as one text.  Large
groups of near copies are not compared pairwise either: every text of a band is
first compared with its most central one.  Texts that are still unconnected after
that are compared only if they share one of their rarest shingles, as linked texts must.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.llm.components import connect, free_shuffle_files
from vitalspark.llm.corpus import few_texts, read_documents
from vitalspark.session import cut_lineage

REGISTERS, BAND, MANTISSA_BITS = 128, 6, 3
BANDS = REGISTERS // BAND
BUCKET_BITS, BUCKET_MANTISSA_BITS, PARITY_BITS = 11, 8, 1024
BUCKETS = 1 << BUCKET_BITS
#: By how many standard errors an estimate may miss the threshold.
SLACK = 3
#: How often the texts of a band are compared with one of them before the rest is looked up by rare shingles.
STAR_ROUNDS = 2
MAX_WORD_HASHES = 400_000


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """The distinct runs of ``width`` words; a shorter text is one run, an empty one has none."""
    found = words(text)
    if len(found) <= width:
        return {tuple(found)} if found else set()
    return set(zip(*(found[i:] for i in range(width))))


def compress(least: np.ndarray, mantissa_bits: int) -> np.ndarray:
    """Registers of 64-bit hashes: up to 31 leading zeros, then the bits after the first one."""
    exponent = np.frexp(least.astype(np.float64))[1]
    zeros = np.clip(64 - exponent, 0, 31)
    after = np.where(exponent > mantissa_bits, least >> np.maximum(exponent - 1 - mantissa_bits, 0).astype(np.uint64), least)
    return zeros << mantissa_bits | (after & np.uint64((1 << mantissa_bits) - 1)).astype(np.int64)


class Sketcher:
    """Turns texts into shingle hashes and registers; word hashes are kept between texts."""

    def __init__(self, width: int):
        rng = np.random.default_rng(2024)
        self.width = width
        self.factors = rng.integers(1, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)
        self.places = rng.integers(1, 1 << 63, width, dtype=np.uint64) | np.uint64(1)
        self.known: dict[bytes, int] = {}

    def hashes(self, text: str | None) -> np.ndarray:
        """Sorted 64-bit hashes of the distinct shingles."""
        found = words(text)
        if len(self.known) > MAX_WORD_HASHES:
            self.known.clear()
        for word in set(found).difference(self.known):
            self.known[word] = xxhash.xxh3_64_intdigest(word)
        each = np.fromiter(map(self.known.__getitem__, found), np.uint64, len(found))
        runs = max(len(found) - self.width + 1, 1 if found else 0)
        mixed = np.full(runs, min(len(found), self.width), np.uint64)
        for i, place in enumerate(self.places[:len(found)]):
            mixed = (mixed ^ (mixed >> np.uint64(29)) ^ each[i:i + runs]) * place
        return np.unique(mixed ^ (mixed >> np.uint64(32)))

    def registers(self, hashes: np.ndarray) -> np.ndarray:
        """One byte for each hash function: leading zeros of the least hash, then mantissa bits."""
        least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(hashes), 2048):
            block = hashes[start:start + 2048]
            for i, factor in enumerate(self.factors):
                # The high half of a product depends on all lower bits; folding it in once more mixes the low half.
                least[i] = min(least[i], (block * factor).min())
        return compress(least, MANTISSA_BITS).astype(np.uint8)

    def parity(self, hashes: np.ndarray) -> np.ndarray:
        """The registers of all buckets that hold a hash, each of which flips one of the parity bits."""
        buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        least = np.flatnonzero(np.diff(buckets, prepend=-1))
        registers = compress(hashes[least] << np.uint64(BUCKET_BITS), BUCKET_MANTISSA_BITS)
        mixed = (registers << BUCKET_BITS | buckets[least]).astype(np.uint64) * self.factors[0]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * self.factors[1]
        flips = np.bincount((mixed >> np.uint64(32)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS)
        return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_id, parity, bands) of each row."""
    schema = ("doc_id bigint, text_hash bigint, n_shingles bigint, set_id binary, parity array<bigint>, bands array<bigint>")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketcher = Sketcher(width)
        weights = np.left_shift(np.int64(1), 8 * np.arange(BAND, dtype=np.int64))
        for batch in few_texts(batches):
            rows = []
            for text in batch["text"]:
                hashes = sketcher.hashes(text)
                if not len(hashes):
                    rows.append((0, None, None, None))
                    continue
                registers = sketcher.registers(hashes)
                bands = registers[:BANDS * BAND].reshape(BANDS, BAND).astype(np.int64) @ weights
                rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), sketcher.parity(hashes),
                             bands | np.arange(BANDS, dtype=np.int64) << 8 * BAND))
            n, ids, parity, bands = zip(*rows)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": n,
                                "set_id": ids, "parity": parity, "bands": bands})

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInPandas(run, schema)


def most_flips(n: Column, m: Column, similarity: float) -> Column:
    """How many parity bits may differ between sets of ``n`` and ``m`` shingles that are so similar.

    Registers that only one set has flip a bit each; two that meet in one bit cancel
    out, which the exponential corrects.  Three standard errors are added.
    """
    def filled(size: Column) -> Column:
        return BUCKETS * (1 - F.exp(-size / BUCKETS))

    unshared = filled(n) + filled(m) - 2 * similarity * filled((n + m) / (1 + similarity))
    kept = F.exp(-2 * unshared / PARITY_BITS)
    from_buckets = 2 * unshared * filled((n + m) / 2) / BUCKETS * kept * kept
    from_bits = PARITY_BITS / 4 * (1 - kept * kept * (1 + 4 * unshared / PARITY_BITS))
    return PARITY_BITS / 2 * (1 - kept) + 1 + SLACK * F.sqrt(from_buckets + from_bits)


def alike(threshold: int) -> Column:
    """Whether texts ``x`` and ``y`` may reach ``threshold`` percent, judged by sizes and registers."""
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    flips = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return (100 * F.least(n, m) >= threshold * F.greatest(n, m)) & (flips <= most_flips(n, m, threshold / 100))


def texts_of(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(set_id, text): one text for each set, from the documents."""
    wanted = sets.select("set_id", "sample.*")
    found = (docs.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text")).alias("d")
             .join(wanted.alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_hash") == F.col("w.text_hash"))))
    return cut_lineage(found.groupBy("set_id").agg(F.any_value("text").alias("text")))


def confirm(pairs: DataFrame, texts: DataFrame, width: int, threshold: int) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets overlap by ``threshold`` percent or more."""
    @F.pandas_udf("boolean")
    def overlap(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, held = None, set()
        for left, right in batches:
            verdicts = []
            for a, b in zip(left, right):
                if a != last:
                    last, held = a, shingles(a, width)
                other = shingles(b, width)
                shared = len(held & other)
                verdicts.append(100 * shared >= threshold * (len(held) + len(other) - shared))
            yield pd.Series(verdicts, dtype=bool)

    with_texts = (pairs.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
                  .join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return with_texts.where(overlap("text_a", "text_b")).select("a", "b")


def rarest_shingles(texts: DataFrame, width: int, threshold: int) -> DataFrame:
    """(set_id, shingle, place): of each text, so many of its rarest shingles that it shares one of them with every text it is linked to.

    A text of n shingles has at least ``threshold`` percent of them in common with a
    linked one.  Of any n less that many plus one, one is thus shared, and as both texts
    rank their shingles alike, it is among the rarest of both.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketcher = Sketcher(width)
        for batch in few_texts(batches):
            yield pd.DataFrame({"set_id": batch["set_id"], "hashes": [sketcher.hashes(text).view(np.int64) for text in batch["text"]]})

    hashed = texts.select("set_id", "text").mapInPandas(run, "set_id binary, hashes array<bigint>")
    every = cut_lineage(hashed.select("set_id", F.size("hashes").alias("n"), F.explode("hashes").alias("shingle")))
    # A shingle of one text alone links nothing; it only takes up one of the first places.
    shared = every.join(every.groupBy("shingle").count().where("count > 1"), "shingle")
    text = Window.partitionBy("set_id")
    alone = F.col("n") - F.count(F.lit(1)).over(text)
    place = alone + F.row_number().over(text.orderBy("count", "shingle"))
    needed = F.ceil(F.col("n") * threshold / 100)
    return shared.withColumn("place", place).where(F.col("place") <= F.col("n") - needed + 1).select("set_id", "shingle", "place")


def may_share_enough(threshold: int) -> Column:
    """Whether texts ``x`` and ``y`` can be linked if the shingle they meet at is the first one they share.

    Then all others they share come after it in both.  Linked texts pass at their first one.
    """
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    shared = F.least(n - F.col("x.place"), m - F.col("y.place")) + 1
    return (100 + threshold) * shared >= threshold * (n + m)


def link_sets(sets: DataFrame, docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """(id, component) for all sets that are linked with another one."""
    known = sets.select("set_id", "n_shingles", "parity")
    members = sets.select("set_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").count().where("count > 1")
    members = cut_lineage(members.join(shared, "band"))
    # The set that meets most others stands in the middle of its group.
    central = members.groupBy("set_id").agg(F.sum("count").alias("met"))
    members = cut_lineage(members.join(central, "set_id").select("band", "set_id", "met"))
    texts = texts_of(sets.join(central, "set_id", "left_semi"), docs)

    def unconnected(components: DataFrame | None) -> DataFrame:
        """The members of bands that hold several components, with the band's largest one."""
        placed = members.withColumn("component", F.col("set_id"))
        if components is not None:
            placed = members.join(components, F.col("set_id") == F.col("id"), "left").select(
                *members.columns, F.coalesce("component", "set_id").alias("component"))
        main = (placed.groupBy("band", "component").count().groupBy("band")
                .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("n")).where("n > 1"))
        return cut_lineage(placed.join(main.drop("n"), "band"))

    def extend(components: DataFrame | None, found: DataFrame) -> DataFrame:
        """The components after more links; those known so far stand for all earlier links."""
        return cut_lineage(connect(found if components is None else found.union(components.select("id", "component"))))

    components = None
    for _ in range(STAR_ROUNDS):
        placed = unconnected(components)
        hub = F.max_by(F.struct("set_id", "component"), F.struct(F.col("component") != F.col("main"), "met", "set_id"))
        stars = (placed.join(placed.groupBy("band").agg(hub.alias("hub")), "band").where("component != hub.component")
                 .select(F.col("hub.set_id").alias("a"), F.col("set_id").alias("b")).distinct())
        likely = (stars.join(known.alias("x"), F.col("a") == F.col("x.set_id")).join(known.alias("y"), F.col("b") == F.col("y.set_id"))
                  .where(alike(threshold)).select("a", "b"))
        components = extend(components, confirm(likely, texts, width, threshold))
        free_shuffle_files(components)

    # What is left: texts of one band that are not connected yet.
    apart = unconnected(components).select("set_id", "component").distinct()
    rare = cut_lineage(rarest_shingles(texts.join(apart, "set_id", "left_semi"), width, threshold).join(apart, "set_id").join(known, "set_id"))
    rest = cut_lineage(rare.alias("x").join(rare.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.set_id") < F.col("y.set_id"))
                                            & (F.col("x.component") != F.col("y.component")) & may_share_enough(threshold) & alike(threshold))
                       .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())
    return extend(components, confirm(rest, texts, width, threshold))


def near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """The near-duplicate group of each row: (doc_id, text_hash, n_shingles, component_id, kept, first).

    Rows are linked if their sets of ``width``-word shingles overlap by ``threshold``
    percent or more.  ``component_id`` is the least id that links reach, and ``kept``
    marks the row that has it.  Texts without words, NULL ones too, are linked with
    nothing and kept.  Rows that repeat an id are judged by their own texts; ``first``
    marks just one text of each group even then.
    """
    rows = cut_lineage(sketch(docs, width))
    sets = cut_lineage(rows.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("sample"),
        F.any_value("n_shingles").alias("n_shingles"), F.any_value("parity").alias("parity"), F.any_value("bands").alias("bands")))
    linked = link_sets(sets, docs, width, threshold)
    placed = sets.join(linked, sets.set_id == linked.id, "left").select("set_id", "sample", F.coalesce("component", "set_id").alias("component"))
    firsts = placed.groupBy("component").agg(F.min("sample").alias("first"))
    groups = placed.join(firsts, "component").select("set_id", "first")
    alone = F.col("set_id").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id"))
    first = F.col("doc_id").eqNullSafe(component) & (alone | (F.col("text_hash") == F.col("first.text_hash")))
    return (rows.select("doc_id", "text_hash", "n_shingles", "set_id").join(groups, "set_id", "left")
            .select("doc_id", "text_hash", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), first.alias("first")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group and all other columns unchanged.

    Rows that repeat both id and text count as copies, also when the text is empty.
    """
    chosen = near_duplicates(docs, width, threshold).where("first").select("doc_id", "text_hash").distinct().alias("c")
    keyed = docs.withColumn("_text_hash", F.xxhash64("text")).alias("d")
    return (keyed.join(chosen, F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d._text_hash") == F.col("c.text_hash")), "left_semi")
            .dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on 3-word shingles at 85 percent."""
    return near_duplicates(read_documents(spark, tables_dir, "doc_id", "text"), width=3, threshold=85).drop("text_hash", "first")
