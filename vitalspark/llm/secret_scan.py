"""Finding credentials in texts with patterns and two character Markov models.

The base patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Any other long token is compared under two first-order
character models, one of random strings and one of ordinary identifiers; a token
that random strings explain better is reported too.  Everything is a Spark
expression, so texts are scanned where they are read.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.corpus import bind, fetch_sample, read_documents, sample_ids

MARK = "[secret]"
#: Printable ASCII; the Markov models see one state for each of these characters.
FIRST, STATES = 32, 96


class Kind(NamedTuple):
    """A pattern; matches whose ``group`` is shorter than ``least`` characters don't count."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGN = Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
# For single-class runs a least length inside the pattern finds the same spans.
ACCESS = Kind("access", r"AKIA[A-Z0-9]{16,}")
HEX = Kind("hex", r"[0-9a-f]{24,}")
RANDOM = Kind("random", r"[A-Za-z0-9+/_=-]{20,}")
BASE = (ASSIGN, ACCESS, HEX)
KINDS = (*BASE, RANDOM)

TRAINING_DOCUMENTS = 1000
#: A token counts as random if each character pair is on average this much likelier (in nats).
MARGIN = 0.5
BLOCK = 256


def running_sums(values: Column) -> Column:
    """Sums up to each element, in blocks, so that a text with very many matches stays cheap."""
    def sums(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0).cast("long")),
                           lambda done, v: F.concat(done, F.array(F.element_at(done, -1) + v)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                         lambda b: sums(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))

    def shifted(inner: Column) -> Column:
        offsets = sums(F.transform(inner, lambda block: F.element_at(block, -1)))
        return bind(offsets, lambda o: F.flatten(F.transform(
            inner, lambda block, i: F.transform(F.slice(block, F.lit(2), F.size(block)), lambda v: v + F.get(o, i)))))

    return bind(blocks, shifted)


def spans_of(text: Column, kind: Kind, keep=None) -> Column:
    """The matches of a kind as (start, kind number, end) in code points, end exclusive.

    Built-in functions return what matched but not where; the lengths of the matches
    and of the text between them add up to the positions.
    """
    pattern = F.lit(kind.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, kind.pattern), F.char_length).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"))
    matches = F.filter(found, lambda m: m["match"].isNotNull())

    def place(rows: Column) -> Column:
        ends = running_sums(F.transform(rows, lambda m: (m["gap"] + F.char_length(m["match"])).cast("long")))
        return F.filter(bind(ends, lambda e: F.transform(rows, lambda m, i: F.when(
            (F.char_length(m["value"]) >= kind.least) & (keep(m["value"]) if keep else F.lit(True)),
            F.struct((F.get(e, i) - F.char_length(m["match"])).alias("start"),
                     F.lit(KINDS.index(kind)).alias("kind"), F.get(e, i).alias("end"))))), lambda s: s.isNotNull())

    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return F.when(text.rlike(kind.pattern), bind(matches, place)).otherwise(none)


def pair_state(token: Column, at: Column) -> Column:
    """The number of the character pair that starts at ``at`` (from 1)."""
    return (F.ascii(F.substring(token, at, F.lit(1))) - FIRST) * STATES + F.ascii(F.substring(token, at + 1, F.lit(1))) - FIRST


def pairs(token: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.char_length(token) - 1), lambda i: pair_state(token, i))


def labelled_strings(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Labelled samples (token, is_random) from at most ``limit`` documents.

    Ordinary identifiers are the documents' own words that no base pattern matches.
    Random strings are digests of the documents' ids, in hexadecimal and in base 64.
    """
    some = fetch_sample(docs, "doc_id", sample_ids(docs, "doc_id", limit), "text")
    plain = F.array_distinct(F.regexp_extract_all(F.regexp_replace("text", "|".join(k.pattern for k in BASE), " "),
                                                  F.lit(r"[A-Za-z0-9+/_=-]{6,}"), F.lit(0)))
    digest = F.sha2(F.col("id").cast("string"), 256)
    return (some.select(F.explode(plain).alias("token"), F.lit(False).alias("is_random"))
            .union(some.select(F.explode(F.array(digest, F.base64(F.unhex(digest)))), F.lit(True))))


def train_weights(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each character pair, random against ordinary.

    Only the counts of pairs reach the driver, at most two for each of 96 x 96 pairs.
    Both models are smoothed with one count for every pair.
    """
    token = F.regexp_replace("token", r"[^\x20-\x7E]", "")
    counted = (samples.select("is_random", token.alias("token")).where(F.char_length("token") > 1)
               .select("is_random", F.explode(pairs(F.col("token"))).alias("pair")).groupBy("is_random", "pair").count())
    seen = {(row.is_random, row.pair): row["count"] for row in counted.collect()}
    rows = {(label, a): sum(seen.get((label, a * STATES + b), 0) for b in range(STATES))
            for label in (True, False) for a in range(STATES)}

    def log_chance(label: bool, pair: int) -> float:
        return math.log((seen.get((label, pair), 0) + 1) / (rows[label, pair // STATES] + STATES))

    return [log_chance(True, pair) - log_chance(False, pair) for pair in range(STATES * STATES)]


def is_random(token: Column, weights: Column, margin: float = MARGIN) -> Column:
    total = F.aggregate(pairs(token), F.lit(0.0), lambda sum_, pair: sum_ + F.get(weights, pair))
    return total > margin * (F.char_length(token) - 1)


def scan_texts(docs: DataFrame, weights: list[float], text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the secrets of each whole text, ordered by start and then by kind.

    A span is (start, kind, end): code points from 0, the end exclusive, ``kind`` an
    index into ``KINDS``.  A span of the models is left out where it overlaps one of a
    base pattern.  A NULL text counts as empty and has no secrets.
    """
    # One literal instead of thousands; the optimizer folds it into an array once.
    table = F.split(F.lit(" ".join(f"{w:.3f}" for w in weights)), " ").cast("array<double>")
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn(into, F.struct(F.concat(*(spans_of(whole, kind) for kind in BASE)).alias("base"),
                                           spans_of(whole, RANDOM, lambda token: is_random(token, table)).alias("random")))
    base, random = F.col(into)["base"], F.col(into)["random"]
    added = F.filter(random, lambda r: ~F.exists(base, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return found.withColumn(into, F.sort_array(F.concat(base, added)))


def redact(text: Column, secrets: Column, mark: str = MARK) -> Column:
    """The text with each secret replaced by ``mark``; overlapping secrets become one mark."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("gaps"))

    def step(done: Column, secret: Column) -> Column:
        gap = F.array(F.struct(done["at"].alias("start"), (secret["start"] - done["at"]).alias("length")))
        return F.struct(F.greatest(done["at"], secret["end"]).alias("at"),
                        F.when(secret["start"] >= done["at"], F.concat(done["gaps"], gap)).otherwise(done["gaps"]).alias("gaps"))

    def cut(at: Column, length: Column) -> Column:
        return F.substring(text, (at + 1).cast("int"), length.cast("int"))

    rebuilt = F.aggregate(secrets, start, step, lambda done: F.concat(
        F.array_join(F.transform(done["gaps"], lambda g: F.concat(cut(g["start"], g["length"]), F.lit(mark))), ""),
        cut(done["at"], F.char_length(text))))
    return F.when(F.size(secrets) > 0, rebuilt).otherwise(text)


def describe(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined with commas."""
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_of(secrets: Column, kind: Kind) -> Column:
    return F.size(F.filter(secrets, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts and a digest of the base kinds, and all spans."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    found = scan_texts(docs, train_weights(labelled_strings(docs))).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE))
    return found.select("doc_id", *(count_of(F.col("secrets"), kind).alias(f"n_{kind.name}") for kind in BASE),
                        F.sha2(describe(base).cast("binary"), 256).alias("base_sha256"), describe(F.col("secrets")).alias("spans"))
