"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one ratio of a text: its length, its symbols, its stop words or
its lines.  All ratios come from built-in functions, so a document is judged
where it is read, without a shuffle and without Python.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.corpus import WORD, bind, read_documents, words_of

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in a is that it for on with as was be by this are or from at an not have "
              "der die und das ist von den mit sich auf für nicht ein eine im zu dem es "
              "le la les de des et en un une du que qui dans pour pas sur est au "
              "el los las y del se por con una su al lo como más").split()


class Rule(NamedTuple):
    """A document fails if ``ratio`` lies below ``least`` or above ``most``."""

    name: str
    ratio: str
    least: float
    most: float


RULES = (
    Rule("word_length", "word_chars / n_words", 2.0, 16.0),
    Rule("symbols", "n_symbols / n_words", 0.0, 0.1),
    Rule("stop_words", "n_stop_words / n_words", 0.06, 1.0),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.0, 0.5),
)
MIN_WORDS = 50
MAX_REPEATED_SHARE = 50


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a window of ``window`` words that the text holds more than once.

    Most texts repeat no window, which a distinct count shows.  Otherwise windows are
    sorted by hash, so equal ones are neighbours; both stay near-linear in very long texts.
    """
    hashes = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(0))),
                         lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, window))))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["hash"] == b["hash"], F.lit(False))

    def covered(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda w, i: same(w, F.get(ordered, i - 1)) | same(w, F.get(ordered, i + 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(twins, lambda w: F.array(*(w["at"] + k for k in range(window)))))))

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(bind(F.sort_array(placed), covered))

    return bind(hashes, count).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use.  A NULL, empty or blank text has none of anything."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    return (docs.withColumns({"_words": words_of(F.col(text)), "_lines": lines})
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")),
                "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long"),
            }).drop("_words", "_lines"))


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a measured document fails, as an array."""
    failed = [F.when(~F.coalesce(F.expr(f"try_divide({rule.ratio.replace(' / ', ', ')})").between(rule.least, rule.most), F.lit(False)),
                     F.lit(rule.name)) for rule in rules]
    return F.array_compact(F.array(*failed))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the counts, ``base_failed``, ``failed_rules`` and ``kept`` to each document.

    ``base_failed`` marks texts that are too short or mostly repeat themselves.  A
    text without words fails every rule.  Columns of the same names are replaced.
    """
    short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")
    return (measure(docs, text).withColumn("base_failed", short | repetitive)
            .withColumn("failed_rules", compile_rules(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with their own columns.

    Rows are unpacked from an array that is empty for the others.  A filter would be
    moved below the counts and work them out again for every word.
    """
    own = F.struct(*(F.col(f"_row.`{name}`") for name in docs.columns))
    judged = apply_rules(docs.select(F.struct(*docs.columns).alias("_row"), "text"), rules)
    return judged.select(F.inline(F.when(F.col("kept"), F.array(own))))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of every document."""
    return apply_rules(read_documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules")
