"""Toxicity scores for texts whose insults may be disguised.

Disguises are undone first.  A suspicious stretch - digits or signs for letters,
spaced-out letters, drawn-out letters - is read as the output of a noisy channel,
and the likeliest original, with its word ends, is decoded under a character
language model.  Each restored word is then scored with a lexicon learned from
labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.corpus import is_held_out, read_documents
from vitalspark.session import build_session, cut_lineage, fresh_path
from vitalspark.tables import load

#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
WORD = re.compile(r"[^\W\d_]+")
DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
SPACED_OUT = re.compile(r" (\S[^\w\s]*(?: \S[^\w\s]*){3,})(?= )")
OUTER = ".,;:?\"'()[]"
TEXTS = "text string, toxic int"
LEAST_SUPPORT, LEAST_PRECISION = 4, 0.97
#: How many harmless terms may be expected to get into the lexicon.
CHANCE_TERMS = 0.1
#: Rarer terms, by their share of toxic texts, and rarer letters, by their share of words, are left out, so models stay small.
RAREST_TERM, RAREST_LETTERS = 1e-4, 3e-6
PREFIXES = (4, 5, 6, 7, 8)
MAX_KNOWN = 400_000
#: Words whose terms are remembered take more memory.
MAX_REMEMBERED = 50_000
#: What the decoder is in before the first letter of a word.
START = "  "
#: Of longer words, the decoder knows this many letters by heart.
LONGEST_START = 16


class ToxicityModel(NamedTuple):
    trigrams: dict[str, int]
    bigrams: dict[str, int]
    starts: dict[str, int]
    lexicon: dict[str, float]
    base: float


def terms(word: str) -> Iterable[str]:
    """What the lexicon may hold of a word: itself, and its first letters."""
    return (word + " ", *(word[:n] for n in PREFIXES if len(word) >= n))


def log_chance(model: ToxicityModel, state: str, letter: str) -> float:
    """A letter after a known start of a word, or else after two letters, with smoothing; blanks mark both ends of a word."""
    context = state[-2:]
    chance = (model.trigrams.get(context + letter, 0) + 0.01) / (model.bigrams.get(context, 0) + 0.5)
    if state in model.starts:
        chance = (model.starts.get(state + letter, 0) + chance) / (model.starts[state] + 1)
    return math.log(chance)


def restore_stretch(model: ToxicityModel, stretch: str) -> list[str]:
    """The likeliest original words of a suspicious stretch: Viterbi search, the state being the known
    start of a word or else its last two letters.  A path is its last letter and the path before."""
    paths: dict[str, tuple[float, tuple | None]] = {START: (0.0, None)}

    def end_word() -> tuple[float, tuple | None]:
        return max(((chance + log_chance(model, state, " "), (" ", path)) if state != START else (chance, path)
                    for state, (chance, path) in paths.items()), key=lambda end: end[0])

    for sign in stretch.lower():
        reached: dict[str, tuple[float, tuple | None]] = {}
        letters = LOOKALIKES.get(sign, sign if sign.isalpha() else "")
        if not sign.isalpha():
            paths[START] = end_word()
        for state, (chance, path) in paths.items():
            steps = []
            for letter in letters:
                longer = state + letter
                steps.append((longer if longer in model.starts else longer[-2:], chance + log_chance(model, state, letter), (letter, path)))
            # A separator, or a repetition of the last letter, may stand for nothing; so may a sign between words.
            if not letters or state[-1] in letters:
                steps.append((state, chance - 0.5 * bool(letters), path))
            elif state == START and not sign.isalnum():
                steps.append((state, chance - 3, path))
            for after, score, longer_path in steps:
                if after not in reached or score > reached[after][0]:
                    reached[after] = (score, longer_path)
        paths = reached
    path, original = end_word()[1], []
    while path:
        letter, path = path
        original.append(letter)
    return "".join(reversed(original)).split()


def stretches(text: str) -> set[str]:
    """What stands between white space, in lower case; spaced-out letters count as one, with their blanks."""
    tokens = [token.strip(OUTER) or token for token in text.lower().split()]
    return {*tokens, *SPACED_OUT.findall(f" {' '.join(tokens)} ")}


def words_in(model: ToxicityModel | None, stretch: str) -> list[str]:
    """The words of a stretch, and its likeliest original words if letters in it are disguised."""
    if stretch.isalpha() and not DRAWN_OUT.search(stretch):
        return [stretch]
    words = WORD.findall(stretch.replace(" ", ""))
    if model and words:
        for ending in {stretch, stretch.rstrip("!")}:
            words += restore_stretch(model, ending)
    return words


class TermFinder:
    """Finds terms in texts, or only the ``wanted`` ones, and remembers those of each word; the memory is emptied when full, which changes nothing."""

    def __init__(self, wanted: Collection[str] | None = None):
        self.wanted = wanted
        self.known: dict[str, tuple[str, ...]] = {}

    def of(self, stretch: str) -> tuple[str, ...]:
        if stretch not in self.known:
            if len(self.known) >= MAX_REMEMBERED:
                self.known.clear()
            self.known[stretch] = tuple({term for word in words_in(None, stretch) for term in terms(word)
                                         if self.wanted is None or term in self.wanted})
        return self.known[stretch]

    def __call__(self, text: str) -> set[str]:
        return set().union(*map(self.of, stretches(text)))


def tally(texts: DataFrame, parts: Callable[[str], Iterable[str]]) -> DataFrame:
    """How often the texts have each part: (part, times).  Tasks add up first, so only sums are shuffled."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(parts(text))
                if len(counts) > MAX_KNOWN:
                    yield pd.DataFrame(list(counts.items()), columns=["part", "times"])
                    counts.clear()
        yield pd.DataFrame(list(counts.items()), columns=["part", "times"])

    return texts.select("text").mapInPandas(add_up, "part string, times long").groupBy("part").agg(F.sum("times").alias("times"))


def count_letters(toxic: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
    """How often three letters follow each other in the words of the texts, and how often words start in each way."""
    words = cut_lineage(tally(toxic, lambda text: WORD.findall(text.lower())).select(
        F.concat(F.lit(START), "part", F.lit(" ")).alias("word"), "times"))
    spoken = words.agg(F.sum("times")).first()[0] or 0
    length = F.length("word")
    three = F.transform(F.sequence(F.lit(1), length - 2), lambda i: F.substring("word", i, F.lit(3)))
    start = F.transform(F.sequence(F.lit(len(START)), F.least(length, F.lit(len(START) + LONGEST_START))), lambda n: F.substring("word", F.lit(1), n))

    def sums(parts: Column, least: int) -> dict[str, int]:
        counts = words.select(F.explode(parts).alias("part"), "times").groupBy("part").agg(F.sum("times").alias("times"))
        return {r.part: r.times for r in counts.where(F.col("times") >= max(least, RAREST_LETTERS * spoken)).collect()}

    return sums(three, 1), sums(start, LEAST_SUPPORT)


def words_before(toxic: DataFrame, telling: dict[str, float]) -> DataFrame:
    """After how many different words the texts use each telling term: (term, words)."""
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = TermFinder(telling)
        for batch in batches:
            found = set()
            for text in batch["text"]:
                tokens = text.lower().split()
                for before, token in zip(["", *tokens], tokens):
                    found.update((term, before) for term in finder(token))
            yield pd.DataFrame(list(found), columns=["term", "before"])

    return (toxic.select("text").mapInPandas(pairs, "term string, before string")
            .groupBy("term").agg(F.count_distinct("before").alias("words")))


def explain_rest(toxic: DataFrame, telling: dict[str, float], lexicon: set[str], support: float) -> tuple[set[str], int]:
    """Telling terms for the texts that have no term of the lexicon, and how many texts stay without one.

    Each text names the term that explains most such texts; terms named often enough are
    taken, and the texts that have none of them name again.
    """
    finder = TermFinder(telling)

    @F.pandas_udf("array<string>")
    def telling_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(finder(text)) for text in texts], dtype=object)

    def without(rows: DataFrame, terms: set[str]) -> DataFrame:
        @F.pandas_udf("boolean")
        def has_none(found: pd.Series) -> pd.Series:
            return pd.Series([terms.isdisjoint(each) for each in found], dtype=bool)

        return cut_lineage(rows.where(has_none("found")))

    rest = without(toxic.select(telling_terms("text").alias("found")).groupBy("found").agg(F.count(F.lit(1)).alias("texts")), lexicon)
    chosen: set[str] = set()
    while True:
        explains = {r.term: r.texts for r in rest.select(F.explode("found").alias("term"), "texts").groupBy("term")
                    .agg(F.sum("texts").alias("texts")).where(F.col("texts") >= support).collect()}

        @F.pandas_udf("string")
        def best(found: pd.Series) -> pd.Series:
            def choose(terms: Iterable[str]) -> str | None:
                most = max((explains.get(term, 0) for term in terms), default=0)
                # Of terms that explain nearly as much, the longest catches the fewest other words.
                return max((term for term in terms if explains.get(term, 0) >= 0.97 * most), key=lambda term: (len(term), term)) if most else None
            return found.map(choose)

        named = rest.select(best("found").alias("term"), "texts").where("term IS NOT NULL").groupBy("term").agg(F.sum("texts").alias("texts"))
        more = {r.term for r in named.where(F.col("texts") >= support).collect()} if explains else set()
        if not more:
            return chosen, rest.agg(F.sum("texts")).first()[0] or 0
        chosen |= more
        rest = without(rest, more)


def learn(texts: DataFrame) -> ToxicityModel:
    """Learn the character model and the lexicon from all labelled texts (text, toxic: 1 or 0).

    The lexicon takes every term that toxic texts alone use, after several different
    words.  Words that toxic texts merely share, being copies, follow the same word
    in all of them.  Of those it takes only what explains texts that have no other term.
    """
    toxic = texts.where("toxic = 1")
    trigrams, starts = count_letters(toxic)
    bigrams: Counter[str] = Counter()
    for letters, times in trigrams.items():
        bigrams[letters[:2]] += times

    size = texts.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    in_toxic = cut_lineage(tally(toxic, TermFinder()))
    # A harmless term falls among toxic texts by chance; so many times in a row, it is to be expected of no term at all.
    by_chance = size.toxic / max(size.toxic + size.clean, 1)
    support = max(LEAST_SUPPORT, RAREST_TERM * size.toxic,
                  math.log(max(in_toxic.count(), 1) / CHANCE_TERMS) / -math.log(min(max(by_chance, 0.01), 0.99)))
    often = {r.part: r.times for r in in_toxic.where(F.col("times") >= support).collect()}
    in_clean = {r.part: r.times for r in tally(texts.where("toxic = 0"), TermFinder(often)).collect()}
    balance = size.toxic / max(size.clean, 1)
    precision = {term: (n + 0.1) / (n + in_clean.get(term, 0) * balance + 0.2) for term, n in often.items()}
    telling = {term: chance for term, chance in precision.items() if chance >= LEAST_PRECISION}

    spread_out = {r.term for r in words_before(toxic, telling).where(F.col("words") >= support).collect()}
    others, missed = explain_rest(toxic, telling, spread_out, support)
    lexicon = {term: telling[term] for term in spread_out | others}
    return ToxicityModel(trigrams, dict(bigrams), starts, lexicon, min(0.4, (missed + 1) / (missed + size.clean + 2)))


def fit(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """Learn from a few texts at hand."""
    rows = [(text, label) for label, texts in ((1, toxic), (0, clean)) for text in texts]
    return learn(build_session().createDataFrame(rows, TEXTS))


class Scorer:
    """Scores texts and remembers words; the memory is emptied when full, which changes no score."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known: dict[str, float] = {}

    def look_up(self, stretch: str) -> float:
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        lexicon = self.model.lexicon
        chance = self.known[stretch] = max((lexicon[term] for word in words_in(self.model, stretch)
                                            for term in terms(word) if term in lexicon), default=0.0)
        return chance

    def text(self, text: str | None) -> float:
        """One less the chance that every word is harmless; without a lexicon word, the rate of such toxic texts."""
        harmless = 1 - self.model.base
        for stretch in stretches(text or ""):
            chance = self.known.get(stretch)
            harmless *= 1 - (self.look_up(stretch) if chance is None else chance)
        return 1 - harmless


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from every text of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks, once for each id and mark."""
    marks = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    # Marks grow with the texts, so they are not to be sent to every task.
    marked = docs.select("doc_id", "text").where("text IS NOT NULL").join(marks.hint("merge"), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    # Learning reads these texts several times, mostly the toxic ones alone.
    path = fresh_path(docs.sparkSession, "toxicity", "texts")
    marked.select("text", "toxic").write.partitionBy("toxic").parquet(path)
    return learn(docs.sparkSession.read.schema(TEXTS).parquet(path))


def score_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "score") -> DataFrame:
    """Add the toxicity (0 to 1) of each whole text; a NULL text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(ToxicityModel(*shared.value))
        for texts in batches:
            yield pd.Series([scorer.text(t) for t in texts], dtype=float)

    return docs.withColumn(into, score("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from those that are not held out."""
    docs = read_documents(spark, tables_dir, "doc_id", "text").withColumn("held_out", is_held_out(F.col("doc_id")))
    labels = load(spark, tables_dir, "labels", ["doc_id", "toxic"]).where(~is_held_out(F.col("doc_id")))
    model = train(docs.where("not held_out").select("doc_id", "text"), labels)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
