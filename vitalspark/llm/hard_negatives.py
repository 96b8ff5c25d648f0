"""Mining hard negatives: rows of other labels that score almost as high as a positive.

Every row stores its angle to the nearest of several reference directions.  By the
triangle inequality, the angle between an anchor and a row lies between the difference
and the sum of their angles to one direction, which bounds their score once the norms
are multiplied in.  Rows are sorted by direction and angle, so those whose bounds reach
a wanted range of scores form a window, and only windows are scored, in whole numbers.

Anchors meet all rows in blocks: a pair of blocks is one row of a join, and a task keeps
only the best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.llm.corpus import fetch_sample, sample_ids
from vitalspark.llm.whole_vectors import pack, round_down, unpack
from vitalspark.session import cut_lineage

STEPS_PER_UNIT = 256
POSITIVES = NEGATIVES = 5
#: A negative scores at least this percentage of its positive, and no more than the positive.
LEAST_PERCENT = 80
#: Vectors that are longer after rounding take no part, so that all sums of products fit a long.
LONGEST = 2.0 ** 27
DIRECTIONS = 16
#: The directions are chosen among this many rows; the choice affects speed only.
DIRECTION_SAMPLE = 500
ROWS_PER_BLOCK, ANCHORS_PER_BLOCK = 4096, 512
#: Row blocks that one group of tasks reads; every group gets a copy of the anchors.
BLOCKS_PER_SLAB = 64
#: By this much, angles may be off from rounding.
ANGLE_SLACK = 1e-6

#: Below every score; marks a free place.
NOTHING = -(1 << 62)

PREPARED = "vec_id bigint, label bigint, size int, packed binary, norm double, direction int, angle double"
BLOCK = "size int, n int, ids binary, labels binary, packed binary"


def choose_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Unit directions for each vector length: sampled rows, each as far as possible from those before it."""
    by_size: dict[int, list[np.ndarray]] = {}
    for row in fetch_sample(vectors, "vec_id", sample_ids(vectors, "vec_id", DIRECTION_SAMPLE), "embedding").orderBy("id").collect():
        values = round_down(row.embedding, STEPS_PER_UNIT)
        if values is not None and values.any():
            by_size.setdefault(len(values), []).append(values / np.linalg.norm(values))
    chosen = {}
    for size, units in by_size.items():
        units = np.stack(units)
        picked, nearest = [0], units @ units[0]
        while len(picked) < min(DIRECTIONS, len(units)):
            picked.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, units @ units[picked[-1]])
        chosen[size] = units[picked]
    return chosen


def angles_to(directions: np.ndarray | None, values: np.ndarray) -> np.ndarray:
    """The angle of each row to each direction; a zero vector is at a right angle to all."""
    if directions is None:
        return np.full((len(values), 1), np.pi / 2)
    norms = np.linalg.norm(values.astype(float), axis=1, keepdims=True)
    return np.arccos(np.clip(values @ directions.T / np.maximum(norms, 1), -1, 1))


def prepare(vectors: DataFrame, directions: dict[int, np.ndarray]) -> DataFrame:
    """Usable rows with whole-number vectors, norms and the angle to the nearest direction."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vec_id, label, vector in zip(batch["vec_id"], batch["label"], batch["embedding"]):
                values = round_down(vector, STEPS_PER_UNIT)
                if values is None or (norm := float(np.linalg.norm(values.astype(float)))) >= LONGEST:
                    continue
                angles = angles_to(directions.get(len(values)), values[None])[0]
                nearest = int(angles.argmin())
                rows.append((vec_id, label, len(values), pack(values), norm, nearest, float(angles[nearest])))
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in PREPARED.split(", ")])

    return (vectors.where("label is not null and vec_id is not null").select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding")
            .mapInPandas(run, PREPARED))


def row_blocks(rows: DataFrame) -> DataFrame:
    """All rows in blocks of one direction, sorted by angle, dealt to slabs."""
    keys = ["size", "direction"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (size, direction), group in batch.groupby(keys):
                for start in range(0, len(group), ROWS_PER_BLOCK):
                    part = group.iloc[start:start + ROWS_PER_BLOCK]
                    yield pd.DataFrame({
                        "size": [size], "n": len(part), "ids": part["vec_id"].to_numpy(np.int64).tobytes(), "labels": part["label"].to_numpy(np.int64).tobytes(),
                        "packed": pack(unpack(part["packed"], size)), "direction": direction,
                        "angles": part["angle"].to_numpy(float).tobytes(), "shortest": part["norm"].min(), "longest": part["norm"].max()})

    order = [*keys, "angle", "vec_id"]
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(run, f"{BLOCK}, direction int, angles binary, shortest double, longest double"))


def anchor_blocks(anchors: DataFrame) -> DataFrame:
    """Anchors (vec_id, label, size, packed, wanted) in blocks; ``wanted`` lists the scores of their positives."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby("size"):
                for start in range(0, len(group), ANCHORS_PER_BLOCK):
                    part = group.iloc[start:start + ANCHORS_PER_BLOCK]
                    yield pd.DataFrame({
                        "size": [size], "n": len(part), "ids": part["vec_id"].to_numpy(np.int64).tobytes(), "labels": part["label"].to_numpy(np.int64).tobytes(),
                        "packed": pack(unpack(part["packed"], size)), "wanted": np.stack(part["wanted"]).astype(np.int64).tobytes()})

    return anchors.select("vec_id", "label", "size", "packed", "wanted").mapInPandas(run, f"{BLOCK}, wanted binary")


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is exact as long as all sums stay below 2^53."""
    bound = np.abs(anchors).max(initial=0).astype(float) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if bound < 2 ** 53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


class Best:
    """The best rows found so far for each line: the highest scores, then the smallest ids."""

    def __init__(self, lines: int, keep: int):
        self.scores = np.full((lines, keep), NOTHING)
        self.ids = np.full((lines, keep), np.iinfo(np.int64).max)

    def add(self, line: int, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = self.scores.shape[1]
        if len(scores) > keep:
            # Ties with the last kept score are decided by id, so all of them stay until then.
            least = np.partition(scores, len(scores) - keep)[len(scores) - keep]
            high = scores >= max(least, self.scores[line, -1])
            scores, ids = scores[high], ids[high]
        scores, ids = np.append(self.scores[line], scores), np.append(self.ids[line], ids)
        order = np.lexsort((ids, -scores))[:keep]
        self.scores[line], self.ids[line] = scores[order], ids[order]


def search(anchors: DataFrame, rows: DataFrame, slabs: int, directions: dict[int, np.ndarray], positives: bool, keep: int) -> DataFrame:
    """(anchor_id, line, found_id, score): candidates for the best ``keep`` rows, at most that many from a task.

    For positives, an anchor has one line, which takes rows of its own label.  For
    negatives it has a line for each positive, which takes rows of other labels whose
    scores lie in the positive's range.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            for pair in batch.itertuples(index=False):
                if pair.anchor_ids != current:
                    if state:
                        yield state.result()
                    current, state = pair.anchor_ids, AnchorSearch(pair, directions, positives, keep)
                state.compare(pair)
        if state:
            yield state.result()

    dealt = anchors.select(*(F.col(c).alias(f"anchor_{c}") for c in anchors.columns), F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))).alias("slab"))
    pairs = dealt.join(rows, (dealt["slab"] == rows["slab"]) & (dealt["anchor_size"] == rows["size"])).drop("slab")
    return pairs.mapInPandas(run, "anchor_id bigint, line int, found_id bigint, score bigint")


class AnchorSearch:
    """A block of anchors on its way through row blocks."""

    def __init__(self, pair, directions: dict[int, np.ndarray], positives: bool, keep: int):
        self.ids, self.labels = (np.frombuffer(part, np.int64) for part in (pair.anchor_ids, pair.anchor_labels))
        self.values = unpack([pair.anchor_packed], pair.anchor_n * pair.anchor_size).reshape(pair.anchor_n, -1)
        self.norms = np.linalg.norm(self.values.astype(float), axis=1)
        self.angles = angles_to(directions.get(pair.anchor_size), self.values)
        self.positives, self.keep = positives, keep
        self.wanted = np.frombuffer(pair.anchor_wanted, np.int64).reshape(pair.anchor_n, -1)
        self.best = Best(pair.anchor_n * self.wanted.shape[1], keep)

    def ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that matters to each anchor."""
        if self.positives:
            return self.best.scores[:, -1].astype(float), np.full(len(self.ids), np.inf)
        # Only a positive score above or at 0 has a range that isn't empty.
        some = self.wanted >= 0
        return (np.where(some, self.wanted * (LEAST_PERCENT / 100), np.inf).min(axis=1),
                np.where(some, self.wanted, -np.inf).max(axis=1).astype(float))

    def windows(self, pair) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor, the first and the last but one place of the rows whose score bounds reach its range."""
        low, high = self.ranges()
        angles, own = np.frombuffer(pair.angles, float), self.angles[:, pair.direction]
        longest = np.maximum(self.norms * pair.longest, 1)
        # A row whose angle to the anchor exceeds this one scores less than ``low``.
        widest = np.where(low > 0, np.arccos(np.clip(low / longest, -1, 1)), np.pi) + ANGLE_SLACK
        # Rows so close to the direction that even the sum of both angles leaves them above ``high``.
        closest = np.arccos(np.clip(high / np.maximum(self.norms * pair.shortest, 1e-300), 0, 1)) - own - ANGLE_SLACK
        first = np.searchsorted(angles, np.maximum(own - widest, closest))
        end = np.searchsorted(angles, own + widest, side="right")
        return first, np.where(high < low, first, end)

    def compare(self, pair) -> None:
        first, end = self.windows(pair)
        active = np.flatnonzero(first < end)
        if not len(active):
            return
        start, stop = first[active].min(), end[active].max()
        ids, labels = (np.frombuffer(part, np.int64)[start:stop] for part in (pair.ids, pair.labels))
        rows = unpack([pair.packed], pair.n * pair.size).reshape(pair.n, -1)[start:stop]
        found = scores(self.values[active], rows)
        same = self.labels[active, None] == labels
        for line, anchor in enumerate(active):
            window = slice(first[anchor] - start, end[anchor] - start)
            score, near = found[line, window], same[line, window]
            if self.positives:
                fits = near & (ids[window] != self.ids[anchor]) & (score >= self.best.scores[anchor, -1])
                if fits.any():
                    self.best.add(anchor, score[fits], ids[window][fits])
                continue
            ranges = [(place, wanted) for place, wanted in enumerate(self.wanted[anchor]) if wanted >= 0]
            fits = ~near & (score <= max(wanted for _, wanted in ranges)) & (100 * score >= LEAST_PERCENT * min(wanted for _, wanted in ranges))
            score, other = score[fits], ids[window][fits]
            for place, wanted in ranges:
                fits = (LEAST_PERCENT * wanted <= 100 * score) & (score <= wanted)
                if fits.any():
                    self.best.add(anchor * self.wanted.shape[1] + place, score[fits], other[fits])

    def result(self) -> pd.DataFrame:
        lines, places = np.nonzero(self.best.scores != NOTHING)
        per_anchor = self.wanted.shape[1]
        return pd.DataFrame({"anchor_id": self.ids[lines // per_anchor], "line": lines % per_anchor,
                             "found_id": self.best.ids[lines, places], "score": self.best.scores[lines, places]})


def best_of(found: DataFrame, keep: int) -> DataFrame:
    """``rank`` from 1 by falling score, then rising id, up to ``keep``."""
    order = Window.partitionBy("anchor_id", "line").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its best positives, the highest-scoring rows of other labels that are no better.

    ``vectors`` has (vec_id, label, embedding) and may have further columns, which are
    not read; ``is_anchor`` is a condition on ``vec_id``.  Entries are rounded down to
    1/256, and a score is the inner product in those steps.  An anchor's positives are
    the best ``positives`` other rows of its label; each gets up to ``negatives`` rows of
    other labels that score from 80 % to 100 % of it.  Higher scores come first, ties
    by the smaller id.  The result has (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score), without rows for positives that have no such negative.

    Rows take no part if the label or vector is NULL, a part of the vector is NULL or
    not finite, or the vector is longer than half a million.  Vectors of different
    lengths are not compared.  An id that repeats is one anchor, but each of its rows may
    be found.  An empty table gives no rows.
    """
    directions = choose_directions(vectors)
    usable = prepare(vectors, directions)
    rows = cut_lineage(row_blocks(usable))
    count = rows.count()
    slabs = max(-(-count // BLOCKS_PER_SLAB), min(count, vectors.sparkSession.sparkContext.defaultParallelism), 1)
    rows = rows.withColumn("slab", F.pmod(F.xxhash64("ids"), F.lit(slabs)).cast("int"))
    anchors = cut_lineage(usable.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "size", "packed")).alias("row")).select("vec_id", "row.*"))

    alone = anchor_blocks(anchors.withColumn("wanted", F.array(F.lit(0).cast("bigint"))))
    found = cut_lineage(best_of(search(alone, rows, slabs, directions, True, positives), positives)
                        .select("anchor_id", (F.col("rank") - 1).alias("line"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    ranked = F.sort_array(F.collect_list(F.struct("line", "positive_score")))
    scores_of = found.groupBy("anchor_id").agg(ranked.alias("ranked"))
    # A missing positive has a score below 0, which no negative can match.
    wanted = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("ranked", i)["positive_score"], F.lit(-1)))
    with_positives = anchors.join(scores_of, anchors["vec_id"] == scores_of["anchor_id"]).withColumn("wanted", wanted)
    chosen = best_of(search(anchor_blocks(with_positives), rows, slabs, directions, False, negatives), negatives)
    return chosen.join(found, ["anchor_id", "line"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
