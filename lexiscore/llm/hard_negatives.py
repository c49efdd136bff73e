"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that score almost as high.

Scores are inner products of vectors rounded down to integers, so they are exact
and ties are real.  Most pairs are never scored: a vector is cut into segments,
and for each its mean and its deviation (the length of what the mean leaves) are
kept.  The product of the means plus or minus the product of the deviations
bounds a segment's share of the score.  Pairs that the long segments cannot rule
out are tried with short ones, and what is left is scored exactly.

Anchors and rows meet in blocks of fixed size; a block returns only the few best
rows per anchor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscore.llm.vectors import matrix, one_per_id, usable_vectors
from lexiscore.session import materialize

SCALE = 256
ROW_BLOCK = 16_384
ANCHOR_BLOCK = 16_384
SEGMENT_LENGTHS = (8, 2)
# Pairs whose bounds are worked out at once.
_ANCHORS, _ROWS = 256, 2048


class Summaries:
    """Integer vectors with the means and deviations of their segments, from long to short segments."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.int64)
        # Deviations are widened a little, so that rounding never makes a bound wrong.
        widening = 1e-6 * np.linalg.norm(vectors, axis=1, keepdims=True)
        self.levels = []
        for length in SEGMENT_LENGTHS:
            segments = vectors.reshape(len(vectors), -1, length)
            means = segments.mean(axis=2)
            deviations = np.linalg.norm(segments - means[:, :, None], axis=2)
            self.levels.append((means * length**0.5, deviations + widening))

    def __getitem__(self, rows) -> Summaries:
        part = object.__new__(Summaries)
        part.vectors, part.levels = self.vectors[rows], [(means[rows], deviations[rows]) for means, deviations in self.levels]
        return part

    def pairs_between(self, others: Summaries, low: np.ndarray, high: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, ...]:
        """Allowed pairs ``(row, other, score)`` that may score from ``low`` to ``high``, limits given per row."""
        columns = np.arange(len(others.vectors))
        for (means, deviations), (other_means, other_deviations) in zip(self.levels, others.levels):
            middle, reach = means @ other_means[columns].T, deviations @ other_deviations[columns].T
            possible = allowed[:, columns] & (middle + reach >= low[:, None]) & (middle - reach <= high[:, None])
            left = possible.any(axis=0)
            columns, possible = columns[left], possible[:, left]
        row, place = np.nonzero(possible)
        other = columns[place]
        return row, other, np.einsum("id,id->i", self.vectors[row], others.vectors[other])


def best_per_key(pairs: pd.DataFrame, keys: list[str], count: int) -> pd.DataFrame:
    """The rows with the highest scores per key; ties go to the smaller id."""
    return pairs.sort_values(["score", "partner_id"], ascending=[False, True], kind="stable").groupby(keys).head(count)


def find_partners(anchors: pd.DataFrame, rows: pd.DataFrame, count: int, same_label: bool) -> pd.DataFrame:
    """For every range of scores that an anchor asks for, its ``count`` best partners within it.

    An anchor's lists ``low`` and ``high`` hold the ends of its ranges, which are numbered from 0.
    """
    width = max(anchors["vector"].map(len).max(), rows["vector"].map(len).max())
    width = -(-width // SEGMENT_LENGTHS[0]) * SEGMENT_LENGTHS[0]
    anchors, rows = (table.sort_values(["label", "id"]) for table in (anchors, rows))
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    summed = Summaries(np.floor(SCALE * matrix(rows["vector"], width).astype(np.float64)))
    best = []
    for start in range(0, len(anchors), _ANCHORS):
        part = anchors.iloc[start : start + _ANCHORS]
        asked = Summaries(np.floor(SCALE * matrix(part["vector"], width).astype(np.float64)))
        own, mine = part["id"].to_numpy(), part["label"].to_numpy()
        lengths = part["low"].map(len).to_numpy()
        low, high = np.full((2, len(part), lengths.max()), np.inf)
        high = -high
        low[np.arange(low.shape[1]) < lengths[:, None]] = np.concatenate(part["low"].to_numpy())
        high[np.arange(low.shape[1]) < lengths[:, None]] = np.concatenate(part["high"].to_numpy())
        first, last = (np.searchsorted(labels, mine[0]), np.searchsorted(labels, mine[-1], "right")) if same_label else (0, len(rows))
        found = pd.DataFrame({"anchor": [], "range": [], "partner_id": [], "score": []}, dtype="int64")
        for place in range(first, last, _ROWS):
            near = slice(place, min(place + _ROWS, last))
            allowed = ((mine[:, None] == labels[near]) == same_label) & (own[:, None] != ids[near])
            row, other, score = asked.pairs_between(summed[near], low.min(axis=1), high.max(axis=1), allowed)
            pair, number = np.nonzero((score[:, None] >= low[row]) & (score[:, None] <= high[row]))
            new = pd.DataFrame({"anchor": row[pair], "range": number, "partner_id": ids[near][other[pair]], "score": score[pair]})
            found = best_per_key(pd.concat([found, new]), ["anchor", "range"], count)
            # What scores less than the last of a full list is of no more use.
            full = found.groupby(["anchor", "range"])["score"].agg(["size", "min"]).query("size == @count").reset_index()
            low[full["anchor"], full["range"]] = full["min"]
        best.append(found.assign(anchor_id=own[found["anchor"]]))
    return pd.concat(best)[["anchor_id", "range", "partner_id", "score"]]


def partners(anchors: DataFrame, rows: DataFrame, count: int, same_label: bool) -> DataFrame:
    """``anchor_id, range, rank, partner_id, score``: ``find_partners`` for all anchors over all rows."""
    row_blocks, anchor_blocks = -(-rows.count() // ROW_BLOCK) or 1, -(-anchors.count() // ANCHOR_BLOCK) or 1

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def meet(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"anchor_id": [], "range": [], "partner_id": [], "score": []})
        return find_partners(asked, held, count, same_label)

    asked = anchors.withColumn("a", block(anchor_blocks)).withColumn("r", every(row_blocks)).groupBy("a", "r")
    held = rows.withColumn("r", block(row_blocks)).withColumn("a", every(anchor_blocks)).groupBy("a", "r")
    found = asked.cogroup(held).applyInPandas(meet, "anchor_id long, range int, partner_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "partner_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the best other rows of its label; the negatives of
    a positive are the best rows of other labels whose score lies within
    ``percent`` of the positive's.  A positive below zero has none.

    Rows with a NULL id or label, or with a vector that is NULL, empty or holds a
    NULL or non-finite component take no part, nor do vectors whose score with
    themselves exceeds 64 bits.  Of vectors that differ in length the shorter one
    counts as padded with zeros.  Rows that repeat an id count as rows of their
    own, except that an anchor is taken once.
    """
    usable = usable_vectors(vectors, id_col, vector_col, F.col(label_col).alias("label"), is_anchor.alias("is_anchor"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(SCALE * x.cast("double")), F.lit(2)))
    rows = usable.where(F.col("label").isNotNull() & (size < 2.0**62))
    anchors = materialize(one_per_id(rows.where("is_anchor").drop("is_anchor")), "anchors")
    rows = rows.drop("is_anchor")

    any_score = [F.array(F.lit(float(end))).alias(name) for name, end in (("low", "-inf"), ("high", "inf"))]
    similar = materialize(partners(anchors.select("*", *any_score), rows, positives, same_label=True), "positives")
    scores = F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda found: found["score"])
    ranges = similar.groupBy(F.col("anchor_id").alias("id")).agg(scores.alias("scores")).select(
        "id",
        F.transform("scores", lambda score: score * percent[0] / 100).alias("low"),
        F.transform("scores", lambda score: score * percent[1] / 100).alias("high"),
    )
    others = partners(anchors.join(ranges, "id"), rows, negatives, same_label=False)

    named = similar.select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return others.join(named, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("partner_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
