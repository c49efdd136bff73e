"""Approximate nearest neighbours by cosine: one hierarchical navigable small-world graph per shard.

A graph has levels: all vectors of the shard at the bottom, a random sixteenth of
the level below on each further one.  On every level a vector is linked to near
ones, chosen so that they lie in different directions, and to those that chose
it.  A search walks from the top down and keeps a beam of the best vectors seen;
on the bottom it ends when no vector of the beam has unseen neighbours.

An index is a table with one row per shard, whose links are one flat array, level
after level.  Every query visits every shard, and the best finds are merged.
Shards have a fixed size, because a walk of given width finds less in a larger
graph; recall against all pairs is measured at this size.

Copies of a vector are one node that keeps the smallest ids, as many as a result
can show, so a vector that repeats a million times costs no more than another.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscore.llm.vectors import matrix, one_per_id, usable_vectors
from lexiscore.session import materialize

SHARD_VECTORS = 16_384
# Queries that visit a shard in one task.
QUERY_BLOCK = 16_384
# Links that a vector chooses on each level; as many of those that chose it are kept beside them.
LINKS = 32
# Vectors of every higher level among which it chooses as well, so that groups of near copies stay connected.
_HIGHER = 8
_LEVEL_RATIO = 16
BEAM = 96
# Vectors of the beam whose neighbours are scored in one step.
_AT_ONCE = 8
_SLICE = 512

# Flat arrays of one shard: vectors of ``width`` elements, where the ids of each start, and the links of every level.
_INDEX = "shard int, width int, element string, vectors binary, ids binary, id_starts binary, sizes binary, links binary"


def best_columns(scores: np.ndarray, count: int) -> np.ndarray:
    """Per row, the ``count`` columns with the largest scores, in any order.

    Columns are folded into groups first: the best ones lie in the groups with the best maxima.
    """
    rows, width = scores.shape
    if count >= width:
        return np.tile(np.arange(width), (rows, 1))
    if width > 32 * count:
        groups = -(-width // 16)
        padded = np.full((rows, 16 * groups), -np.inf, scores.dtype)
        padded[:, :width] = scores
        top = best_columns(padded.reshape(rows, 16, groups).max(axis=1), count)
        columns = (top[:, :, None] + np.arange(16) * groups).reshape(rows, -1)
        return np.take_along_axis(columns, best_columns(np.take_along_axis(padded, columns, 1), count), 1)
    return np.argpartition(scores, width - count, axis=1)[:, width - count :]


def level_sizes(vectors: int) -> list[int]:
    """Vectors per level from the bottom up; the first ``n`` of a shard form the level of size ``n``."""
    sizes = [vectors]
    while sizes[-1] > 2 * LINKS:
        sizes.append(-(-sizes[-1] // _LEVEL_RATIO))
    return sizes


def chosen_links(vectors: np.ndarray, candidates: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``LINKS`` of the candidates with their scores: first those nearer to the vector than to any one taken before."""
    order = np.argsort(-scores, axis=1, kind="stable")
    candidates, scores = (np.take_along_axis(a, order, 1) for a in (candidates, scores))
    near = vectors[candidates]
    between = near @ near.transpose(0, 2, 1)
    covered = np.full(scores.shape, -np.inf, np.float32)
    for place in range(scores.shape[1]):
        taken = covered[:, place] < scores[:, place]
        covered = np.maximum(covered, np.where(taken[:, None], between[:, :, place], -np.inf), out=covered)
        covered[:, place] = np.where(taken, -np.inf, np.inf)
    order = np.argsort(np.isposinf(covered) | np.isneginf(scores), axis=1, kind="stable")[:, :LINKS]
    return np.take_along_axis(candidates, order, 1), np.take_along_axis(scores, order, 1)


def build_level(vectors: np.ndarray, higher: list[int]) -> np.ndarray:
    """Links of every vector of a level, padded with the number of vectors, which stands for none."""
    count = len(vectors)
    links = np.full((count, 2 * LINKS), count, np.int32)
    strength = np.full((count, LINKS), -np.inf, np.float32)
    for start in range(0, count, _SLICE):
        rows = np.arange(start, min(start + _SLICE, count))
        scores = vectors[rows] @ vectors.T
        scores[rows - start, rows] = -np.inf
        found = []
        for size, wanted in [(count, LINKS), *((size, _HIGHER) for size in higher)]:
            columns = best_columns(scores[:, :size], wanted)
            found.append((columns, np.take_along_axis(scores, columns, 1)))
            np.put_along_axis(scores, columns, -np.inf, 1)  # not to be found again
        taken, score = chosen_links(vectors, *(np.concatenate(part, axis=1) for part in zip(*found)))
        links[rows, : taken.shape[1]] = np.where(np.isneginf(score), count, taken)
        strength[rows, : taken.shape[1]] = score
    chooser, place = np.nonzero(links[:, :LINKS] < count)
    chosen, score = links[chooser, place].astype(np.int64), strength[chooser, place]
    one_way = ~np.isin(chosen * count + chooser, chooser * count + chosen)
    chooser, chosen, score = chooser[one_way], chosen[one_way], score[one_way]
    order = np.lexsort((-score, chosen))
    chooser, chosen = chooser[order], chosen[order]
    place = np.arange(len(chosen)) - np.searchsorted(chosen, chosen)
    kept = place < LINKS
    links[chosen[kept], LINKS + place[kept]] = chooser[kept]
    return links


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> np.ndarray:
    """Per query, the ``beam`` best vectors met on the way from its entries; all queries step together.

    The number of vectors stands for none, in the links and in the result.
    """
    none = len(links)
    links = np.concatenate([links, np.full((1, links.shape[1]), none, np.int32)])
    seen = np.zeros((len(queries), none + 1), np.int32)
    np.put_along_axis(seen, entries, -1, 1)
    seen[:, none] = -1
    seen = seen.reshape(-1)
    nodes = np.full((len(queries), beam), none, np.int64)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    nodes[:, : entries.shape[1]] = entries
    scores[:, : entries.shape[1]] = np.einsum("qd,qed->qe", queries, vectors[entries])
    fresh = np.isfinite(scores)
    active, result = np.arange(len(queries)), np.full(nodes.shape, none, np.int64)
    while True:
        waiting = np.where(fresh, scores, -np.inf)
        next_up = best_columns(waiting, _AT_ONCE)
        real = np.take_along_axis(fresh, next_up, 1)
        going = real.any(axis=1)
        result[active[~going]] = nodes[~going]
        if not going.any():
            return result
        active, nodes, scores, fresh, next_up, real = (a[going] for a in (active, nodes, scores, fresh, next_up, real))
        np.put_along_axis(fresh, next_up, False, 1)
        around = links[np.where(real, np.take_along_axis(nodes, next_up, 1), none)].reshape(len(active), -1)
        cell = active[:, None] * (none + 1) + around
        row, column = np.nonzero(seen[cell] == 0)
        cell, ticket = cell[row, column], np.arange(1, len(row) + 1, dtype=np.int32)
        seen[cell] = ticket  # of a vector met twice in one step, the last meeting counts
        once = seen[cell] == ticket
        seen[cell] = -1
        row, node = row[once], around[row[once], column[once]]
        score = np.einsum("id,id->i", queries[active[row]], vectors[node])
        better = score > scores.min(axis=1)[row]
        row, node, score = row[better], node[better], score[better]
        place = beam + np.arange(len(row)) - np.searchsorted(row, row)
        wider = (len(active), int(place.max(initial=beam - 1)) + 1)
        more_nodes, more_scores, more_fresh = np.full(wider, none), np.full(wider, -np.inf, np.float32), np.zeros(wider, bool)
        more_nodes[:, :beam], more_scores[:, :beam], more_fresh[:, :beam] = nodes, scores, fresh
        more_nodes[row, place], more_scores[row, place], more_fresh[row, place] = node, score, True
        best = best_columns(more_scores, beam)
        nodes, scores, fresh = (np.take_along_axis(a, best, 1) for a in (more_nodes, more_scores, more_fresh))


def search_graph(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Per query, up to ``beam`` near vectors of a shard in any order; the number of vectors stands for none."""
    top = levels[-1]
    nodes = best_columns(queries @ vectors[: len(top)].T, beam if len(levels) == 1 else _HIGHER)
    for links in levels[-2::-1]:
        nodes = walk(vectors, links, queries, nodes, beam if links is levels[0] else _HIGHER)
    return nodes


def directions(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision.  A power of two keeps squares in range without rounding."""
    values = np.ldexp(values.astype(np.float64), -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def build_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """The index row of one shard, from its distinct vectors and their ids."""
    # A random order, as levels are its beginnings, but the same on every run.
    shard = shard.sort_values("ids", key=lambda ids: ids.map(lambda some: some[0])).sample(frac=1, random_state=0)
    values = matrix(shard["vector"])
    unit = directions(values).astype(np.float32)
    sizes = level_sizes(len(unit))
    levels = [build_level(unit[:size], sizes[level + 1 :]) for level, size in enumerate(sizes)]
    starts = np.cumsum([0, *shard["ids"].map(len)])
    flat = {"vectors": values, "ids": np.concatenate(shard["ids"].to_numpy()), "id_starts": starts, "sizes": np.array(sizes), "links": np.concatenate(levels)}
    return pd.DataFrame([{"shard": shard["shard"].iloc[0], "width": values.shape[1], "element": values.dtype.str, **{name: a.tobytes() for name, a in flat.items()}}])


def search_shard(index: pd.Series, asked: pd.DataFrame, count: int) -> pd.DataFrame:
    """The best finds of one shard: up to ``count`` per query, with exact scores."""
    values = np.frombuffer(index["vectors"], index["element"]).reshape(-1, index["width"])
    ids, starts, sizes = (np.frombuffer(index[name], np.int64) for name in ("ids", "id_starts", "sizes"))
    levels = np.split(np.frombuffer(index["links"], np.int32).reshape(-1, 2 * LINKS), np.cumsum(sizes)[:-1])
    queries = matrix(asked["vector"], values.shape[1])
    exact = directions(np.pad(values, ((0, 0), (0, queries.shape[1] - values.shape[1]))))
    unit, found = exact.astype(np.float32), []
    for start in range(0, len(queries), _SLICE):
        part = directions(queries[start : start + _SLICE])
        nodes = search_graph(unit, levels, part.astype(np.float32))
        row, place = np.nonzero(nodes < len(unit))
        node = nodes[row, place]
        score = np.einsum("id,id->i", part[row], exact[node])
        copies = np.diff(starts)[node]
        row, score = np.repeat(row, copies), np.repeat(score, copies)
        within = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
        found.append(pd.DataFrame({"query_id": asked["id"].to_numpy()[start + row], "vec_id": ids[np.repeat(starts[node], copies) + within], "score": score}))
    pairs = pd.concat(found)
    pairs = pairs[pairs["query_id"] != pairs["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return pairs.groupby("query_id").head(count)


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", copies: int = 6) -> DataFrame:
    """The stored graphs of all usable vectors, one row per shard.

    Rows with a NULL id, and vectors that are NULL, zero, empty, or hold a NULL
    or non-finite component take no part.  Of equal vectors the ``copies``
    smallest ids are kept.
    """
    usable = usable_vectors(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    shards = -(-usable.count() // SHARD_VECTORS) or 1
    smallest = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct = usable.withColumn("place", smallest).where(F.col("place") <= copies).groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return materialize(dealt.groupBy("shard").applyInPandas(build_shard, _INDEX), "vector-index")


def nearest_neighbours(
    index: DataFrame, queries: DataFrame, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors of the index found for every usable query.

    The score is the cosine in double precision; ties go to the smaller id.  A
    query never finds its own id, so the index has to keep one more copy of a
    vector than ``count``.  Of vectors that differ in length, the shorter one
    counts as padded with zeros.  An id that repeats with different vectors can be
    found once for each, and asks with the smallest.
    """
    asked = one_per_id(usable_vectors(queries, id_col, vector_col).where(F.exists("vector", lambda x: x != 0)))
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def visit(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_shard(shard.iloc[0], block, count)

    visits = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    opened = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = opened.groupBy("shard", "block").cogroup(visits.groupBy("shard", "block")).applyInPandas(visit, "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
