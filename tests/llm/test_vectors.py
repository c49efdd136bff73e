"""Nearest neighbours and hard negatives against all pairs, with odd rows among the vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiscore.llm import hnsw
from lexiscore.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, shard string, id string, rank int"


def table(spark, rows):
    """Vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, vector, label, "s", "x", 1) for i, vector, label in rows], SCHEMA)


def invented(count: int, width: int = 12, seed: int = 3) -> list:
    draw = np.random.default_rng(seed)
    return [(i, draw.normal(size=width).astype("float32").tolist(), int(draw.integers(3))) for i in range(count)]


ODD = [
    (900, None, 1), (None, [1.0] * 12, 1), (901, [], 1), (902, [0.0] * 12, 1), (903, [None] + [1.0] * 11, 1),
    (904, [float("nan")] * 12, 1), (905, [float("inf")] * 12, 1), (906, [1.0, 2.0], None),
]


def neighbours_of(rows, asked, count):
    """All pairs, in double precision."""
    def unit(vector):
        vector = np.pad(np.array(vector, "float64"), (0, 12 - len(vector)))
        return vector / np.linalg.norm(vector)

    for query, vector in asked:
        scored = [(-float(unit(vector) @ unit(other)), i) for i, other, _ in rows if i != query]
        for rank, (score, i) in enumerate(sorted((round(s, 9), i) for s, i in scored)[:count], 1):
            yield query, rank, i, round(-score, 6)


def found_by(df):
    return sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 6)) for r in df.collect())


def test_nearest_neighbours_match_all_pairs_with_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hnsw, "SHARD_VECTORS", 150)
    rows = invented(400)
    rows += [(1000 - i, rows[7][1], 0) for i in range(40)] + [(500, [1.0, 2.0, 3.0], 0)]
    vectors = table(spark, rows + ODD)
    index = hnsw.build_index(vectors)
    assert index.count() > 1
    asked = [(i, vector) for i, vector, _ in rows if i % 50 == 0 or i == 7]
    found = hnsw.nearest_neighbours(index, vectors.where("vec_id % 50 = 0 OR vec_id = 7"))
    want = sorted(neighbours_of(rows, asked, 5))
    assert len(set(found_by(found)) & set(want)) >= 0.98 * len(want)
    assert [r[:3] for r in found_by(found) if r[0] == 7] == [(7, k + 1, 961 + k) for k in range(5)]


def test_few_or_no_vectors(spark):
    few = table(spark, [(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1), (1, [1.0, 1.0], 1)])
    assert found_by(hnsw.nearest_neighbours(hnsw.build_index(few), few)) == [(0, 1, 1, 0.707107), (1, 1, 0, 0.707107)]
    none = few.limit(0)
    assert hnsw.nearest_neighbours(hnsw.build_index(none), few).count() == 0
    assert hard_negatives(none, F.lit(True)).count() == 0


def test_a_graph_of_many_levels_finds_most_neighbours_of_new_vectors():
    draw = np.random.default_rng(5)
    vectors, queries = (hnsw.directions(draw.normal(size=(n, 32))).astype("float32") for n in (6000, 200))
    sizes = hnsw.level_sizes(len(vectors))
    assert len(sizes) > 2
    levels = [hnsw.build_level(vectors[:size], sizes[k + 1 :]) for k, size in enumerate(sizes)]
    found = hnsw.search_graph(vectors, levels, queries)
    nearest = np.argsort(-queries @ vectors.T, axis=1)[:, :5]
    assert np.mean([np.isin(want, got).mean() for want, got in zip(nearest, found)]) >= 0.95


@pytest.mark.parametrize("block", [64, 16_384])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("lexiscore.llm.hard_negatives.ROW_BLOCK", block)
    rows = invented(300) + [(400 + i, [0.5] * 12, i % 2) for i in range(20)] + [(500, [9.0, 1.0], 2)]
    found = hard_negatives(table(spark, rows + ODD), F.expr("vec_id % 50 = 0"))
    whole = {i: np.pad(np.floor(256 * np.array(v, "float32").astype("float64")), (0, 12 - len(v))).astype(int) for i, v, _ in rows}
    label, want = {i: k for i, _, k in rows}, []
    for anchor in (i for i in whole if i % 50 == 0):
        scored = sorted((-int(whole[anchor] @ whole[i]), i) for i in whole if i != anchor)
        for low, positive in [pair for pair in scored if label[pair[1]] == label[anchor]][:5]:
            fitting = [(-s, i) for s, i in scored if label[i] != label[anchor] and 50 * -low <= 100 * -s <= 95 * -low]
            want += [(anchor, positive, k, i, -low, s) for k, (s, i) in enumerate(fitting[:3], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
