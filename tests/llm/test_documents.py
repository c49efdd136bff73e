"""Document operators on small made-up tables, with NULLs, empty texts, repeated rows and clashing columns."""

from __future__ import annotations

import gc
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiscore.llm import bagminhash, context_mixing, divergence, licenses, mixture, quality_model, tiling
from lexiscore.llm.words import WordHashes, shingles, split_words

SCHEMA = "doc_id long, text string, lang string, source string, tokens string, text_key string"


def words(n: int, seed: int) -> list[str]:
    """Invented words."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(n)]


def table(spark, rows):
    """Documents with two extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, text, "en", "s", "extra", "extra") for i, text in rows], SCHEMA)


ODD = [(None, None), (900, None), (901, ""), (902, " \n "), (903, "one"), (903, "one")]


def test_a_larger_group_of_variants_moves_rows_in_proportion(spark):
    """Variants of one template that are too different to be one class all stay in play."""
    base, moved = words(120, 1), []
    for count in (600, 1200):
        draw = random.Random(count)
        variants = [" ".join(word if draw.random() > 0.05 else f"new{i}x{k}" for k, word in enumerate(base)) for i in range(count)]
        texts = spark.createDataFrame(list(enumerate(variants)), "doc_id long, text string")
        keyed = bagminhash.with_text_key(texts, "text")
        sketch = F.pandas_udf(bagminhash.sketch, "bands array<long>, digest binary")("text")
        sketches = keyed.select("text_key", F.length("text").alias("characters"), sketch.alias("s")).select("text_key", "characters", "s.*")
        buckets = bagminhash.shared_buckets(bagminhash.materialize(sketches, "sketches"))
        links = bagminhash.hub_links(keyed, sketches, buckets, 0.8)
        moved.append(bagminhash.meetings(buckets, links).count())
    assert count < moved[1] < 2.5 * moved[0]


def test_near_duplicates_match_brute_force(spark):
    base = words(300, 1)
    edited = [base[:k] + [f"new{k}"] + base[k + 1 :] for k in (10, 100, 200)]
    texts = [base, *edited, base, words(300, 2), base[:150] + words(150, 3)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + ODD

    def similarity(a, b):
        a, b = (Counter(tuple(t[i : i + 5]) for i in range(len(t) - 4)) for t in (a, b))
        return sum((a & b).values()) / sum((a | b).values())

    found = {r.doc_id: r.class_id for r in bagminhash.near_duplicates(table(spark, rows)).collect()}
    for i, a in enumerate(texts):
        assert (found[i] == 0) == (similarity(texts[0], a) >= 0.8)
    assert found[900] == found[901] == found[902] == found[None] == 900 and found[903] == 903
    kept = bagminhash.drop_near_duplicates(table(spark, rows))
    assert kept.columns == table(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 5, 6, 900, 903]
    assert bagminhash.near_duplicates(table(spark, [])).count() == 0


def test_near_duplicate_classes_hold_every_similar_pair(spark, monkeypatch):
    """Versions of one invented template, some of them alike only with versions that no bucket elects as hub."""
    monkeypatch.setattr(bagminhash, "_BLOCK_TEXTS", 40)
    base, draw, texts = words(150, 20), random.Random(1), []
    for i in range(120):
        version = list(base)
        for k in draw.sample(range(0, 150, 5), 3):
            version[k] = f"v{i}x{k}"
        texts.append(" ".join(version))
    hashes, classes = WordHashes(), list(range(120))
    counts = [bagminhash.shingle_counts(text, hashes) for text in texts]
    for i in range(120):
        for j in range(i):
            if bagminhash.overlap(counts[i], counts[j]) >= 0.8:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    found = {r.doc_id: r.class_id for r in bagminhash.near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    assert found == dict(enumerate(classes))


def test_signatures_estimate_weighted_overlap():
    hashes = WordHashes()
    texts = ["a b c d e " * 40 + "q w e r t y", "a b c d e " * 25 + "q w e r t z"]
    counts = [bagminhash.shingle_counts(t, hashes) for t in texts]
    owners = np.repeat([0, 1], [len(c[0]) for c in counts])
    left, right = bagminhash.signatures(owners, *(np.concatenate(part) for part in zip(*counts)), 2)
    assert (left == right).mean() == pytest.approx(bagminhash.overlap(*counts), abs=0.15)


def test_benchmark_leaks(spark):
    item, other = words(30, 4), words(20, 5)
    reordered = item[18:] + words(9, 6) + item[:18]
    rows = [(1, " ".join(words(50, 7) + item)), (2, " ".join(reordered).upper() + "!"), (3, " ".join(item[:12])), (4, " ".join(words(90, 8))), *ODD]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, "one"), (None, None)], "item_id long, text string")
    leaks = {r.doc_id: r.leaks for r in tiling.with_leaks(table(spark, rows), benchmark).collect()}
    assert {i for i, found in leaks.items() if found} == {1, 2}
    assert leaks[1][0].item_id == 7 and leaks[1][0].coverage == 1 and leaks[1][0].tiles == [[50, 30]]
    assert leaks[2][0].tiles == [[0, 12], [21, 18]]
    assert all(not r.leaks for r in tiling.with_leaks(table(spark, rows), benchmark.limit(0)).collect())


def test_quality_rules(spark):
    text = "x*y a b\n\na b\n a b\nc a b c d"
    judged = divergence.judge(text, "en", {})
    parts = split_words(text)
    seen = Counter(tuple(parts[i : i + 3]) for i in range(len(parts) - 2))
    repeated = {i + k for i in range(len(parts) - 2) if seen[tuple(parts[i : i + 3])] > 1 for k in range(3)}
    assert judged[:5] == (len(parts), sum(len(p.decode()) for p in parts), 1, 0, len(repeated))
    assert divergence.judge("a b\na b\n\n", None, {})[3] == 1
    prose = [(i, " ".join(random.Random(i).choices("the of and to in is that it was for on with".split() + words(12, i), k=300))) for i in range(20)]
    junk = (50, " ".join(w.upper() + "##" for w in words(300, 60)))
    documents = table(spark, [*prose, junk, *ODD])
    kept = divergence.with_rule_verdict(documents, divergence.language_references(documents)).where("rules.kept")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))
    assert divergence.language_references(table(spark, [])) == {}


def test_quality_classifier_on_held_out_texts(spark):
    texts = [(i, " ".join(words(60, i)) if i % 2 else " | ".join(words(60, i))) for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (3, None), (5000, 0)], "doc_id long, quality int")
    documents = table(spark, [*texts, *ODD])
    model = quality_model.fit_quality_model(documents, labels)
    scored = documents.select("doc_id", quality_model.quality_score(documents, model).alias("score")).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in scored if r.doc_id is not None and 80 <= r.doc_id < 120)
    assert all(0 <= r.score <= 1 for r in scored)
    assert quality_model.fit_quality_model(documents, labels.limit(0)).score(np.zeros(0, np.int32)) == 0.5


def test_mixture_follows_weights_and_passes_shortages_to_siblings(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "x", 1000), (None, "x", 1000)], "d string, s string, tokens long")
    budgets = mixture.leaf_budgets(leaves, ["d", "s"], [{"a": 2.0, "b": 1.0}, {}], 1200.0, 1)
    found = {(r.d, r.s): r.budget for r in budgets.collect()}
    # a has 600 of 1200, of which x can use 100; y takes the rest before b gets more.
    assert found == pytest.approx({("a", "x"): 100, ("a", "y"): 500, ("b", "x"): 300, (None, "x"): 300})

    rows = [(i, " ".join(words(10, i)), "en", "small" if i < 20 else "large", "t", "k") for i in range(200)]
    documents = spark.createDataFrame([*rows, (None, None, None, None, None, None)], SCHEMA)
    mixed = mixture.mix_sources(documents, {"source": F.col("source")}, [{}], budget_share=0.5, max_epochs=3)
    epochs = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("epochs").alias("n")).collect()}
    assert epochs == {"small": 50, "large": 50} and mixed.columns == [*documents.columns, "epochs"]
    assert mixture.mix_sources(documents.limit(0), {"source": F.col("source")}, [{}]).count() == 0


def test_license_notices(spark):
    notice = licenses.LICENSE_NOTICES["GPL-3.0"]
    rows = [(1, f"Words before. {notice}."), (2, notice.replace("the GNU", "GNU").upper()), (3, "the general public has a license"), *ODD]
    found = {r.doc_id: r.licenses for r in licenses.with_licenses(table(spark, rows)).collect()}
    assert {i for i, matches in found.items() if matches} == {1, 2}
    match = found[1][0]
    assert (match.license, match.coverage) == ("GPL-3.0", 1.0) and rows[0][1][match.start : match.stop] == notice


def test_related_licenses_are_told_apart():
    index, gpl = licenses.LicenseIndex(licenses.LICENSE_NOTICES), "This work is licensed under the GNU General Public License, version 2"
    texts = {
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "GPL-2.0": gpl,
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "BSD-3-Clause": licenses.LICENSE_NOTICES["BSD-3-Clause text"],
    }
    for name, text in texts.items():
        assert [match["license"].split()[0] for match in index.scan(text, WordHashes())] == [name]
    assert index.scan("Released under the Foo License", WordHashes()) == []


def test_versions_are_named_only_where_the_notice_names_them():
    index, program = licenses.LicenseIndex(licenses.LICENSE_NOTICES), "This program is free software; you can redistribute it and/or modify it under the terms of"
    texts = {
        f"{program} version 2 of the GNU General Public License as published by the Free Software Foundation.": "GPL-2.0",
        f"{program} the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "GPL-2.0",
        f"{program} the GNU General Public License as published by the Free Software Foundation.": "GPL",
        f"{program} the GNU Lesser General Public License as published by the Free Software Foundation.": "LGPL",
        "It may be copied under the terms of version 2 of the GNU General Public License, see the file COPYING.": "GPL-2.0",
        "Licensed under the GPLv3": "GPL-3.0",
        "Licensed under the GPLv2.": "GPL-2.0",
        "Released under the Apache License 2.0": "Apache-2.0",
        "The code is available under the 3-clause BSD license.": "BSD-3-Clause",
    }
    found = {text: [match["license"].split()[0] for match in index.scan(text, WordHashes())] for text in texts}
    assert found == {text: [name] for text, name in texts.items()}


def test_weights_are_carried_from_batch_to_batch(spark):
    """Twenty batches of one partition teach the mixer more than one does."""
    codes = np.unique(context_mixing.byte_sequences([[w.encode() for w in words(2000, 30)]])[0])
    sequences = spark.createDataFrame([(int(c), 1) for c in codes], "sequence long, times long").coalesce(1)
    found = []
    for rows in (100_000, len(codes) // 20):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
        found.append(np.abs(context_mixing.fit_context_mixer(sequences).weights - 0.3).sum())
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found[1] > 0.8 * found[0]


def test_text_likelihoods(spark):
    texts = [(i, "The cat sat on the mat and the dog sat on the cat " * 5) for i in range(6)]
    documents = table(spark, [*texts, (10, "zqx jvk wpf " * 20), *ODD])
    scored = {r.doc_id: r for r in context_mixing.score_texts(documents, F.coalesce(F.col("doc_id") == 10, F.lit(True))).collect()}
    training = Counter(w for i, t in [*texts, *ODD] if i is not None for w in [*split_words((t or "").lower()), b""])
    total = sum(training.values())
    assert scored[0].train_tokens == total
    base = sum(np.log10((training[w] + 1) / (total + len(training) + 1)) for w in [*split_words(texts[0][1].lower()), b""])
    assert scored[0].base_score == pytest.approx(base)
    assert scored[0].bits_per_byte < 1 < scored[10].bits_per_byte and scored[10].n_known == 1
    assert context_mixing.score_texts(documents.limit(0), F.lit(False)).count() == 0


def test_base_scores_count_words_over_all_chunks(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "_CHUNK_BYTES", 40)
    texts = [(i, " ".join(f"w{(i * k) % 7}" for k in range(20))) for i in range(12)]
    held_out = F.col("doc_id") % 4 == 1
    scored = context_mixing.score_texts(table(spark, texts), held_out)
    training = Counter(w for i, t in texts if i % 4 != 1 for w in [*t.split(), ""])
    total = sum(training.values())
    for row in scored.collect():
        tokens = [*texts[row.doc_id][1].split(), ""]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (21, sum(training[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(sum(np.log10((training[w] + 1) / (total + len(training) + 1)) for w in tokens))


def test_costs_are_worked_out_once_per_sequence(monkeypatch):
    worked_out = []
    monkeypatch.setattr(context_mixing.ContextMixer, "_bits", lambda self, codes: worked_out.extend(codes) or codes * 0.5)
    mixer = context_mixing.ContextMixer(None)
    for codes in ([5, 3, 9], [9, 4, 3], [], [4, 5, 1]):
        assert mixer.bits(np.array(codes, np.int64)).tolist() == [code / 2 for code in codes]
    assert sorted(worked_out) == [1, 3, 4, 5, 9]


def test_costs_are_right_when_sequences_share_a_place(monkeypatch):
    monkeypatch.setattr(context_mixing, "_COST_BITS", 2)
    monkeypatch.setattr(context_mixing.ContextMixer, "_bits", lambda self, codes: codes * 0.5)
    mixer = context_mixing.ContextMixer(None)
    for codes in (range(20), range(10, 40), [7, 7, 3, 7]):
        assert mixer.bits(np.array(codes, np.int64)).tolist() == [code / 2 for code in codes]


def test_numbered_words_are_freed_at_once():
    """Without waiting for the collector of reference cycles, which lets texts pile up in a worker."""
    gc.collect()
    gc.disable()
    try:
        assert context_mixing.numbered([[b"a", b"b"], [b"a"]])[1] == [b"a", b"b"]
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_shingles_of_short_texts():
    assert len(shingles(np.arange(3, dtype=np.uint64), 5)) == 1 and len(shingles(np.arange(7, dtype=np.uint64), 5)) == 3


def test_blending_with_the_texts_own_words_matches_a_word_by_word_count():
    texts = [["a", "b", "a", "a"], [], ["c"], ["a", "d", "d", "d", "d", "e"]]
    bits = np.array([3.0, 4, 5, 6, 1, 2, 7, 8, 9, 10, 11, 12])
    found = context_mixing.blended_bits([[w.encode() for w in text] for text in texts], bits)
    cost = iter(bits)
    for text, total in zip(texts, found):
        chances = np.ones(len(context_mixing._BLENDS))
        for i, word in enumerate(text or [""]):
            own = text[:i].count(word) / i if i and i < len(text) - 1 else 0.0
            share = np.array(context_mixing._BLENDS) if i else 0.0
            chances *= (1 - share) * 2.0 ** -next(cost) + share * own
        assert total == pytest.approx(-np.log2(chances.mean()))
