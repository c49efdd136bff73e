"""Near-duplicate texts by weighted MinHash over five-word shingles.

A text is the multiset of its shingles.  BagMinHash draws, for every shingle, a
Poisson process over its weight: points arrive in ascending order, each claims
one signature component, and drawing stops once no later point can win.  The
weight axis is cut into intervals that double in length, so a shingle repeated
a thousand times costs ten processes, not a thousand.  Two components agree
with a probability equal to the weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.llm.components import connected_components
from lexiscore.llm.words import WordHashes, mix, shingles, split_words
from lexiscore.session import broadcast_if_small, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COMPONENTS = 128
# Texts at the similarity threshold share one of the 32 bands of 4 components almost surely.
BAND_ROWS = 4
# Signature agreement may fall this many standard errors below the threshold before a pair is given up.
_ERRORS = 6
# Texts of a bucket, and their characters, that one task compares with as many others.
_BLOCK_TEXTS = 8192
_BLOCK_CHARACTERS = 8_000_000
_BATCH_SHINGLES = 300_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(owners: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """A row of ``COMPONENTS`` 64-bit values per text, from its distinct shingles and their counts."""
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    element = np.repeat(np.arange(len(shingle)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    span = np.maximum(low, 1.0)
    key = mix(shingle[element] + level.astype(np.uint64) * _STEP)
    owner, top = owners[element], weight[element]
    point = np.zeros(len(element))
    best = np.full((texts, COMPONENTS), np.inf)
    while len(element):
        key = mix(key + _STEP)
        point = point - np.log1p(-((key >> np.uint64(11)) * 2.0**-53)) / span
        draw = mix(key ^ _STEP)
        inside = low + (draw >> np.uint64(11)) * 2.0**-53 * span < top
        slot = owner * COMPONENTS + (draw % np.uint64(COMPONENTS)).astype(np.int64)
        np.minimum.at(best.reshape(-1), slot[inside], point[inside])
        element = np.flatnonzero(point < best.max(axis=1)[owner])
        key, point, owner, low, span, top = (a[element] for a in (key, point, owner, low, span, top))
    return best.view(np.uint64)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` components and text."""
    bands = signature.reshape(len(signature), -1, rows)
    out = np.full(bands.shape[:2], np.uint64(rows)) + np.arange(bands.shape[1], dtype=np.uint64) * _STEP
    for i in range(rows):
        out = mix(out + bands[:, :, i])
    return out


def sketch(texts: pd.Series) -> pd.DataFrame:
    """Band keys and a one-byte digest of every signature component, for a batch of texts."""
    hashes, keys, digests = WordHashes(), [], []
    batch: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> None:
        owners = np.repeat(np.arange(len(batch)), [len(s) for s, _ in batch])
        signature = signatures(owners, *(np.concatenate(part) for part in zip(*batch)), len(batch))
        keys.extend(band_keys(signature, BAND_ROWS).view(np.int64))
        digests.extend(row.tobytes() for row in (mix(signature) >> np.uint64(56)).astype(np.uint8))
        batch.clear()

    for text in texts:
        batch.append(shingle_counts(text, hashes))
        if sum(len(s) for s, _ in batch) > _BATCH_SHINGLES:
            flush()
    if batch:
        flush()
    return pd.DataFrame({"bands": keys, "digest": digests})


def shingle_counts(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their counts; a text without words has one shingle of its own."""
    found = shingles(hashes.of(split_words(text)), SHINGLE_WORDS)
    return np.unique(found if len(found) else np.zeros(1, np.uint64), return_counts=True)


def overlap(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets of shingles."""
    _, i, j = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = np.minimum(left[1][i], right[1][j]).sum()
    return float(shared / (left[1].sum() + right[1].sum() - shared))


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """``text_key, characters, bucket, hub_key`` for every band that several texts share.

    Every bucket elects as hub the text that has the most company over all its
    buckets: the version a group of copies was made from.
    """
    placed = sketches.select("text_key", "characters", F.explode("bands").alias("bucket"))
    sizes = materialize(placed.groupBy("bucket").count().where("count > 1"), "bucket-sizes")
    company = materialize(
        placed.join(sizes, "bucket").groupBy("text_key", "characters").agg(F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets")),
        "bucket-company",
    )
    shared = company.select("text_key", "characters", "company", F.explode("buckets").alias("bucket"))
    hubs = materialize(
        shared.groupBy("bucket").agg(F.max(F.struct("company", "text_key")).alias("top")).select("bucket", F.col("top.text_key").alias("hub_key")),
        "bucket-hubs",
    )
    return shared.join(hubs, "bucket").select("text_key", "characters", "bucket", "hub_key")


def least_agreement(threshold: float) -> float:
    """Share of equal signature components that a pair at ``threshold`` has almost surely."""
    return threshold - _ERRORS * (threshold * (1 - threshold) / COMPONENTS) ** 0.5


def hub_links(texts: DataFrame, sketches: DataFrame, buckets: DataFrame, threshold: float) -> DataFrame:
    """Links ``(text_key, hub_key)`` between texts and the hubs of their buckets, one comparison per text and bucket at most.

    Signature digests discard hopeless pairs; the shingles of the rest are compared exactly.
    """

    @F.pandas_udf("double")
    def agreement(left: pd.Series, right: pd.Series) -> pd.Series:
        same = [np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) for a, b in zip(left, right)]
        return pd.Series(same, dtype="float64")

    digests = sketches.select("text_key", "digest")
    hubs = digests.select(F.col("text_key").alias("hub_key"), F.col("digest").alias("hub_digest"))
    promising = materialize(
        buckets.where("text_key != hub_key")
        .select("text_key", "hub_key")
        .distinct()
        .join(digests, "text_key")
        .join(hubs, "hub_key")
        .where(agreement("digest", "hub_digest") >= least_agreement(threshold))
        .select("text_key", "hub_key"),
        "promising-pairs",
    )
    needed = promising.select(F.explode(F.array("text_key", "hub_key")).alias("text_key")).distinct()
    bodies = materialize(texts.join(broadcast_if_small(materialize(needed, "needed")), "text_key").dropDuplicates(["text_key"]), "bodies")

    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series(
            [overlap(shingle_counts(a, hashes), shingle_counts(b, hashes)) for a, b in zip(left, right)], dtype="float64"
        )

    others = bodies.select(F.col("text_key").alias("hub_key"), F.col("text").alias("hub_text"))
    return (
        promising.join(bodies, "text_key")
        .join(others, "hub_key")
        .where(similarity("text", "hub_text") >= threshold)
        .select("text_key", "hub_key")
    )


def promising_texts(digests: np.ndarray, bands: np.ndarray, classes: np.ndarray, bucket: int, least: float) -> np.ndarray:
    """Which texts of a bucket may be similar to one of another class; a pair counts in the first bucket it shares."""
    found = np.zeros(len(classes), bool)
    place = int(np.flatnonzero(bands[0] == bucket)[0])
    for i in range(len(classes) - 1):
        others = i + 1 + np.flatnonzero(classes[i + 1 :] != classes[i])
        others = others[~(bands[others, :place] == bands[i, :place]).any(axis=1)]
        others = others[(digests[others] == digests[i]).mean(axis=1) >= least]
        found[others] = True
        found[i] |= len(others) > 0
    return found


def links_between_classes(texts: list[str], classes: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all classes which any similar pair joins."""
    hashes = WordHashes()
    counts = [shingle_counts(text, hashes) for text in texts]
    # The n-th occurrence of a shingle is an element of its own, so that multisets are compared as sets.
    elements = [np.repeat(s, n) + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)).astype(np.uint64) * _STEP for s, n in counts]
    sizes = np.array([len(e) for e in elements])
    distinct, element = np.unique(np.concatenate(elements), return_inverse=True)
    starts, classes, links = np.r_[0, np.cumsum(sizes)], classes.copy(), []
    for i in range(len(texts) - 1):
        if (classes[i + 1 :] == classes[i]).all():
            continue
        mine = np.zeros(len(distinct), np.int64)
        mine[element[starts[i] : starts[i + 1]]] = 1
        shared = np.add.reduceat(mine[element[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1])
        for j in i + 1 + np.flatnonzero(shared / (sizes[i] + sizes[i + 1 :] - shared) >= threshold):
            if classes[i] != classes[j]:
                links.append((i, int(j)))
                classes[classes == classes[j]] = classes[i]
    return links


def meetings(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """``text_key, class, bucket, a, b``: the tasks in which texts of a bucket meet those of other classes.

    A bucket that ``links`` leave with one class needs none.  Others are one
    block, so a text moves once per bucket however many variants a template has;
    only buckets that would not fit into a task are dealt into several blocks,
    of which every two meet.
    """
    classes = connected_components(links, "text_key", "hub_key").withColumnRenamed("node", "text_key")
    members = buckets.join(classes, "text_key", "left").withColumn("class", F.coalesce("component", "text_key"))
    # The hub has been compared with all others.
    members = materialize(members.where("text_key != hub_key").select("text_key", "characters", "bucket", "class"), "bucket-classes")
    needed = F.greatest(F.count(F.lit(1)) / _BLOCK_TEXTS, F.sum("characters") / _BLOCK_CHARACTERS)
    mixed = members.groupBy("bucket").agg(F.greatest(F.ceil(needed), F.lit(1)).cast("int").alias("blocks"), F.min("class").alias("low"), F.max("class").alias("high"))
    mixed = materialize(mixed.where("low != high").select("bucket", "blocks"), "mixed-buckets")
    own = F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    met = members.join(broadcast_if_small(mixed), "bucket").select("text_key", "class", "bucket", F.explode(pairs).alias("meeting"))
    return met.select("text_key", "class", "bucket", "meeting.a", "meeting.b")


def remaining_links(texts: DataFrame, sketches: DataFrame, buckets: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """Links between texts that share a bucket but are in different classes after ``links``.

    All such pairs are compared; a task returns no more links than it has texts.
    """
    least = least_agreement(threshold)

    def screen(group: pd.DataFrame) -> pd.DataFrame:
        digests = np.frombuffer(b"".join(group["digest"]), np.uint8).reshape(len(group), -1)
        numbers = pd.factorize(group["class"])[0]
        found = promising_texts(digests, np.stack(group["bands"]), numbers, group["bucket"].iloc[0], least)
        return group.loc[found, ["text_key", "class", "bucket", "a", "b"]]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        keys = group["text_key"].tolist()
        found = links_between_classes(group["text"].tolist(), pd.factorize(group["class"])[0], threshold)
        return pd.DataFrame({"text_key": [keys[i] for i, _ in found], "hub_key": [keys[j] for _, j in found]})

    task = ["bucket", "a", "b"]
    met = meetings(buckets, links).join(sketches, "text_key")
    kept = materialize(met.groupBy(*task).applyInPandas(screen, "text_key binary, class binary, bucket long, a int, b int"), "untested-texts")
    needed = broadcast_if_small(materialize(kept.select("text_key").distinct(), "untested-keys"))
    bodies = texts.join(needed, "text_key").dropDuplicates(["text_key"])
    return kept.join(bodies, "text_key").groupBy(*task).applyInPandas(compare, "text_key binary, hub_key binary")


def similar_links(texts: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Links ``(text_key, hub_key)`` whose connected components are those of all pairs with at least ``threshold`` weighted similarity.

    ``texts`` has ``text_key`` and ``text``, copies included.  Most links are
    found by comparing texts with the hubs of their buckets; texts of a bucket
    that this leaves in different classes are then compared with each other.
    """
    sketch_udf = F.pandas_udf(sketch, "bands array<long>, digest binary")
    sketches = materialize(
        texts.select("text_key", F.length("text").alias("characters"), sketch_udf("text").alias("s"))
        .select("text_key", "characters", "s.*")
        .dropDuplicates(["text_key"]),
        "sketches",
    )
    buckets = shared_buckets(sketches)
    links = materialize(hub_links(texts, sketches, buckets, threshold), "hub-links")
    return links.unionByName(remaining_links(texts, sketches, buckets, links, threshold))


def duplicate_classes(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY
) -> DataFrame:
    """``id_col, text_key, class_key`` per row: rows of one class are copies or near copies of each other.

    Equal texts always share a class; NULL counts as the empty text, and all
    texts without a word are alike.  Classes are the connected components of
    the links between different texts.
    """
    texts = with_text_key(documents, text_col).select("text_key", F.coalesce(text_col, F.lit("")).alias("text"))
    classes = connected_components(similar_links(texts, threshold), "text_key", "hub_key")
    rows = with_text_key(documents, text_col).select(id_col, "text_key")
    found = rows.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
    return materialize(found.select(id_col, "text_key", F.coalesce("component", "text_key").alias("class_key")), "duplicate-classes")


def with_text_key(documents: DataFrame, text_col: str) -> DataFrame:
    return documents.withColumn("text_key", F.unhex(F.md5(F.coalesce(text_col, F.lit("")))))


def _first_of_class(classes: DataFrame, id_col: str) -> DataFrame:
    """Per class the row with the smallest id; a NULL id comes last."""
    first = F.min(F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), "text_key")).alias("first")
    return materialize(classes.groupBy("class_key").agg(first, F.count(F.lit(1)).alias("class_size")), "class-firsts")


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY
) -> DataFrame:
    """One row per document: its id, ``class_id`` (the smallest id of its class) and ``class_size``."""
    classes = duplicate_classes(documents, id_col, text_col, threshold)
    firsts = _first_of_class(classes, id_col).select("class_key", F.col("first.id").alias("class_id"), "class_size")
    return classes.join(firsts, "class_key").select(id_col, "class_id", "class_size")


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY
) -> DataFrame:
    """The document with the smallest id of every class, with all its columns."""
    firsts = _first_of_class(duplicate_classes(documents, id_col, text_col, threshold), id_col)
    chosen = firsts.select(F.struct("first.text_key", "first.id").alias("_row"))
    named = with_text_key(documents.select(F.struct("*").alias("_document")), f"_document.{text_col}")
    keyed = named.select("_document", F.struct("text_key", F.col(f"_document.{id_col}").alias("id")).alias("_row"))
    # Rows that repeat both id and text are left after the join; one of them stays.
    return keyed.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).select("_document.*")
