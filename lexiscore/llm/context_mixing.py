"""Bit-level language model: hashed-context predictors combined by online logistic mixing.

A text is read as bytes, every byte as eight binary decisions.  One predictor
per context length counts, in a hashed table of fixed size, how often a bit was
set after the same bytes.  A gated set of weights, chosen by the longest context
seen before, its count and the bit's place, mixes their log odds; a last table refines the
mix towards the rates observed.  Weights learn online over the training corpus,
each prediction made as if its own occurrence had not been counted.

A prediction depends on the bytes of the word so far and a few before it, up to
the longest context, so tables, weights and scores are computed once per distinct byte sequence.

The words a text has used so far refine the cost of its later ones: the model's
probability of a word is blended with the word's share of the text before it.
How far, every text settles for itself, by the blend that predicts it best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.llm.words import mix
from lexiscore.session import materialize, target_partitions

CONTEXTS = 6  # predictors see the last 1, 2, ... CONTEXTS bytes
ACROSS_WORDS = 4
SLOT_BITS = 23
_BLOCK_BITS = 13
_END = b"\n"
_CELLS = 33
_CHUNK_BYTES = 5_000_000
_SCORED_BYTES = 500_000  # of text scored at once
_HELD_SEQUENCES = 2_000_000
_COST_BITS = 21  # of the places where a worker remembers the costs of sequences
_BUCKET_BYTES = 16_000_000  # of stored documents for each group of words that are counted together
_SLICE = 100_000  # sequences whose predictions are made at once
_ROUNDS = 1  # passes over the corpus in which the weights learn
_RATE = 0.003
_CONFIDENCES = 4  # gates tell how often the longest context was seen: once, up to 4, up to 32 times, or more
# Shares of the text's own words in a blend; all blends start with equal weight.
_BLENDS = (0.0, 0.02, 0.07, 0.2, 0.5, 0.9)


def normalized(text: str | None) -> list[bytes]:
    """The text's words, A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def byte_sequences(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the ``CONTEXTS`` bytes before it, as one integer, and each text's byte count.

    Words are separated by one space; an end byte closes the text.
    """
    joined = [_END * CONTEXTS + b" ".join(words) + _END for words in texts]
    stream = b"".join([bytes(7 - CONTEXTS), *joined])
    data = np.frombuffer(stream, np.uint8)[7 - CONTEXTS :]
    # Every byte with the seven before it, read as one big-endian integer.
    code = np.ndarray(max(len(data) - CONTEXTS, 0), ">i8", stream, strides=(1,)).astype(np.int64)
    # Of earlier words, no more than the last ACROSS_WORDS bytes of the context count.
    place = np.arange(len(data), dtype=np.int32)
    word_start = np.maximum.accumulate(np.where(data <= 32, place, np.int32(0)))[CONTEXTS - 1 : -1]
    known = np.clip(place[CONTEXTS:] - word_start, ACROSS_WORDS, CONTEXTS)
    code &= np.array([(1 << 8 * (length + 1)) - 1 for length in range(CONTEXTS + 1)])[known]
    lengths = np.array([len(text) - CONTEXTS for text in joined], np.int64)
    inner = np.ones(len(code), bool)  # without sequences that would end in the next text's padding
    for start in np.cumsum(lengths[:-1] + CONTEXTS):
        inner[start - CONTEXTS : start] = False
    return code[inner], lengths


def context_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash per context length and sequence; its highest bits name the block of the table."""
    codes = codes.astype(np.uint64) >> np.uint64(8)
    return np.stack([mix(codes & np.uint64((1 << 8 * k) - 1) | np.uint64(k << 57)) for k in range(1, CONTEXTS + 1)])


def slots_of(contexts: np.ndarray, codes: np.ndarray, bit: int) -> np.ndarray:
    """Table slot per context and sequence for the decision on ``bit`` (0 is the highest), given the bits before."""
    seen = ((codes & 255) | 256) >> (8 - bit)
    place = (contexts + seen.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - _BLOCK_BITS)
    block = contexts >> np.uint64(64 - SLOT_BITS + _BLOCK_BITS)
    return (block << np.uint64(_BLOCK_BITS) | place).astype(np.int64)


def bit_of(codes: np.ndarray, bit: int) -> np.ndarray:
    return (codes >> (7 - bit)) & 1


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of a set bit from the counts of clear and set ones; 0 where nothing was counted."""
    clear, set_ = counts[..., 0], counts[..., 1]
    return np.where(clear + set_ > 0, np.log((set_ + np.float32(0.02)) / (clear + np.float32(0.02))), np.float32(0))


def confidence(seen: np.ndarray) -> np.ndarray:
    return (seen > 1.5).astype(np.int8) + (seen > 4.5) + (seen > 32.5)


def compact_odds(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds and confidence of every slot."""
    odds, confidences = np.empty(len(table), np.float16), np.empty(len(table), np.int8)
    for start in range(0, len(table), 1 << 20):
        counts = table[start : start + (1 << 20)].astype(np.float32)
        odds[start : start + len(counts)], confidences[start : start + len(counts)] = log_odds(counts), confidence(counts.sum(axis=1))
    return odds, confidences


def cost_places(codes: np.ndarray) -> np.ndarray:
    """Where the costs of sequences are remembered."""
    return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _COST_BITS)).view(np.int64)


def summed_sequences(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences in order, and their total counts; quick if ``codes`` consists of a few sorted parts."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][: len(codes)])
    return codes[starts], np.add.reduceat(times[order], starts) if len(starts) else times


def numbered(texts: Iterable[list[bytes]]) -> tuple[np.ndarray, list[bytes]]:
    """The number of every word of the texts, in order of first use, and the words by number."""
    # A factory that refers to the dictionary would keep all words in memory until cycles are collected.
    ids: defaultdict[bytes, int] = defaultdict(count().__next__)
    return np.fromiter(map(ids.__getitem__, chain.from_iterable(texts)), np.int64), list(ids)


def blended_bits(texts: list[list[bytes]], word_bits: np.ndarray) -> np.ndarray:
    """Bits per text, from the bits of each word with the separator after it (a text without words has one entry)."""
    sizes = np.array([max(len(text), 1) for text in texts])
    word, words = numbered([text or [b""] for text in texts])
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(word)) - np.repeat(first, sizes)
    key = np.repeat(np.arange(len(texts)), sizes) * len(words) + word
    order = np.argsort(key, kind="stable")
    begins = np.r_[True, np.diff(key[order]) != 0]
    earlier = np.empty(len(word), np.int64)
    earlier[order] = np.arange(len(word)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
    earlier[first + sizes - 1] = 0  # no word before was followed by the end
    gain = earlier / np.maximum(place, 1) * np.exp2(np.minimum(word_bits, 1000))
    totals = np.stack([np.add.reduceat(np.log2(np.where(place > 0, 1 - own + own * gain, 1)), first) for own in _BLENDS])
    best = totals.max(axis=0)
    return np.add.reduceat(word_bits, first) - best - np.log2(np.exp2(totals - best).mean(axis=0))


@dataclass
class ContextMixer:
    """The shared table of clear and set bits per slot, mixing weights per gate, and refined rates per gate and cell."""

    table: Broadcast | None
    weights: np.ndarray = field(default_factory=lambda: np.full((8 * _CONFIDENCES * (CONTEXTS + 1), CONTEXTS), 0.3))
    refined: np.ndarray | None = None
    slot_odds: tuple[np.ndarray, np.ndarray] | None = None
    costs: tuple[np.ndarray, np.ndarray] | None = None  # sequences met before and their costs, by hash

    def inputs(self, contexts: np.ndarray, codes: np.ndarray, bit: int, leave_out: bool) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of every predictor, and the gate; ``leave_out`` takes one occurrence of each sequence back."""
        slots = slots_of(contexts, codes, bit)
        if leave_out:
            counts = self.table.value[slots].astype(np.float32)
            counts[:, np.arange(len(codes)), bit_of(codes, bit)] -= 1
            odds = log_odds(np.maximum(counts, 0, out=counts))
            seen = lambda length, place: confidence(counts[length, place].sum(axis=1))
        else:
            known_odds, confidences = self.slot_odds
            odds = known_odds[slots].astype(np.float32)
            seen = lambda length, place: confidences[slots[length, place]]
        longest = np.zeros(len(codes), np.int64)
        for length, known in enumerate(odds, 1):
            if length > ACROSS_WORDS:  # zero where the word began later
                known[(codes >> 8 * length) & 255 == 0] = 0
            longest[known != 0] = length
        sure = seen(np.maximum(longest - 1, 0), np.arange(len(codes)))
        return odds, (longest * _CONFIDENCES + sure) * 8 + bit

    def mixed(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        margin = np.zeros(len(gate), np.float32)
        for weights, known in zip(self.weights.T.astype(np.float32), odds):
            margin += weights[gate] * known
        return np.clip(margin, -12, 12, out=margin)

    def learn(self, codes: np.ndarray, times: np.ndarray, rate: float, batch: int = 1024) -> np.ndarray:
        """One online pass: weights follow the error of each batch of sequences, seen ``times`` often.

        Returns how much every gate has learned from.
        """
        learned = np.zeros(len(self.weights))
        for start in range(0, len(codes), batch):
            part, seen = codes[start : start + batch], times[start : start + batch].astype(np.float64)
            contexts = context_hashes(part)
            for bit in range(8):
                odds, gate = self.inputs(contexts, part, bit, leave_out=True)
                error = (bit_of(part, bit) - 1 / (1 + np.exp(-self.mixed(odds, gate)))) * seen
                step = np.stack([np.bincount(gate, error * known, len(self.weights)) for known in odds], axis=1)
                total = np.bincount(gate, seen, len(step))[:, None]
                self.weights += rate * step / np.maximum(total, 1)
                learned += total[:, 0]
        return learned

    def cells(self, margin: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return gate * _CELLS + np.rint((margin + 12) / 24 * (_CELLS - 1)).astype(np.int64)

    def rates(self, codes: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Per gate and cell of the mix: weight of clear and of set bits."""
        out = np.zeros(len(self.weights) * _CELLS * 2)
        contexts = context_hashes(codes)
        for bit in range(8):
            odds, gate = self.inputs(contexts, codes, bit, leave_out=True)
            out += np.bincount(self.cells(self.mixed(odds, gate), gate) * 2 + bit_of(codes, bit), times, len(out))
        return out

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Cost in bits of the last byte of every sequence.

        Costs worked out before are looked up in a table of fixed size; a sequence
        whose place is taken is worked out anew.
        """
        if self.costs is None:
            self.costs = np.full(1 << _COST_BITS, -1, np.int64), np.zeros(1 << _COST_BITS)
        known, costs = self.costs
        place = cost_places(codes)
        found, new = costs[place], np.flatnonzero(known[place] != codes)
        if len(new):
            inverse, unseen = pd.factorize(codes[new])
            worked_out = np.concatenate([self._bits(unseen[start : start + _SLICE]) for start in range(0, len(unseen), _SLICE)])
            found[new] = worked_out[inverse]
            place = cost_places(unseen)
            free = known[place] < 0
            known[place[free]] = unseen[free]
            kept = known[place] == unseen  # one of several that share a place
            costs[place[kept]] = worked_out[kept]
        return found

    def _bits(self, codes: np.ndarray) -> np.ndarray:
        total, contexts = np.zeros(len(codes)), context_hashes(codes)
        for bit in range(8):
            odds, gate = self.inputs(contexts, codes, bit, leave_out=False)
            margin = self.mixed(odds, gate)
            chance = 1 / (1 + np.exp(-margin))
            if self.refined is not None:
                clear, set_ = self.refined[self.cells(margin, gate)].T
                chance = (chance + (set_ + 4 * chance) / (clear + set_ + 4)) / 2
            total -= np.log2(np.where(bit_of(codes, bit) == 1, chance, 1 - chance))
        return total


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[list[bytes]], pd.DataFrame]]:
    """Normalised texts in chunks of about ``_CHUNK_BYTES``, with the rows they come from."""
    for batch in batches:
        # A chunk ends with the text that fills it, or at the largest number a posting can name.
        sizes = batch["text"].str.len().cumsum() // _CHUNK_BYTES + np.arange(len(batch)) // 65_535
        for _, rows in batch.groupby(sizes.to_numpy()):
            yield [normalized(text) for text in rows["text"]], rows


# Words of a chunk that fall into one bucket, joined by spaces, with their counts in training texts.  ``holders`` says how
# many texts hold each word, ``owners`` and ``times`` which ones and how often.  One row of a chunk names its texts.
_POSTINGS = "chunk long, bucket int, words binary, learned binary, holders binary, owners binary, times binary, text_keys array<binary>"


def _postings(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    """The words of every chunk, dealt into ``buckets`` by a hash, with the texts that hold them."""
    first = TaskContext.get().partitionId() << 32
    for number, (texts, rows) in enumerate(_chunks(batches), first):
        # The end of a text counts as the empty word.
        used, words = numbered([*text, b""] for text in texts)
        owner = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
        bucket = np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
        order = np.argsort(bucket, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        pairs, times = np.unique(rank[used] << 16 | owner, return_counts=True)
        word, owner = pairs >> 16, pairs & 0xFFFF
        learned = np.bincount(word, times * ~rows["held_out"].to_numpy(bool)[owner], len(words)).astype(np.int64)
        holders = np.bincount(word, minlength=len(words)).astype(np.uint16)
        words, owner, times = [words[i] for i in order.tolist()], owner.astype(np.uint16), times.astype(np.uint32)
        starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        ends = np.r_[starts[1:], len(words)]
        parts = list(zip(starts.tolist(), ends.tolist()))
        pair_parts = list(zip(np.searchsorted(word, starts).tolist(), np.searchsorted(word, ends).tolist()))
        text_keys = [None] * len(parts)
        text_keys[number % len(parts)] = rows["text_key"].tolist()
        yield pd.DataFrame(
            {
                "chunk": number,
                "bucket": bucket[order][starts],
                "words": [b" ".join(words[a:b]) for a, b in parts],
                "learned": [learned[a:b].tobytes() for a, b in parts],
                "holders": [holders[a:b].tobytes() for a, b in parts],
                "owners": [owner[a:b].tobytes() for a, b in pair_parts],
                "times": [times[a:b].tobytes() for a, b in pair_parts],
                "text_keys": text_keys,
            }
        )


def _sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct byte sequences and their counts, summed over a task as far as memory is bounded."""
    held, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for texts, _ in _chunks(batches):
        codes = np.sort(byte_sequences(texts)[0])
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        found, seen = codes[starts], np.diff(starts, append=len(codes))
        held, times = summed_sequences(np.concatenate([held, found]), np.concatenate([times, seen]))
        if len(held) > _HELD_SEQUENCES:
            yield pd.DataFrame({"sequence": held, "times": times})
            held, times = held[:0], times[:0]
    yield pd.DataFrame({"sequence": held, "times": times})


def _base_scores(postings: DataFrame) -> tuple[DataFrame, int]:
    """Per text the add-one unigram score (``text_key, n_tokens, n_known, base_score``), and the tokens learned from."""

    def total(bucket: pd.DataFrame) -> pd.DataFrame:
        """The counts in all training texts of every chunk's words, in their order."""
        parts = bucket["learned"].map(lambda counts: np.frombuffer(counts, np.int64))
        word, words = numbered(part.split(b" ") for part in bucket["words"])
        learned = np.bincount(word, np.concatenate(parts.tolist()), len(words)).astype(np.int64)
        counts = np.split(learned[word], np.cumsum(parts.map(len))[:-1])
        rest = [0] * (len(bucket) - 1)
        found = bucket[["chunk", "bucket"]].assign(counts=[part.tobytes() for part in counts])
        return found.assign(learned=[learned.sum(), *rest], distinct=[(learned > 0).sum(), *rest])

    def score(chunk: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        chunk, counts = chunk.sort_values("bucket"), counts.sort_values("bucket")
        joined = lambda column, kind: np.frombuffer(b"".join(column), kind)
        keys = next(keys for keys in chunk["text_keys"] if keys is not None)
        learned = np.repeat(joined(counts["counts"], np.int64), joined(chunk["holders"], np.uint16))
        owners, times = joined(chunk["owners"], np.uint16), joined(chunk["times"], np.uint32).astype(np.float64)
        sums = lambda values: np.bincount(owners, values, len(keys))
        found = pd.DataFrame({"text_key": list(keys), "n_tokens": sums(times), "n_known": sums(times * (learned > 0)), "logs": sums(times * np.log10(learned + 1))})
        rest = [0] * (len(keys) - 1)
        return found.assign(learned=[counts["learned"].sum(), *rest], distinct=[counts["distinct"].sum(), *rest])

    # Only words and counts meet in a bucket, so a word that all texts hold adds no more than a number per chunk.
    counted = postings.select("chunk", "bucket", "words", "learned").groupBy("bucket")
    counted = counted.applyInPandas(total, "chunk long, bucket int, counts binary, learned long, distinct long")
    chunks = postings.select("chunk", "bucket", "holders", "owners", "times", "text_keys").groupBy("chunk")
    kind = "text_key binary, n_tokens double, n_known double, logs double, learned long, distinct long"
    scored = materialize(chunks.cogroup(counted.groupBy("chunk")).applyInPandas(score, kind), "unigram-scores")
    learned, distinct = scored.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    base_score = F.col("logs") - F.col("n_tokens") * float(np.log10(learned + distinct + 1))
    return scored.select("text_key", "n_tokens", "n_known", base_score.alias("base_score")).dropDuplicates(["text_key"]), learned


def fit_context_mixer(sequences: DataFrame) -> ContextMixer:
    """Train on ``sequence, times``, the distinct byte sequences of the corpus and their counts.

    The table of counts has a fixed size, whatever the corpus; it is put
    together on the executors and only its finished blocks reach the driver.
    """
    context = sequences.sparkSession.sparkContext

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, times = batch["sequence"].to_numpy(), batch["times"].to_numpy()
            for length, contexts in enumerate(context_hashes(codes), 1):
                full = (codes >> 8 * length) & 255 != 0  # the others end before this context does
                inverse, distinct = pd.factorize(codes[full] & ((1 << 8 * (length + 1)) - 1))
                first = np.zeros(len(distinct), np.int64)
                first[inverse] = (contexts[full] >> np.uint64(64 - SLOT_BITS + _BLOCK_BITS)).astype(np.int64)
                counts = np.bincount(inverse, times[full], len(distinct))
                yield pd.DataFrame({"block": first, "length": length, "sequence": distinct, "times": counts})

    def fill(block: pd.DataFrame) -> pd.DataFrame:
        codes, length = block["sequence"].to_numpy(), block["length"].to_numpy()
        contexts = context_hashes(codes)[length - 1, np.arange(len(codes))]
        counts = np.zeros(2 << _BLOCK_BITS)
        for bit in range(8):
            place = slots_of(contexts, codes, bit) & ((1 << _BLOCK_BITS) - 1)
            counts += np.bincount(place * 2 + bit_of(codes, bit), block["times"], len(counts))
        counts = counts.reshape(-1, 2)
        counts *= np.minimum(1, 60_000 / np.maximum(counts.max(axis=1, keepdims=True), 1))  # the range of half precision
        return pd.DataFrame({"block": block["block"].iloc[:1], "counts": [counts.astype(np.float16).tobytes()]})

    # Sequences that share a context meet in its block, so a row per context length is all that moves.
    shorter = sequences.mapInPandas(shorten, "block int, length int, sequence long, times double")
    table = np.zeros((1 << SLOT_BITS, 2), np.float16)
    for block, counts in shorter.groupBy("block").applyInPandas(fill, "block int, counts binary").collect():
        table[block << _BLOCK_BITS : (block + 1) << _BLOCK_BITS] = np.frombuffer(counts, np.float16).reshape(-1, 2)
    shared = context.broadcast(table)
    model = ContextMixer(shared)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The weights after all batches of a partition, times what their gates learned from."""
        mixer, learned = ContextMixer(shared, weights=weights.copy()), np.zeros(len(weights))
        for number, batch in enumerate(batches):
            order = np.random.default_rng(number).permutation(len(batch))
            learned += mixer.learn(batch["sequence"].to_numpy()[order], batch["times"].to_numpy()[order], _RATE)
        size = np.repeat(learned, CONTEXTS)
        yield pd.DataFrame({"place": np.arange(size.size), "total": mixer.weights.ravel() * size, "size": size})[size > 0]

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer, total = ContextMixer(shared, weights=weights), np.zeros(len(weights) * _CELLS * 2)
        for batch in batches:
            total += mixer.rates(batch["sequence"].to_numpy(), batch["times"].to_numpy())
        yield pd.DataFrame({"place": np.arange(total.size), "total": total, "size": 1.0})[total > 0]

    def summed(step) -> np.ndarray:
        """Place, total and size over all partitions."""
        rows = sequences.mapInPandas(step, "place int, total double, size double").groupBy("place").agg(F.sum("total"), F.sum("size"))
        return np.array([tuple(row) for row in rows.collect()], np.float64).reshape(-1, 3).T

    weights = model.weights
    for _ in range(_ROUNDS):
        place, total, size = summed(learn)
        # Gates that met nothing keep their weights.
        weights = weights.copy()
        weights.reshape(-1)[place.astype(np.int64)] = total / size
    place, total, _ = summed(rate)
    if len(place):
        model.weights, refined = weights, np.zeros(len(weights) * _CELLS * 2)
        refined[place.astype(np.int64)] = total
        model.refined = refined.reshape(-1, 2)
    # Scoring needs the odds, not the counts.
    model.table, model.slot_odds = None, compact_odds(table)
    return model


def score_texts(documents: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` per document.

    The model learns from all documents for which the column ``held_out`` is
    false and scores every whole text; NULL counts as empty.  Scores are base-10
    logarithms of a probability.  Without training text every bit costs one bit.
    """
    rows = documents.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), held_out.alias("held_out")
    ).withColumn("text_key", F.unhex(F.md5("text")))
    buckets = target_partitions(documents, _BUCKET_BYTES)
    postings = rows.select("text", "text_key", "held_out").mapInPandas(lambda batches: _postings(batches, buckets), _POSTINGS)
    base, learned = _base_scores(materialize(postings, "postings"))
    sequences = rows.where("NOT held_out").select("text").mapInPandas(_sequences, "sequence long, times long")
    sequences = sequences.groupBy("sequence").agg(F.sum("times").alias("times"))
    # A worker keeps the shared model from task to task, and with it the costs it has worked out.
    model = documents.sparkSession.sparkContext.broadcast(fit_context_mixer(materialize(sequences, "byte-sequences")))

    @F.pandas_udf("bits double, bytes long")
    def cost(texts: pd.Series) -> pd.DataFrame:
        bits, sizes, chunk, size = [], [], [], 0
        for place, text in enumerate(texts, 1):
            chunk.append(normalized(text))
            size += len(text)
            if size > _SCORED_BYTES or place == len(texts):
                codes, lengths = byte_sequences(chunk)
                each, last = model.value.bits(codes), codes & 255
                ends = np.flatnonzero((last == 32) | (last == _END[0]))
                bits.append(blended_bits(chunk, np.add.reduceat(each, np.r_[0, ends[:-1] + 1])))
                sizes.append(lengths)
                chunk, size = [], 0
        return pd.DataFrame({"bits": np.concatenate(bits), "bytes": np.concatenate(sizes)})

    scored = rows.select("id", "held_out", "text_key", cost("text").alias("cost"))
    return scored.join(materialize(base, "base-scores"), "text_key").select(
        F.col("id").alias(id_col),
        "held_out",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(learned).cast("long").alias("train_tokens"),
        "base_score",
        (-F.col("cost.bits") * float(np.log10(2))).alias("score"),
        (F.col("cost.bits") / F.col("cost.bytes")).alias("bits_per_byte"),
    )
