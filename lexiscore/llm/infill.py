"""Fill-in-the-middle examples: a text cut in three, its middle moved to the end.

A text is cut between tokens (a run of ASCII letters, or any other single
character).  In one bytearray per text, every segment gets its sentinel in front,
and neighbouring blocks then change places by rotation: reverse each block, then
both together.  The same rotations bring the exact text back.

=====  ===============================================
plain  the text as it is
psm    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
spm    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
=====  ===============================================
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Per cent of the texts that are cut, and of those the ones whose suffix comes first.
CUT_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20


def exchange(buffer: bytearray, start: int, cut: int, stop: int) -> None:
    """Swap the neighbouring blocks ``[start, cut)`` and ``[cut, stop)`` in place."""
    for low, high in ((start, cut), (cut, stop), (start, stop)):
        buffer[low:high] = buffer[low:high][::-1]


def token_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the tokens of a UTF-8 text start, and those at which its characters do."""
    data = np.frombuffer(text, np.uint8)
    letter = ((data | 32) - 97) < 26  # unsigned, so anything below "a" wraps around
    first = (data & 0xC0) != 0x80
    inside = np.zeros(len(data), bool)
    inside[1:] = letter[1:] & letter[:-1]
    return np.flatnonzero(first & ~inside), np.flatnonzero(first)


def rearrange(text: bytes, cut: int, end: int, suffix_first: bool) -> bytes:
    """The text with its middle ``[cut, end)`` last, in psm or spm order."""
    buffer = bytearray(text)
    buffer[end:end] = SUFFIX
    buffer[cut:cut] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = len(PREFIX) + cut, len(PREFIX) + end + len(MIDDLE)
    exchange(buffer, middle, suffix, len(buffer))
    if suffix_first:
        exchange(buffer, 0, middle, middle + len(buffer) - suffix)
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given.  It held no sentinel, so each is found where it was put."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "spm":
        exchange(buffer, 0, buffer.find(PREFIX), buffer.find(MIDDLE))
    suffix, middle = buffer.find(SUFFIX), buffer.find(MIDDLE)
    exchange(buffer, suffix, middle, len(buffer))
    end = suffix + len(buffer) - middle
    del buffer[end : end + len(SUFFIX)]
    del buffer[suffix : suffix + len(MIDDLE)]
    del buffer[: len(PREFIX)]
    return bytes(buffer)


def example(text: bytes, draws: list[int]) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of tokens, form, characters of prefix and middle, and the rearranged text.

    Of the four draws, two place the cuts, one decides whether to cut and one the order.
    """
    tokens, characters = token_starts(text)
    count = len(tokens)
    if not text or draws[2] % 100 >= CUT_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return count, "plain", None, None, text
    cut, end = np.append(tokens, len(text))[sorted(draw % (count + 1) for draw in draws[:2])]
    before, through = np.searchsorted(characters, (cut, end))
    suffix_first = draws[3] % 100 < SUFFIX_FIRST_PERCENT
    return count, "spm" if suffix_first else "psm", int(before), int(through - before), rearrange(text, int(cut), int(end), suffix_first)


def examples(texts: pd.Series, seeds: pd.Series) -> pd.DataFrame:
    """One example per text; a seed is at least 32 hex digits, eight per draw."""
    rows = [example(text, [int(seed[i : i + 8], 16) for i in range(0, 32, 8)]) for text, seed in zip(texts, seeds)]
    found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
    return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})


def restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
    return pd.Series([restore(output, form) for output, form in zip(outputs, forms)], dtype=object)


def with_infill(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", output_col: str = "infill", seed: int = 1) -> DataFrame:
    """``documents`` with a struct ``n, form, prefix_chars, middle_chars, output``; an existing ``output_col`` is replaced.

    The id and ``seed`` alone decide cuts and form, so a repeated run gives the
    same examples.  Empty and NULL texts, and texts that hold a sentinel, stay
    plain.  ``n`` counts tokens; the lengths count characters and are NULL for
    plain texts.  Rows with a NULL id all draw the same numbers.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    example_udf = F.pandas_udf(examples, "n long, form string, prefix_chars long, middle_chars long, output binary")
    made = documents.withColumn(output_col, example_udf(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), drawn))
    return made.withColumn(output_col, F.col(output_col).withField("output", F.col(f"{output_col}.output").cast("string")))


def restored_text(infill: str | Column = "infill") -> Column:
    """The original text of an example made by ``with_infill``."""
    made = F.col(infill) if isinstance(infill, str) else infill
    return F.pandas_udf(restored, "binary")(made["output"].cast("binary"), made["form"]).cast("string")
