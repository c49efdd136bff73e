"""Fill-in-the-middle examples against a plain-string version, and the way back to the text."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lexiscore.llm.infill import example, restore, restored_text, with_infill

TEXTS = st.one_of(st.text(), st.text(alphabet="ab <PSM>é漢\n😀", max_size=30))


def plain_version(text: str, draws: list[int]) -> tuple:
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    if not text or draws[2] % 100 >= 90 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(tokens), "plain", None, None, text
    cut, end = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:cut], tokens[cut:end], tokens[end:]))
    if draws[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.lists(st.integers(0, 2**32 - 1), min_size=4, max_size=4))
def test_examples_equal_the_plain_version_and_can_be_undone(text, draws):
    *numbers, output = example(text.encode(), draws)
    assert (*numbers, output.decode()) == plain_version(text, draws)
    assert restore(output, numbers[1]).decode() == text


def test_odd_rows_keep_their_other_columns_and_come_back(spark):
    texts = ["one two", "one two", None, "", "has <M> inside", " \n\t", "x" * 300_000 + "é", "naïve 漢字 😀 text\x00"]
    rows = [(i, text, "kept") for i, text in enumerate(texts)] + [(None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, infill string")
    made = with_infill(documents).withColumn("again", restored_text())
    assert made.columns == ["doc_id", "text", "infill", "again"]
    for row in made.collect():
        digest = hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        want = plain_version(row.text or "", [int(digest[i : i + 8], 16) for i in range(0, 32, 8)])
        assert tuple(row.infill) == want
        assert row.again == (row.text or "")
    assert with_infill(documents.limit(0)).count() == 0
