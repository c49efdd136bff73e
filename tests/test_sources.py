"""Readers: review CSV exports, the location fallback and word-list files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from lexiscore.sources.csv_records import read_csv_records
from lexiscore.sources.csv_reviews import prepare_review_export, read_first_available, read_reviews_csv
from lexiscore.sources.lexicon_files import load_lexicon_file

# Made-up review export with quoted commas, doubled quotes, a line break, NA and an empty field.
CSV = (
    'Review,Rating\n'
    '"nice, quiet  ",4\n'
    '"said ""wow""\nsecond line",5\n'
    'NA,3\n'
    ',2\n'
    'back\\slash,NA\n'
    '"",1\n'
    '"crlf\r\nline",2\n'
)


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return path


def test_read_reviews_csv(spark):
    folder = tempfile.mkdtemp(prefix="lexiscore-csv-")
    _write(folder, "a.csv", CSV)
    rows = [(r.review, r.rating) for r in read_reviews_csv(spark, folder).collect()]
    assert sorted(rows, key=repr) == sorted(
        [
            ("nice, quiet  ", 4),
            ('said "wow"\nsecond line', 5),
            (None, 3),
            (None, 2),
            ("back\\slash", None),
            (None, 1),
            ("crlf\r\nline", 2),
        ],
        key=repr,
    )


def test_fallback_reads_first_existing_location_only(spark):
    root = tempfile.mkdtemp(prefix="lexiscore-sources-")
    first = os.path.join(root, "first")
    second = os.path.join(root, "second")
    os.makedirs(first)
    os.makedirs(second)
    _write(first, "a.csv", "Review,Rating\ngood,5\n")
    _write(second, "a.csv", "Review,Rating\nbad,1\nworse,1\n")
    got = read_first_available(spark, [os.path.join(root, "missing"), first, second]).collect()
    assert [(r.review, r.rating) for r in got] == [("good", 5)]


def test_fallback_fails_when_nothing_exists(spark):
    root = tempfile.mkdtemp(prefix="lexiscore-sources-")
    with pytest.raises(FileNotFoundError):
        read_first_available(spark, [os.path.join(root, "a"), os.path.join(root, "b")])


def test_fallback_does_not_skip_unreadable_data(spark):
    root = tempfile.mkdtemp(prefix="lexiscore-sources-")
    bad = os.path.join(root, "bad")
    os.makedirs(bad)
    _write(bad, "a.csv", "Review,Rating\ngood,five\n")
    good = os.path.join(root, "good")
    os.makedirs(good)
    _write(good, "a.csv", "Review,Rating\ngood,5\n")
    df = read_first_available(spark, [bad, good])
    with pytest.raises(Exception):
        df.collect()


def test_load_lexicon_file_keeps_words_and_repeats(spark):
    folder = tempfile.mkdtemp(prefix="lexiscore-lex-")
    _write(folder, "g.tsv", "word\tvalue\nnot good\t-2\nwell-made\t2\nwell-made\t2\n Spaced \t1\n")
    rows = sorted((r.lexicon, r.word, r.sentiment, r.value) for r in load_lexicon_file(spark, folder, "graded").collect())
    assert rows == [
        ("graded", " Spaced ", None, 1),
        ("graded", "not good", None, -2),
        ("graded", "well-made", None, 2),
        ("graded", "well-made", None, 2),
    ]


def test_missing_lexicon_path_raises(spark):
    with pytest.raises(AnalysisException):
        load_lexicon_file(spark, os.path.join(tempfile.mkdtemp(), "none"), "polarity")


def test_default_stop_words(spark):
    from lexiscore.sources.tables import default_stop_words

    words = default_stop_words(spark)
    rows = words.collect()
    assert len(rows) > 100 and {"the", "and", "was"} <= {r.word for r in rows}
    assert {r.lexicon for r in rows} == {"spark_english"}


def test_prepare_review_export_numbers_in_file_order(spark):
    root = tempfile.mkdtemp(prefix="lexiscore-export-")
    folder = os.path.join(root, "export")
    os.makedirs(folder)
    # Made-up reviews spread over two files; the second file sorts first by name.
    _write(folder, "b.csv", 'Review,Rating\n"third, quoted",2\nfourth,5\n"fifth\nline",\n')
    _write(folder, "a.csv", "Review,Rating\nfirst,1\nsecond,4\n")
    rows = prepare_review_export(spark, [os.path.join(root, "missing"), folder]).orderBy("id").collect()
    assert [(r.id, r.review, r.rating, r.label) for r in rows] == [
        (1, "first", 1, 0),
        (2, "second", 4, 1),
        (3, "third, quoted", 2, 0),
        (4, "fourth", 5, 1),
        (5, "fifth\nline", None, None),
    ]


# Made-up reviews whose quoted line breaks fall on either side of most split ends, and one longer than a split.
TRICKY = ['plain', 'two\nlines', 'said ""so""\n\nand ""left""', 'a, b\r\nc', '', 'NA', 'é漢😀\n', '\n' * 40, 'long\n' * 60]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_one_large_file_is_read_by_many_tasks(spark, ending):
    folder = tempfile.mkdtemp(prefix="lexiscore-large-csv-")
    lines = [f'"{TRICKY[i % len(TRICKY)]}",{i % 6}' for i in range(300)]
    _write(folder, "b.csv", ending.join(["Review,Rating", *lines, ""]))
    _write(folder, "a.csv", ending.join(["Review,Rating", "", "first,1", '"last\none",2']))
    whole = [tuple(r) for r in prepare_review_export(spark, [folder]).orderBy("id").collect()]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100b")
    try:
        many = prepare_review_export(spark, [folder])
        records = read_csv_records(spark, folder)
        assert records.select("file", "start").distinct().count() > 20
        assert [tuple(r) for r in many.orderBy("id").collect()] == whole
        _write(folder, "c.csv", "Rating,Review\n1,other order\n")
        with pytest.raises(Exception, match="header"):
            read_reviews_csv(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(whole) == 302 and whole[0][1] == "first"
