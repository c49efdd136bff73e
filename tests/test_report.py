"""The Markdown report agrees with the jobs it summarizes."""

from __future__ import annotations

import os
import tempfile

from lexiscore.plans import jobs, report


def _table(lines: list[str], title: str) -> list[list[str]]:
    start = lines.index(f"## {title}")
    rows = []
    for line in lines[start + 4 :]:
        if not line.startswith("|"):
            break
        rows.append([cell.strip() for cell in line.strip("|").split("|")])
    return rows


def test_report_sections_match_jobs(spark, sf001):
    df = report.sentiment_report(spark, sf001)
    lines = [r.text for r in df.orderBy("section", "line").collect()]
    assert lines[0].startswith("# ")
    accuracy = jobs.accuracy_bing(spark, sf001).first()
    assert _table(lines, "Accuracy") == [
        [str(accuracy.hits), str(accuracy.misses), str(accuracy.total), str(accuracy.accuracy)]
    ]
    ratings = {("NA" if r.rating is None else str(r.rating)): str(r.n_reviews) for r in jobs.rating_distribution(spark, sf001).collect()}
    assert dict(_table(lines, "Reviews per rating")) == ratings
    preview = [[str(r.rating), str(r.id), str(r.label)] for r in jobs.preview_reviews(spark, sf001).collect()]
    assert _table(lines, "First reviews") == preview
    histogram = _table(lines, "Score histogram")
    assert sum(int(row[2]) for row in histogram) == accuracy.total


def test_write_report_gives_one_markdown_file(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="lexiscore-report-"), "report")
    report.write_report(report.sentiment_report(spark, sf0001), out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as handle:
        text = handle.read()
    assert text.startswith("# Review sentiment report")
    assert "## Accuracy" in text and "## Column summary" in text
