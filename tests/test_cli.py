"""The command line runs a job over an input folder and writes its result."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest

from lexiscore.__main__ import available_jobs, main
from lexiscore.plans import jobs


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"sentiment_bing", "profile_comparison", "sentiment_report", "incremental_scoring"} <= listed
    assert listed == set(available_jobs())


def test_job_result_written_as_csv(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="lexiscore-cli-"), "accuracy")
    assert main(["accuracy_bing", sf0001, out, "--format", "csv"]) == 0
    [part] = glob.glob(os.path.join(out, "part-*.csv"))
    with open(part, encoding="utf-8") as handle:
        rows = list(csv.DictReader(handle))
    expected = jobs.accuracy_bing(spark, sf0001).first()
    assert rows == [{"hits": str(expected.hits), "misses": str(expected.misses),
                     "total": str(expected.total), "accuracy": str(expected.accuracy)}]


def test_existing_output_is_not_replaced(sf0001):
    out = tempfile.mkdtemp(prefix="lexiscore-cli-")
    with pytest.raises(Exception):
        main(["rating_distribution", sf0001, out])
