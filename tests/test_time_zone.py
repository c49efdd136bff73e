"""Day and month buckets are UTC whatever the session time zone is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiscore.functions.time import utc_date, utc_month


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_utc_buckets(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1735774200000000,), (1738367999000000,)], "us long").select(
            F.timestamp_micros("us").alias("t")
        )
        got = [(r.d.isoformat(), r.m.isoformat()) for r in df.select(utc_date(F.col("t")).alias("d"), utc_month(F.col("t")).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 2025-01-01T23:30:00Z and 2025-01-31T23:59:59Z
    assert got == [("2025-01-01", "2025-01-01"), ("2025-01-31", "2025-01-01")]
