"""Partition sizing from plan statistics and the checkpoint folder lookup."""

from __future__ import annotations

import os

from lexiscore.session import checkpoint_root, target_partitions
from lexiscore.sources.tables import read_review_crawl


def test_partition_count_follows_file_size(spark, sf001):
    crawl = read_review_crawl(spark, os.path.join(sf001, "review_crawl.parquet"))
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
        size = os.path.getsize(os.path.join(sf001, "review_crawl.parquet"))
        assert target_partitions(crawl) == max(floor, size // 102400 + 1)
        # A join is estimated as the product of its inputs; the count stays bounded by the files.
        joined = crawl.join(crawl.select("review_id", "line_no"), "review_id")
        assert target_partitions(joined) <= max(floor, 2 * size // 102400 + 1)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)


def test_unknown_sizes_use_the_shuffle_setting(spark):
    local = spark.createDataFrame([(i,) for i in range(10)], "a int")
    assert target_partitions(local) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_checkpoint_root_is_the_session_folder(spark):
    assert checkpoint_root(spark).rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")
