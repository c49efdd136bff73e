"""From raw documents to a training mixture: the stages in order, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscore.llm import bagminhash, divergence, mixture, quality_model, queries, tiling
from lexiscore.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    model = quality_model.fit_quality_model(docs, queries.table(spark, sf_dir, "labels"))
    return docs.where(quality_model.quality_score(docs, model) >= queries.QUALITY_CUTOFF)


def keep_natural_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough, don't repeat themselves and read like their language."""
    judged = divergence.with_rule_verdict(docs, divergence.language_references(docs), "_rules")
    return judged.where("_rules.kept").drop("_rules")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of copies and near copies."""
    return bagminhash.drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return tiling.with_leaks(docs, queries.table(spark, sf_dir, "benchmark"), "_leaks").where("size(_leaks) = 0").drop("_leaks")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture of sources with the wanted weights; ``epochs`` says how often a document is read."""
    return mixture.mix_sources(docs, queries.mixture_levels(), queries.MIXTURE_WEIGHTS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_natural_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unleaked),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
