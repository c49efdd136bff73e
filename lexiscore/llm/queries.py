"""The training-data jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.llm import bagminhash, boilerplate, context_mixing, divergence, hnsw, infill, licenses, mixture, quality_model, tiling, url_templates, warc
from lexiscore.session import scratch_path

# A document with at least this score passes as good quality.
QUALITY_CUTOFF = 0.3

# Where the crawled sources belong, and the mixture wanted of them.  Sources not listed are "web".
SOURCE_DOMAINS = {"books": ["src1", "src2", "src3"], "reference": ["src4", "src5", "src6"], "forums": ["src7", "src8", "src9"]}
MIXTURE_WEIGHTS = (
    {"web": 0.5, "books": 0.2, "reference": 0.2, "forums": 0.1},
    {"en": 0.6, "de": 0.15, "es": 0.15, "fr": 0.1},
    {},
)

# Sites blocked or allowed: a host with its subdomains, and the start of the path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


# Arrays made by a Python function are opened with explode_outer: a plain explode would have Spark call the
# function once more, to drop the rows with an empty array beforehand.


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(modulus: int, remainder: int):
    """Whether a document is kept from learning: the remainder of its id's CRC-32 (a NULL id is)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(True))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, by a classifier trained on the labelled ones."""
    documents = table(spark, folder, "documents")
    model = quality_model.fit_quality_model(documents.where(~_held_out(5, 0)), table(spark, folder, "labels"))
    scored = documents.select("doc_id", _held_out(5, 0).alias("held_out"), quality_model.quality_score(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUTOFF).cast("int"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, divergence from the language and verdict of every document."""
    documents = table(spark, folder, "documents")
    judged = divergence.with_rule_verdict(documents, divergence.language_references(documents))
    return judged.select("doc_id", "rules.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near copies that every document belongs to."""
    return bagminhash.near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share covered and the matching words."""
    leaking = tiling.with_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return leaking.select("doc_id", F.explode_outer("leaks").alias("leak")).where("leak IS NOT NULL").select("doc_id", "leak.*")


def mixture_levels() -> dict:
    domain = F.lit("web")
    for name, sources in SOURCE_DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the weighted mixture and how many epochs each is read."""
    mixed = mixture.mix_sources(table(spark, folder, "documents"), mixture_levels(), MIXTURE_WEIGHTS)
    return mixed.select("doc_id", "lang", "source", "n_chars", "epochs")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice found in a document, with the share matched and its place in the text."""
    scanned = licenses.with_licenses(table(spark, folder, "documents"))
    return scanned.select("doc_id", F.explode_outer("licenses").alias("match")).where("match IS NOT NULL").select("doc_id", "match.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return boilerplate.main_text(table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be crawled, by the site rules and what the path templates learn from them."""
    return url_templates.judge_urls(table(spark, folder, "pages"), URL_RULES)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a unigram model and under the context-mixing model."""
    return context_mixing.score_texts(table(spark, folder, "documents"), _held_out(7, 2))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered capture index of all pages after writing them to WARC archives and reading those back."""
    return warc.capture_history(table(spark, folder, "pages"), scratch_path(spark, "archives"))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    made = infill.with_infill(table(spark, folder, "documents"))
    return made.select(
        "doc_id", "infill.n", "infill.form", "infill.prefix_chars", "infill.middle_chars",
        F.sha2(F.col("infill.output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(infill.restored_text().cast("binary"), 256).alias("restored_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    embeddings = table(spark, folder, "embeddings")
    return hnsw.nearest_neighbours(hnsw.build_index(embeddings), embeddings.where("vec_id % 50 = 0"))
