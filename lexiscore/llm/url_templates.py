"""URL filter: explicit host and path rules, then a tree of path templates learned per host.

A path is cut into segments.  Segments with digits are identifiers and become
wildcards; so do the unlabelled children of a node with more branches than a site
map has.  Labelled sibling branches whose share of blocked pages doesn't differ
beyond chance are merged, apart from the unlabelled ones.  A page that no rule decides is blocked when the labelled
pages of its template are, after smoothing, nearly all blocked.

Everything is a Spark SQL expression over pages or over counts per distinct
path shape; a host with very many pages is counted in parts before it is joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscore.session import materialize

# Segments told apart; those further down are one segment together.
LEVELS = 3
MAX_BRANCHES = 50
# Standard errors by which a branch must differ from its siblings to stay on its own.
MERGE_ERRORS = 2.0
# The labelled share is smoothed with this many pages of an undecided host.
PRIOR_PAGES, PRIOR_BLOCKED = 4.0, 0.25
BLOCKED_PURITY = 0.9


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the path, in ASCII lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (``host/path`` prefix) that covers the host, or a parent of it, and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """The segments of a path with identifiers as ``*``, ``LEVELS`` of them and the rest as one."""
    parts = F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    head = F.slice(parts, 1, LEVELS)
    rest = F.array_join(F.slice(parts, LEVELS + 1, 2**30), "/")
    return F.concat(head, F.array_repeat(F.lit(""), F.lit(LEVELS) - F.size(head)), F.array(rest))


def template_verdicts(shapes: DataFrame) -> DataFrame:
    """``host, shape, template, purity`` from counts per host and shape (``pages, labelled, blocked``)."""
    tree = materialize(shapes.withColumn("template", F.lit("")), "url-shapes")
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    for depth in range(LEVELS + 1):
        tree = tree.withColumn("segment", F.col("shape")[depth])
        branches = materialize(tree.groupBy("host", "template", "segment").agg(*sums), "url-branches")
        family = materialize(
            branches.groupBy("host", "template").agg(
                F.count(F.lit(1)).alias("branches"), F.count_if(F.col("labelled") > 0).alias("labelled_branches"), F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")
            ),
            "url-families",
        )
        rate = F.try_divide("all_blocked", "all_labelled")
        error = F.sqrt(F.try_divide(rate * (1 - rate), F.col("labelled")))
        alike = (F.col("labelled_branches") > 1) & (F.abs(F.try_divide("blocked", "labelled") - rate) <= MERGE_ERRORS * error)
        # No path holds "#" or "?", so joined branches never take the name of another one.
        name = F.when(F.col("segment") == "", "")
        name = name.when((F.col("labelled") > 0) & alike, "*#").when((F.col("labelled") == 0) & (F.col("branches") > MAX_BRANCHES), "*?")
        named = branches.join(family, ["host", "template"]).select(
            "host", "template", "segment", name.otherwise(F.col("segment")).alias("name")
        )
        tree = tree.join(named, ["host", "template", "segment"]).select(
            "host", "shape", "pages", "labelled", "blocked", F.concat_ws("/", "template", "name").alias("template")
        )
    tree = materialize(tree, "url-tree")
    purity = (F.sum("blocked") + PRIOR_PAGES * PRIOR_BLOCKED) / (F.sum("labelled") + PRIOR_PAGES)
    templates = materialize(tree.groupBy("host", "template").agg(purity.alias("purity")), "url-templates")
    return tree.join(templates, ["host", "template"]).select("host", "shape", F.regexp_replace("template", "/+$", "").alias("template"), "purity")


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """``id_col, host, path, rule, verdict, template, purity`` for every page.

    ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``; the pages
    they decide are the labels the templates learn from.  A template without
    labels is allowed.  A NULL or malformed URL has an empty host and path.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    judged = judged.withColumn("ruled", ruled).withColumn("shape", path_shape(F.col("path")))
    shapes = judged.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count("ruled").alias("labelled"), F.count(F.when(F.col("ruled") == "block", 1)).alias("blocked")
    )
    verdicts = materialize(template_verdicts(shapes), "url-verdicts")
    learned = F.when(F.col("purity") >= BLOCKED_PURITY, "block").otherwise("allow")
    return judged.join(verdicts, ["host", "shape"]).select(
        id_col, "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "purity"
    )
