"""Mixing document sources to target weights with a hierarchical token budget.

Sources form a tree (say domain, language, source).  A node's budget is shared
among its children by weight; a child that cannot use its share, even when its
documents repeat up to the allowed number of epochs, takes what it has and its
siblings share the rest.  Only what a whole family cannot use goes back up,
because every node's own capacity was counted when its parent shared.

Within a leaf, every epoch is a seeded shuffle of its documents, and the leaf
takes the prefix of the epochs that its budget pays for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscore.operators.ids import with_running_totals
from lexiscore.session import broadcast_if_small, materialize

DEFAULT_WEIGHT = 1.0


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], budget: Column | float, max_epochs: float
) -> DataFrame:
    """Add ``budget`` (tokens) to ``leaves``, a table of the level columns and ``tokens`` per leaf.

    ``weights`` holds a mapping per level from value to relative weight; values
    it does not name, NULL included, weigh ``DEFAULT_WEIGHT``, and a weight of 0
    shuts a branch.
    """
    nodes = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    for depth, (level, named) in enumerate(zip(levels, weights)):
        weight = F.lit(DEFAULT_WEIGHT)
        for value, given in named.items():
            weight = F.when(F.col(level) == value, F.lit(float(given))).otherwise(weight)
        nodes = nodes.withColumn(f"weight{depth}", weight)
    for depth in range(len(levels)):  # closed branches hold no capacity
        nodes = nodes.withColumn("capacity", F.when(F.col(f"weight{depth}") > 0, F.col("capacity")).otherwise(0.0))
    shares = nodes.groupBy().agg(F.least(F.lit(budget).cast("double"), F.sum("capacity")).alias("budget"))
    for depth in range(len(levels)):
        parent, own = list(levels[:depth]), list(levels[: depth + 1])
        children = nodes.groupBy(*own).agg(F.sum("capacity").alias("capacity"), F.max(f"weight{depth}").alias("weight")).where("capacity > 0")
        same = [F.col(f"p.{c}").eqNullSafe(F.col(f"c.{c}")) for c in parent]
        # One row per tree node on both sides.
        family = children.alias("c").join(F.broadcast(shares.alias("p")), same or F.lit(True)).select("c.*", "p.budget")
        # Children fill up in the order of capacity per weight; the first that doesn't ends the list of full ones.
        order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), *own)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
        filled = family.withColumn("level", level).withColumn("full", F.col("capacity") <= F.col("level") * F.col("weight"))
        rate = F.min(F.when(~F.col("full"), F.struct((F.col("capacity") / F.col("weight")).alias("at"), F.col("level").alias("rate"))))
        shares = filled.withColumn("first_open", rate.over(Window.partitionBy(*parent))).select(
            *own, F.when(F.col("full"), F.col("capacity")).otherwise(F.col("first_open.rate") * F.col("weight")).alias("budget")
        )
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}")) for c in levels]
    return leaves.alias("l").join(shares.alias("s"), same, "left").select("l.*", F.coalesce("s.budget", F.lit(0.0)).alias("budget"))


def mix_sources(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Sequence[Mapping[str, float]],
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """The documents chosen for the mixture, with ``epochs``: how often each is to be read.

    ``levels`` names the levels of the tree from the top and says how each is
    read from a row; ``budget_share`` is the budget as a share of all tokens.
    Tokens are words between white space.  A document whose turn would exceed
    the budget ends its leaf's last epoch.  Rows that repeat id and text are taken
    or left together.  Texts without words are left out.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    words = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    leaf = F.struct(*[column.alias(name) for name, column in zip(names, levels.values())])
    tagged = documents.select(F.struct("*").alias("_document"), leaf.alias("_leaf"), words.alias("tokens")).where("tokens > 0")

    leaves = materialize(tagged.groupBy("_leaf").agg(F.sum("tokens").alias("tokens")).select("_leaf.*", "tokens"), "mixture-leaves")
    planned = leaf_budgets(leaves, names, weights, F.sum("tokens") * F.lit(float(budget_share)), max_epochs)
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    planned = planned.select(
        F.struct(*names).alias("_leaf"), whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest")
    )
    planned = broadcast_if_small(materialize(planned, "mixture-plan"))

    # The last epoch is a prefix in hash order, so one hash per leaf says where it ends.
    turn = F.xxhash64(F.lit(seed), "whole", f"_document.{id_col}", f"_document.{text_col}")
    turns = tagged.join(planned.where("rest >= 1"), "_leaf").groupBy("_leaf", "rest", turn.alias("turn")).agg(F.sum("tokens").alias("tokens"))
    running = with_running_totals(turns, ["_leaf", "turn"], ["tokens"])
    starts = running.groupBy("_leaf").agg(F.min(F.col("cum_tokens") - F.col("tokens")).alias("start"))
    paid = running.join(broadcast_if_small(starts), "_leaf").where("cum_tokens - start <= rest")
    ends = broadcast_if_small(materialize(paid.groupBy("_leaf").agg(F.max("turn").alias("last")), "mixture-ends"))

    epochs = F.col("whole") + F.when(turn <= F.col("last"), 1).otherwise(0)
    chosen = tagged.join(planned, "_leaf").join(ends, "_leaf", "left").withColumn("_epochs", epochs.cast("int")).where("_epochs > 0")
    return chosen.select(*[F.col("_document")[c].alias(c) for c in documents.columns if c != "epochs"], F.col("_epochs").alias("epochs"))
