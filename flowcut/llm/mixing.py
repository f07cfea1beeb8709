"""Mixing sources to target weights: token budgets handed down a tree, filled from seeded epochs.

The tree has a level per column, e.g. domain, language, source.  A node's budget
is shared among its children by weight.  A child cannot take more than all its
documents repeated ``max_epochs`` times; what it leaves goes to its siblings by
their weights.  Only when all children are full does the rest go to the node's own
siblings, because the node's capacity already counts as that of its subtree.

Each leaf then takes whole epochs of its documents and a prefix of one more, in an
order drawn from the seed and the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcut.session import materialize


def _weight(column: str, weights: dict[str, float]) -> Column:
    weight = F.lit(1.0)
    for value, number in weights.items():
        weight = F.when(F.col(column) == value, F.lit(float(number))).otherwise(weight)
    return weight


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``budget`` among the rows with equal ``parent`` by ``weight``, none above its ``capacity``.

    Nodes are taken by capacity per weight.  While a node would be full at the
    rate that the remaining budget and weights give, it is; all later nodes then
    share what is left.  Adds ``quota``.
    """
    by_parent = Window.partitionBy(*[F.col(c) for c in parent] or [F.lit(0)])
    order = by_parent.orderBy(F.col("capacity") / F.col("weight"), F.col("capacity"), F.col("node"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    return (
        nodes.withColumn("_rate", left / F.sum("weight").over(onward))
        .withColumn("_full", F.col("capacity") <= F.col("_rate") * F.col("weight"))
        .withColumn("_last", F.max(F.when(~F.col("_full"), F.col("_rate"))).over(by_parent))
        .withColumn("quota", F.when(F.col("_full"), F.col("capacity")).otherwise(F.col("_last") * F.col("weight")))
        .drop("_rate", "_full", "_last")
    )


def mix_documents(
    docs: DataFrame,
    levels: list[str],
    weights: dict[str, dict[str, float]],
    budget_share: float = 0.6,
    max_epochs: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Choose documents so that the nodes of the tree get their shares of the token budget.

    ``docs`` needs ``doc_id`` (long), ``n_tokens`` (long) and the ``levels`` columns
    from the root down; other columns are ignored.  ``weights`` gives positive
    weights per level and value (1 if not named).  The budget is ``budget_share`` of
    all tokens.  Returns one row per chosen document and epoch: ``doc_id``, the
    levels, ``n_tokens`` and ``epoch`` (from 0).  The document in which a budget
    ends is taken whole.  A NULL level value is a node of its own.  Documents
    without tokens are not chosen.  Repeated rows count as often as they occur.
    """
    rows = materialize(
        docs.select(
            F.col("doc_id").cast("long"), F.col("n_tokens").cast("long"),
            *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels],
        ).where("n_tokens > 0"),
        "mixing",
    )
    leaves = materialize(rows.groupBy(*levels).agg(F.sum("n_tokens").alias("available")), "leaves")
    total = leaves.agg(F.coalesce(F.sum("available"), F.lit(0))).first()[0]
    quotas = None
    for depth, column in enumerate(levels):
        parent = levels[:depth]
        nodes = leaves.groupBy(*parent, column).agg((F.sum("available") * max_epochs).cast("double").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(column, weights.get(column, {}))).withColumn("node", F.col(column))
        budgets = nodes.withColumn("budget", F.lit(float(total * budget_share))) if quotas is None else nodes.join(quotas, parent)
        quotas = share_budget(budgets, parent).select(*parent, column, F.col("quota").alias("budget"))
    tokens = F.least(F.round("budget").cast("long"), F.col("available") * max_epochs)
    plan = (
        leaves.join(quotas, levels)
        .withColumn("tokens", tokens)
        .select(*levels, F.expr("cast(tokens div available as int)").alias("epochs"), F.expr("tokens % available").alias("prefix"))
    )
    ordered = rows.join(plan, levels).withColumn("_key", F.xxhash64("doc_id", F.lit(seed), "epochs"))
    ordered = ordered.withColumn("_bucket", F.shiftright("_key", 52))
    # The order of a leaf is cut into 4,096 ranges of its random keys; only the range in which the
    # prefix ends is numbered document by document.
    sums = ordered.groupBy(*levels, "prefix", "_bucket").agg(F.sum("n_tokens").alias("_tokens"))
    upto = Window.partitionBy(*levels).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_before", F.coalesce(F.sum("_tokens").over(upto), F.lit(0))).select(
        *levels, "_bucket", "_before", (F.col("_before") + F.col("_tokens") <= F.col("prefix")).alias("_inside")
    )
    placed = ordered.join(starts, [*levels, "_bucket"])
    edge = Window.partitionBy(*levels, "_bucket").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        placed.where("not _inside and _before < prefix")
        .withColumn("_before", F.col("_before") + F.coalesce(F.sum("n_tokens").over(edge), F.lit(0)))
        .where("_before < prefix")
    )
    keep = ["doc_id", *levels, "n_tokens"]
    partial = placed.where("_inside").union(ends).select(*keep, F.col("epochs").alias("epoch"))
    whole = ordered.where("epochs > 0").select(*keep, F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch"))
    return partial.union(whole)
