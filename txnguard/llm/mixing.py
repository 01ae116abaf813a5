"""Mixing text sources to target weights under a token budget.

The leaves of a tree (domain, language, source) hold the documents.  The budget flows from
the root down by the weights.  A branch that cannot use its share, even when every document
is repeated ``max_epochs`` times, leaves the rest to its siblings first; only what a whole
family cannot use goes to the families beside it.

A leaf takes whole epochs, each in its own seeded order, and then the first documents of
the next epoch up to its last token.  That end is found as a position in the seeded order:
token sums of hash ranges show the range it falls in, and only this range is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import free_name, stage

RANGE_BITS = 12
MAX_LEAVES = 100_000


def count_tokens(text: Column) -> Column:
    """Number of words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(budget: float, weights: Sequence[float], most: Sequence[float]) -> list[float]:
    """Split a budget by weights; what a part cannot take goes to the others by their weights."""
    given = [0.0] * len(weights)
    open_ = [i for i, w in enumerate(weights) if w > 0 and most[i] > 0]
    while open_ and budget > 1e-9:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if budget * weights[i] / total >= most[i]]
        if not full:
            for i in open_:
                given[i] = budget * weights[i] / total
            return given
        for i in full:
            given[i] = most[i]
        budget -= sum(most[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return given


def _branch_weights(has: Mapping[str, int], weights: Mapping[str, float]) -> list[float]:
    """Weights of the branches of a family, which hold the tokens in ``has``."""
    if not weights:
        return [1.0] * len(has)
    given = {n: weights[n] for n in has if n in weights}
    held, total = sum(has[n] for n, w in given.items() if w > 0), sum(given.values())
    return [given[n] if n in given else tokens * total / held if held else float(tokens) for n, tokens in has.items()]


def leaf_budgets(supply: Mapping[tuple[str, ...], int], weights: Sequence[Mapping[str, float]],
                 budget: float, max_epochs: int) -> dict[tuple[str, ...], float]:
    """Tokens for every leaf.  ``weights`` has one mapping per level.

    An empty mapping gives all names of its level one weight.  Elsewhere, names without a
    weight keep the share of their family's budget that they have of its tokens.
    """
    result: dict[tuple[str, ...], float] = {}

    def descend(leaves: list[tuple[str, ...]], level: int, tokens: float) -> None:
        if level == len(weights):
            result[leaves[0]] = tokens
            return
        children: dict[str, list[tuple[str, ...]]] = {}
        for leaf in leaves:
            children.setdefault(leaf[level], []).append(leaf)
        names = sorted(children)
        has = {n: sum(supply[x] for x in children[n]) for n in names}
        shares = share_out(tokens, _branch_weights(has, weights[level]), [float(max_epochs * has[n]) for n in names])
        for name, share in zip(names, shares, strict=True):
            descend(children[name], level + 1, share)

    if supply:
        descend(sorted(supply), 0, budget)
    return result


def mix_sources(docs: DataFrame, levels: Sequence[Column], weights: Sequence[Mapping[str, float]],
                budget_share: float = 1.0, max_epochs: int = 4, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chosen documents with all their columns and ``epoch``, from 0, added as the last.

    ``levels`` are the tree's columns from the top, ``weights`` the target weights of the
    names on each level (see ``leaf_budgets``; 0 leaves a name out), and ``budget_share``
    is the token budget as a part of all tokens in ``docs``.  A document is repeated for
    each epoch that includes it.  A leaf never gets more tokens than its budget.

    NULL names form a branch of their own, called ``''``.  Documents without words have no
    tokens and come with any prefix that reaches them.  Copies of one id stay together.  An
    ``epoch`` column in ``docs`` is replaced; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("epoch")
    names = [F.coalesce(c.cast("string"), F.lit("")) for c in levels]
    leaf = F.to_json(F.array(*names))

    def order(key: str, epoch: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed), F.col(epoch)), 1)

    rows = stage(docs.select(F.array(*names).alias("names"), leaf.alias("leaf"), F.col(id_col).alias("id"),
                             count_tokens(F.col(text_col)).alias("tokens")), "tokens")
    sums = rows.groupBy("leaf", "names").agg(F.sum("tokens").alias("tokens")).limit(MAX_LEAVES + 1).collect()
    if len(sums) > MAX_LEAVES:
        raise ValueError(f"the tree has more than {MAX_LEAVES} leaves; leave out a level")
    supply = {tuple(r["names"]): r["tokens"] for r in sums}
    budgets = leaf_budgets(supply, weights, budget_share * sum(supply.values()), max_epochs)
    plan = []
    for r in sums:
        own, has = budgets.get(tuple(r["names"]), 0.0), r["tokens"]
        whole = min(max_epochs, int((own + 1e-6) // has)) if has else 1
        plan.append((r["leaf"], whole, float(own - whole * has) if has else 0.0))
    plan = F.broadcast(spark.createDataFrame(plan, "leaf string, whole int, rest double"))

    placed = rows.join(plan, "leaf").where("rest > 0").select(
        "leaf", "rest", "tokens", order("id", "whole").alias("place"))
    placed = placed.withColumn("range", F.shiftright("place", 63 - RANGE_BITS))
    ranges = placed.groupBy("leaf", "rest", "range").agg(F.sum("tokens").alias("tokens"))
    upto = Window.partitionBy("leaf").orderBy("range")
    ends = ranges.withColumn("before", F.sum("tokens").over(upto) - F.col("tokens")).where("before <= rest")
    # one range for each leaf: the one in which its budget ends
    last = ends.groupBy("leaf").agg(F.max("range").alias("range"), F.max("before").alias("before"))
    inside = placed.join(F.broadcast(last), ["leaf", "range"])
    reached = inside.withColumn("sum", F.col("before") + F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("place"))).where("sum <= rest")
    cut = last.join(reached.groupBy("leaf").agg(F.max("place").alias("place")), "leaf", "left").select(
        "leaf", F.coalesce("place", F.shiftleft(F.col("range"), 63 - RANGE_BITS) - 1).alias("until"))
    plan = F.broadcast(stage(plan.join(F.broadcast(cut), "leaf", "left"), "plan"))

    own, use = free_name(docs, "leaf"), free_name(docs, "plan")
    chosen = docs.withColumn(own, leaf).join(
        plan.select(F.col("leaf").alias(own), F.struct("whole", "until").alias(use)), own)
    epochs = F.filter(F.sequence(F.lit(0), F.col(f"{use}.whole")), lambda e: (e < F.col(f"{use}.whole")) | (
        order(id_col, f"{use}.whole") <= F.col(f"{use}.until")))
    return chosen.withColumn("epoch", F.explode(epochs)).select(*[docs[c] for c in docs.columns], "epoch")
