"""Mix sources to target weights.

Weights live on a tree of groups, such as domain, language and source. A token budget flows from the root to the leaves;
what a group cannot supply goes to its siblings, and only what they cannot supply either to the rest of the tree. Each
leaf then delivers that many tokens, to the nearest end of a document, from a seeded order of its documents, repeated in
further epochs if need be.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.session import checkpoint_root

#: Slices of a leaf's seeded order. Only the slice where the budget ends is ranked document by document.
SLICES = 4096
#: Up to so many leaves the table of budgets is broadcast (about 100 bytes each); beyond, it is joined by shuffle.
BROADCAST_LEAVES = 100_000


def leaf_budgets(supply: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], tokens: int) -> DataFrame:
    """supply (levels..., capacity) with a further column `budget`.

    weights has the relative weight of a group among its siblings by its path, such as ("web", "en"); groups that it
    does not name have 1. Within a group, shares that exceed what a child can supply are capped and the rest is dealt to
    its siblings by weight. As no group is given more than all its leaves hold, siblings come before ancestors.
    """
    given = F.lit(float(tokens))
    groups = supply.select(*levels, F.col("capacity").cast("double").alias("capacity"))
    budgets = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        weight: Column = F.lit(1.0)
        for names, value in weights.items():
            if len(names) == depth:
                fits = F.lit(True)
                for level, name in zip(path, names, strict=True):
                    fits &= F.col(level).eqNullSafe(F.lit(name))
                weight = F.when(fits, F.lit(float(value))).otherwise(weight)
        nodes = groups.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        if budgets is None:
            nodes = nodes.withColumn("given", F.least(given, F.sum("capacity").over(Window.partitionBy())))
        else:
            above = budgets.select(*(F.col(c).alias(f"parent_{c}") for c in parent), F.col("budget").alias("given"))
            same = F.lit(True)
            for c in parent:
                same &= F.col(c).eqNullSafe(F.col(f"parent_{c}"))
            nodes = nodes.join(above, same).drop(*(f"parent_{c}" for c in parent))
        # Children in the order in which they run dry as the budget per unit of weight rises.
        dry = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
        order = Window.partitionBy(*parent).orderBy("dry", *path)
        before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("dry", dry).withColumn("level", F.when(left > 0, (F.col("given") - before) / left))
        full = F.col("dry") <= F.col("level")
        level = F.max(F.when(~full, F.col("level"))).over(Window.partitionBy(*parent))
        budgets = nodes.select(*path, F.when(full, F.col("capacity")).otherwise(
            F.greatest(F.lit(0.0), F.coalesce(F.col("weight") * level, F.lit(0.0)))).alias("budget"))
    return budgets


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], *,
        share: float = 0.5, epochs: float = 4.0, seed: int = 1) -> DataFrame:
    """The documents of docs (doc_id, text, ...) that make up the mixture, with all their columns and `epochs`: how many
    times each is to be read.

    levels names the groups of the tree from the top and how a document falls into them; null is a group like any
    other. The budget is `share` of all tokens (words) of docs, and a leaf supplies each document at most `epochs`
    times. In each epoch a leaf has a new seeded order, of which it takes whole documents up to the boundary nearest to
    its budget; so what some leaves leave unused, others make up for.
    The choice depends on doc_id and text length only, not on how rows are partitioned; rows that share a doc_id stand
    together. An empty text has no tokens and comes along with its place in the order. Weight 0 leaves a group out. A
    column `epochs` of docs is replaced.
    """
    checkpoint_root(docs.sparkSession)
    names = [f"_mix_{name}" for name in levels]
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long")
    keyed = docs.withColumns(dict(zip(names, levels.values(), strict=True)))
    place = lambda epoch: F.xxhash64(F.lit(seed), epoch, "doc_id")
    slice_of = lambda hashed: F.shiftrightunsigned(hashed, 52).cast("int")

    supply = keyed.groupBy(*names).agg(F.sum(words).alias("tokens")).checkpoint()
    total = supply.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    capacity = supply.withColumn("capacity", F.col("tokens") * epochs)
    plan = _join(supply, leaf_budgets(capacity, names, weights, int(total * share)), names).withColumn(
        "_whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(0)).cast("int")).withColumn(
        "_rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("_whole") * F.col("tokens")))
    plan = plan.select(*names, "_whole", "_rest").checkpoint()
    small = plan.count() <= BROADCAST_LEAVES

    placed = _join(keyed, F.broadcast(plan) if small else plan, names).withColumn("_place", place(F.col("_whole")))
    slices = placed.groupBy(*names, "_rest", slice_of(F.col("_place")).alias("_slice")).agg(F.sum(words).alias("n"))
    running = F.sum("n").over(Window.partitionBy(*names).orderBy("_slice"))
    ends = slices.withColumn("_end", running).where(F.col("_end") > F.col("_rest")).groupBy(*names).agg(
        F.min_by(F.struct("_slice", (F.col("_rest") - F.col("_end") + F.col("n")).alias("_room")), "_slice").alias("_cut"))
    ends = ends.checkpoint()
    placed = _join(placed, F.broadcast(ends) if small else ends, names, "left")
    here = slice_of(F.col("_place"))
    at_cut = (here == F.col("_cut._slice"))
    # Within the slice where the budget ends, documents follow in order if at least half of each fits.
    last = placed.where(at_cut).select(*names, "doc_id", "_place", F.col("_cut._room").alias("_room"), words.alias("n")).groupBy(
        *names, "_place", "_room").agg(F.sum("n").alias("n"))
    fits = last.withColumn("_end", F.sum("n").over(Window.partitionBy(*names).orderBy("_place"))).where(
        F.col("_end") - F.col("n") / 2 <= F.col("_room")).groupBy(*names).agg(F.max("_place").alias("_last")).checkpoint()
    placed = _join(placed, F.broadcast(fits) if small else fits, names, "left")
    extra = F.when(F.col("_cut").isNull() | (here < F.col("_cut._slice")), 1).when(
        at_cut & (F.col("_place") <= F.col("_last")), 1).otherwise(0)
    extra = F.when((F.col("_rest") > 0), extra).otherwise(0)
    chosen = placed.withColumn("_epochs", F.col("_whole") + extra).where("_epochs > 0")
    return chosen.select(*(F.col(f"`{c}`") for c in docs.columns if c != "epochs"), F.col("_epochs").alias("epochs"))


def _join(left: DataFrame, right: DataFrame, names: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on columns that may be null."""
    right = right.withColumnsRenamed({n: f"{n}_right" for n in names})
    same = F.lit(True)
    for n in names:
        same &= F.col(n).eqNullSafe(F.col(f"{n}_right"))
    return left.join(right, same, how).drop(*(f"{n}_right" for n in names))
