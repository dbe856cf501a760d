"""Mix sources of documents to target shares of words.

Entropy balancing: among all rates at which documents could be taken, choose
those closest to taking each document once (least relative entropy, weighted by
words) whose words meet every target.  The convex dual has one multiplier per
constraint, and a document's rate is the exponential of the sum of those that
apply to it.  Newton's method finds the multipliers of one column at a time from
gradient and curvature summed over the documents; those under the same
constraints have equal rates and are summed beforehand.
Rates become whole copies by running words, so a source misses its target by
less than a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.session import stored

WORD = r"[^\x20\x09-\x0D]+"

#: Newton steps for a column's multipliers, and the longest one: far from the solution they would overshoot.
STEPS, LONGEST = 60, 2.0
#: Most turns over all columns.
TURNS = 50


def n_words(text: str):
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    Sources in code point order, null last, take the weights in turn.  Targets
    share the total size by weight, but none exceeds ``most`` times its
    source; the excess is shared again by weight among the others.
    """
    spark = sources.sparkSession
    # The position of a source is the number of sources before it: counted per
    # range of sources first, so that no task has to order them all.
    ranged = sources.repartitionByRange(F.col("source").asc_nulls_last())
    placed = stored(ranged.withColumn("part", F.spark_partition_id()), "sources")
    before = Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())
    counts = sorted(placed.groupBy("part").count().collect())  # one row per partition
    offsets, total = {}, 0
    for part, count in counts:
        offsets[part], total = total, total + count
    if not total:
        return sources.withColumn("target", F.lit(0.0))
    offset = spark.createDataFrame(list(offsets.items()), "part int, offset long")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.col("place") % len(weights) + 1).cast("int"))
    table = stored(placed.join(F.broadcast(offset), "part")
             .withColumn("place", F.col("offset") + F.row_number().over(before) - 1)
             .select("source", "source_size", weight.alias("weight"),
                     (most * F.col("source_size")).alias("ceiling")), "sources")
    # A source is full once the level, words per unit of weight, reaches its
    # ceiling.  Filling some sources raises the level for the rest.
    level, full = 0.0, -1
    while True:
        state = table.agg(
            F.sum("source_size").alias("words"),
            F.count_if(F.col("ceiling") <= level * F.col("weight")).alias("full"),
            F.sum(F.when(F.col("ceiling") <= level * F.col("weight"), F.col("ceiling"))).alias("held"),
            F.sum(F.when(F.col("ceiling") > level * F.col("weight"), F.col("weight"))).alias("weight"),
        ).first()
        if state["full"] == full or not state["weight"]:
            break
        full = state["full"]
        level = (state["words"] - (state["held"] or 0.0)) / state["weight"]
    return table.select("source", "source_size",
                        F.least("ceiling", level * F.col("weight")).alias("target"))


def newton(target, reached):
    """The multiplier x that solves reached * exp(x) = target.

    ``reached`` is the dual's curvature at 0, and target - reached its slope.
    Columns of sources, which share no documents, have one such equation each.
    """
    ratio = F.try_divide(target, reached)
    found = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.lit(0.0),
                        lambda x, _: x + F.least(ratio * F.exp(-x) - 1, F.lit(LONGEST)))
    return F.when(ratio.isNotNull(), found)


def balance(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Add ``rate`` to cells, groups of documents under the same constraints.

    ``cells`` has a column for each constraint and the cell's ``words``;
    ``targets`` gives for each such column a table of its values and the
    ``target`` words that all cells with the value shall have together.  A
    value without a target is free.
    """
    for i, (column, target) in enumerate(targets.items()):
        target = target.select(F.col(column).alias("v"), F.col("target").alias(f"target_{i}"))
        cells = cells.join(target, F.col(column).eqNullSafe(F.col("v")), "left").drop("v")
    cells = cells.withColumn("x", F.lit(0.0))
    for _ in range(TURNS):
        moved = F.lit(0.0)
        for i, column in enumerate(targets):
            reached = F.sum(F.col("words") * F.exp("x")).over(Window.partitionBy(column))
            cells = cells.withColumn(f"step_{i}", F.coalesce(newton(F.col(f"target_{i}"), reached), F.lit(0.0)))
            cells = cells.withColumn("x", F.col("x") + F.col(f"step_{i}"))
            moved = F.greatest(moved, F.abs(f"step_{i}"))
        if len(targets) == 1:  # solved in one turn
            break
        cells = stored(cells.withColumn("moved", moved), "cells")
        if (cells.agg(F.max("moved")).first()[0] or 0.0) < 1e-6:
            break
    return cells.select(*targets, "words", F.when(F.col("words") > 0, F.exp("x")).otherwise(0.0).alias("rate"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, row: str | None = None,
        shares: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Decide how many copies of each document a mix takes.

    Returns ``key``, size (words), source, source_size, target, rate, copies
    and taken (words taken).  Copies are the rate rounded up or down, and at
    most ``most``.  Without ``shares``, each source misses its target by at most
    half of one document.  Equal rows in any order give equal results, also if
    keys repeat.  Sources without words, and null as a source, are sources like
    others; an empty table gives no rows.

    ``shares`` asks for shares of all words by the values of further columns,
    such as ``{"lang": {"en": 0.5}}``; the sources then meet theirs together
    with these, as far as ``most`` allows.  ``row`` names a column that tells
    rows with equal or missing keys apart; it is returned too.
    """
    keys = [key] + ([row] if row else [])
    further = {f"by_{i}": column for i, column in enumerate(shares or {})}
    by = ["source", *further]
    sizes = stored(docs.select(
        *keys, F.col(source).alias("source"), *[F.col(c).alias(name) for name, c in further.items()],
        n_words(text).alias("size"), F.xxhash64(key, text).alias("place")), "sizes")
    # A shuffled order of the documents, cut into 4096 runs.
    sizes = sizes.withColumn("run", F.shiftright("place", 52))
    runs = stored(sizes.groupBy(*by, "run").agg(F.sum("size").alias("w")), "runs")
    cells = runs.groupBy(*by).agg(F.sum("w").alias("words"))
    by_source = stored(source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most),
                       "targets")
    targets = {"source": by_source.select("source", "target")}
    total = by_source.agg(F.sum("source_size")).first()[0] or 0
    for name, column in further.items():
        wanted = [(value, float(share * total)) for value, share in shares[column].items()]
        targets[name] = docs.sparkSession.createDataFrame(
            wanted, f"{name} {sizes.schema[name].dataType.simpleString()}, target double")
    rated = balance(cells, targets).withColumn("rate", F.least(F.lit(float(most)), F.round("rate", 12)))

    def same(left: list[str], right: list[str]):
        return [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)]

    # One more copy than the rate's whole part goes to the first documents,
    # until their words make up the rest.  Only the run in which that happens
    # has to be put in order.
    names = [f"c_{c}" for c in by]
    before = Window.partitionBy(*by).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    rest = (F.col("rate") - F.floor("rate")) * F.col("words")
    last = (runs.withColumn("before", F.coalesce(F.sum("w").over(before), F.lit(0)))
            .select(*[F.col(c).alias(n) for c, n in zip(by, names)], F.col("run").alias("last"), "before", "w"))
    plan = (rated.withColumn("rest", rest)
            .join(last, [*same(by, names), F.col("before") <= F.col("rest"), F.col("rest") < F.col("before") + F.col("w")],
                  "left").drop(*names)
            .join(by_source.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .select(*[F.col(c).alias(n) for c, n in zip(by, names)], "rate", "rest", "last", "before", "source_size",
                    "target"))
    planned = sizes.join(stored(plan, "plan"), same(by, names))  # stored, so that its size is known
    at_last = F.coalesce(F.col("run") == F.col("last"), F.lit(False))
    inside = Window.partitionBy(*by).orderBy("place", *keys, "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    more = (planned.filter(~at_last).withColumn("more", F.coalesce(F.col("run") < F.col("last"), F.lit(False)))
            .union(planned.filter(at_last).withColumn("more", middle <= F.col("rest"))))
    copies = F.floor("rate") + F.col("more").cast("int")
    return more.select(*keys, "size", "source", "source_size", "target", "rate", copies.alias("copies"),
                       (copies * F.col("size")).alias("taken"))
