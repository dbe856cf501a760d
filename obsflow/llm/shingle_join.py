"""Join documents whose word shingles overlap, by adaptive multi-match prefixes.

All shingles have one order, rare ones first.  Two sets that overlap enough
share a shingle among their first ones, their prefixes; with prefixes longer by
m - 1 they share m.  A document gets a longer prefix the more candidates its
shingles are estimated to bring, and is only compared with documents that share
correspondingly many prefix shingles.

Documents with equal sets form one class and are compared as one.  Candidates
that meet at a prefix shingle gather in the cell of the smallest class there.
A large cell is dealt to many tasks: first every part is compared within itself
and with a few pivots, which joins most of a group of copies; then only those
that stayed apart from the cell's main group meet all other parts.  No link
between documents of different components is skipped, so components are exact.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.shingles import shingle_sets
from obsflow.llm.text import bound_batches, slices
from obsflow.operators.graph import components
from obsflow.session import stored

#: Counters of shingle frequency, in so many parts.  Shingles that share a
#: counter only share a rank, so their number affects speed and not results.
COUNTERS, COUNTER_PARTS = 1 << 20, 16
#: Classes that a cell holds before it is dealt to several tasks, and its pivots.
PART, PIVOTS = 128, 4
#: A document of n shingles must share 1 + n // STEP prefix shingles, or up to three times as many more.
STEP = 16


def _texts(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            texts = pc.fill_null(part.column("text"), "").to_pylist()
            yield part, texts


def class_of(data: bytes) -> int:
    """The number that stands for a set of shingles, given as bytes."""
    return xxhash.xxh3_64_intdigest(data) >> 1


def survey(docs: DataFrame, width: int) -> DataFrame:
    """One row per document (id, n, class) and, per task, rows of shingle counts (part, counts)."""

    def run(batches):
        counts = np.zeros(COUNTERS, np.uint32)
        for part, texts in _texts(batches):
            ids, sizes, keys = part.column("id").to_pylist(), [], []
            for i, shingles in zip(ids, shingle_sets(texts, width)):
                np.add.at(counts, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
                sizes.append(len(shingles))
                keys.append(class_of(shingles.tobytes() or f"none {i}".encode()))
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids, pa.int64()), "n": pa.array(sizes, pa.int64()), "class": pa.array(keys, pa.int64()),
                "part": pa.nulls(len(ids), pa.int32()), "counts": pa.nulls(len(ids), pa.binary())})
        if counts.any():
            parts = [zlib.compress(c.tobytes(), 1) for c in np.split(counts, COUNTER_PARTS)]
            yield pa.RecordBatch.from_pydict({
                "id": pa.nulls(COUNTER_PARTS, pa.int64()), "n": pa.nulls(COUNTER_PARTS, pa.int64()),
                "class": pa.nulls(COUNTER_PARTS, pa.int64()),
                "part": pa.array(range(COUNTER_PARTS), pa.int32()), "counts": pa.array(parts, pa.binary())})

    return docs.mapInArrow(run, "id long, n long, class long, part int, counts binary")


def frequency_levels(surveyed: DataFrame) -> np.ndarray:
    """How much each counter exceeds the mean, as a power of two; one byte per counter."""

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS // COUNTER_PARTS)
        for counts in group["counts"]:
            total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
        level = np.log2(np.maximum(total / max(total.mean() * 2, 1), 1)).astype(np.uint8)
        return pa.table({"part": pa.array([group["part"][0].as_py()], pa.int32()), "level": pa.array([level.tobytes()])})

    rows = (surveyed.filter("part is not null").select("part", "counts").groupBy("part")
            .applyInArrow(add, "part int, level binary").collect())
    levels = b"".join(bytes(row["level"]) for row in sorted(rows, key=lambda r: r["part"]))
    return np.frombuffer(levels or bytes(COUNTERS), np.uint8)


def ordered(shingles: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """A set in the common order, the length of its prefix, and how many of
    those shingles a partner must share."""
    n = len(shingles)
    level = levels[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
    order = np.argsort(level, kind="stable")  # by level, then hash
    least = n - -(-percent * n // 100)
    cost = np.exp2(np.sort(level)[: least + 1].astype(float)).mean()
    matches = 1 + n // STEP * (1 if cost < 2 else 2 if cost < 8 else 3)
    return shingles[order], min(n, least + matches), matches


def _forest(rows: pa.Table, percent: int) -> pa.Table:
    """Links that join the classes of a cell, leaving out those already joined."""
    keys, groups = rows["class"].to_numpy(), rows["component"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]]
    prefixes = [s[:reach] for s, reach in zip(sets, rows["reach"].to_pylist())]
    matches, sizes = rows["matches"].to_numpy(), np.array([len(s) for s in sets])
    n = len(keys)
    _, at, count = np.unique(np.concatenate(prefixes), return_inverse=True, return_counts=True)
    doc = np.repeat(np.arange(n), [len(p) for p in prefixes])
    column = np.cumsum(count > 1) - 1
    often = count[at] > 1
    shared = np.zeros((n, n), np.float32)
    wide = int(column[-1]) + 1
    for start in range(0, wide, 8192):  # a bounded part of the incidence matrix at a time
        some = often & (column[at] >= start) & (column[at] < start + 8192)
        table = np.zeros((n, min(8192, wide - start)), np.float32)
        table[doc[some], column[at[some]] - start] = 1
        shared += table @ table.T
    near = shared >= np.minimum(matches[:, None], matches)
    near &= 100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes)
    near &= groups[:, None] != groups
    a, b = np.nonzero(np.triu(near, 1))
    label = groups.copy()
    links = []
    for i, j in zip(*(x[np.argsort(-shared[a, b], kind="stable")].tolist() for x in (a, b))):
        if label[i] != label[j]:
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                links.append((keys[i], keys[j]))
                label[label == label[j]] = label[i]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _members(met: DataFrame, percent: int) -> DataFrame:
    """(cell, class, members): the classes that each cell must compare.

    ``met`` has the prefix shingles that a class shares in each cell.  Partners
    have at least ``percent`` of its size, so they ask for ``fewest`` shared
    shingles or more in all.  Cells that together hold less than half of that
    can be left out on both sides, and a shared cell still remains.
    """
    fewest = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / STEP)
    smallest_first = Window.partitionBy("class").orderBy("shared", "cell")
    band = F.floor(F.log("n") / float(np.log(100 / percent))).cast("int")
    kept = (met.withColumn("so_far", F.sum("shared").over(smallest_first))
            .withColumn("all", F.sum("shared").over(Window.partitionBy("class")))
            .filter((F.col("all") >= fewest) & (2 * F.col("so_far") >= fewest))
            .select("cell", "class", band.alias("band")))
    # Partners are in the same band of sizes or in the next one.
    near = (kept.groupBy("cell", "band").count()
            .withColumn("band", F.explode(F.array(*(F.col("band") + i for i in (-1, 0, 1)))))
            .groupBy("cell", "band").agg(F.sum("count").alias("near")).filter("near > 1"))
    kept = kept.join(near, ["cell", "band"])
    return kept.join(kept.groupBy("cell").agg(F.count("*").alias("members")), "cell").select("cell", "class", "members")


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every document.

    Documents link when their shingle sets share at least ``percent`` per cent
    of their union; ``component_id`` is the smallest key reachable by links.
    Null and empty texts, and texts without words, have no shingles and no
    links.  Shingles are compared by 64-bit hashes.  Rows may repeat a key, with
    the same text or another: each row is placed by its own text.  A row without
    a key joins the documents with equal sets, and no others.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    surveyed = stored(survey(texts, width), "shingles")
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(surveyed))
    # A class is read from the row of its smallest key, or rows if the key repeats.
    classes = stored(surveyed.filter("n > 0 and id is not null").groupBy("class", "id").agg(F.count("*").alias("rows"))
                     .groupBy("class").agg(F.min(F.struct("id", "rows")).alias("first")).select("class", "first.*"),
                     "classes")

    def post(batches):
        for _, rows in _texts(batches):
            found = {shingles.tobytes(): shingles for shingles in shingle_sets(rows, width) if len(shingles)}
            prefixes = [s[:reach] for s, reach, _ in (ordered(s, levels.value, percent) for s in found.values())]
            sizes = [len(p) for p in prefixes]
            keys = np.array([class_of(data) for data in found], np.int64)
            yield pa.RecordBatch.from_pydict({
                "token": np.concatenate([np.empty(0, np.uint64), *prefixes]).view(np.int64), "class": np.repeat(keys, sizes),
                "n": np.repeat(np.array([len(s) for s in found.values()], np.int32), sizes)})

    # Which classes meet at a prefix shingle, by the smallest class there.
    at_token = Window.partitionBy("token")
    met = (texts.mapInArrow(post, "token long, class long, n int")
           .withColumns({"cell": F.min("class").over(at_token), "last": F.max("class").over(at_token)})
           .filter("cell < last").groupBy("cell", "class").agg(F.count("*").alias("shared"), F.first("n").alias("n")))
    met = stored(met, "cells")
    members = stored(_members(met, percent), "members")

    def build(batches):
        for part, rows in _texts(batches):
            # Another text under the same key belongs to another class.
            made = [(c, n, *ordered(s, levels.value, percent)) for c, n, s in
                    zip(part.column("class").to_pylist(), part.column("rows").to_pylist(), shingle_sets(rows, width))
                    if class_of(s.tobytes()) == c]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c for c, *_ in made], pa.int64()), pa.array([n for _, n, *_ in made], pa.int64()),
                 pa.array([s.tobytes() for _, _, s, _, _ in made], pa.binary()),
                 pa.array([r for *_, r, _ in made], pa.int32()), pa.array([m for *_, m in made], pa.int32())],
                names=["class", "rows", "shingles", "reach", "matches"])

    wanted = classes.join(members.select("class").distinct(), "class").select("class", "id", "rows")
    sets = stored(texts.join(wanted, "id").select("class", "rows", "text")
                  .mapInArrow(build, "class long, rows long, shingles binary, reach int, matches int"), "sets")
    sets = sets.filter("rows = 1").union(sets.filter("rows > 1").dropDuplicates(["class"])).drop("rows")

    def compare(dealt: DataFrame) -> DataFrame:
        """Links found among rows of (cell, one, two, class, component)."""
        return (dealt.join(sets, "class").groupBy("cell", "one", "two")
                .applyInArrow(lambda rows: _forest(rows, percent), "a long, b long"))

    parts = F.ceil(F.col("members") / PART).cast("int")
    dealt = members.select("cell", "class", F.col("class").alias("component"), parts.alias("parts"),
                           F.pmod(F.xxhash64("class", "cell"), parts).cast("int").alias("one"))
    large = dealt.filter("parts > 1")
    pivots = (large.groupBy("cell", "parts").agg(F.slice(F.array_sort(F.collect_set(
        F.when(F.pmod(F.xxhash64("class"), F.col("parts") * max(1, PART // 16)) == 0, F.col("class")))), 1, PIVOTS).alias("pivot"))
        .select("cell", "parts", F.explode("pivot").alias("class"))
        .withColumn("one", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    first = dealt.select("cell", "one", "class").union(pivots.select("cell", "one", "class")).distinct()
    links = stored(compare(first.withColumns({"two": F.lit(-1), "component": F.col("class")})), "links")

    # In large cells, those outside the main group meet every part.
    groups = stored(components(links), "groups")
    placed = stored(large.drop("component").join(groups.withColumnRenamed("node", "class"), "class", "left")
                    .withColumn("component", F.coalesce("component", "class")), "placed")
    main = (placed.groupBy("cell", "component").count().groupBy("cell")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("all"),
                 F.max("count").alias("most")))
    placed = placed.join(main, "cell").withColumn("others", F.ceil((F.col("all") - F.col("most")) / PART).cast("int"))
    apart = (placed.filter("component != main")
             .withColumn("two", F.pmod(F.xxhash64("cell", "class"), F.col("others")).cast("int"))
             .withColumn("one", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    every = placed.filter("others > 0").withColumn("two", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    names = ["cell", "one", "two", "class", "component"]
    rest = compare(apart.select(names).union(every.select(names)).distinct())
    groups = components(links.union(rest))

    roots = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    least = roots.groupBy("component").agg(F.min("id").alias("root"))
    roots = roots.join(least, "component").select("class", "root")
    return (surveyed.filter("part is null").join(roots, "class", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")))
