"""Near-duplicate documents through a forest of sorted MinHash signatures.

1. Texts with the same set of word shingles form one class, and only classes go on.
2. Each class gets a signature of TREES labels. A label is a row of minimum hashes; sorted, the labels
   of one tree put similar sets next to each other, and the longer the common prefix of two labels,
   the likelier the sets are close.
3. Candidates are neighbours in a sorted order with a common prefix, and the most typical members of
   the region (the labels that share a prefix) around a label. A crowded region is split at greater
   depth, with typical members for each part, so the candidates grow with the number of labels and
   not with the square of a region's size.
4. Candidates are confirmed on the full shingle sets, likeliest partners first; a candidate within
   an already connected group needs no check. Links are joined into groups.
5. What the forest missed is found exactly: two sets that reach the similarity share one of their rarest
   shingles, so classes of different groups that share one are compared as well, unless their sizes,
   the shingle's places or a bitmap of the sets rule the similarity out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm import words as W
from feedlens.llm.components import connected_components, extended_components
from feedlens.llm.joins import join_measured
from feedlens.session import materialize

TREES, DEPTH, LEAST_DEPTH, CROWD, TYPICAL = 12, 6, 2, 16, 3
MARGIN = 35  # percentage points; sets at the similarity limit share so many fewer minimum hashes with a chance below 1e-9
BUCKETS, BITS, CELL, RUN, USUAL = 1 << 22, 256, 2000, 1 << 21, 1 << 18  # these change the work of the exact join, never its result
_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(1, 2**31, TREES * DEPTH).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, TREES * DEPTH, dtype=np.uint64).astype(np.uint32)


def _binary(rows: np.ndarray, present: np.ndarray) -> pa.Array:
    """The rows of a contiguous matrix as fixed-size binary values, null where not ``present``."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    bits = np.packbits(present, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(rows), [pa.py_buffer(bits), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: distinct shingle hashes in order, their bounds per text, and a 128-bit digest per text."""
    for data, offsets in W.slices(texts):
        data = W.LOWER[data]
        starts, ends, bounds = W.word_spans(data, offsets)
        h, to = W.shingle_hashes(W.span_hashes(data, starts, ends), bounds, size)
        for a, b in zip(to[:-1], to[1:]):
            h[a:b].sort()
        new = np.ones(len(h), bool)
        new[1:] = h[1:] != h[:-1]
        new[to[:-1][to[:-1] < len(h)]] = True
        to = np.concatenate(([0], np.cumsum(new)))[to]
        h = h[new]
        digest = np.zeros((len(to) - 1, 2), np.uint64)
        for k, values in enumerate((h, W.mix(h))):
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
            digest[:, k] = W.mix(total[to[1:]] - total[to[:-1]])
        yield h, to, digest


def shingle_digest(text: Column, size: int, labels: bool) -> Column:
    """Struct of ``n_shingles``, ``digest`` of the set (null for an empty one) and, if asked for, all tree labels."""
    names = ["n_shingles", "digest", "labels"][: 2 + labels]
    kinds = [T.LongType(), T.BinaryType(), T.BinaryType()]

    @F.arrow_udf(T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)]))
    def digests(texts: pa.Array) -> pa.Array:
        counts, digest, label = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.uint64)], [np.zeros((0, TREES * DEPTH), ">u4")]
        for h, to, d in _sets(texts, size):
            n = np.diff(to)
            counts.append(n)
            digest.append(d)
            if labels:
                least, some = np.zeros((TREES * DEPTH, len(n)), ">u4"), n > 0
                if some.any():
                    low = (h >> np.uint64(32)).astype(np.uint32)
                    for k in range(len(least)):
                        least[k, some] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], to[:-1][some])
                label.append(least.T)
        counts = np.concatenate(counts)
        columns = [pa.array(counts), _binary(np.concatenate(digest), counts > 0)]
        if labels:
            columns.append(_binary(np.concatenate(label), counts > 0))
        return pa.StructArray.from_arrays(columns, names)

    return digests.asNondeterministic()(text)  # so that a filter on the result does not compute it twice


def _set_lists(texts: pa.Array, size: int) -> pa.Array:
    values, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for h, to, _ in _sets(texts, size):
        values.append(h)
        sizes.append(np.diff(to))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(values).view(np.int64)))


def region_links(tree: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidate pairs among sorted labels, and the rows that stand for the last region.

    ``labels`` has a row of DEPTH hashes for each class. Pairs are rows one or two places apart, and rows
    with TYPICAL members of their region, which carry the label that most of it share.
    """
    n = len(tree)
    same = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) * (tree[1:] == tree[:-1])
    at = np.arange(n)
    near, next_ = np.flatnonzero(same >= LEAST_DEPTH), np.flatnonzero(np.minimum(same[1:], same[:-1]) >= LEAST_DEPTH)
    left, right, last = [near, next_], [near + 1, next_ + 2], [np.arange(max(0, n - 2), n)]
    leaf = np.concatenate(([0], np.cumsum(same < DEPTH)))
    leaf_size = np.bincount(leaf)[leaf]
    open_ = np.ones(n, bool)
    for depth in range(LEAST_DEPTH, DEPTH):
        region = np.concatenate(([0], np.cumsum(same < depth)))
        begins = np.flatnonzero(np.concatenate(([True], same < depth)))
        size = np.diff(np.concatenate((begins, [n])))
        order = np.lexsort((at, -leaf_size, region))
        typical = order[begins]
        rows = np.flatnonzero(open_ & (size[region] > 2))
        for share in range(TYPICAL):
            member = typical + (leaf_size[typical] - 1) * share // (TYPICAL - 1)
            left.append(rows)
            right.append(member[region[rows]])
            last.append(member[-1:])
        open_ &= size[region] > CROWD
    return np.concatenate(left), np.concatenate(right), np.unique(np.concatenate(last))


def candidates(classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of class digests with the number of ``votes`` they had in the forest."""
    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.substring("labels", t * DEPTH * 4 + 1, F.lit(DEPTH * 4)))
    forest = classes.select("digest", "n_shingles", F.posexplode(trees).alias("tree", "label"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if carried is not None:
                batch = pa.Table.from_batches([carried, batch]).combine_chunks().to_batches()[0]
            label = np.frombuffer(b"".join(batch["label"].to_pylist()), ">u4").reshape(-1, DEPTH)
            left, right, last = region_links(batch["tree"].to_numpy(), label)
            n = batch["n_shingles"].to_numpy()
            ok = (left != right) & (np.minimum(n[left], n[right]) >= similarity * np.maximum(n[left], n[right]) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch["digest"].take(pa.array(x[ok])) for x in (left, right)], ["a", "b"])
            carried = batch.take(pa.array(last))

    key = ["tree", "label", "digest"]
    pairs = forest.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(walk, "a binary, b binary")
    return pairs.where("a != b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("votes"))


def likely(pairs: DataFrame, labels: DataFrame, similarity_pct: int) -> DataFrame:
    """The pairs without those whose minimum hashes agree far less often than the similarity makes them."""
    hashes = TREES * DEPTH
    agree = F.size(F.filter(F.sequence(F.lit(0), F.lit(hashes - 1)), lambda k: F.substring("_x", 4 * k + 1, F.lit(4)) == F.substring("_y", 4 * k + 1, F.lit(4))))
    both = pairs.join(labels.toDF("a", "_x"), "a").join(labels.toDF("b", "_y"), "b")
    return both.where(100 * agree >= (similarity_pct - MARGIN) * hashes).select(pairs.columns)


def confirmed(pairs: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """The pairs whose full sets share at least ``similarity_pct`` percent of their union."""
    both = pairs.select("a", "b").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    return both.where(100 * shared >= similarity_pct * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def shingle_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How common shingles are, as a coarse logarithm for each of BUCKETS ranges of hashes, 0 for all but the USUAL most common.

    Shingles are counted in runs of about RUN, and those that a run holds once or twice are left out.
    """

    def usual(run: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *run]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(shingles[n > 2].view(np.int64)), pa.array(n[n > 2])], ["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held = [], 0
        for batch in batches:
            for h, _, _ in _sets(batch.column(0), size):
                run.append(h)
                held += len(h)
                if held >= RUN:
                    yield usual(run)
                    run, held = [], 0
        yield usual(run)

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(USUAL)
    counts = counts.select((F.col("shingle").bitwiseAND(BUCKETS - 1)).cast("int").alias("bucket"), (4 * F.log2("n")).cast("short").alias("level")).toArrow()
    levels = np.zeros(BUCKETS, np.uint8)
    np.maximum.at(levels, counts["bucket"].to_numpy(), counts["level"].to_numpy().astype(np.uint8))
    return levels


def rare_shingles(docs: DataFrame, size: int, similarity_pct: int) -> DataFrame:
    """(id, digest, n, bits, rare) of every class: ``rare`` holds so many of its rarest shingles that any set
    which reaches the similarity has one of them among its own; ``bits`` the parity of its hashes by BITS ranges."""
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, size))
    kind = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("n", T.LongType()), T.StructField("bits", T.ArrayType(T.LongType())), T.StructField("rare", T.ArrayType(T.LongType()))])

    @F.arrow_udf(kind)
    def measure(texts: pa.Array) -> pa.Array:
        digest, counts, bits, rare, sizes = [np.zeros((0, 2), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for h, to, d in _sets(texts, size):
            n = np.diff(to)
            doc = np.repeat(np.arange(len(n)), n)
            odd = np.bincount(doc * BITS + (h >> np.uint64(56)).astype(np.int64), minlength=len(n) * BITS) & 1
            order = np.argsort(doc * 256 + levels.value[(h & np.uint64(BUCKETS - 1)).astype(np.int64)], kind="stable")
            most = np.where(n > 0, n + (-similarity_pct * n) // 100 + 1, 0)
            digest.append(d)
            counts.append(n)
            bits.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            rare.append(h[order][np.arange(len(h)) - to[doc] < most[doc]].view(np.int64))
            sizes.append(most)
        counts = np.concatenate(counts)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(rare)))
        maps = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * (BITS // 64), pa.int32()), pa.array(np.concatenate(bits)))
        return pa.StructArray.from_arrays([_binary(np.concatenate(digest), counts > 0), pa.array(counts), maps, lists], kind.names)

    measured = docs.select(measure.asNondeterministic()("text").alias("m")).select("m.*").where("n > 0").dropDuplicates(["digest"])
    return materialize(measured.select(F.xxhash64("digest").alias("id"), "*"))


def missed_pairs(classes: DataFrame, roots: DataFrame, similarity_pct: int) -> DataFrame:
    """All pairs (a, b) of ``rare_shingles`` classes in different groups that may reach the similarity.

    For each shingle the classes outside its largest group meet all classes that have it, in cells of at
    most about CELL by CELL classes, so that a common shingle is spread over many tasks.
    """
    rows = classes.select("id", "n", F.posexplode("rare").alias("at", "shingle"))
    rows = rows.withColumn("classes", F.count("*").over(Window.partitionBy("shingle"))).where("classes > 1").drop("classes")
    groups = roots.select(F.xxhash64("node").alias("id"), F.xxhash64("root").alias("root"))
    rows = materialize(rows).join(groups, "id", "left").withColumn("root", F.coalesce("root", "id")).repartition("shingle")
    shared = rows.groupBy("shingle", "root").agg(F.count("*").alias("c")).groupBy("shingle")
    shared = shared.agg(F.max(F.struct("c", "root")).alias("main"), F.sum("c").alias("c"), F.count("*").alias("groups")).where("groups > 1")
    cells = lambda n: F.ceil(n / CELL).cast("long")
    shared = shared.select("shingle", F.col("main.root").alias("main"), cells(F.col("c") - F.col("main.c")).alias("high"), cells(F.col("c")).alias("wide"))
    rows = materialize(rows.join(shared, "shingle").join(classes.select("id", "bits"), "id"))

    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    left = rows.where("root != main").withColumn("y", F.pmod("id", "high")).withColumn("x", spread(F.col("wide"))).alias("l")
    right = rows.withColumn("x", F.pmod("id", "wide")).withColumn("y", spread(F.col("high"))).alias("r")
    both = F.col("l.n") + F.col("r.n")
    differ = sum((F.bit_count(F.get("l.bits", F.lit(k)).bitwiseXOR(F.get("r.bits", F.lit(k)))) for k in range(BITS // 64)), F.lit(0))
    most = F.least(F.col("l.n") - F.col("l.at"), F.col("r.n") - F.col("r.at"))  # shingles both can share from this one on
    near = ((100 + similarity_pct) * most >= similarity_pct * both) & ((100 + similarity_pct) * (both - differ) >= 2 * similarity_pct * both)
    once = (F.col("r.root") == F.col("r.main")) | (F.col("l.id") < F.col("r.id"))
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("shingle", "x", "y")]
    pairs = left.join(right, [*same, F.col("l.root") != F.col("r.root"), once, near]).select(F.col("l.id").alias("i"), F.col("r.id").alias("j")).distinct()
    names = classes.select("id", "digest")
    return pairs.join(names.toDF("i", "a"), "i").join(names.toDF("j", "b"), "j").select("a", "b")


def duplicate_groups(docs: DataFrame, shingle: int, similarity_pct: int) -> DataFrame:
    """(digest, component_id, n_kept) for every class that has several rows or a link.

    ``component_id`` is the smallest doc_id of the group (null if none has one), ``n_kept`` the number of
    rows that carry it.
    """
    signed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), shingle_digest(F.col("text"), shingle, True).alias("s"))
    signed = materialize(signed.select("doc_id", "text_key", "s.*").where("n_shingles > 0"))
    classes = materialize(signed.groupBy("digest").agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"), F.first("labels").alias("labels")))
    labels = classes.select("digest", "labels")
    pairs = materialize(candidates(classes, similarity_pct / 100))

    hashes = F.arrow_udf(lambda t: _set_lists(t, shingle), T.ArrayType(T.LongType()))

    def both_ways(pairs: DataFrame) -> DataFrame:
        return pairs.union(pairs.select("b", "a", *pairs.columns[2:]))

    def sets_of(members: DataFrame) -> DataFrame:
        keys = classes.select("digest", "text_key").join(members, "digest", "left_semi").select("text_key")
        texts = join_measured(docs.select("text", F.xxhash64("text").alias("text_key")), keys, "text_key", "left_semi").dropDuplicates(["text_key"])
        return materialize(texts.select(shingle_digest(F.col("text"), shingle, False)["digest"].alias("digest"), hashes("text").alias("set")))

    partners = both_ways(pairs).groupBy("a").agg(F.max(F.struct("votes", "b")).alias("m"))
    best = partners.select(F.least("a", "m.b").alias("a"), F.greatest("a", "m.b").alias("b")).distinct()
    best = materialize(likely(best, labels, similarity_pct))
    sets = sets_of(both_ways(best).select(F.col("a").alias("digest")).distinct())
    links = materialize(confirmed(best, sets, similarity_pct))
    roots = connected_components(links)
    apart = pairs.join(best, ["a", "b"], "left_anti").join(roots.toDF("a", "x"), "a", "left").join(roots.toDF("b", "y"), "b", "left")
    apart = likely(apart.where("x is null or y is null or x != y"), labels, similarity_pct)
    roots = extended_components(roots, materialize(confirmed(apart, sets, similarity_pct)))
    missed = missed_pairs(rare_shingles(docs, shingle, similarity_pct), roots, similarity_pct)
    missed = materialize(likely(missed, labels, similarity_pct))
    roots = extended_components(roots, materialize(confirmed(missed, sets_of(both_ways(missed).select(F.col("a").alias("digest")).distinct()), similarity_pct)))

    groups = signed.select("digest", "doc_id").join(roots.withColumnRenamed("node", "digest"), "digest", "left")
    groups = groups.groupBy("digest", F.coalesce("root", "digest").alias("root"), "doc_id").agg(F.count("*").alias("n"))
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.sum("n").alias("rows")).where("rows > 1")
    groups = groups.join(smallest, "root")
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.sum("n").alias("n_kept"))
    return groups.select("digest", "root", "component_id").distinct().join(kept, "root").select("digest", "component_id", "n_kept")


def mark_duplicates(docs: DataFrame, shingle: int = 5, similarity_pct: int = 80, name: str = "copies") -> DataFrame:
    """Every row of ``docs`` with a struct ``name``: n_shingles, component_id, n_kept, kept.

    Words are compared without the case of A to Z. A text with fewer words than ``shingle`` has one
    shingle, its whole sequence; a null text or one without words has none and is linked with nothing.
    ``kept`` marks rows whose doc_id is the smallest of their group; rows that repeat that id are all
    marked, and ``n_kept`` tells how many. Rows without an id give way to any row with one. A column
    already called ``name`` is replaced. An empty table gives an empty table.
    """
    groups = duplicate_groups(docs, shingle, similarity_pct).withColumnRenamed("digest", "_digest").select("_digest", F.struct("component_id", "n_kept").alias("_group"))
    marked = docs.withColumn(name, shingle_digest(F.col("text"), shingle, False))
    joined = join_measured(marked, groups, F.col(f"{name}.digest") == F.col("_digest"), "left")
    own = F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("_group.component_id"))
    return joined.withColumn(
        name,
        F.struct(
            F.col(f"{name}.n_shingles").alias("n_shingles"), own.alias("component_id"),
            F.coalesce("_group.n_kept", F.lit(1)).alias("n_kept"), F.col("doc_id").eqNullSafe(own).alias("kept"),
        ),
    ).drop("_digest", "_group")


def keep_one_of_each(docs: DataFrame, shingle: int = 5, similarity_pct: int = 80) -> DataFrame:
    """The rows of ``docs`` with exactly one left of each group of near-duplicates, that with the smallest id.

    Where several rows of a group carry that id, one of them is left. Rows without words are all kept.
    """
    kept = mark_duplicates(docs, shingle, similarity_pct).where("copies.kept")
    alone, tied = kept.where("copies.n_kept = 1"), kept.where("copies.n_kept > 1")
    return alone.union(tied.dropDuplicates(["doc_id"])).drop("copies")


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return mark_duplicates(docs, 3, 85).select("doc_id", "copies.n_shingles", "copies.component_id", "copies.kept")
