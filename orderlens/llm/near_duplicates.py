"""Near-duplicate documents by one-permutation MinHash.

Each document's set of word shingles is hashed once and split over ``BINS``
ranges; the least hash of every range is its sketch.  Empty ranges copy from a
range that a fixed random order picks (optimal densification), so short texts
get whole sketches too.  Runs of ``ROWS`` ranges make the buckets that similar
documents share.

A bucket never emits all its pairs.  A few of its members are hubs that the others
are paired with: those that meet most other documents in all their buckets.  The
original of a group of edited copies is such a one, and the hub of nearly all their
buckets, so that each copy is paired with few others and most of the group is joined at once.  Pairs whose sketches rule out a link are dropped, and all others are
compared on their full shingle sets.  Where the other members of a bucket still
belong to several groups, they are compared with each other inside the tasks, which
emit only links, so that a document linked with a single other one is found as well.
Documents with equal sets are merged first: the nodes of the graph are different
sets, named by their hash.

Tables that grow with the corpus are joined by sorting and never broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.columns import mix, running, split_words, string_hashes, text_blocks
from orderlens.llm.scratch import Scratch

#: 32 bands of 5 ranges: two documents of similarity 0.8 share none with probability 3e-6.
ROWS, BANDS = 5, 32
BINS = ROWS * BANDS
#: Hubs of a bucket.
HUBS = 1
#: Shingles in a slice of a bucket, which bounds a worker's memory, and sets that are compared with all others at once.
SLICE, ASKED = 1_000_000, 32
#: Sets of this size or more need this many equal ranges: five standard deviations below a similarity of 0.8.
SKETCHED, EQUAL = 25, 98


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, A-Z in lower case.

    A text with fewer words is a single run; a text without words has none.
    """
    words, starts = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    codes = mix(string_hashes(coded.dictionary))[np.asarray(coded.indices)]
    step = np.uint64(0x9E3779B97F4A7C15)
    runs = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for i in range(size):
        runs = runs * step + codes[i:len(runs) + i]
    runs = mix(runs)
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for code in codes[a:b]:
                short = short * step + code
            sets.append(mix(short))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def set_names(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    return np.array([xxhash.xxh3_64_intdigest(x.tobytes()) for x in sets], np.uint64).view(np.int64)


def _probes() -> tuple[np.ndarray, np.ndarray]:
    """For each range, where its search for a full one begins and the step that visits them all."""
    rng = np.random.default_rng(20)
    steps = np.array([s for s in range(1, BINS) if np.gcd(s, BINS) == 1])
    return rng.integers(0, BINS, BINS), rng.choice(steps, BINS)


def sketch_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``BANDS`` bucket keys, and the last byte of each range's least hash, for each non-empty set."""
    least = np.zeros((len(sets), BINS), np.uint64)
    full = np.zeros((len(sets), BINS), bool)
    for i, hashes in enumerate(sets):
        bins = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(bins.astype(np.int64), prepend=-1))
        at = bins[first].astype(np.int64)
        least[i, at], full[i, at] = hashes[first], True
    begin, step = _probes()
    row, col = np.nonzero(~full)
    for attempt in range(BINS):
        if not len(row):
            break
        source = (begin[col] + attempt * step[col]) % BINS
        found = full[row, source]
        least[row[found], col[found]] = least[row[found], source[found]]
        row, col = row[~found], col[~found]
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sets), BANDS)).copy()
    for i in range(ROWS):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + least[:, i::ROWS]
    return mix(keys), least.astype(np.uint8)


def _sketch(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = shingle_sets(block["text"], size)
            some = np.array([len(x) > 0 for x in sets])
            keys, marks = sketch_sets([x for x in sets if len(x)])
            yield pa.record_batch({
                "doc_id": block["doc_id"], "n_shingles": np.array([len(x) for x in sets], np.int64),
                "node": set_names(sets),
                "buckets": pa.ListArray.from_arrays(pa.array(running(some * BANDS), pa.int32()), pa.array(keys.view(np.int64).ravel())),
                "marks": pa.ListArray.from_arrays(pa.array(running(some * BINS), pa.int32()), pa.array(marks.view(np.int8).ravel()))})
    return sketch


def _sets(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = shingle_sets(block["text"], size)
            ends = running(np.array([len(x) for x in sets]))
            yield pa.record_batch({"node": set_names(sets), "shingles": pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))})
    return sets_of


def components(scratch: Scratch, links: DataFrame, name: str) -> DataFrame:
    """A common node for all nodes that ``links`` (a, b) connect: node, component.

    Every round moves each node to the least node within two steps and keeps
    only the links between different ones, so even long chains end in few rounds.
    """
    labels = None
    for step in count(1):
        ends = links.select("a", "b").union(links.select("b", "a"))
        near = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("at"))
        moved = scratch.keep(f"{name}-moved-{step}", near.join(near.select(F.col("node").alias("at"), F.col("at").alias("to")), "at").select("node", "to"))
        labels = (moved.withColumnRenamed("to", "component") if labels is None else
                  labels.join(moved.withColumnRenamed("node", "component"), "component", "left")
                        .select("node", F.coalesce("to", "component").alias("component")))
        links = scratch.keep(f"{name}-links-{step}", links.join(moved.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                             .join(moved.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
                             .where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
        if links.isEmpty():
            return labels


def _hubs(members: DataFrame, hubs: int) -> DataFrame:
    """Up to ``hubs`` members of each bucket, those that meet most others: bucket, hub, hub_shingles and hub_component."""
    half = F.pmod(F.xxhash64("node"), F.lit(hubs))
    return (members.groupBy("bucket", half).agg(F.max(F.struct("met", "node", "n_shingles", "component")).alias("hub"))
                   .select("bucket", F.col("hub.node").alias("hub"), F.col("hub.n_shingles").alias("hub_shingles"), F.col("hub.component").alias("hub_component")))


def _candidates(members: DataFrame, nodes: DataFrame, hubs: int, percent: int) -> DataFrame:
    """Pairs (node, hub) in a bucket that belong to different components and whose sizes and sketches allow a link.

    ``members`` has bucket, node, n_shingles, met and component; each bucket has up to ``hubs`` hubs.
    """
    mixed = members.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("bucket")
    members = members.join(mixed.hint("merge"), "bucket")
    chosen = _hubs(members, hubs)
    close = 100 * F.least("n_shingles", "hub_shingles") >= percent * F.greatest("n_shingles", "hub_shingles")
    pairs = (members.join(chosen.hint("merge"), "bucket").where((F.col("component") != F.col("hub_component")) & close)
                    .select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub"), F.least("n_shingles", "hub_shingles").alias("least")).distinct())
    marks = nodes.select("node", "marks").hint("merge")
    equal = F.aggregate(F.zip_with("marks", "hub_marks", lambda a, b: (a == b).cast("int")), F.lit(0), lambda a, b: a + b)
    return (pairs.join(marks, "node").join(marks.select(F.col("node").alias("hub"), F.col("marks").alias("hub_marks")), "hub")
                 .where((F.col("least") < SKETCHED) | (80 * equal >= EQUAL * percent)).select("node", "hub"))


def _confirm(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (node, hub) whose full shingle ``sets`` are similar enough, as links (a, b)."""
    hubs = pairs.select(F.col("hub").alias("node")).distinct().hint("merge")
    hub_sets = sets.join(hubs, "node", "left_semi").select(F.col("node").alias("hub"), F.col("shingles").alias("hub_set"))
    shared = F.size(F.array_intersect("shingles", "hub_set"))
    return (pairs.join(sets.hint("merge"), "node").join(hub_sets.hint("merge"), "hub")
                 .where(100 * shared >= percent * (F.size("shingles") + F.size("hub_set") - shared))
                 .select(F.col("node").alias("a"), F.col("hub").alias("b")))


def link_sets(nodes: np.ndarray, groups: np.ndarray, shingles: np.ndarray, starts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all ``groups`` of ``nodes`` between which a pair of sets is similar enough.

    Each set is compared with all others, those made of the commonest shingles first:
    an original thus joins its copies before these are compared with each other.  Sets
    that have joined one group, the largest after the first step, need not be: all sets
    outside it are compared with them.
    """
    codes = np.unique(shingles, return_inverse=True)[1]
    sizes, common = np.diff(starts), np.bincount(codes)
    groups, links, home = np.unique(groups, return_inverse=True)[1], [], None
    waiting = np.argsort(-np.add.reduceat(common[codes], starts[:-1]) / sizes, kind="stable")
    while len(waiting):
        asked, waiting = waiting[:ASKED], waiting[ASKED:]
        held = np.zeros((len(common), len(asked)), np.uint8)
        for i, row in enumerate(asked):
            held[codes[starts[row]:starts[row + 1]], i] = 1
        shared = np.add.reduceat(held[codes], starts[:-1], axis=0, dtype=np.int32)
        near = 100 * shared >= percent * (sizes[:, None] + sizes[asked] - shared)
        for i, row in enumerate(asked):
            for other in np.flatnonzero(near[:, i] & (groups != groups[row])):
                if groups[other] != groups[row]:
                    links.append((int(nodes[row]), int(nodes[other])))
                    groups[groups == groups[other]] = groups[row]
        if home is None:
            home = np.flatnonzero(groups == np.bincount(groups).argmax())[0]
        waiting = waiting[groups[waiting] != groups[home]]
    return links


def _link_rest(members: DataFrame, sets: DataFrame, hubs: int, percent: int) -> DataFrame:
    """Links (a, b) between members of a bucket that belong to different components and are both no hubs.

    Large buckets are dealt into slices, and every two slices are compared in a task of their own.
    """
    rest = members.join(_hubs(members, hubs).select("bucket", F.col("hub").alias("node")).hint("merge"), ["bucket", "node"], "left_anti")
    mixed = (rest.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.sum("n_shingles").alias("n"))
                 .where("a < b").select("bucket", F.ceil(F.col("n") / SLICE).cast("int").alias("slices")))
    own, other = F.pmod(F.xxhash64("node"), "slices").cast("int"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    dealt = (rest.join(mixed.hint("merge"), "bucket").select("bucket", "node", "component", "slices", own.alias("own"), other.alias("other"))
                 .where("slices = 1 or own <> other").select("bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "node", "component"))

    def link(part: pa.Table) -> pa.Table:
        lists = part["shingles"].combine_chunks()
        starts = np.asarray(lists.offsets, dtype=np.int64)
        links = link_sets(np.asarray(part["node"]), np.asarray(part["component"]), np.asarray(lists.flatten()), starts - starts[0], percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return dealt.join(sets.hint("merge"), "node").groupBy("bucket", "x", "y").applyInArrow(link, "a long, b long")


def find_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a similarity of ``percent`` or more.

    One row for each input row: doc_id, n_shingles (distinct runs of ``size``
    words), component_id (the least doc_id that links lead to, itself included)
    and kept (doc_id = component_id).  Similarity is shared shingles over all
    shingles of two documents.  Missing, empty and blank texts are linked with
    nothing and kept.  Repeated rows belong to one group and are kept or not
    together.  A row without a doc_id is only linked with equal sets, and kept
    where no row of its group has one.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    sketches = scratch.keep("sketches", docs.select("doc_id", "text").mapInArrow(
        _sketch(size), "doc_id long, n_shingles long, node long, buckets array<long>, marks array<tinyint>"))
    nodes = scratch.keep("nodes", sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"), F.first("marks").alias("marks")))

    shared = nodes.select(F.explode("buckets").alias("bucket"), "node", "n_shingles")
    several = shared.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = F.sum("n").over(Window.partitionBy("node"))
    members = scratch.keep("members", shared.join(several.hint("merge"), "bucket").select("bucket", "node", "n_shingles", met.alias("met")))
    ids = scratch.keep("ids", nodes.join(members.select("node").distinct().hint("merge"), "node", "left_semi").select("doc_id"))
    sets = scratch.keep("sets", docs.select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left_semi")
                        .mapInArrow(_sets(size), "node long, shingles array<long>"))

    pairs = scratch.keep("pairs", _candidates(members.withColumn("component", F.col("node")), nodes, HUBS, percent))
    links = scratch.keep("links-hubs", _confirm(sets, pairs, percent))
    labels = components(scratch, links, "labels-hubs")
    grouped = members.join(labels.hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    links = links.union(scratch.keep("links-rest", _link_rest(grouped, sets, HUBS, percent)))
    labels = components(scratch, links, "labels")
    scratch.drop("sets")

    group = nodes.select("node", "doc_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = group.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    group = group.join(least, "component").select("node", "component_id")
    found = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(group, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group that :func:`find_near_duplicates` finds; rows without a doc_id all stay."""
    scratch = Scratch(docs.sparkSession, "surplus")
    surplus = scratch.keep("ids", find_near_duplicates(docs).where("not kept").select("doc_id").distinct())
    return docs.join(surplus.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def linked_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of the whole ``documents`` table in ``source``, by runs of four words."""
    return find_near_duplicates(spark.read.parquet(f"{source}/documents.parquet"), size=4)
