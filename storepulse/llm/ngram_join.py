"""Similarity join of documents on their word n-gram sets, with a prefix tree.

Two documents are linked when the Jaccard similarity of their sets of 5-word
shingles is at least 80 percent.  The join runs in three steps:

1. The shingles of a set are dealt to parts by hash, about three to a part.  Two
   linked sets differ in so few shingles that some parts are equal, so documents
   that share a whole part go to the same candidate group.  At exactly 80 percent a
   part is equal with probability 0.41 or more; with 48 parts the chance to miss a pair is
   below 1e-10.  Sets of up to 32 shingles use single shingles instead, by the prefix
   rule, which misses nothing.
   A group too large for one task is split again, so that only sets with a rare shingle in common stay together.
2. Each candidate group is joined in blocks of bounded size.  The sets of a
   block are put in one order and stored in a prefix tree, and each set walks the tree
   once: sets with a common beginning share the counted overlap, and a branch is left as soon as
   the shingles that remain can't reach the needed overlap, or when the walker is
   already connected with everything below.
3. The links found are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import connected_components
from storepulse.llm.text_scan import chunks, list_column, mix, scan_words, shingle_sets, text_buffers
from storepulse.llm.work_tables import few, free, stored
from storepulse.session import ship_package

PARTS = 48  # signatures of a set
FEW = 32  # shingles up to which single shingles are the signatures
BLOCK = 1 << 21  # shingles joined in one task, about
BUCKETS = 1 << 20  # in which shingles are counted to tell rare ones
PIVOTS = 64  # sets of a large group that all its blocks share


def _sets(column: pa.Array, size: int) -> list[np.ndarray]:
    return shingle_sets(scan_words(*text_buffers(column)), size)


def _set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for a whole set, whatever its order."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one when their similarity reaches ``percent``.

    ``shingles`` are distinct hashes in rising order.
    """
    n, found = len(shingles), []
    if n * percent <= FEW * 100:
        found.append(shingles[: n - -(-n * percent // 100) + 1])
    if n > FEW:
        # A set close to the next power of two also uses the finer parts of a slightly larger partner.
        for bits in sorted({int(n / 2).bit_length() - 1, int(n * 100 / percent / 2).bit_length() - 1}):
            for again in range(max(1, PARTS >> bits)):
                codes = np.sort(mix(shingles + np.uint64(again))) if again else shingles
                part = codes >> np.uint64(64 - bits)
                end = int(np.searchsorted(part, PARTS)) if PARTS >> bits == 0 else n
                if end:
                    part = part[:end]
                    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
                    whole = np.add.reduceat(mix(codes[:end]), starts)
                    found.append(mix(whole + part[starts] + np.uint64((bits << 40) + (again << 32))))
    return np.concatenate(found)


def _signed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = _sets(part.column("text"), size)
                keys = pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())
                signed = [signatures(s, percent).view(np.int64) if len(s) else s.view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), keys, list_column(signed, pa.int64())],
                    ["doc_id", "n_shingles", "set_key", "signatures"],
                )

    return run


def _whole_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets, wanted = _sets(part.column("text"), size), part.column("set_key").to_pylist()
                # Another row may repeat the doc_id with a different text.
                right = [i for i, (s, key) in enumerate(zip(sets, wanted)) if len(s) and _set_key(s) == key]
                part = part.take(pa.array(right, pa.int64()))
                shingles = pa.array([sets[i].tobytes() for i in right], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("grp"), part.column("set_key"), part.column("blocks"), shingles], ["grp", "set_key", "blocks", "shingles"])

    return run


class _Node:
    """A run of shingles that all sets below share, the sets that end with it, and the sizes below."""

    __slots__ = ("run", "next", "ends", "low", "high", "group")

    def __init__(self, run, size, group):
        self.run, self.next, self.ends, self.low, self.high, self.group = run, {}, [], size, size, group


def linked_sets(sets: list[np.ndarray], percent: int, group: list[int], asks: list[bool] | None = None) -> list[int]:
    """Group the sets whose similarity reaches ``percent``, directly or over others.

    ``sets`` hold distinct numbers; ``group`` gives groups already known, as the
    index of one member each.  Sets for which ``asks`` is false are not compared with each other.
    Returns the final groups in the same form.
    """
    group = list(group)

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    codes, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(codes), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(codes))  # common ones first: more of the tree is shared
    bounds = np.cumsum([0, *map(len, sets)])
    ordered = [np.sort(rank[at[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
    mine = np.zeros(len(codes), bool)
    ends = np.zeros(len(codes), bool)  # the rarest shingles of all sets in the tree
    top: dict[int, _Node] = {}
    asks = asks or [True] * len(sets)
    for i in sorted(range(len(sets)), key=asks.__getitem__):
        numbers = ordered[i]
        n = len(numbers)
        mine[numbers] = True
        # Two similar sets share one of the last shingles of both, as many as each can lack and one more.
        rare = numbers[-(n - -(-n * percent // 100) + 1) :]
        stack = [(node, 0, 0) for node in top.values()] if asks[i] and ends[rare].any() else []
        while stack:
            node, overlap, depth = stack.pop()
            if node.group >= 0 and root(node.group) == root(i):
                continue
            # Sets of sizes n and m need an overlap of percent * (n + m) / (100 + percent).
            if (100 + percent) * n < percent * (n + node.low):
                continue
            overlap += int(np.count_nonzero(mine[node.run]))
            depth += len(node.run)
            if (100 + percent) * (overlap + node.high - depth) < percent * (n + node.high):
                continue
            if node.ends and (100 + percent) * overlap >= percent * (n + depth):
                for j in node.ends:
                    group[root(j)] = root(i)
            stack.extend((below, overlap, depth) for below in node.next.values())
        mine[numbers] = False
        ends[rare] = True
        _insert(top, numbers, i, root)
    return [root(i) for i in range(len(sets))]


def _insert(level: dict[int, _Node], numbers: np.ndarray, i: int, root) -> None:
    pos, n = 0, len(numbers)
    while True:
        node = level.get(int(numbers[pos]))
        if node is None:
            level[int(numbers[pos])] = node = _Node(numbers[pos:], n, i)
            node.ends.append(i)
            return
        k = min(len(node.run), n - pos)
        differs = np.flatnonzero(node.run[:k] != numbers[pos : pos + k])
        same = int(differs[0]) if len(differs) else k
        if same < len(node.run):  # split the run where the sets part
            upper = _Node(node.run[:same], node.low, node.group)
            upper.high = node.high
            node.run = node.run[same:]
            upper.next[int(node.run[0])] = node
            level[int(upper.run[0])] = node = upper
        node.low, node.high = min(node.low, n), max(node.high, n)
        if node.group >= 0 and root(node.group) != root(i):
            node.group = -1  # more than one group below
        pos += same
        if pos == n:
            node.ends.append(i)
            return
        level = node.next


def _join_block(percent: int):
    def run(table: pa.Table) -> pa.Table:
        keys, known = table.column("set_key").to_pylist(), table.column("known").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        first: dict[int, int] = {}
        groups = linked_sets(sets, percent, [first.setdefault(k, i) for i, k in enumerate(known)], table.column("asks").to_pylist())
        return pa.table({"a": pa.array(keys, pa.int64()), "b": pa.array([keys[g] for g in groups], pa.int64())})

    return run


def _joined(rows: DataFrame, percent: int, *by: str) -> DataFrame:
    return rows.select(*by, "set_key", "known", "asks", "shingles").groupBy(*by).applyInArrow(_join_block(percent), "a long, b long").where("a <> b")


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        data, _ = text_buffers(batch.column("shingles"))
        total += np.bincount((data.view(np.uint64) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    there = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])


def _rarest(counts: np.ndarray, percent: int):
    """For each set, as many of its rarest shingles as a similar set can lack, and one more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for raw in batch.column("shingles"):
                shingles = np.frombuffer(raw.as_buffer(), np.uint64)
                order = np.lexsort((shingles, counts[(shingles % np.uint64(BUCKETS)).astype(np.int64)]))
                found.append(shingles[order[: len(shingles) - -(-len(shingles) * percent // 100) + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("grp"), batch.column("set_key"), list_column(found, pa.int64())], ["grp", "set_key", "rarest"])

    return run


def split_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Split groups that are held together by text that many documents share.

    Shingles get one order for all sets, rare ones first.  Similar sets share one of the first, as many as either can lack and
    one more, so only sets that do stay together; those that share none are left out.  Shingles are counted by hash in
    a fixed number of buckets, which changes the order but not that rule.
    """
    counted = sets.select("shingles").mapInArrow(_count_shingles, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    rarest = sets.select("grp", "set_key", "shingles").mapInArrow(_rarest(counts, percent), "grp long, set_key long, rarest array<long>")
    rarest = stored(rarest.select("grp", "set_key", F.explode("rarest").alias("shingle")), "rarest-shingles")
    met = rarest.groupBy("grp", "shingle").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high").drop("high")
    parts = connected_components(rarest.join(met, ["grp", "shingle"]).where("set_key <> low").select(F.col("set_key").alias("a"), F.col("low").alias("b")))
    free(rarest)
    split = sets.drop("grp", "blocks").join(parts, sets.set_key == parts.node).drop("node").withColumnRenamed("component", "grp")
    sizes = split.groupBy("grp").agg(F.ceil(F.sum(F.length("shingles") / 8) / BLOCK).cast("int").alias("blocks"))
    return split.join(sizes, "grp").select("grp", "set_key", "blocks", "shingles")


def similarity_links(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Links (a, b) that connect all sets of ``sets`` (grp, set_key, blocks, shingles) that are similar within a group.

    Not every similar pair is returned, but enough pairs to connect all that are
    similar.  ``sets`` is read several times.  Groups of several ``blocks`` are dealt to them, and the blocks share some
    pivot sets.  After that, the sets outside the largest connected part meet every
    block, so that no link is lost.
    """
    sets = sets.withColumn("known", F.col("set_key")).withColumn("asks", F.lit(True))
    block = F.pmod(F.xxhash64("set_key", F.lit("block")), F.col("blocks")).cast("int")
    sets = sets.withColumn("block", block)
    large = sets.where("blocks > 1")
    nth = F.expr("row_number() OVER (PARTITION BY grp ORDER BY set_key)")
    pivots = large.select("grp", "set_key", "blocks").withColumn("nth", nth).where(F.col("nth") <= PIVOTS).select("grp", "set_key")
    shared = large.join(pivots, ["grp", "set_key"]).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    shared = shared.where("other <> block").withColumn("block", F.col("other").cast("int")).drop("other")
    links = stored(_joined(sets.unionByName(shared), percent, "grp", "block"), "links-in-blocks")
    if large.isEmpty():
        return links
    parts = connected_components(links)
    large = large.join(parts, large.set_key == parts.node, "left").withColumn("known", F.coalesce("component", "set_key")).drop("node", "component")
    largest = large.groupBy("grp", "known").agg(F.count("*").alias("n")).groupBy("grp").agg(F.max_by("known", F.struct("n", "known")).alias("main"))
    large = stored(large.join(largest, "grp").withColumn("outside", F.col("known") != F.col("main")), "large-groups")
    outside = large.where("outside").groupBy("grp").agg(F.ceil(F.sum(F.length("shingles") / 8) / BLOCK).cast("int").alias("rounds"))
    turn = F.pmod(F.xxhash64("set_key", F.lit("turn")), F.col("rounds")).cast("int")
    inner = large.join(outside, "grp").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)))
    inner = inner.withColumn("asks", F.col("outside") & (F.col("turn") == turn))
    outer = large.where("outside").join(outside, "grp").withColumn("turn", turn).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    outer = outer.where("other <> block").withColumn("block", F.col("other").cast("int")).drop("other")
    # A set outside that belongs to the block and meets it in its own turn is there once already.
    return links.union(_joined(inner.unionByName(outer), percent, "grp", "block", "turn"))


def ngram_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents of ``docs`` (doc_id, text) whose word n-gram sets are similar.

    Words are runs of non-blank characters with A-Z lower-cased; a text with fewer
    than ``size`` words has its whole sequence as its one n-gram.  Returns one row
    per input row: ``doc_id, n_shingles, component_id``, where component_id is the
    smallest doc_id reachable over links, the row's own included.

    Null, empty and blank texts have no n-grams and link with nothing.  A null
    doc_id links with nothing and has a null component_id.  Rows that repeat a
    doc_id are treated one by one.  An empty table gives an empty result.
    """
    if percent < 80:
        raise ValueError("the signatures are made for similarities of 80 percent and more")
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = docs.mapInArrow(_signed(size, percent), "doc_id long, n_shingles long, set_key long, signatures array<long>")
    signed = stored(signed, "signed-sets")
    sets = stored(signed.drop("signatures"), "set-keys")

    linkable = sets.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    rows = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL").select("set_key", F.explode("signatures").alias("signature"))
    met = rows.groupBy("signature").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high").drop("high")
    groups = connected_components(rows.join(met, "signature").where("set_key <> low").select(F.col("set_key").alias("a"), F.col("low").alias("b")))
    free(signed)
    groups = groups.select(F.col("node").alias("set_key"), F.col("component").alias("grp"))

    # One document of each candidate set is read again for its whole set.
    chosen = linkable.select("doc_id", "set_key", "n_shingles").join(groups, "set_key").groupBy("set_key", "grp", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    chosen = stored(chosen, "candidates")
    sizes = chosen.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    whole = docs.join(few(chosen.join(sizes, "grp").drop("n_shingles")), "doc_id").select("text", "grp", "set_key", "blocks")
    whole = stored(whole.mapInArrow(_whole_sets(size), "grp long, set_key long, blocks int, shingles binary"), "whole-sets")
    if not whole.where("blocks > 1").isEmpty():
        unsplit = whole
        whole = stored(whole.where("blocks = 1").union(split_groups(whole.where("blocks > 1"), percent)), "split-sets")
        free(unsplit)
    links = similarity_links(whole, percent)

    parts = connected_components(links).withColumnRenamed("node", "set_key")
    own = F.coalesce("set_key", F.xxhash64("doc_id", F.lit("no words")))
    placed = sets.withColumn("set_key", F.when(F.col("doc_id").isNotNull(), own).otherwise(F.xxhash64(F.monotonically_increasing_id())))
    placed = placed.join(parts, "set_key", "left").withColumn("part", F.coalesce("component", "set_key"))
    low = placed.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    result = placed.join(low, "part").select("doc_id", "n_shingles", "component_id")
    return result.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
