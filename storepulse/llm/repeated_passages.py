"""Remove passages that an earlier document has already, byte by byte.

A byte goes when a 50-byte string that covers it also starts in a document with a smaller doc_id.

1. Of the 20-byte strings in every 50 bytes the one with the smallest hash is its anchor.  Equal
   50-byte strings have equal anchors, so only anchors found in several documents are followed up.
   Where the strings around an anchor are the same wherever it occurs, its first document owns them.
2. Where they differ, as at the edges of a passage, the bytes around the anchor are dealt to tasks, each distinct context once.  A task sorts the
   rotations of two shards of its contexts into Burrows-Wheeler transforms and merges them: the order in
   which the shards interleave is refined, the compared length doubling each time, without sorting the suffixes again.
   At 50 symbols, the runs of equal prefixes are the repeated strings, and each gets its smallest doc_id.
3. Strings known from smaller doc_ids are cut out of each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.text_scan import RangeHash, chunks, mix, text_buffers
from storepulse.llm.work_tables import few, free, stored
from storepulse.session import ship_package

LENGTH, ANCHOR = 50, 20
SHARD_BYTES = 500_000  # of contexts, on average
ROW = ["doc_id", "mark"]  # tells rows apart, also when they repeat a doc_id

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_PLACE = _U((1 << 24) - 1)


def anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 50-byte strings with the same anchor: text, hash of the anchor, first start (in ``data``), number of starts."""
    n = len(data) - LENGTH + 1
    starts = np.zeros(max(n, 0), bool)
    for a, b in zip(at[:-1], at[1:]):
        starts[a : max(b - LENGTH + 1, a)] = True
    if not starts.any():
        return (np.empty(0, np.int64),) * 4
    code = np.zeros(len(data) - ANCHOR + 1, np.uint64)
    wide = data.astype(np.uint64) + _U(1)
    pair = wide[:-1] * _STEP + wide[1:]  # hashes of 2, 4 and 16 bytes give that of 20
    four = mix(pair[:-2] * _STEP + pair[2:])
    eight = four[:-4] * _STEP + four[4:]
    sixteen = eight[:-8] * _STEP + eight[8:]
    code = mix(sixteen[: len(code)] * _STEP + four[16 : 16 + len(code)])
    least = (code & ~_PLACE) | (np.arange(len(code), dtype=np.uint64) & _PLACE)
    for shift in (1, 2, 4, 8):
        least = np.minimum(least[:-shift], least[shift:])
    span = LENGTH - ANCHOR + 1 - 16
    least = np.minimum(least[: len(least) - span], least[span:])[:n]
    place = np.flatnonzero(starts)
    base = place & ~int(_PLACE)
    anchor = base + (least[place] & _PLACE).astype(np.int64)
    anchor += np.where(anchor < place, 1 << 24, 0)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1] + 1)]))
    number = np.diff(np.append(first, len(place)))
    return np.searchsorted(at, place[first], "right") - 1, code[anchor[first]].view(np.int64), place[first], number


def _first_of_runs(key: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], key[1:] != key[:-1]])


def rotations(data: np.ndarray) -> np.ndarray:
    """Starts of all rotations of ``data`` in sorted order, by doubling the compared length where rotations are still equal."""
    n, length, key = len(data), 1, data.astype(np.uint64)
    while length < 8:
        key = (key << _U(8 * length)) | np.roll(key, -length)
        length *= 2
    order, rank = np.empty(n, np.int64), np.empty(n, np.int64)
    place = start = np.arange(n)
    while True:
        by = np.argsort(key)
        start, first = start[by], _first_of_runs(key[by])
        order[place] = start
        rank[start] = place[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
        place = place[~(first & np.append(first[1:], True))]
        if length >= n or not len(place):
            return order
        start = order[place]
        key = rank[start] * n + rank[(start + length) % n]
        length *= 2


def merge_transforms(left: np.ndarray, right: np.ndarray, depth: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two Burrows-Wheeler transforms so that rotations are in order of their first ``depth`` symbols, 8 or more.

    Returns for each place of the merged order whether it comes from ``right``, and the number of
    its run of equal first symbols.
    """
    # Where each rotation continues one symbol later, then 2, 4, 8 and so on.
    later = [np.concatenate([np.argsort(left, kind="stable"), np.argsort(right, kind="stable") + len(left)]).astype(np.int32)]
    length, key = 1, np.concatenate([left, right])[later[0]].astype(np.uint64)
    while length < 8:
        key = (key << _U(8 * length)) | key[later[-1]]
        later.append(later[-1][later[-1]])
        length *= 2
    while True:
        order = np.argsort(key, kind="stable")  # each transform is in order already, so this merges two sorted runs
        run = np.cumsum(_first_of_runs(key[order])) - 1
        if length == depth:
            return order >= len(left), run
        rank = np.empty(len(run), np.uint64)
        rank[order] = run
        more, at = min(length, depth - length), None
        for k, step in enumerate(later):
            if more >> k & 1:
                at = step if at is None else step[at]
        key = (rank << _U(32)) | rank[at]
        later.append(later[-1][later[-1]])
        length += more


def lowest_owner(contexts: list[bytes], owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the joined contexts the smallest owner of the string that starts there.

    Also returns which bytes start a whole string within their context.
    """
    size = np.array([len(c) for c in contexts])
    end = np.cumsum(size)
    whole = np.arange(end[-1]) <= np.repeat(end, size) - LENGTH
    owners = np.repeat(owner, size)
    half = int(end[max(len(contexts) // 2 - 1, 0)])
    data = np.frombuffer(b"".join(contexts), np.uint8)
    orders = rotations(data[:half]), rotations(data[half:]) if half < len(data) else np.empty(0, np.int64)
    shards = [data[:half][orders[0] - 1], data[half:][orders[1] - 1] if len(orders[1]) else np.empty(0, np.uint8)]
    source, run = merge_transforms(*shards)
    place = np.empty(len(data), np.int64)
    place[~source], place[source] = orders[0], orders[1] + half
    usable = whole[place]
    place, run = place[usable], run[usable]
    first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
    low = np.full(len(data), np.iinfo(np.int64).max)
    low[place] = np.repeat(np.minimum.reduceat(owners[place], first), np.diff(np.append(first, len(place))))
    return low, whole


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            data, at = text_buffers(part.column("text"))
            text, code, start, number = anchors(data, at)
            context = RangeHash(data)(start, start + number + LENGTH - 1) if len(start) else start.astype(np.uint64)
            place = (part.column("mark").to_numpy()[text] << 36) | ((start - at[text]) << 5) | (number - 1)
            columns = [code, context.view(np.int64), part.column("doc_id").to_numpy()[text], place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "context", "doc_id", "place"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            data, at = text_buffers(part.column("text"))
            raw, rows = data.tobytes(), []
            for a, runs in zip(at.tolist(), part.column("runs").to_pylist()):
                rows += [(r["anchor"], r["context"], raw[a + r["start"] : a + r["start"] + r["number"] + LENGTH - 1]) for r in runs]
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.int64(), pa.binary()])], ["anchor", "context", "bytes"])


def _resolve(table: pa.Table) -> pa.Table:
    table = table.sort_by("anchor")
    contexts, codes = table.column("bytes").to_pylist(), table.column("context").to_numpy()
    low, whole = lowest_owner(contexts, table.column("low").to_numpy())
    size = np.array([len(c) for c in contexts])
    which = np.repeat(np.arange(len(size)), size)[whole]
    offset = (np.arange(len(whole)) - np.repeat(np.cumsum(size) - size, size))[whole]
    low = low[whole]
    first = np.flatnonzero(np.concatenate([[True], (which[1:] != which[:-1]) | (low[1:] != low[:-1])]))
    number = np.diff(np.append(first, len(which)))
    return pa.table({"anchor": table.column("anchor").to_numpy()[which[first]], "context": codes[which[first]], "offset": offset[first].astype(np.int32), "number": number.astype(np.int32), "owner": low[first]})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            data, at = text_buffers(part.column("text"))
            gone = np.zeros(len(data) + 1, np.int32)
            for a, spans in zip(at.tolist(), part.column("spans").to_pylist()):
                for span in spans or ():
                    gone[a + span["start"]] += 1
                    gone[a + span["end"]] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            texts, removed, spans = [], [], []
            for a, b in zip(at[:-1], at[1:]):
                out = gone[a:b]
                texts.append(data[a:b][~out].tobytes())
                removed.append(int(out.sum()))
                spans.append(int(out[:1].sum() + (out[1:] & ~out[:-1]).sum()))
            columns = [part.column("doc_id"), pa.array(np.diff(at)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from each text of ``docs`` (doc_id, text) what documents with smaller ids have already.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, one row per input row; ``kept`` are the bytes that
    stay, as UTF-8 if no character was cut in two.  Matches never cross texts, and strings are judged on the
    input, not on what is left.  Null and empty texts have no bytes.  A null doc_id has no order: such rows stay whole and
    remove nothing.  Rows that repeat a doc_id don't remove each other's text.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("mark", F.pmod(F.xxhash64("text"), F.lit(1 << 27)))
    known = docs.where("doc_id IS NOT NULL")

    # A whole copy of an earlier text has nothing of its own.
    whole = stored(known.select(*ROW, F.octet_length("text").alias("size"), F.md5("text").alias("text")), "whole-texts")
    origin = whole.where(F.col("size") >= LENGTH).groupBy("text").agg(F.min("doc_id").alias("origin"))
    copies = stored(whole.join(origin, "text").where("doc_id > origin").select(*ROW, F.lit(0).alias("start"), F.col("size").alias("end")).distinct(), "copies")
    free(whole)

    runs = known.join(few(copies.select(ROW).distinct()), ROW, "left_anti").mapInArrow(_runs, "anchor long, context long, doc_id long, place long")
    same = Window.partitionBy("anchor")
    met = {"low": F.min("doc_id"), "high": F.max("doc_id"), "one": F.min("context"), "other": F.max("context")}
    runs = runs.withColumns({name: value.over(same) for name, value in met.items()}).where("low < high AND NOT (one = other AND doc_id = low)")
    place = F.col("place")
    runs = runs.withColumns({"mark": F.shiftright(place, 36), "start": F.shiftright(place, 5).bitwiseAND((1 << 31) - 1).cast("int"), "number": (place.bitwiseAND(31) + 1).cast("int")})
    runs = stored(runs.select("anchor", "context", *ROW, "start", "number", (F.col("one") == F.col("other")).alias("settled")), "anchor-runs")

    open_ = runs.where("NOT settled")
    first = open_.groupBy("anchor", "context").agg(F.min("doc_id").alias("low"), F.min_by(F.struct(*ROW, "start", "number"), F.struct(*ROW, "start")).alias("at"))
    first = stored(first, "distinct-contexts")
    asked = first.select("at.*", "anchor", "context").groupBy(ROW).agg(F.collect_list(F.struct("anchor", "context", "start", "number")).alias("runs"))
    texts = known.join(few(asked.select(ROW).distinct()), ROW, "left_semi").dropDuplicates(ROW).join(asked, ROW)
    found = texts.select("text", "runs").mapInArrow(_contexts, "anchor long, context long, bytes binary").join(first.select("anchor", "context", "low"), ["anchor", "context"])
    size = first.agg(F.sum(F.col("at.number") + LENGTH - 1)).first()[0] or 0
    share = F.pmod(F.xxhash64("anchor"), F.lit(size // (2 * SHARD_BYTES) + 1))
    owners = found.groupBy(share.alias("share")).applyInArrow(_resolve, "anchor long, context long, offset int, number int, owner long")

    begin = F.col("start") + F.col("offset")
    covered = open_.drop("number").join(owners, ["anchor", "context"]).where("owner < doc_id").select(*ROW, begin.alias("start"), (begin + F.col("number") + LENGTH - 1).alias("end"))
    covered = covered.union(runs.where("settled").select(*ROW, "start", F.col("start") + F.col("number") + LENGTH - 1)).union(copies)
    spans = stored(covered.groupBy(ROW).agg(F.collect_list(F.struct("start", "end")).alias("spans")), "covered-spans")
    for done in (copies, runs, first):
        free(done)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    touched = docs.join(few(spans.select(ROW).distinct()), ROW, "left_semi").join(spans, ROW)
    others = docs.join(few(spans.select(ROW).distinct()), ROW, "left_anti").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return touched.unionByName(others).select("doc_id", "text", "spans").mapInArrow(_cut, schema)
