"""Pack documents into training sequences beside related ones.

A sequence starts with a seed document and is filled with the documents that a lexical search finds
for it (BM25 over token ids).  What doesn't fit opens the next sequence, so none is padded.

The index is sharded.  Documents are first sorted by the tokens that characterise them most, so that related ones
fall into the same shard; each shard is then indexed, searched and packed by itself, in
bounded memory.  How rare a token is comes from all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.packing import ENCODED_BYTES, word_tokenizer
from storepulse.llm.text_scan import chunks, text_buffers
from storepulse.llm.work_tables import stored
from storepulse.session import ship_package

END_ID = 1  # appended to every document
K1, B = 1.2, 0.75  # the usual BM25 constants: how fast repeats saturate, how much length counts
SHARD_TOKENS = 2_000_000  # a shard is closed when it holds so many tokens
SHARD_DOCS = 2_048  # or so many documents
TASK_TOKENS = 16_000_000  # tokens that a task packs, about

PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _encoded(tokenizer_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_tokenizer(tokenizer_path)
        kind = np.uint16 if coder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        for batch in batches:
            for part in chunks(batch, limit=ENCODED_BYTES):
                ids, at = coder.encode_all(part.column("text"), END_ID)
                raw = ids.astype(kind)
                ids = pa.BinaryArray.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer((at * raw.itemsize).astype(np.int32)), pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(np.diff(at))], ["doc_id", "ids", "size"])

    return run


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents one after another, and the number of each document's."""
    data, _ = text_buffers(batch.column("ids"))
    size = batch.column("size").to_numpy()
    return data.view(f"<u{len(data) // max(int(size.sum()), 1) or 4}"), size


def _distinct(ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, token and number of occurrences, by document and token."""
    key = np.repeat(np.arange(len(size), dtype=np.uint64) << np.uint64(32), size) | ids
    key.sort()
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
    times = np.diff(np.append(first, len(key)))
    return (key[first] >> np.uint64(32)).astype(np.int64), (key[first] & np.uint64(0xFFFFFFFF)).astype(np.int64), times


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        more = np.bincount(_distinct(*_ids(batch))[1], minlength=len(total))
        more[: len(total)] += total
        total = more
    there = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["token", "n"])


class Weights:
    """BM25 weights of tokens in documents.  Tokens of more than half of all documents weigh nothing."""

    def __init__(self, documents: np.ndarray, number: int, mean_size: float):
        self.rarity = np.maximum(np.log((number - documents + 0.5) / (documents + 0.5)), 0.0)
        self.mean_size = mean_size

    def __call__(self, token: np.ndarray, times: np.ndarray, size: np.ndarray) -> np.ndarray:
        return self.rarity[token] * times * (K1 + 1) / (times + K1 * (1 - B + B * size / self.mean_size))


def _with_topics(weights: Weights):
    """Adds the two tokens that weigh most in each document, the smaller one of equals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, size = _ids(batch)
            doc, token, times = _distinct(ids, size)
            weight = weights(token, times, size[doc])
            first = np.searchsorted(doc, np.arange(len(size)))
            topics = []
            for _ in range(2):
                top = np.flatnonzero(weight == np.maximum.reduceat(weight, first)[doc])
                top = top[np.searchsorted(top, first)]
                topics.append(pa.array(token[top]))
                weight[top] = -1
            yield pa.RecordBatch.from_arrays([*batch.columns, *topics], [*batch.schema.names, "topic", "second"])

    return run


def related_order(ids: np.ndarray, size: np.ndarray, weights: Weights, capacity: int) -> list[int]:
    """All documents of a shard, ordered so that sequences cut from them hold related ones.

    Every sequence is seeded by the document that the one before left unfinished, or by the next unused one.
    """
    doc, token, times = _distinct(ids, size)
    impact = weights(token, times, size[doc])
    useful = impact > 0
    doc, token, impact = doc[useful], token[useful], impact[useful]
    terms = np.searchsorted(doc, np.arange(len(size) + 1))  # where each document's tokens start
    by_token = np.argsort(token, kind="stable")
    posted, posted_impact, posted_token = doc[by_token], impact[by_token], token[by_token]  # the inverted index: documents by token
    closed, order, room, unused, indexed = np.zeros(len(size)), [], 0, 0, 0
    while len(order) < len(size):
        if room <= 0:
            if not indexed or len(size) - len(order) <= indexed // 2:
                # Half of the documents in the index are used: leave them out from now on.
                there = closed[posted] == 0
                posted, posted_impact, posted_token = posted[there], posted_impact[there], posted_token[there]
                number = np.bincount(posted_token, minlength=int(token.max(initial=0)) + 1)
                end = np.cumsum(number)
                indexed = len(size) - len(order)
            # The last document fills this sequence in part; one that ended with its sequence leaves no seed.
            room %= capacity
            if not room:
                while closed[unused]:
                    unused += 1
                order.append(unused)
                closed[unused] = np.inf
                room = capacity - int(size[unused])
                if room <= 0:
                    continue
            asked = token[terms[order[-1]] : terms[order[-1] + 1]]
            found = [slice(0, 0), *map(slice, (end[asked] - number[asked]).tolist(), end[asked].tolist())]
            score = np.bincount(np.concatenate([posted[s] for s in found]), np.concatenate([posted_impact[s] for s in found]), len(size)) - closed
        best = int(score.argmax())
        if closed[best]:
            break
        order.append(best)
        closed[best], score[best] = np.inf, -np.inf
        room -= int(size[best])
    return order


def cut_sequences(size: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents that lie one after another into full sequences and a rest of sequences whose lengths are powers of two.

    Returns where each piece starts, its document and its sequence; the last start is the end.
    """
    total = int(size.sum())
    full, rest = divmod(total, capacity)
    lengths = [capacity] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    sequence = np.cumsum([0, *lengths])
    document = np.cumsum(size) - size
    cut = np.union1d(document, sequence)
    return cut, np.searchsorted(document, cut[:-1], "right") - 1, np.searchsorted(sequence, cut[:-1], "right") - 1


def _packed(weights: Weights, capacity: int, keep_ids: bool):
    def pack(shard: list[pa.RecordBatch], sequence_id: int) -> tuple[pa.RecordBatch, int]:
        rows = pa.Table.from_batches(shard).combine_chunks().to_batches()[0]
        ids, size = _ids(rows)
        order = np.array(related_order(ids, size, weights, capacity))
        first = np.cumsum(size) - size
        size, first, doc_id = size[order], first[order], rows.column("doc_id").take(pa.array(order))
        cut, doc, sequence = cut_sequences(size, capacity)
        begin, length = cut[:-1] - (np.cumsum(size) - size)[doc], np.diff(cut)
        opening = np.flatnonzero(np.diff(sequence, prepend=-1))
        offset = cut[:-1] - np.repeat(cut[opening], np.diff(np.append(opening, len(sequence))))
        at = (first[doc] + begin).tolist()
        pieces = [ids[a : a + n].astype("<u4") for a, n in zip(at, length.tolist())]
        numbers = [begin, length, np.array([zlib.crc32(piece) for piece in pieces], np.int64), size[doc], sequence + sequence_id, offset]
        columns = [doc_id.take(pa.array(doc)), *[pa.array(column, pa.int64()) for column in numbers]]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        if keep_ids:
            columns.append(pa.array([piece.astype(np.int32) for piece in pieces], pa.list_(pa.int32())))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names), sequence_id + int(sequence[-1]) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id, shard, docs, tokens = TaskContext.get().partitionId() << 40, [], 0, 0
        for batch in batches:
            size, start = np.cumsum(batch.column("size").to_numpy()), 0
            while start < batch.num_rows:
                before = size[start - 1] if start else 0
                end = int(np.searchsorted(size, before + SHARD_TOKENS - tokens)) + 1
                end = min(end, start + SHARD_DOCS - docs, batch.num_rows)
                shard.append(batch.slice(start, end - start))
                docs, tokens, start = docs + end - start, tokens + int(size[end - 1] - before), end
                if docs >= SHARD_DOCS or tokens >= SHARD_TOKENS:
                    packed, sequence_id = pack(shard, sequence_id)
                    yield packed
                    shard, docs, tokens = [], 0, 0
        if shard:
            yield pack(shard, sequence_id)[0]

    return run


def pack_related(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, keep_ids: bool = True) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens, beside related ones.

    A document is its token ids and a closing id 1.  It is cut where its sequence is full, and continues in the
    next one.  At the end of a shard the last tokens go to shorter sequences whose lengths are powers of two.
    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset[, ids]``; ``ids`` is left out when ``keep_ids`` is false.

    Null and empty texts are one closing id.  Null or repeated doc_ids are kept: each row is packed by itself, and
    copies of a text are related to each other, so remove them before.  Other columns are left out, and an empty table gives an
    empty result.  ``tokenizer_path`` must be readable on every executor, and its tokenizer must drop white
    space, as the word-end vocabularies do.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = rows.mapInArrow(_encoded(tokenizer_path), "doc_id long, ids binary, size long").withColumn("row", F.monotonically_increasing_id())
    encoded = stored(encoded, "encoded-documents")
    number, tokens = encoded.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    counts = encoded.select("ids", "size").mapInArrow(_count_documents, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()  # at most one row per token of the vocabulary
    documents = np.zeros(max(counts.column("token").to_pylist(), default=0) + 1)
    documents[counts.column("token").to_numpy()] = counts.column("n").to_numpy()
    weights = Weights(documents, number, tokens / max(number, 1))
    topics = encoded.mapInArrow(_with_topics(weights), "doc_id long, ids binary, size long, row long, topic long, second long")
    order = ["topic", "second", "row"]
    shards = topics.repartitionByRange(tokens // TASK_TOKENS + 1, *order).sortWithinPartitions(*order).select("doc_id", "ids", "size")
    return shards.mapInArrow(_packed(weights, capacity, keep_ids), PLACED + (", ids array<int>" if keep_ids else ""))
