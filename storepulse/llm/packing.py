"""Best-fit packing of tokenised documents into fixed-length training sequences.

The number of sequences depends only on how many pieces there are of each
length, and lengths are bounded by the capacity.  So the packing is planned
exactly on the table of counts per length, for the whole corpus at once, and
then applied to every piece where it lies; pieces are never gathered.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text_scan import chunks, text_buffers
from storepulse.llm.work_tables import stored
from storepulse.session import ship_package

END_ID = 0  # appended to every document
ENCODED_BYTES = 8 << 20  # text that is encoded together

_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_BETWEEN = "`"  # a word of its own between others, with one id
_PLAIN = "^[a-zß-öø-ÿ]+$"  # one word to the tokenizer, with nothing to normalise


def _joined(words: pa.Array, between: str) -> str:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), between)[0].as_py()


class PlainWords:
    """Ids of plain words, by the merges of a tokenizer file whose words end with a suffix.

    The merges are applied in bulk by a faster encoder, which takes the line feed for the suffix.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]  # bytes that stand for themselves in the file
        letter = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in shown)}
        byte = {c: b for b, c in letter.items()}
        tokens = [(bytes([b]), c) for b, c in letter.items()] + [(bytes([b, 10]), c + suffix) for b, c in letter.items()]
        for merge in model["merges"]:
            token = "".join(merge.split(" ") if isinstance(merge, str) else merge)
            tokens.append((bytes(byte[c] for c in token.removesuffix(suffix)) + b"\n" * token.endswith(suffix), token))
        self.ids = np.array([vocab[token] for _, token in tokens], "<u4")
        self.closing = np.array([len(raw) > 1 and raw.endswith(b"\n") for raw, _ in tokens])
        self.encoder = Encoding("plain words", pat_str=r"[^\n]+\n", mergeable_ranks={raw: k for k, (raw, _) in enumerate(tokens)}, special_tokens={})

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and the number of each word's."""
        ranks = self.encoder.encode_to_numpy(_joined(words, "\n") + "\n")
        return self.ids[ranks], np.diff(np.flatnonzero(self.closing[ranks]), prepend=-1)


def _taken(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Runs of ``data`` one after another: ``size`` values from each ``start`` on."""
    return data[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]


class WordTokenizer:
    """Token ids of whole texts from a tokenizer file that never joins text across white space.

    The distinct runs of non-blank bytes of many texts are encoded once, closing punctuation apart from the
    word before it: plain words by their merges alone, all else by the tokenizer.  Their ids are then
    put together for each text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.between = self._whole(_BETWEEN)[0]
        self.plain = PlainWords(path)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and marks one after another, and the number of each one's."""
        plain = pc.match_substring_regex(parts, _PLAIN).to_numpy(zero_copy_only=False)
        # One call for all others: they are told apart by a mark between them that none of them holds.
        marked = pc.match_substring_regex(parts, rf"{_BETWEEN}|<\||^$").to_numpy(zero_copy_only=False)
        places = [np.flatnonzero(plain), np.flatnonzero(~plain & ~marked), np.flatnonzero(marked)]
        words, others, alone = (parts.take(pa.array(at)) for at in places)
        found, size = [np.empty(0, "<u4")], np.zeros(len(parts), np.int64)
        if len(words):
            ids, size[places[0]] = self.plain.encode(words)
            found.append(ids)
        if len(others):
            ids = self._whole(_joined(others, f" {_BETWEEN} "))
            ends = np.append(np.flatnonzero(ids == self.between), len(ids))
            size[places[1]] = np.diff(ends, prepend=-1) - 1
            found.append(ids[ids != self.between])
        for at, part in zip(places[2], alone.to_pylist()):
            found.append(self._whole(part))
            size[at] = len(found[-1])
        order = np.concatenate(places)
        start = np.empty(len(parts), np.int64)
        start[order] = np.cumsum(size[order]) - size[order]
        return _taken(np.concatenate(found), start, size), size

    def _runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_parts`` for runs of non-blank bytes, with the marks that end a word encoded apart."""
        word = pc.ascii_rtrim(runs, characters=_MARKS)
        apart = pc.and_not(pc.match_substring_regex(word, r"\pL$"), pc.match_substring(runs, "<|"))
        word = pc.if_else(apart, word, runs)
        data, at = text_buffers(runs)
        rest = np.diff(at) - pc.binary_length(word).to_numpy()
        marks = _taken(data, at[1:] - rest, rest).tobytes()
        marks = pa.StringArray.from_buffers(len(runs), pa.py_buffer(np.append(0, np.cumsum(rest)).astype(np.int32)), pa.py_buffer(marks))
        parts = pa.concat_arrays([word, marks]).dictionary_encode()
        ids, size = self._parts(parts.dictionary)
        part = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        each = size[part]
        return _taken(ids, (np.cumsum(size) - size)[part], each), each.reshape(-1, 2).sum(1)

    def encode_all(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each text's followed by ``end_id``, and the n + 1 offsets between texts.

        A null text counts as empty.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        # Upper-case markers are plain text, lower-case ones special tokens, so such texts keep their case.
        texts = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        runs, at = texts.flatten().dictionary_encode(), np.append(0, np.cumsum(pc.list_value_length(texts).to_numpy()))
        ids, size = self._runs(runs.dictionary)
        run = runs.indices.to_numpy()
        start = np.cumsum(size) - size
        if end_id is not None:
            ids, start, size = np.append(ids, np.uint32(end_id)), np.append(start, len(ids)), np.append(size, 1)
            run, at = np.insert(run, at[1:], len(size) - 1), at + np.arange(len(at))
        each = size[run]
        return _taken(ids, start[run], each), np.append(0, np.cumsum(each))[at]

    def encode(self, text: bytes) -> bytes:
        """The ids of one text as little-endian unsigned 32-bit integers."""
        return self.encode_all(pa.array([text.decode()]))[0].tobytes()


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, which a worker's later tasks use again."""
    return WordTokenizer(path)


PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, nth int"


def _cut(tokenizer_path: str, capacity: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_tokenizer(tokenizer_path)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in (part for whole in batches for part in chunks(whole, limit=ENCODED_BYTES)):
            found, at = coder.encode_all(batch.column("text"), END_ID)
            raw, at = found.tobytes(), (4 * at).tolist()
            rows: list[tuple] = []
            for doc, a, b in zip(batch.column(0).to_pylist(), at[:-1], at[1:]):
                ids = raw[a:b]
                for k, i in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[i : i + 4 * capacity]
                    n = len(piece) // 4
                    rows.append((doc, k, i // 4, n, zlib.crc32(piece), part, int(seen[n]), np.frombuffer(piece, "<u4").astype(np.int32) if keep_ids else None))
                    seen[n] += 1
            columns = list(zip(*rows)) or [()] * 8
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            if keep_ids:
                arrays.append(pa.array(columns[7], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return run


def plan_bins(counts: np.ndarray, capacity: int) -> list[tuple[int, int, dict[int, int]]]:
    """Fill bins by best-two-fit from ``counts[length]`` pieces.

    Each bin starts with the longest piece left and takes the longest that
    still fits until none does.  Then its smallest piece is exchanged for the
    two unpacked pieces that fill the widened gap best, if they fill it better.
    A filling is repeated as often as the counts allow, so the number of steps
    is bounded by the number of lengths, not of pieces.  Returns
    ``(first bin, number of bins, {length: pieces per bin})``.
    """
    left = np.array(counts, np.int64)
    left[0] = 0
    plan, first, longest = [], 0, capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return plan
        filling = {longest: 1}
        left[longest] -= 1
        gap = capacity - longest
        fit = min(gap, longest)
        while fit > 0 and gap > 0:
            there = np.flatnonzero(left[1 : min(fit, gap) + 1])
            if not len(there):
                break
            fit = int(there[-1]) + 1
            take = int(min(left[fit], gap // fit))
            filling[fit] = filling.get(fit, 0) + take
            left[fit] -= take
            gap -= take * fit
            fit -= 1
        if gap and len(filling) + max(filling.values()) > 2:
            small = min(filling)
            room = gap + small
            a = np.flatnonzero(left[: room // 2 + 1])
            if len(a):
                # For each shorter piece, the longest partner that still fits beside it.
                last = np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))
                b = last[room - a]
                b = np.where((b > a) | ((b == a) & (left[a] > 1)), b, 0)
                best = int(np.argmax(np.where(b > 0, a + b, 0)))
                if b[best] and a[best] + b[best] > small:
                    filling[small] -= 1
                    left[small] += 1
                    if not filling[small]:
                        del filling[small]
                    for x in (int(a[best]), int(b[best])):
                        filling[x] = filling.get(x, 0) + 1
                        left[x] -= 1
        more = min(int(left[x]) // n for x, n in filling.items())
        for x, n in filling.items():
            left[x] -= more * n
        plan.append((first, more + 1, filling))
        first += more + 1


def _slots(plan: list[tuple[int, int, dict[int, int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: for runs of ranks, the first rank, first bin, pieces per bin and offset in the bin."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    for first, bins, filling in plan:
        offset = 0
        for length in sorted(filling, reverse=True):
            n = filling[length]
            slots.setdefault(length, []).append((used.get(length, 0), first, n, offset))
            used[length] = used.get(length, 0) + n * bins
            offset += n * length
    return {length: tuple(np.array(c, np.int64) for c in zip(*rows)) for length, rows in slots.items()}


def _place(slots: dict[int, tuple[np.ndarray, ...]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("before").to_numpy() + batch.column("nth").to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for size in np.unique(length):
                rows = np.flatnonzero(length == size)
                start, first, each, base = slots[int(size)]
                k = np.searchsorted(start, rank[rows], "right") - 1
                inner = rank[rows] - start[k]
                sequence[rows] = first[k] + inner // each[k]
                offset[rows] = base[k] + inner % each[k] * size
            kept = [n for n in batch.schema.names if n not in ("part", "nth", "before")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n).cast(pa.int64()) if n == "length" else batch.column(n) for n in kept] + [pa.array(sequence), pa.array(offset)],
                [*kept, "sequence_id", "offset"],
            )

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, keep_ids: bool = True) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is its token ids and a closing id 0.  Documents longer than
    ``capacity`` are cut into full pieces and a rest.  Returns one row per piece:
    ``doc_id, piece, start, length, ids_crc32, [ids,] sequence_id, offset``;
    ``ids`` is left out when ``keep_ids`` is false.

    Null and empty texts are one closing id.  Null or repeated doc_ids are kept:
    each row is packed by itself.  An empty table gives an empty result.
    ``tokenizer_path`` must be readable on every executor, and its tokenizer
    must drop white space, as the word-end vocabularies do.
    """
    ship_package(docs.sparkSession)
    schema = PIECES + (", ids array<int>" if keep_ids else "")
    pieces = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_cut(tokenizer_path, capacity, keep_ids), schema), "pieces")
    # Rank of a piece among all pieces of its length: those of earlier tasks, then its place in its own.
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    per_part = stored(per_part, "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    slots = _slots(plan_bins(counts, capacity))
    before = per_part.selectExpr("length", "part", "sum(n) OVER (PARTITION BY length ORDER BY part) - n AS before")
    placed = pieces.join(before, ["length", "part"]).select(*pieces.columns, "before")
    out = schema.replace("length int", "length long").replace(", part int, nth int", "") + ", sequence_id long, offset long"
    return placed.mapInArrow(_place(slots), out)
