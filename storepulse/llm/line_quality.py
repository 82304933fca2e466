"""Document quality: count rules, and a conditional random field that labels lines as content or boilerplate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text_scan import by_chunk, mix, scan_words, text_buffers
from storepulse.session import ship_package

SAMPLE = 4000  # labelled documents the model is fitted on, at most
WINDOW = 32  # lines of a training sequence; longer documents give several
LEAST_CONTENT = 0.5  # share of a kept document's characters that lie in content lines


def _table(*signs: bytes) -> np.ndarray:
    marked = np.zeros(256, np.int32)
    for group in signs:
        marked[np.frombuffer(group, np.uint8)] = 1
    return marked


_SYMBOLS = _table(b"#*$%&|<>")
_UPPER = _table(bytes(range(65, 91)))
_LOWER = _table(bytes(range(97, 123)), bytes(range(128, 256)))
_DIGITS = _table(b"0123456789")
_CLOSING = _table(b".!?:;\"')")
_SHOUT = _table(b"!|")
_BLANK = _table(b" \t\n\v\f\r")
_FOLLOWS = np.zeros(256, np.int32)
_FOLLOWS[128:192] = 1  # bytes after the first of a character


def _within(table: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(table[data], out=total[1:])
    return total[end] - total[start]


def line_features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines with a word: index of their text, characters, and one row of features in 0..1 each."""
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([at[:-1], breaks + 1]))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    size = end - start
    letters = _within(_UPPER, data, start, end) + _within(_LOWER, data, start, end)
    blanks = _within(_BLANK, data, start, end)
    filled = size > blanks
    start, end, size, letters, blanks = start[filled], end[filled], size[filled], letters[filled], blanks[filled]
    signs = size - blanks
    tail = data[np.maximum(end - 2, start)], data[end - 1]
    columns = [
        np.ones(len(start)),
        _within(_SYMBOLS, data, start, end) / signs * 4,
        _within(_UPPER, data, start, end) / np.maximum(letters, 1),
        _within(_DIGITS, data, start, end) / signs,
        _within(_SHOUT, data, start, end) / np.maximum(blanks, 1),
        letters / signs,
        (_CLOSING[tail[0]] | _CLOSING[tail[1]]).astype(float),
        np.minimum(size, 200) / 200,
        np.minimum(signs / (blanks + 1), 20) / 20,
    ]
    doc = np.searchsorted(at, start, "right") - 1
    return doc, signs, np.minimum(np.column_stack(columns), 1.0)


class LineModel:
    """A linear-chain conditional random field with two labels: 0 boilerplate, 1 content."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps  # (features, 2) and (from, to)

    @staticmethod
    def fit(sequences: list[np.ndarray], labels: list[int], rounds: int = 150, rate: float = 0.3) -> LineModel:
        """Fit by gradient ascent on the likelihood of all lines having their document's label."""
        n_features = sequences[0].shape[1] if sequences else 9
        weights, steps = np.zeros((n_features, 2)), np.eye(2) * 0.5
        if not sequences:
            return LineModel(weights + [[0, 1]] * (np.arange(n_features) == 0)[:, None], steps)
        length = np.array([len(s) for s in sequences])
        x = np.zeros((len(sequences), length.max(), n_features))
        for row, s in zip(x, sequences):
            row[: len(s)] = s
        there = np.arange(x.shape[1]) < length[:, None]
        y = np.array(labels)
        balance = np.where(y == 1, 0.5 / max((y == 1).mean(), 1e-9), 0.5 / max((y == 0).mean(), 1e-9)) / length.sum()
        speed = [np.zeros_like(weights), np.zeros_like(steps)]
        for _ in range(rounds):
            unary = x @ weights
            forward, backward = np.zeros_like(unary), np.zeros_like(unary)
            forward[:, 0] = unary[:, 0]
            for t in range(1, x.shape[1]):
                step = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1) + unary[:, t]
                forward[:, t] = np.where(there[:, t, None], step, forward[:, t - 1])
                k = x.shape[1] - 1 - t
                step = np.logaddexp.reduce(steps + (unary[:, k + 1] + backward[:, k + 1])[:, None, :], axis=2)
                backward[:, k] = np.where(there[:, k + 1, None], step, 0.0)
            whole = np.logaddexp.reduce(forward[:, -1], axis=1)
            single = np.exp(forward + backward - whole[:, None, None]) * there[:, :, None]
            pair = np.exp(forward[:, :-1, :, None] + steps + (unary + backward)[:, 1:, None, :] - whole[:, None, None, None]) * there[:, 1:, None, None]
            wanted = (np.arange(2) == y[:, None])[:, None, :] * there[:, :, None]
            up = np.einsum("dtf,dtl,d->fl", x, wanted - single, balance) - 1e-4 * weights
            counts = np.zeros((len(y), 2, 2))
            counts[np.arange(len(y)), y, y] = length - 1
            turn = np.einsum("dij,d->ij", counts - pair.sum(1), balance) - 1e-2 * steps
            speed = [0.9 * speed[0] + up, 0.9 * speed[1] + turn]
            weights, steps = weights + rate * speed[0] * 10, steps + rate * speed[1]
        return LineModel(weights, steps)

    def label(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely labels (Viterbi) of the lines of many texts; text i has lines first[i] to first[i + 1]."""
        unary = features @ self.weights
        gain = (unary[:, 1] - unary[:, 0]).tolist()
        (s00, s01), (s10, s11) = self.steps.tolist()
        out = np.zeros(len(features), bool)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if a == b:
                continue
            ahead, came = gain[a], []  # score of content minus score of boilerplate, and the best label before each
            for g in gain[a + 1 : b]:
                to0, to1 = ahead + s10 > s00, ahead + s11 > s01
                came.append((to0, to1))
                ahead = (ahead + s11 if to1 else s01) - (ahead + s10 if to0 else s00) + g
            now = ahead > 0
            out[b - 1] = now
            for t in range(b - 2, a - 1, -1):
                now = came[t - a][now]
                out[t] = now
        return out


def fit_line_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineModel:
    """Fit on at most ``sample`` documents of ``docs`` (doc_id, text) with a quality in ``labels`` (doc_id, quality).

    The sample is the documents with the smallest hashes of their id.  Without
    labelled documents the model takes every line for content.
    """
    chosen = labels.where("quality IN (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id", "text")).limit(sample).toArrow()
    if not rows.num_rows:
        return LineModel.fit([], [])
    doc, _, features = line_features(*text_buffers(rows.column("text")))
    quality = rows.column("quality").to_pylist()
    sequences, wanted = [], []
    first = np.searchsorted(doc, np.arange(rows.num_rows + 1))
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        for k in range(a, b, WINDOW):
            sequences.append(features[k : min(k + WINDOW, b)])
            wanted.append(quality[i])
    return LineModel.fit(sequences, wanted)


COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, content_share double"


def _repeated_words(words, n_docs: int) -> np.ndarray:
    """Words of each text that lie in a 3-word window found twice or more in it."""
    covered = np.zeros(len(words.hash), bool)
    if len(covered) >= 3:
        h, doc = words.hash, words.doc
        inside = np.flatnonzero(doc[2:] == doc[:-2])
        code = mix(mix(mix(h[inside] + np.uint64(1)) + h[inside + 1]) + h[inside + 2] + mix(doc[inside].astype(np.uint64)))
        order = np.argsort(code)
        same = code[order][1:] == code[order][:-1]
        twice = np.zeros(len(code), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        for shift in range(3):
            covered[inside[twice] + shift] = True
    return np.bincount(words.doc[covered], minlength=n_docs)


def _measured(model: LineModel):
    def measure(column: pa.Array) -> pa.Array:
        data, at = text_buffers(column)
        n = len(at) - 1
        words = scan_words(data, at, fold=False)
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum((1 - _FOLLOWS - _BLANK)[data], out=total[1:])
        repeated = []
        raw = data.tobytes()
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            lines = [line for line in raw[a:b].split(b"\n") if line and not line.isspace()]
            repeated.append(len(lines) - len(set(lines)))
        doc, signs, features = line_features(data, at)
        content = model.label(features, np.searchsorted(doc, np.arange(n + 1)))
        share = np.bincount(doc, signs * content, n) / np.maximum(np.bincount(doc, signs, n), 1)
        columns = [np.diff(words.first), total[at[1:]] - total[at[:-1]], _within(_SYMBOLS, data, at[:-1], at[1:]), np.array(repeated, np.int64), _repeated_words(words, n)]
        names = [c.split()[0] for c in COUNTS.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns] + [pa.array(share)], names)

    def run(text: pa.Array) -> pa.Array:
        return by_chunk(text, measure)

    return run


def judge_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Measure every text of ``docs`` (text, ...) and decide which to keep.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, content_share,
    base_failed, kept``.  The base rules reject texts with under 50 words or with over half of
    their words in repeated 3-word windows; of the rest, those with at least half of their
    characters in content lines are kept.  Null and empty texts have no words and are rejected.
    """
    ship_package(docs.sparkSession)
    measured = docs.withColumn("_m", F.arrow_udf(_measured(model), f"struct<{COUNTS.replace(' bigint', ':bigint').replace(' double', ':double')}>")(F.col("text").cast("string")))
    measured = measured.select(*docs.columns, "_m.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= LEAST_CONTENT))
