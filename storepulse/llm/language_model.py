"""Score texts with a word-count model and a small causal self-attention model.

The attention model reads subword ids in overlapping windows.  It predicts the class of the next
id and then the id among those of its class, both from the context.  Every id is scored once, in the
first window that holds it.

The weights are learned from all training texts in rounds.  In each, every task adjusts its own copy of the
weights to its texts, and Spark averages the copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.packing import END_ID, WordTokenizer, word_tokenizer
from storepulse.llm.text_scan import chunks, list_column, scan_words, text_buffers
from storepulse.llm.work_tables import stored
from storepulse.session import ship_package

WINDOW, STRIDE = 16, 8  # ids in a window, and how far windows lie apart
WIDTH, CLASSES = 16, 220  # numbers per id, and classes of ids, about the square root of a vocabulary
BATCH = 1024  # windows that the weights are adjusted to at once
ROUNDS = 4  # times that the copies of the weights are averaged
PIECE = 1024  # rows of weights summed together
COMMON = 100_000  # words whose counts every task holds; the others are joined
START = -1
LARGEST = 60  # exponents are kept within this, so that 32-bit sums of them stay finite


def windows(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows: for each the positions of its ids, which of them exist, and which it scores.

    ``first`` has the first position of each text in ``ids`` and one past the last.
    """
    n = np.diff(first)
    number = np.maximum(-(-(n - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(n)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    place = nth[:, None] * STRIDE + np.arange(WINDOW)
    there = place < n[text][:, None]
    scored = there & ((nth[:, None] == 0) | (np.arange(WINDOW) >= WINDOW - STRIDE))
    return np.where(there, place + first[text][:, None], 0), there, scored


def training_windows(ids: np.ndarray, first: np.ndarray, none: int) -> np.ndarray:
    """Rows of WINDOW ids of a text and the id before them, so that every id follows its context in one row.

    ``none`` stands before a text and fills up its last row.
    """
    n = np.diff(first)
    number = -(-n // WINDOW)
    text = np.repeat(np.arange(len(n)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    place = nth[:, None] * WINDOW + np.arange(-1, WINDOW)
    there = (place >= 0) & (place < n[text][:, None])
    return np.where(there, ids[np.where(there, place + first[text][:, None], 0)], none)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All windows of ``a`` times one matrix, as a single product."""
    return (a.reshape(-1, a.shape[2]) @ b).reshape(*a.shape[:2], -1)


def _sums(a: np.ndarray) -> np.ndarray:
    return _times(a, np.ones((a.shape[2], 1), a.dtype))


def _exponentials(h: np.ndarray, out: np.ndarray, bias: np.ndarray) -> np.ndarray:
    up = h @ out
    up += bias
    # No product is larger than that of the lengths.
    if np.sqrt((h**2).sum(1).max(initial=0) * (out**2).sum(0).max()) + np.abs(bias).max() > LARGEST:
        np.clip(up, -LARGEST, LARGEST, out=up)
    return np.exp(up, out=up)


@dataclass
class AttentionModel:
    """One causal attention layer over id embeddings, a linear layer to the classes, and one to the ids of each class.

    With one head as wide as the embeddings, the product of the query and key matrices is learned as one matrix, ``pair``.
    Ids are numbered by rank, the most frequent first, so that each class is a range of ranks.
    """

    rank: np.ndarray  # id (the start last) -> rank
    edge: np.ndarray  # first rank of each class, and one past the last
    group: np.ndarray  # rank -> class
    weights: dict[str, np.ndarray]

    @staticmethod
    def untrained(counts: np.ndarray) -> AttentionModel:
        """A model that knows only the ``counts`` of each id."""
        order = np.argsort(-counts, kind="stable")
        smooth = counts[order] + 0.5
        # Equal shares of the roots make classes of common ids small, which keeps the mean cost of an id low.
        share = np.cumsum(np.sqrt(smooth))
        group = np.unique(np.minimum(share / share[-1] * CLASSES, CLASSES - 1).astype(int), return_inverse=True)[1].astype(np.int16)
        edge = np.searchsorted(group, np.arange(group[-1] + 2))
        rank = np.empty(len(counts) + 1, np.int64)
        rank[order], rank[-1] = np.arange(len(counts)), len(counts)
        rng, classes = np.random.default_rng(5), len(edge) - 1
        sizes = {"ids": (len(rank), WIDTH), "place": (WINDOW, WIDTH), "pair": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, classes), "inner": (len(counts), WIDTH)}
        weights = {name: (rng.standard_normal(shape) * 0.1).astype(np.float32) for name, shape in sizes.items()}
        whole = np.add.reduceat(smooth, edge[:-1])
        weights["bias"] = np.log(whole / smooth.sum()).astype(np.float32)
        weights["inner_bias"] = np.log(smooth / whole[group]).astype(np.float32)
        return AttentionModel(rank, edge, group, weights)

    def learn(self, batches: Iterable[np.ndarray], pace: float = 0.01) -> dict[str, np.ndarray]:
        """Adjust the weights to one batch of training windows after another.

        Returns for each row of the weights how many ids it was used for.
        """
        self.weights = {name: w.copy() for name, w in self.weights.items()}
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        used = {name: np.zeros(len(w)) for name, w in self.weights.items()}
        for step, batch in enumerate(batches, 1):
            there = batch[:, 1:] < len(self.group)
            rows, wanted = self.rank[batch[:, :-1]], self.rank[np.where(there, batch[:, 1:], 0)]
            asked = np.bincount(self.group[wanted[there]], minlength=len(self.edge) - 1)
            uses = {"ids": np.bincount(rows[there], minlength=len(self.rank)), "inner": asked[self.group]}
            uses["inner_bias"] = uses["inner"]
            for name, slope in self._slopes(rows, wanted, there).items():
                n = uses.get(name)
                at = slice(None) if n is None else np.flatnonzero(n)  # of the many rows of ids, few change
                slope = slope[at]
                mean[name][at] = m = 0.9 * mean[name][at] + 0.1 * slope
                square[name][at] = v = 0.99 * square[name][at] + 0.01 * slope**2
                self.weights[name][at] -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                used[name] += there.sum() if n is None else n
        return used

    def _forward(self, rows: np.ndarray, start: int = 0) -> tuple[np.ndarray, ...]:
        """Values of all steps for the places of each window from ``start`` on.

        The last is what the context says.
        """
        w = self.weights
        x = w["ids"].take(rows, 0)
        x += w["place"]
        asking = x[:, start:]
        q = _times(asking, w["pair"])
        score = q @ np.ascontiguousarray(x.transpose(0, 2, 1))
        np.exp(np.clip(score, -LARGEST, LARGEST, out=score), out=score)
        score *= np.tri(WINDOW, dtype=np.float32)[start:]
        score /= _sums(score)
        seen = score @ x
        h = _times(seen, w["value"])
        h += asking
        return x, q, score, seen, h

    def _within(self, h: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """For each class with several ids: the places that ask for it, its ranks, and the exponentials of their weights there.

        ``wanted`` has the rank for each row of ``h``, ordered by class.
        """
        cut = np.searchsorted(self.group[wanted], np.arange(len(self.edge)))
        for k in np.flatnonzero((np.diff(cut) > 0) & (np.diff(self.edge) > 1)).tolist():
            at, ranks = slice(cut[k], cut[k + 1]), slice(self.edge[k], self.edge[k + 1])
            yield at, ranks, _exponentials(h[at], self.weights["inner"][ranks].T, self.weights["inner_bias"][ranks])

    def _slopes(self, rows: np.ndarray, wanted: np.ndarray, there: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """Slopes of the mean loss over the places that are ``there`` (all by default)."""
        w = self.weights
        x, q, score, seen, h = self._forward(rows)
        share = np.full(wanted.size, 1 / wanted.size, h.dtype) if there is None else there.ravel() / h.dtype.type(there.sum())
        each, target = h.reshape(-1, h.shape[2]), wanted.ravel()

        def missed(h: np.ndarray, up: np.ndarray, right: np.ndarray, share: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, ...]:
            """Slopes of ``h``, ``out`` and the bias for one softmax."""
            total = up @ np.ones(up.shape[1], up.dtype)
            up[np.arange(len(up)), right] -= total
            share = share / total
            return (up @ out.T) * share[:, None], (h * share[:, None]).T @ up, share @ up

        dh, dout, dbias = np.empty_like(each), np.zeros_like(w["out"]), np.zeros_like(w["bias"])
        for a in range(0, len(each), 1024):  # what fits a processor's cache
            at = slice(a, a + 1024)
            up = _exponentials(each[at], w["out"], w["bias"])
            dh[at], slope, lean = missed(each[at], up, self.group[target[at]], share[at], w["out"])
            dout += slope
            dbias += lean
        inner, inner_bias = np.zeros_like(w["inner"]), np.zeros_like(w["inner_bias"])
        order = np.argsort(self.group[target], kind="stable")
        each, target, share, more = each[order], target[order], share[order], np.zeros_like(each)
        for at, ranks, up in self._within(each, target):
            more[at], slope, inner_bias[ranks] = missed(each[at], up, target[at] - ranks.start, share[at], w["inner"][ranks].T)
            inner[ranks] = slope.T
        dh[order] += more
        dh = dh.reshape(h.shape)
        dseen = _times(dh, w["value"].T)
        dscore = dseen @ x.transpose(0, 2, 1)
        dscore = score * (dscore - (dscore * score).sum(2, keepdims=True))
        dq = dscore @ x
        dx = dh + _times(dq, w["pair"].T) + dscore.transpose(0, 2, 1) @ q + score.transpose(0, 2, 1) @ dseen
        ids = np.zeros_like(w["ids"])
        order = np.argsort(rows, axis=None)
        found, first = np.unique(rows.ravel()[order], return_index=True)
        ids[found] = np.add.reduceat(dx.reshape(-1, dx.shape[2])[order], first)

        def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return a.reshape(-1, a.shape[2]).T @ b.reshape(-1, b.shape[2])

        return {"ids": ids, "place": dx.sum(0), "pair": over(x, dq), "value": over(seen, dh), "out": dout, "bias": dbias, "inner": inner, "inner_bias": inner_bias}

    def score(self, ids: np.ndarray, first: np.ndarray, batch: int = 128, block: int = 8192) -> np.ndarray:
        """Log10 probability of each text."""
        before = np.empty_like(ids)
        before[1:] = ids[:-1]
        before[first[:-1]] = START
        entry, wanted = self.rank[before], self.rank[ids]
        place, _, scored = windows(ids, first)
        log = np.zeros(len(ids))
        opening = scored[:, 0]
        # Only the first window of a text scores its first places.
        for start, rows in ((0, np.flatnonzero(opening)), (WINDOW - STRIDE, np.flatnonzero(~opening))):
            for a in range(0, len(rows), block):
                held, asked = [], []
                for b in range(a, min(a + block, len(rows)), batch):
                    own = rows[b : min(b + batch, a + block)]
                    at, take = place[own], scored[own, start:].ravel()
                    h = self._forward(entry.take(at), start)[-1].reshape(-1, WIDTH)[take]
                    at = at[:, start:].ravel()[take]
                    up = _exponentials(h, self.weights["out"], self.weights["bias"])
                    log[at] = np.log(up[np.arange(len(up)), self.group[wanted[at]]] / (up @ np.ones(up.shape[1], up.dtype)))
                    held.append(h)
                    asked.append(at)
                # Classes are gone through once for many windows.
                asked = np.concatenate(asked)
                order = np.argsort(self.group[wanted[asked]], kind="stable")
                asked = asked[order]
                target = wanted[asked]
                for at, ranks, up in self._within(np.concatenate(held)[order], target):
                    log[asked[at]] += np.log(up[np.arange(len(up)), target[at] - ranks.start] / (up @ np.ones(up.shape[1], up.dtype)))
        return np.add.reduceat(log, first[:-1]) / np.log(10)


def _ids(coder: WordTokenizer, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, first = coder.encode_all(column, END_ID)
    return ids.astype(np.int64), first


COUNTED = "kind string, code long, n long, windows binary"


def _count(tokenizer_path: str):
    """Counts of the words and of the subword ids of all texts, per task, and batches of training windows for each round."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, held, texts, made = word_tokenizer(tokenizer_path), [], 0, 0
        totals = np.zeros(coder.tokenizer.get_vocab_size(), np.int64)
        kind, rng = np.min_scalar_type(len(totals)), np.random.default_rng(5)

        def rows(kinds: list[str], codes: np.ndarray, n: np.ndarray, windows: list[bytes] | None = None) -> pa.RecordBatch:
            columns = [pa.array(kinds, pa.string()), pa.array(codes, pa.int64()), pa.array(n, pa.int64()), pa.array(windows or [None] * len(kinds), pa.binary())]
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in COUNTED.split(", ")])

        def words() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            return rows(["word"] * len(codes), codes.view(np.int64), n)

        for batch in batches:
            for part in chunks(batch):
                texts += part.num_rows
                held.append(scan_words(*text_buffers(part.column("text"))).hash)
                ids, first = _ids(coder, part.column("text"))
                totals += np.bincount(ids, minlength=len(totals))
                found = rng.permutation(training_windows(ids, first, len(totals)).astype(kind))
                found = np.array_split(found, -(-len(found) // BATCH))
                yield rows(["windows"] * len(found), (made + np.arange(len(found))) % ROUNDS, [len(f) for f in found], [f.tobytes() for f in found])
                made += len(found)
                if sum(map(len, held)) > 2_000_000:
                    yield words()
                    held = []
        if held:
            yield words()
        seen = np.flatnonzero(totals)
        yield rows(["id"] * len(seen) + ["text"], np.append(seen, 0), np.append(totals[seen], texts))

    return run


PIECES = "name string, start long, total binary, used binary"


def _pieces(found: Iterable[tuple[str, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    names, starts, totals, used = zip(*found)
    columns = [pa.array(names), pa.array(starts, pa.int64()), pa.array([t.tobytes() for t in totals], pa.binary()), pa.array([u.tobytes() for u in used], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])


def _learn(model: AttentionModel, pace: float):
    """The weights after a task's windows, each row times the number of ids it was used for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.min_scalar_type(len(model.group))
        found = (np.frombuffer(w, kind).reshape(-1, WINDOW + 1) for batch in batches for w in batch.column("windows").to_pylist())
        own = AttentionModel(model.rank, model.edge, model.group, model.weights)
        used = own.learn(found, pace)
        if used["bias"].any():
            for name, w in own.weights.items():
                n = used[name].astype(np.float32)
                total = w.reshape(len(w), -1) * n[:, None]
                yield _pieces((name, a, total[a : a + PIECE], n[a : a + PIECE]) for a in range(0, len(w), PIECE))

    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[str, int], list[np.ndarray]] = {}
    for batch in batches:
        for name, start, *both in zip(*(c.to_pylist() for c in batch.columns)):
            both = [np.frombuffer(b, np.float32) for b in both]
            held = sums.setdefault((name, start), [np.zeros(len(b)) for b in both])
            for total, more in zip(held, both):
                total += more
    if sums:
        yield _pieces((*key, *both) for key, both in sums.items())


def train(model: AttentionModel, windows: DataFrame) -> None:
    """Fit the weights to all rows of ``windows`` (code, n, windows), each in the one round that its code says."""
    for turn in range(ROUNDS):
        own = windows.where(F.col("code") == turn).select("windows")
        learned = own.mapInArrow(_learn(model, 0.01 * (1 - turn / ROUNDS)), PIECES)
        weights = {name: w.copy() for name, w in model.weights.items()}
        for row in learned.repartition("name", "start").mapInArrow(_summed, PIECES).toArrow().to_pylist():
            used = np.frombuffer(row["used"])
            part = weights[row["name"]][row["start"] : row["start"] + len(used)]
            total = np.frombuffer(row["total"]).reshape(part.shape)
            part[used > 0] = (total.T / np.maximum(used, 1)).T[used > 0]
        model.weights = weights


SCORED = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"


def _score(tokenizer_path: str, model: AttentionModel, codes: np.ndarray, logs: np.ndarray, end_log: float, end_known: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_tokenizer(tokenizer_path)
        for batch in batches:
            for part in chunks(batch):
                words = scan_words(*text_buffers(part.column("text")))
                n = part.num_rows
                place = np.minimum(np.searchsorted(codes, words.hash), max(len(codes) - 1, 0))
                common = codes[place] == words.hash if len(codes) else np.zeros(len(words.hash), bool)
                base = np.bincount(words.doc[common], logs[place[common]], n) + end_log
                rare = np.flatnonzero(~common)
                cut = np.searchsorted(words.doc[rare], np.arange(n + 1))
                others = [words.hash[rare[a:b]].view(np.int64) for a, b in zip(cut[:-1], cut[1:])]
                columns = [part.column("row"), part.column("doc_id"), pa.array(np.diff(words.first) + 1), pa.array(np.bincount(words.doc[common], minlength=n) + int(end_known)), pa.array(base), pa.array(model.score(*_ids(coder, part.column("text")))), list_column(others, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCORED.split(", ")])

    return run


def score_texts(docs: DataFrame, training, tokenizer_path: str) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text), learning from the rows where the column ``training`` is true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one row per input row.  Tokens are the words with
    A-Z lower-cased and one end of text.  ``base_score`` is the log10 probability by smoothed word counts, ``score`` that of the
    attention model.  Both learn from all training texts.

    Null and empty texts are only an end of text.  Without training rows all counts are 0.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), training.alias("training"))
    learn = docs.where("training")
    counted = stored(learn.select("text").mapInArrow(_count(tokenizer_path), COUNTED), "counted-texts")
    counts = stored(counted.where("kind <> 'windows'").groupBy("kind", "code").agg(F.sum("n").alias("n")), "counts")
    words = counts.where("kind = 'word'")
    texts = counts.where("kind = 'text'").agg(F.sum("n")).first()[0] or 0
    total, distinct = words.agg(F.sum("n"), F.count("*")).first()
    total, distinct = (total or 0) + texts, distinct + (texts > 0)
    whole = total + 0.5 * (distinct + 1)

    def log(n):
        return np.log10((n + 0.5) / whole)

    from tokenizers import Tokenizer

    by_id = np.zeros(Tokenizer.from_file(tokenizer_path).get_vocab_size())
    ids = counts.where("kind = 'id'").toArrow()  # at most the vocabulary
    by_id[ids.column("code").to_numpy()] = ids.column("n").to_numpy()
    model = AttentionModel.untrained(by_id)
    train(model, counted.where("kind = 'windows'"))

    common = words.orderBy(F.desc("n"), "code").limit(COMMON).toArrow()
    codes, n = common.column("code").to_numpy().view(np.uint64), common.column("n").to_numpy()
    order = np.argsort(codes)
    rows = docs.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "text")
    scored = stored(rows.mapInArrow(_score(tokenizer_path, model, codes[order], log(n[order]), float(log(texts)), texts > 0), SCORED), "scored-texts")

    # Words beyond the common ones get their counts by a join; none of them is in more than a small share of the texts.
    rare = scored.select("row", F.explode("rare").alias("code")).join(words.select("code", "n"), "code", "left")
    value = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(whole)))
    rare = rare.groupBy("row").agg(F.sum(value).alias("more"), F.count("n").alias("known"))
    scored = scored.drop("rare").join(rare, "row", "left")
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score",
    )
