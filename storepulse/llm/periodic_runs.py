"""Stretches of text that repeat the same words over and over, and texts without the repeats.

Broken page templates and looping generators leave texts such as "buy now buy now buy now ...".
A run is a stretch of words with a smallest period, repeated at least four times.  Every word
of a run is therefore frequent within it.  So a text is first split at words that are too rare to
belong to any run; rarer words then split its parts, until nothing changes.  Little of a normal text is
left, and only that is compared with itself at every distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text_scan import chunks
from storepulse.session import ship_package

REPEATS = 4  # a run is at least this many periods long
LEAST_WORDS = 6  # and at least so many words
CHUNK_BYTES = 8 << 20  # texts that are scanned together
PRIMES = (2_147_483_647, 2_147_483_629)  # moduli of the two hashes, below 2^31

SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def frequent_segments(word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the parts of the texts in which every word is frequent enough for a run.

    ``word`` holds the word numbers of all texts, ``first`` where each text starts and the last one ends.
    """
    start, end = first[:-1], first[1:]
    done: list[tuple[np.ndarray, np.ndarray]] = []
    words = int(word.max(initial=0)) + 1
    while True:
        long = end - start >= LEAST_WORDS
        start, end = start[long], end[long]
        if not len(start):
            break
        size = end - start
        part = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(part)) + np.repeat(start - np.cumsum(size) + size, size)
        key = part * words + word[at]
        order = np.argsort(key, kind="stable")
        edge = np.flatnonzero(np.diff(key[order], prepend=-1, append=-1))
        times = np.diff(edge)
        often = np.empty(len(key), bool)
        often[order] = np.repeat(times >= REPEATS, times)
        # Parts without rare words are settled; the others are split at them.
        open_parts = np.bincount(part[~often], minlength=len(size)) > 0
        done.append((start[~open_parts], end[~open_parts]))
        left = often & open_parts[part]
        at, part = at[left], part[left]
        new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(part, prepend=-1) != 0))
        start, end = at[new], at[np.append(new[1:], len(at)) - 1] + 1 if len(at) else at
    if not done:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([a for a, _ in done]), np.concatenate([b for _, b in done])


class LagHash:
    """Tells in constant time whether ranges of words equal those a given distance later."""

    def __init__(self, word: np.ndarray):
        rng, self.sums, self.powers = np.random.default_rng(13), [], []
        for prime in PRIMES:
            base = int(rng.integers(1 << 20, prime))
            power, size = np.ones(len(word) + 1, np.uint64), 1
            while size < len(power):
                more = min(size, len(power) - size)
                power[size : size + more] = power[:more] * np.uint64(pow(base, size, prime)) % np.uint64(prime)
                size += more
            code = rng.integers(1, prime, int(word.max(initial=0)) + 1, dtype=np.uint64)[word]
            total = np.zeros(len(word) + 1, np.uint64)
            np.cumsum(code * power[:-1] % np.uint64(prime), out=total[1:])
            self.sums.append(total)
            self.powers.append(power)

    def same(self, start: np.ndarray, length: np.ndarray | int, lag: int) -> np.ndarray:
        equal = np.ones(len(start), bool)
        for prime, total, power in zip(PRIMES, self.sums, self.powers):
            p = np.uint64(prime)
            here = (total[start + length] - total[start]) % p * power[lag] % p
            equal &= here == (total[start + lag + length] - total[start + lag]) % p
        return equal


def _farthest(same, most: np.ndarray) -> np.ndarray:
    """The greatest value up to ``most`` for which ``same`` holds, if it holds for all smaller ones."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = same(middle)
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return low


def _prime_factors(n: int) -> list[int]:
    found, d = [], 2
    while d * d <= n:
        if n % d == 0:
            found.append(d)
            while n % d == 0:
                n //= d
        d += 1
    return found + [n] if n > 1 else found


def runs_of(word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows ``start, length, period``, by start and period; starts count from the first text's.

    At distance q, a run holds a block of q words that starts at a multiple of q and equals the next
    block.  So only one place in q is looked at, and all distances together cost about n log n.
    """
    start, end = frequent_segments(word, first)
    if not len(start):
        return np.empty((0, 3), np.int64)
    order = np.argsort(start - end, kind="stable")  # longest first
    start, end = start[order], end[order]
    size = end - start + 1  # each is followed by a word of its own, so that no match crosses
    base = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(start - base, size)
    closing = base + size - 1
    at[closing] = 0
    w = word[at].astype(np.int64)
    w[closing] = int(word.max()) + 1 + np.arange(len(closing))
    hashes, found = LagHash(w), []
    for q in range(1, int(size[0] - 1) // REPEATS + 1):
        n = int(base[k] + size[k]) if (k := int(np.searchsorted(1 - size, -max(LEAST_WORDS, REPEATS * q), "right")) - 1) >= 0 else 0
        if n <= 2 * q:
            break
        hit = np.flatnonzero(w[: n - q : q] == w[q:n:q]) * q
        hit = hit[hit + 2 * q <= n]
        if q > 2 and len(hit):
            hit = hit[w[hit + 1] == w[hit + q + 1]]
            hit = hit[w[hit + 2] == w[hit + q + 2]]
        if not len(hit):
            continue
        hit = hit[hashes.same(hit, q, q)]
        hit = hit[np.diff(hit, prepend=-q - 1) != q]  # blocks in a row belong to one stretch
        for prime in _prime_factors(q):
            # A shorter period of both blocks is one of the whole stretch, which is found at that distance.
            hit = hit[~hashes.same(hit, 2 * q - q // prime, q // prime)]
        if not len(hit):
            continue
        after = _farthest(lambda x: hashes.same(hit, x, q), n - q - hit)
        before = _farthest(lambda x: hashes.same(hit - x, x, q), hit)
        run = np.column_stack([hit - before, after + before + q, np.full(len(hit), q)])
        found.append(run[run[:, 1] >= max(LEAST_WORDS, REPEATS * q)])
    if not found:
        return np.empty((0, 3), np.int64)
    runs = np.unique(np.concatenate(found), axis=0)
    part = np.searchsorted(base, runs[:, 0], "right") - 1
    runs[:, 0] += start[part] - base[part]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, limit=CHUNK_BYTES):
            texts = [(text or "").encode().split() for text in part.column("text").to_pylist()]
            first = np.cumsum([0, *map(len, texts)])
            words = pa.array([w for text in texts for w in text], pa.binary())
            runs = runs_of(words.dictionary_encode().indices.to_numpy(), first)
            doc = np.searchsorted(first, runs[:, 0], "right") - 1
            change = np.zeros(first[-1] + 1, np.int64)  # +1 where the repeats of a run begin, -1 after its end
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            keep = np.cumsum(change) == 0
            for k in np.unique(doc).tolist():
                texts[k] = list(compress(texts[k], keep[first[k] : first[k + 1]].tolist()))
            runs[:, 0] -= first[doc]
            fields = [pa.array(column, pa.int64()) for column in runs.T]
            at = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(at), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            collapsed = pa.array([b" ".join(text) for text in texts], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, collapsed], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text of ``docs`` (doc_id, text) and leave only the first period of each.

    Words are what lies between blanks, tabs, and line, form and page breaks.  A run is a stretch of consecutive
    words with smallest period q that is at least six words and four periods long and can't be extended.
    Returns one row per input row: ``doc_id, runs`` (start, length, period in words, by start and
    period) and ``collapsed``: the remaining words joined by one blank.  Runs may overlap; a word goes
    if it repeats in any of them.

    Null and empty texts have no runs and an empty ``collapsed``.  Repeated rows and null ids are kept
    as they are, other columns are left out, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_scan, SCHEMA)


def strongest_run(runs: Column) -> Column:
    """The run with most periods, the first one of equals; null if there is none."""
    return F.aggregate(
        F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))),
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )


def run_digest(found: DataFrame) -> DataFrame:
    """One short row per row of ``collapse_runs``: number of runs, the strongest one, and hashes of all runs and of the remaining text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", strongest_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
