"""Mix documents so that the domains reach target shares of all tokens.

A document may belong to several domains in part.  A classifier learned from a labelled
table gives each document's share in every domain; then rates (how often a document is used) are
fitted so that the expected tokens of each domain match the targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text_scan import by_chunk, chunks, scan_words, text_buffers
from storepulse.llm.work_tables import stored
from storepulse.session import ship_package

BUCKETS = 4096  # words are counted by hash in so many buckets
EVIDENCE = 20  # words whose evidence a longer text gives at most, so that mixed texts keep mixed shares
ROUNDS = 100  # projected-gradient steps at most
TOLERANCE = 0.001  # relative difference from a target that ends the fit


def _buckets(words) -> np.ndarray:
    return (words.hash >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def _count_words(domains: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(domains) * BUCKETS, np.int64)
        for batch in batches:
            for part in chunks(batch):
                words = scan_words(*text_buffers(part.column("text")))
                label = np.array([domains.index(d) for d in part.column("domain").to_pylist()])
                total += np.bincount(label[words.doc] * BUCKETS + _buckets(words), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "n"])

    return run


def fit_domains(labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Log shares (domain, bucket) of the words of all rows of ``labelled`` (text, domain) with one of ``domains``."""
    rows = labelled.where(F.col("domain").isin(domains)).select("text", "domain")
    cells = rows.mapInArrow(_count_words(domains), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(len(domains) * BUCKETS, 0.5)
    counts[cells.column("cell").to_numpy()] += cells.column("n").to_numpy()
    counts = counts.reshape(len(domains), BUCKETS)
    return np.log(counts / counts.sum(1, keepdims=True))


def domain_shares(text: Column, shares: np.ndarray) -> Column:
    """For each text its number of words and its membership in every domain: ``struct<tokens:double,member:array<double>>``.

    The members sum to 1; a text without words belongs to all domains alike.
    """
    k = len(shares)

    def measure(column: pa.Array) -> pa.Array:
        words = scan_words(*text_buffers(column))
        n, bucket = np.diff(words.first), _buckets(words)
        score = np.column_stack([np.bincount(words.doc, row[bucket], len(n)) for row in shares])
        score *= (np.minimum(n, EVIDENCE) / np.maximum(n, 1))[:, None]
        member = np.exp(score - score.max(1, keepdims=True))
        member /= member.sum(1, keepdims=True)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(n) * k + 1, k, dtype=np.int32)), pa.array(member.ravel()))
        return pa.StructArray.from_arrays([pa.array(n.astype(float)), lists], ["tokens", "member"])

    return F.arrow_udf(lambda column: by_chunk(column, measure), "struct<tokens:double,member:array<double>>")(text.cast("string"))


def _rate(member: Column, steps: list[list[float]]) -> Column:
    """A document's rate after the given gradient steps from 1, never below 0.  Steps are rows of a literal table."""
    if not steps:
        return F.lit(1.0)
    table = F.from_json(F.lit(str(steps)), "array<array<double>>")
    return F.aggregate(table, F.lit(1.0), lambda r, s: F.greatest(r + F.aggregate(F.zip_with(member, s, lambda a, b: a * b), F.lit(0.0), lambda x, y: x + y), F.lit(0.0)))


def fit_rates(members: DataFrame, targets: list[float]) -> list[list[float]]:
    """Gradient steps that bring the tokens of each domain to ``targets`` shares.

    Minimises the squared relative differences between expected and wanted tokens over all
    nonnegative rates.  The total is the least for which no domain must be thinned out on
    average.  Each step is one aggregate over ``members`` (tokens, member); only the sums of the domains reach
    the driver.
    """
    domains = range(len(targets))
    first = members.agg(*[F.sum(F.col("tokens") * F.col("member")[d]) for d in domains]).first()
    now = np.array([x or 0.0 for x in first])
    wanted = np.array(targets, float) / sum(targets)
    there = (now > 0) & (wanted > 0)
    if not there.any():
        return []
    goal = wanted * (now[there] / wanted[there]).max()
    scale, steps = np.where(now > 0, now, 1.0), []
    for _ in range(ROUNDS):
        gap = np.where(now > 0, (goal - now) / scale, 0.0)
        if np.abs(gap[there] * scale[there] / goal[there]).max() < TOLERANCE:
            break
        steps.append([round(float(g), 9) for g in gap])
        weight = F.col("tokens") * _rate(F.col("member"), steps)
        now = np.array([x or 0.0 for x in members.agg(*[F.sum(weight * F.col("member")[d]) for d in domains]).first()])
    return steps


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Give each row of ``docs`` (doc_id, text, ...) the rate at which it should be used.

    ``labelled`` (text, domain) teaches the domains; ``targets`` maps each domain to its share of all
    tokens.  Adds ``tokens``, ``member`` (share in each domain, in the order of ``targets``), ``rate`` and
    ``copies``: the rate rounded up or down by a hash of doc_id, so that the expected number of copies is the
    rate.  Texts without words have 0 tokens and belong to all domains alike.  Domains without
    any tokens are left out of the fit.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    shares = fit_domains(labelled, list(targets))
    measured = docs.withColumn("_m", domain_shares(F.col("text"), shares))
    steps = fit_rates(stored(measured.select("_m.tokens", "_m.member"), "members"), list(targets.values()))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rated = measured.select(*docs.columns, "_m.tokens", "_m.member").withColumn("rate", _rate(F.col("member"), steps))
    return rated.withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
