"""Near-duplicate vectors by lattice hashing.

Vectors are projected at random to a few times eight dimensions.  Each eight numbers are
decoded to the nearest point of the E8 lattice, the densest packing of that dimension, and the
points together name a cell.  Near vectors share a cell, or a neighbouring one that is
probed too, in at least one of several tables.  Every pair met is verified by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import connected_components
from storepulse.llm.text_scan import mix
from storepulse.llm.work_tables import stored
from storepulse.session import ship_package

TABLES = 16
BLOCKS = 3  # lattice points that name a cell together
SCALE = 0.45  # of the projections; larger makes cells finer
PROBES = 3  # neighbouring cells that a vector also enters
BLOCK = 1000  # vectors of a cell compared in one task


def _even(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest points of D8 (whole numbers with an even sum), and their squared distances."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(1)
    odd = near.sum(1) % 2 != 0
    rows = np.flatnonzero(odd)
    near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
    return near, ((x - near) ** 2).sum(1)


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows of eight numbers: twice the nearest E8 point, twice a near other one, and how much farther that is."""
    whole, a = _even(x)
    half, b = _even(x - 0.5)
    first = np.where((a <= b)[:, None], 2 * whole, 2 * half + 1)
    second = np.where((a <= b)[:, None], 2 * half + 1, 2 * whole)
    # The nearest neighbour of the same kind moves the two coordinates with the largest remainders.
    off = x - first / 2
    top = np.argsort(-np.abs(off), axis=1)[:, :2]
    rows = np.arange(len(x))[:, None]
    moved = first.copy()
    moved[rows, top] += np.where(off[rows, top] >= 0, 2, -2)
    c = ((x - moved / 2) ** 2).sum(1)
    other = np.where((c < np.maximum(a, b))[:, None], moved, second)
    return first.astype(np.int64), other.astype(np.int64), np.minimum(np.maximum(a, b), c) - np.minimum(a, b)


def lattice_cells(unit: np.ndarray, seed: int = 8) -> np.ndarray:
    """Keys of the cells that each unit vector enters, one row of ``TABLES * (1 + PROBES)`` per vector."""
    rng, keys = np.random.default_rng(seed), []
    odd = rng.integers(1, 1 << 62, (BLOCKS, 8), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for table in range(TABLES):
        near, other, extra = [], [], []
        for block in range(BLOCKS):
            a, b, more = nearest_e8(unit @ rng.standard_normal((unit.shape[1], 8)) * SCALE)
            near.append(mix((a.astype(np.uint64) * odd[block]).sum(1, dtype=np.uint64)))
            other.append(mix((b.astype(np.uint64) * odd[block]).sum(1, dtype=np.uint64)))
            extra.append(more)
        # Cells that differ from the home cell in some blocks, the least distant first.
        choices = sorted(range(1 << BLOCKS), key=lambda c: bin(c).count("1"))[: 1 + PROBES]
        for choice in choices:
            key = np.full(len(unit), table, np.uint64)
            for block in range(BLOCKS):
                key = mix(key * np.uint64(31) + (other if choice >> block & 1 else near)[block])
            keys.append(key)
    return np.column_stack(keys).view(np.int64)


def _units(column: pa.Array) -> tuple[list[bytes | None], list[np.ndarray | None]]:
    """Each row of numbers at length one, and its cells; null for rows that are null, empty, zero or not finite."""
    rows = [np.array(v, float) if v is not None else np.empty(0) for v in column.to_pylist()]
    length = np.array([len(r) if np.isfinite(r).all() and r.any() else 0 for r in rows], int)
    units, cells = [None] * len(rows), [None] * len(rows)
    for width in np.unique(length[length > 0]):
        at = np.flatnonzero(length == width)
        unit = np.array([rows[k] for k in at])
        unit /= np.abs(unit).max(1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for k, u, c in zip(at.tolist(), unit, lattice_cells(unit)):
            units[k], cells[k] = u.tobytes(), c
    return units, cells


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            units, cells = _units(part.column("embedding"))
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(units, pa.binary()), pa.array(cells, pa.list_(pa.int64()))], ["vec_id", "unit", "cells"])


def _compared(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cell, keys, side = (table.column(c).to_numpy() for c in ("cell", "key", "side"))
        unit = np.array([np.frombuffer(u) for u in table.column("unit").to_pylist()])
        first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        found = [np.empty((0, 2), np.int64)]
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            left = start + np.flatnonzero(side[start:end] != 1)
            right = start + np.flatnonzero(side[start:end] != 0)  # side 2 is compared within itself
            met = np.argwhere(unit[left] @ unit[right].T >= least)
            if len(met):
                pair = np.sort(np.column_stack([keys[left[met[:, 0]]], keys[right[met[:, 1]]]]), axis=1)
                found.append(pair[pair[:, 0] < pair[:, 1]])
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})

    return run


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Find vectors of ``vectors`` (vec_id, embedding) with a cosine of at least ``least``.

    Returns ``vec_id, n_links, component_id, kept``, one row per input row: the number of other
    rows linked directly, the smallest vec_id reachable over links, and whether that is
    the row's own.  Vectors that are null, zero, or hold null or non-finite numbers link with nothing.
    Vectors link only with others of their length.  Equal vectors are compared once and counted as often as
    they occur.  Cells of any size are compared whole, in blocks.
    """
    ship_package(vectors.sparkSession)
    hashed = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(_hashed, "vec_id long, unit binary, cells array<long>")
    own = F.when(F.col("unit").isNotNull(), F.xxhash64("unit")).otherwise(F.xxhash64("vec_id", F.lit("alone"), F.monotonically_increasing_id()))
    hashed = stored(hashed.withColumn("key", own), "hashed-vectors")
    distinct = stored(hashed.where("unit IS NOT NULL").groupBy("key").agg(F.first("unit").alias("unit"), F.first("cells").alias("cells")), "distinct-vectors")
    entries = distinct.select("key", F.explode(F.array_distinct("cells")).alias("cell"))
    sizes = entries.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    # Most cells hold one vector; only for the others are the vectors themselves sent along.
    sizes = stored(sizes, "shared-cells")
    rows = stored(entries.join(sizes, "cell"), "cell-entries").join(distinct.select("key", "unit"), "key")
    rows = rows.withColumn("mine", F.pmod(F.xxhash64("key", F.lit("block")), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    mine, other = F.col("mine"), F.col("other")
    rows = rows.select("cell", "blocks", F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j"), "key", "unit", F.when(mine == other, 2).when(mine < other, 0).otherwise(1).alias("side"))
    # Cells of one block are compared many to a task, larger ones by pairs of blocks.
    shares = max(1, sizes.where("blocks = 1").agg(F.sum("size")).first()[0] or 0) // (4 * BLOCK) + 1
    share = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cell"), F.lit(shares))).otherwise(F.col("cell"))
    rows = rows.withColumn("share", share)
    links = stored(rows.withColumn("length", F.length("unit")).groupBy("share", "blocks", "i", "j", "length").applyInArrow(_compared(least), "a long, b long").distinct(), "vector-links")

    copies = hashed.groupBy("key").agg(F.count("*").alias("copies"), F.min("vec_id").alias("low"))
    both = links.union(links.select("b", "a")).toDF("key", "partner")
    linked = both.join(copies.select(F.col("key").alias("partner"), "copies"), "partner").groupBy("key").agg(F.sum("copies").alias("n"))
    parts = connected_components(links).withColumnRenamed("node", "key")
    classes = copies.join(linked, "key", "left").join(parts, "key", "left").withColumn("part", F.coalesce("component", "key"))
    lowest = classes.groupBy("part").agg(F.min("low").alias("component_id"))
    classes = classes.join(lowest, "part").select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return hashed.select("vec_id", "key").join(classes, "key").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
