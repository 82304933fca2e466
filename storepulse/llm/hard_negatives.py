"""Hard negatives for training an embedding model: rows of other labels that look almost as near as a true match.

Anchors and candidates meet in tiles of bounded size, so every anchor is compared with every
candidate although no task holds more than one tile.  Scores are whole numbers and exact: components are scaled and
rounded down, and tiles are multiplied by Strassen's scheme, which needs only whole additions and seven
products in place of eight.  The best rows of a tile merge with those of other tiles by the same rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.work_tables import stored
from storepulse.session import ship_package

SCALE = 256  # components are multiplied by it and rounded down
ANCHOR_TILE = 1024  # anchors of a tile, about
CANDIDATE_TILE = 8192  # candidates of a tile, about
STEP = 1024  # candidates of a tile that are multiplied at once
LEAF = 32  # matrices with a side of this length or less are multiplied directly
LARGEST = float(1 << 56)  # squared length up to which a hundred times every score fits a 64-bit number


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices.  Odd sides are filled up with zeros.

    Sums on the way may wrap around; the product is exact as long as it fits itself.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return a @ b
    if n % 2 or k % 2 or m % 2:
        return strassen(np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2))))[:n, :m]
    a11, a12, a21, a22 = a[: n // 2, : k // 2], a[: n // 2, k // 2 :], a[n // 2 :, : k // 2], a[n // 2 :, k // 2 :]
    b11, b12, b21, b22 = b[: k // 2, : m // 2], b[: k // 2, m // 2 :], b[k // 2 :, : m // 2], b[k // 2 :, m // 2 :]
    both = strassen(a11 + a22, b11 + b22)
    low = strassen(a21 + a22, b11)
    right = strassen(a11, b12 - b22)
    left = strassen(a22, b21 - b11)
    high = strassen(a11 + a12, b22)
    out = np.empty((n, m), np.int64)
    out[: n // 2, : m // 2] = both + left - high + strassen(a12 - a22, b21 + b22)
    out[: n // 2, m // 2 :] = right + high
    out[n // 2 :, : m // 2] = low + left
    out[n // 2 :, m // 2 :] = both - low + right + strassen(a21 - a11, b11 + b12)
    return out


def best_of(owner: np.ndarray, score: np.ndarray, row: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each owner's rows the ``keep`` first by score, then by row number.  Joined results of several calls can be given again."""
    order = np.lexsort((row, -score, owner))
    owner, score, row = owner[order], score[order], row[order]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    place = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
    there = place < keep
    return owner[there], score[there], row[there]


def _candidates(score: np.ndarray, allowed: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all allowed scores that aren't below the ``keep``-th best one of their line, ties included."""
    shown = np.where(allowed, score, np.iinfo(np.int64).min)
    if shown.shape[1] > keep:
        least = np.partition(shown, -keep, axis=1)[:, -keep]
        allowed = allowed & (shown >= least[:, None])
    return np.nonzero(allowed)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _mined(keep: int, windows: bool, low: int):
    """Best rows of a tile: of the anchor's label, or for each of its positives those of other labels within the score window."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        anchors, others = table.filter(table["anchor"]), table.filter(pc.invert(table["anchor"]))
        ids, other_ids = anchors["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        if not len(ids) or not len(other_ids):
            return pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")})
        a, b = _matrix(anchors["vector"]), _matrix(others["vector"])
        label, other_label = anchors["label"].to_numpy(), others["label"].to_numpy()
        if windows:
            met = anchors["positives"].combine_chunks()
            owner = np.repeat(np.arange(len(ids)), met.value_lengths().to_numpy())
            positive, top = met.flatten().field("vec_id").to_numpy(), met.flatten().field("score").to_numpy()
        else:
            owner, positive, top = np.arange(len(ids)), np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        best = (np.empty(0, np.int64),) * 3
        for start in range(0, len(b), STEP):
            score = strassen(a, b[start : start + STEP].T)[owner]
            same = label[owner][:, None] == other_label[None, start : start + STEP]
            if windows:
                allowed = ~same & (score <= top[:, None]) & (100 * score >= (low * top)[:, None])
            else:
                allowed = same & (ids[:, None] != other_ids[None, start : start + STEP])
            line, place = _candidates(score, allowed, keep)
            new = (line, score[line, place], start + place)
            best = best_of(*[np.concatenate(pair) for pair in zip(best, new)], keep)
        line, score, row = best
        columns = {"anchor_id": ids[owner[line]], "positive_id": positive[line], "positive_score": top[line], "vec_id": other_ids[row], "score": score}
        return pa.table({name: pa.array(values, pa.int64()) for name, values in columns.items()})

    return run


TILE_ROWS = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _tiled(anchors: DataFrame, rows: DataFrame, tiles: tuple[int, int]) -> DataFrame:
    """Every anchor beside every row, once, in groups of bounded size."""

    def part(salt: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")

    def all_parts(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = anchors.withColumn("i", part("anchor", tiles[0])).withColumn("j", all_parts(tiles[1])).withColumn("anchor", F.lit(True))
    right = rows.withColumn("j", part("row", tiles[1])).withColumn("i", all_parts(tiles[0])).withColumn("anchor", F.lit(False))
    return left.unionByName(right, allowMissingColumns=True).withColumn("size", F.size("vector")).groupBy("size", "i", "j")


def _first(rows: DataFrame, keep: int, *owner: str) -> DataFrame:
    """Join the best rows of all tiles: of each owner the ``keep`` first, with their rank."""
    order = Window.partitionBy(*owner).orderBy(F.col("score").desc(), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that score lower.

    ``vectors`` holds vec_id, embedding and label; ``is_anchor`` tells which rows are anchors.  A score
    is the inner product of two vectors whose components were multiplied by 256 and rounded down.  An anchor's
    positives are its ``positives`` best rows of the same label.  Negatives of a positive score at most as much as
    it does and at least ``low`` percent of that.  Higher scores come first, then smaller ids.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; a positive without
    negatives has no row.  Rows with a null id, label or vector, an empty vector, or a null or
    non-finite component take no part, nor do vectors longer than about a million.  Of rows with the same id the
    one with the smallest label and vector counts.  Vectors are compared with those of their length only.  An empty
    table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    wide = F.transform(F.col("embedding"), lambda x: x.cast("double") * SCALE)
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), wide.alias("wide"), is_anchor.alias("is_anchor"))
    # Nulls and values that aren't numbers make the sum null or NaN; NaN is above every bound.
    length = F.aggregate("wide", F.lit(0.0), lambda total, x: total + x * x)
    usable = usable.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("wide") > 0) & (length <= LARGEST))
    row = F.struct("label", F.transform("wide", lambda x: F.floor(x)).alias("vector"), "is_anchor")
    rows = stored(usable.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*"), "whole-vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    tiles = (anchors.count() // ANCHOR_TILE + 1, rows.count() // CANDIDATE_TILE + 1)

    near = _tiled(anchors, rows, tiles).applyInArrow(_mined(positives, False, low), TILE_ROWS)
    near = _first(near, positives, "anchor_id").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    anchors = stored(anchors.join(near, "vec_id"), "anchors")
    hard = _first(_tiled(anchors, rows, tiles).applyInArrow(_mined(negatives, True, low), TILE_ROWS), negatives, "anchor_id", "positive_id")
    return hard.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
