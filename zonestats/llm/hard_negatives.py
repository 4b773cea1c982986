"""Hard negatives for contrastive training, found through zone maps of vector blocks.

Candidates lie in Parquet blocks along a Hilbert curve through their widest
dimensions. Each block has the least and largest entry of every dimension, from
which interval arithmetic gives the range of inner products that an anchor can
have with the block. An anchor is compared with a block only if that range
meets one of the score windows the anchor still looks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .similar_sets import stored
from .vectors import usual_length, whole_numbers

#: Vectors of a block, anchors of a group, zone maps of a sheet: what one task reads at once.
BLOCK_ROWS, GROUP_ROWS, SHEET_BLOCKS = 4096, 16384, 4096

#: Blocks that every group reads first, to learn what the others must beat.
FIRST_BLOCKS = 4

#: The curve runs through so many dimensions, each cut into 2 ** CURVE_BITS cells.
CURVE_DIMS, CURVE_BITS = 8, 5

BLOCKS = "ids binary, labels binary, anchors binary, vectors binary, low binary, high binary"
ANCHORS = "id long, label long, place long, x binary"
FOUND = "anchor long, slot int, score long, id long"

_NONE, _ALL = -(1 << 62), 1 << 62


def curve_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (integers below 2 ** bits) on the Hilbert curve."""
    x = cells.T.astype(np.int64)
    for b in range(bits - 1, 0, -1):
        below = (1 << b) - 1
        for axis in x:
            turned = (axis >> b & 1).astype(bool)
            swapped = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swapped)
            if axis is not x[0]:
                axis ^= swapped
    x = np.bitwise_xor.accumulate(x)
    flip = np.zeros_like(x[-1])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flip
    place = np.zeros_like(flip)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> b & 1
    return place


def score_range(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each row of ``x`` with any vector between ``low`` and ``high`` (blocks by dimensions).

    Computed in doubles and widened by more than their rounding error.
    """
    up, down = np.maximum(x, 0).astype(float), np.minimum(x, 0).astype(float)
    low, high = low.T.astype(float), high.T.astype(float)
    spare = 1 + 1e-12 * (np.abs(x).astype(float) @ np.maximum(np.abs(low), np.abs(high)))
    return up @ low + down @ high - spare, up @ high + down @ low + spare


def _joined(column: pa.ChunkedArray, kind: type, width: int = 1) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _spread(rows: DataFrame, length: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every dimension."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, squares = 0, np.zeros(length), np.zeros(length)
        for _, x in whole_numbers(batches, length, scale):
            n, sums, squares = n + len(x), sums + x.sum(axis=0), squares + (x.astype(float) ** 2).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array([float(n)] * length), pa.array(sums), pa.array(squares)], ["i", "n", "s", "q"])

    totals = rows.select("vector").mapInArrow(add_up, "i int, n double, s double, q double")
    n, s, q = np.array([r[1:] for r in sorted(totals.groupBy("i").agg(F.sum("n"), F.sum("s"), F.sum("q")).collect())]).T
    n = np.maximum(n, 1)
    return s / n, np.sqrt(np.maximum(q / n - (s / n) ** 2, 0))


def vector_blocks(rows: DataFrame, length: int, scale: int) -> DataFrame:
    """Store (id, label, anchor, vector) rows in curve order, as blocks with zone maps.

    Of rows that repeat an id one takes part, with the smallest label. Equal
    vectors are spread by a hash of their ids, so they fill several blocks.
    """
    mean, deviation = _spread(rows, length, scale)
    widest = np.argsort(-deviation, kind="stable")[:CURVE_DIMS]
    mean, deviation = mean[widest], np.maximum(deviation[widest], 1e-9)
    levels = 1 << CURVE_BITS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in whole_numbers(batches, length, scale):
            cells = np.clip((x[:, widest] - mean) / deviation * (levels / 5) + levels / 2, 0, levels - 1)
            packed = x.astype(np.int32).tobytes()
            size = 4 * length
            yield pa.RecordBatch.from_arrays([
                part.column("id"), part.column("label"), part.column("anchor"),
                pa.array(curve_position(cells.astype(np.int64), CURVE_BITS)),
                pa.array([packed[k : k + size] for k in range(0, len(packed), size)], pa.binary()),
            ], ["id", "label", "anchor", "curve", "x"])

    placed = rows.mapInArrow(place, "id long, label long, anchor boolean, curve long, x binary")
    placed = placed.groupBy("id").agg(F.min(F.struct("label", "x", "anchor", "curve")).alias("row")).select("id", "row.*")
    in_order = placed.withColumn("place", F.col("curve") * 8192 + F.pmod(F.xxhash64("id"), F.lit(8192)))
    in_order = in_order.repartitionByRange("place").sortWithinPartitions("place", "id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def block(table: pa.Table) -> pa.RecordBatch:
            table = table.take(pa.array(np.argsort(table["id"].to_numpy())))  # of equal scores the first is then the smallest id
            x = _joined(table["x"], np.int32, length)
            place = np.where(table["anchor"].to_numpy(zero_copy_only=False), table["place"].to_numpy(), -1)
            parts = [table["id"].to_numpy(), table["label"].to_numpy(), place, x, x.min(axis=0), x.max(axis=0)]
            return pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], BLOCKS.replace(" binary", "").split(", "))

        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
                table = pa.Table.from_batches(waiting)
                yield block(table[:BLOCK_ROWS])
                waiting = table[BLOCK_ROWS:].to_batches()
        if sum(b.num_rows for b in waiting):
            yield block(pa.Table.from_batches(waiting))

    packed = in_order.select("id", "label", "anchor", "place", "x").mapInArrow(pack, BLOCKS)
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def anchor_rows(blocks: DataFrame, length: int) -> DataFrame:
    """The anchors among the stored vectors, with the ``team`` of neighbours on the curve that each belongs to."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                place = np.frombuffer(row["anchors"], np.int64)
                at = np.flatnonzero(place >= 0)
                x = np.frombuffer(row["vectors"], np.int32).reshape(-1, length)[at]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(row["ids"], np.int64)[at]), pa.array(np.frombuffer(row["labels"], np.int64)[at]),
                    pa.array(place[at]), pa.array([v.tobytes() for v in x], pa.binary()),
                ], ["id", "label", "place", "x"])

    anchors = stored(blocks.select("ids", "labels", "anchors", "vectors").mapInArrow(unpack, ANCHORS), "anchors")
    n = -(-anchors.count() // GROUP_ROWS)
    cuts = anchors.agg(F.percentile_approx("place", [k / n for k in range(1, n)], 100 * n)).first()[0] if n > 1 else []
    return anchors.withColumn("team", F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("place"))) if cuts else F.when(F.col("place").isNotNull(), 0))


def _looking(anchors: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lows, highs = (np.array(anchors[c].to_pylist(), np.int64).reshape(anchors.num_rows, -1) for c in ("lows", "highs"))
    return _joined(anchors["x"], np.int32, length).astype(np.int64), lows, highs


class Search:
    """Finds the best-scoring vectors of each anchor's score windows.

    ``anchors`` has id, label, x, team, and the arrays lows and highs with the
    bounds of the windows. ``same`` says whether labels must be equal or differ.
    """

    def __init__(self, blocks: DataFrame, length: int, keep: int, same: bool):
        self.blocks, self.length, self.keep, self.same = blocks, length, keep, same
        self.n_blocks = blocks.count()

    def chosen(self, anchors: DataFrame, n_teams: int, first: bool) -> DataFrame:
        """(team, block): the blocks that an anchor of the team must read, or the few that promise most."""
        length = self.length
        n_sheets = -(-self.n_blocks // SHEET_BLOCKS)
        zones = self.blocks.select("block", "low", "high", F.pmod(F.xxhash64("block"), F.lit(n_sheets)).cast("int").alias("sheet"))
        zones = zones.withColumn("team", F.explode(F.sequence(F.lit(0), F.lit(n_teams - 1))))
        anchors = anchors.select("team", "x", "lows", "highs", F.explode(F.sequence(F.lit(0), F.lit(n_sheets - 1))).alias("sheet"))

        def choose(key: tuple, anchors: pa.Table, zones: pa.Table) -> pa.Table:
            wanted = np.zeros(zones.num_rows, bool)
            if anchors.num_rows and zones.num_rows:
                x, lows, highs = _looking(anchors, length)
                most = np.zeros(zones.num_rows)
                low, high = (_joined(zones[c], np.int32, length) for c in ("low", "high"))
                for at in range(0, len(x), 1024):
                    a, b = score_range(x[at : at + 1024], low, high)
                    most += b.sum(axis=0)
                    for lo, hi in zip(lows[at : at + 1024].T, highs[at : at + 1024].T, strict=True):
                        wanted |= ((b >= lo[:, None]) & (a <= hi[:, None]) & (lo <= hi)[:, None]).any(axis=0)
                if first:
                    wanted[np.argsort(-np.where(wanted, most, -np.inf), kind="stable")[FIRST_BLOCKS:]] = False
            got = zones["block"].filter(pa.array(wanted))
            return pa.table({"team": pa.array([key[0].as_py()] * len(got), pa.int32()), "block": got})

        return anchors.groupBy("team", "sheet").cogroup(zones.groupBy("team", "sheet")).applyInArrow(choose, "team int, block long")

    def read(self, anchors: DataFrame, chosen: DataFrame) -> DataFrame:
        """(anchor, slot, score, id): the best ``keep`` of each window in every chosen block."""
        length, keep, same = self.length, self.keep, self.same
        chosen = stored(chosen, "chosen-blocks")
        reader = chosen.select(F.col("team").alias("reader"), F.col("block").alias("own_block"))
        vectors = reader.join(self.blocks.select("block", "ids", "labels", "vectors", "low", "high"), F.col("own_block") == F.col("block")).drop("block")
        rows = anchors.select("team", "id", "label", "x", "lows", "highs").join(chosen, "team")

        def compare(_: tuple, anchors: pa.Table, block: pa.Table) -> pa.Table:
            out = []
            x, lows, highs = _looking(anchors, length)
            own, label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            for row in block.to_pylist():
                ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
                low, high = (np.frombuffer(row[c], np.int32)[None] for c in ("low", "high"))
                y = np.frombuffer(row["vectors"], np.int32).reshape(-1, length)
                small = length * float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) < 1 << 53
                kind = np.float64 if small else np.int64  # doubles are exact here, and faster
                y = y.T.astype(kind)
                least, most = (b[:, 0] for b in score_range(x, low, high))
                needed = np.flatnonzero(((most[:, None] >= lows) & (least[:, None] <= highs) & (lows <= highs)).any(axis=1))
                for start in range(0, len(needed), 512):
                    at = needed[start : start + 512]
                    scores = (x[at].astype(kind) @ y).astype(np.int64)
                    fits = (label[at, None] == labels) == same
                    fits &= own[at, None] != ids
                    for slot in range(lows.shape[1]):
                        left = np.where(fits & (scores >= lows[at, slot, None]) & (scores <= highs[at, slot, None]), scores, _NONE)
                        for _ in range(min(keep, len(ids))):
                            best = left.argmax(axis=1)
                            score = left[np.arange(len(at)), best]
                            got = np.flatnonzero(score > _NONE)
                            if not len(got):
                                break
                            out.append((own[at[got]], np.full(len(got), slot, np.int32), score[got], ids[best[got]]))
                            left[got, best[got]] = _NONE
            columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, t) for t in (np.int64, np.int32, np.int64, np.int64)]
            return pa.table(columns, ["anchor", "slot", "score", "id"])

        return rows.groupBy("team", "block").cogroup(vectors.groupBy("reader", "own_block")).applyInArrow(compare, FOUND)

    def best(self, found: DataFrame) -> DataFrame:
        """The first ``keep`` of each window, with their rank."""
        order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.keep)

    def run(self, anchors: DataFrame, n_teams: int) -> DataFrame:
        first = stored(self.chosen(anchors, n_teams, True), "first-blocks")
        found = stored(self.best(self.read(anchors, first)), "first-found")
        # a window that is full already only takes what scores at least as high as its last one
        floors = found.where(F.col("rank") == self.keep).groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("floors"))
        raised = F.transform("lows", lambda low, k: F.greatest(low, F.try_element_at("floors", k)))
        anchors = stored(anchors.join(floors, "id", "left").withColumn("lows", F.when(F.col("floors").isNull(), F.col("lows")).otherwise(raised)).drop("floors"), "raised-windows")
        rest = self.chosen(anchors, n_teams, False).join(first, ["team", "block"], "left_anti")
        return stored(self.best(found.drop("rank").unionByName(self.read(anchors, rest))), "found")


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
    scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest vectors of other labels that are not too near.

    Entries count as floor(scale * entry) and scores are inner products, so
    they are exact; of equal scores the smaller id comes first. ``anchors`` is a
    condition on the input rows. An anchor's positives are the ``positives``
    best other rows of its label; its negatives for one of them are the best
    ``negatives`` rows of other labels that score between ``least_percent`` and
    ``most_percent`` % of the positive's score. Positives without such a row
    give no result.

    Rows without an id, label or vector take no part, nor do vectors of
    another length than most, or with a null, non-finite or huge entry (2^27 or
    more after scaling). Of rows that repeat an id one takes part. An empty
    table gives an empty result.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.
    """
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(vector_col).alias("vector"),
    ).where("id IS NOT NULL AND label IS NOT NULL")
    length = usual_length(rows, "vector")
    if not length:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    blocks = vector_blocks(rows, length, scale)
    anchor = anchor_rows(blocks, length)
    n_teams = (anchor.agg(F.max("team")).first()[0] or 0) + 1
    everything = anchor.withColumn("lows", F.array(F.lit(_NONE + 1))).withColumn("highs", F.array(F.lit(_ALL)))
    near = Search(blocks, length, positives, True).run(everything, n_teams)

    near = near.select(
        "anchor", F.col("id").alias("positive"), "score", (F.col("rank") - 1).alias("slot"),
        F.expr(f"({least_percent} * score + pmod(-{least_percent} * score, 100)) div 100").alias("low"),
        F.expr(f"({most_percent} * score - pmod({most_percent} * score, 100)) div 100").alias("high"))
    in_order = F.sort_array(F.collect_list(F.struct("slot", "low", "high")))
    windows = near.groupBy(F.col("anchor").alias("id")).agg(in_order.alias("w"))
    # every anchor gets the same number of windows; the missing ones are empty
    bound = lambda name, empty: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda k: F.coalesce(F.get("w", k)[name], F.lit(empty)))
    looking = anchor.join(windows, "id").withColumn("lows", bound("low", 1)).withColumn("highs", bound("high", 0)).drop("w")
    far = Search(blocks, length, negatives, False).run(looking, n_teams)
    return far.select("anchor", "slot", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(near, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", "negative_id",
        F.col("score").alias("positive_score"), "negative_score")
