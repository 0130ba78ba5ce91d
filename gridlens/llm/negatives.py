"""Mine hard negatives for contrastive training, with exact scores from subset-sum tables."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.storage import id_in, id_out, settle, shuffle_width

_BLOCK = 1 << 16  # most anchors, and about the most candidates, that meet in one task
_TILE = 64  # anchors scored together
_LIMIT = 65_536  # larger components could make a score exceed a long


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix, short ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack integer vectors by bit: one byte per eight dimensions, for each bit from the sign down.

    Indexed by bit, group of dimensions and vector.
    """
    bits = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((vectors >> b & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for b in reversed(range(bits))])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the anchors' sums over the byte's bits.

    Indexed by group, byte and anchor.
    """
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).reshape(len(anchors), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, :, bit].T[:, None]
    # The sum over all dimensions of any subset fits this type.
    return sums.astype(np.min_scalar_type(-1 - int(np.abs(anchors).sum(axis=1).max(initial=0))))


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all anchors (rows) with all candidates, by one look-up per plane and group."""
    bits, groups, n = planes.shape
    most = int(np.abs(sums.astype(np.int64)).max(initial=0)) * groups << bits
    total = np.empty((sums.shape[2], n), np.min_scalar_type(-1 - most))
    for lo in range(0, n, 1024):
        part = planes[:, :, lo:lo + 1024]
        out = np.zeros((part.shape[2], sums.shape[2]), total.dtype)
        for k, plane in enumerate(part):
            line = sums[0].take(plane[0], axis=0)
            for table, byte in zip(sums[1:], plane[1:]):
                line += table.take(byte, axis=0)
            out += out  # shift, then add; the first plane holds the signs
            out = out - line if k == 0 else np.add(out, line, out=out)
        total[:, lo:lo + 1024] = out.T
    return total


def _best(score: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the ``n`` largest scores of each row, the first of equal ones first.

    They are overwritten by the least value of the type, which marks what isn't there.
    """
    least, row = np.iinfo(score.dtype).min, np.arange(len(score))
    places, values = [], []
    for _ in range(min(n, score.shape[1])):
        places.append(score.argmax(axis=1))
        values.append(score[row, places[-1]])
        score[row, places[-1]] = least
    return np.array(places).T, np.array(values).T


def _sides(anchors: pa.Table, rows: pa.Table):
    rows = rows.sort_by("id")
    width = max(8, *(t["vector"].combine_chunks().value_lengths().to_numpy().max(initial=0) for t in (anchors, rows)))
    return _matrix(anchors["vector"], width), _matrix(rows["vector"], width), rows["id"].to_numpy(), rows["label"].to_numpy()


def _nearest(n: int):
    """The best ``n`` rows with an anchor's label among those of one task."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if anchors.num_rows and rows.num_rows:
            left, right, ids, labels = _sides(anchors, rows)
            number, own_id, own_label = (anchors[c].to_numpy() for c in ("anchor", "id", "label"))
            planes = bit_planes(right)
            by_label = np.argsort(labels, kind="stable")
            for label in np.unique(own_label):
                lo, hi = np.searchsorted(labels, [label, label + 1], sorter=by_label)
                same, mine = by_label[lo:hi], np.flatnonzero(own_label == label)
                for tile in (mine[k:k + _TILE] for k in range(0, len(mine) if hi > lo else 0, _TILE)):
                    score = scores(subset_sums(left[tile]), planes[:, :, same])
                    least = np.iinfo(score.dtype).min
                    for line, a, b in zip(score, *(np.searchsorted(ids[same], own_id[tile], side) for side in ("left", "right"))):
                        line[a:b] = least  # the anchor itself
                    place, value = _best(score, n)
                    at = np.nonzero(value > least)
                    found.append((number[tile][at[0]], ids[same][place[at]], value[at].astype(np.int64)))
        return pa.table(dict(zip(("anchor", "id", "score"), (np.concatenate(c) for c in zip(*found)))))
    return run


def _between(n: int, low: int, high: int):
    """The best ``n`` rows with another label whose score lies in a positive's range, among those of one task."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if anchors.num_rows and rows.num_rows:
            left, right, ids, labels = _sides(anchors, rows)
            number, own_label = (anchors[c].to_numpy() for c in ("anchor", "label"))
            most = int(anchors["positives"].combine_chunks().value_lengths().to_numpy().max())
            positive, known = _matrix(anchors["positives"], most), _matrix(anchors["ranks"], most)
            planes = bit_planes(right)
            for tile in (np.arange(k, min(k + _TILE, len(left))) for k in range(0, len(left), _TILE)):
                score = scores(subset_sums(left[tile]), planes)
                least = np.iinfo(score.dtype).min
                np.copyto(score, least, where=own_label[tile][:, None] == labels)
                for k in range(most):  # by falling score, so what is above one range is above the next
                    floor, ceiling = -(-low * positive[tile, k] // 100), high * positive[tile, k] // 100
                    ceiling = np.clip(ceiling, least, np.iinfo(score.dtype).max).astype(score.dtype)
                    np.copyto(score, least, where=score > ceiling[:, None])
                    place, value = _best(score, n)
                    at = np.nonzero((value > least) & (value >= floor[:, None]) & (known[tile, k] > 0)[:, None])
                    found.append((number[tile][at[0]], known[tile, k][at[0]], ids[place[at]], value[at].astype(np.int64)))
                    for j in reversed(range(place.shape[1])):
                        score[np.arange(len(tile)), place[:, j]] = value[:, j]
        return pa.table(dict(zip(("anchor", "positive", "id", "score"), (np.concatenate(c) for c in zip(*found)))))
    return run


def _first(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The first ``n`` rows per key by falling score, ties by id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, find rows of other labels that score nearly as high.

    ``anchor`` says which rows are anchors. Components are scaled to integers (``floor(256 *
    x)``); a score is the exact inner product of two such vectors. An anchor's positives are
    the ``positives`` rows of its label with the highest scores. Each gets the best
    ``negatives`` rows of other labels whose score is ``low`` to ``high`` percent of its own.
    Ties go to the smaller id.

    All anchors are scored against all rows, in blocks. Anchors become tables of the sums of
    every subset of eight dimensions; rows become bit planes whose bytes index these tables,
    so a score takes only look-ups, shifts and additions. A task gives back the few best rows
    per anchor, which windows then merge.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null label, a null vector, or a
    component that is null, not finite or beyond 65,536 take no part. Shorter vectors count
    as filled up with zeros. Equal anchor rows are one; rows with an anchor's id are never
    its positives. A null id ranks as the smallest.
    """
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) <= _LIMIT, F.lit(False)))
    rows = settle(vectors.where(F.col(label_col).isNotNull() & usable).select(
        id_in(id_col).alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * 256).cast("int")).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("chosen")), "vectors")
    anchors = settle(rows.where("chosen").select("id", "label", "vector").distinct()
                     .withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    rows = rows.drop("chosen")

    # Block k of the anchors meets block j of the rows in one task.
    left = math.ceil(anchors.count() / _BLOCK) or 1
    right = max(math.ceil(rows.count() / _BLOCK), 2 * shuffle_width(vectors))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def meet(anchors: DataFrame, match, schema: str) -> DataFrame:
        one = anchors.withColumn("k", F.pmod("anchor", F.lit(left))).withColumn("j", every(right))
        two = rows.withColumn("j", F.pmod(F.monotonically_increasing_id(), F.lit(right))).withColumn("k", every(left))
        return one.groupBy("k", "j").cogroup(two.groupBy("k", "j")).applyInArrow(match, schema)

    near = settle(_first(meet(anchors, _nearest(positives), "anchor long, id long, score long"), ["anchor"], positives), "positives")
    lists = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near")).select(
        "anchor", F.col("near.score").alias("positives"), F.col("near.rank").alias("ranks"))
    far = _first(meet(anchors.join(lists, "anchor"), _between(negatives, low, high),
                      "anchor long, positive long, id long, score long"), ["anchor", "positive"], negatives)
    pairs = near.select("anchor", F.col("rank").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (far.join(pairs, ["anchor", "positive"]).join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
            .select(id_out("anchor_id").alias("anchor_id"), id_out("positive_id").alias("positive_id"), "rank",
                    id_out("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
