"""Near duplicates by SimHash, searched with a Gray-ordered hierarchical index."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.storage import id_in, id_out, settle, shuffle_width

_FAN = 4
_PAIRS = 100_000  # node pairs expanded at a time
_ROWS = 200_000  # fingerprints searched at a time, in whole groups


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash: a bit is set if it is in over half of the shingles' hashes."""
    words = text.lower().split()  # of bytes: changes A-Z only, splits at ASCII white space
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], 42) for a, b in zip(starts, starts[size:])], "<u8")
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[lo:lo + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each value in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayIndex:
    """Hierarchy over fingerprints sorted by group and Gray rank.

    Level 0 holds the fingerprints. Up to four neighbours of a group share a node above,
    which keeps the bits they agree on. Two nodes that differ in more agreed bits than
    allowed hold no link, so all pairs below them are skipped at once.
    """

    def __init__(self, group: np.ndarray, prints: np.ndarray):
        every = ~np.uint64(0)
        self.levels = [(np.arange(len(group) + 1), prints, np.full(len(group), every))]
        self.rows = [np.arange(len(group))]  # first fingerprint of each node
        agreed = self.levels[0][2]
        while (group[1:] == group[:-1]).any():
            new = np.r_[True, group[1:] != group[:-1]]
            within = np.arange(len(group)) - np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
            at = np.flatnonzero(within % _FAN == 0)
            ones, zeros = np.bitwise_and.reduceat(prints & agreed, at), np.bitwise_or.reduceat(prints | ~agreed, at)
            group, prints, agreed = group[at], ones, ~(ones ^ zeros)
            self.levels.append((np.r_[at, len(within)], prints, agreed))
            self.rows.append(self.rows[-1][at])

    def components(self, distance: int) -> np.ndarray:
        """For each fingerprint the first one that links of at most ``distance`` bits lead to.

        Pairs of nodes that already belong to one component are skipped, so a dense cluster
        doesn't cost all its pairs.
        """
        root = np.arange(len(self.rows[0]))
        top = np.arange(len(self.rows[-1]))
        stack = [(len(self.levels) - 1, top, top)]
        while stack:
            level, a, b = stack.pop()
            if not level:
                continue
            if len(a) > _PAIRS:
                stack.append((level, a[_PAIRS:], b[_PAIRS:]))
                a, b = a[:_PAIRS], b[:_PAIRS]
            low, high = (f.reduceat(root, self.rows[level]) for f in (np.minimum, np.maximum))
            apart = (np.minimum(low[a], low[b]) != np.maximum(high[a], high[b]))
            a, b = a[apart], b[apart]
            first = self.levels[level][0]
            _, prints, agreed = self.levels[level - 1]
            i, j = (x.ravel() for x in np.divmod(np.arange(_FAN * _FAN), _FAN))
            x, y = first[a][:, None] + i, first[b][:, None] + j
            real = (x < first[a + 1][:, None]) & (y < first[b + 1][:, None]) & ((x < y) | ((x == y) & (level > 1)))
            x, y = x[real], y[real]
            near = np.bitwise_count((prints[x] ^ prints[y]) & agreed[x] & agreed[y]) <= distance
            x, y = x[near], y[near]
            if level > 1:
                stack.append((level - 1, x, y))
            else:
                _unite(root, x, y)
        return root


def _unite(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    while True:
        a, b = root[x], root[y]
        apart = a != b
        if not apart.any():
            return
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _links(distance: int):
    def search(table: pa.Table) -> pa.RecordBatch:
        node = table["node"].to_numpy()
        root = GrayIndex(table["unit"].to_numpy(), table["print"].to_numpy().view(np.uint64)).components(distance)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["u", "v"])

    def run(batches):
        """Search runs of whole groups; a group may reach over several batches."""
        held, rows, enough = [], 0, _ROWS
        for batch in batches:
            held, rows = [*held, batch], rows + batch.num_rows
            if rows < enough:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            unit = table["unit"].to_numpy()
            last = int(np.searchsorted(unit, unit[-1]))
            if last:
                yield search(table.slice(0, last))
                table = table.slice(last).combine_chunks()
            held, rows = table.to_batches(), table.num_rows
            enough = max(_ROWS, 2 * rows)
        if rows:
            yield search(pa.Table.from_batches(held).combine_chunks())
    return run


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4, group_rows: int = 200_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``distance`` bits.

    Equal fingerprints count once. The 64 bits are cut into ``distance + 1`` bands; two
    fingerprints within the distance agree on a whole band, so each meets all its partners
    among those that share one of its bands. Every such group is searched with a
    ``GrayIndex``. Groups above ``group_rows`` are cut into parts, and each two parts meet
    in a task of their own.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links lead to. A text without words has
    fingerprint zero. Null ids rank as the smallest.
    """
    def prints_of(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)),
                                              pa.array(gray_rank(prints).view(np.int64))], ["id", "print", "gray"])

    plain = documents.select(id_in(id_col).alias("id"),
                             F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    prints = settle(plain.mapInArrow(prints_of, "id long, print long, gray long"), "fingerprints")
    nodes = prints.groupBy("print", "gray").agg(F.min("id").alias("node"))

    edges = [round(64 * k / (distance + 1)) for k in range(distance + 2)]
    bands = [F.shiftrightunsigned(F.shiftleft("print", 64 - hi), 64 - hi + lo) for lo, hi in zip(edges, edges[1:])]
    banded = nodes.select("print", "gray", "node", F.posexplode(F.array(*bands)).alias("band", "bits"))
    parts = (banded.groupBy("band", "bits").count().where(F.col("count") > group_rows)
             .select("band", "bits", F.ceil(F.col("count") / group_rows).alias("parts")))
    part = F.pmod(F.xxhash64("print"), "parts")
    banded = (banded.join(parts, ["band", "bits"], "left").fillna(1, ["parts"])
              .withColumn("own", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select(F.xxhash64("band", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
                      "print", "gray", "node"))
    links = (banded.repartition(shuffle_width(documents), "unit").sortWithinPartitions("unit", "gray")
             .mapInArrow(_links(distance), "u long, v long"))
    roots = connected_components(links)
    classes = (nodes.join(roots, nodes["node"] == roots["u"], "left")
               .select("print", F.coalesce("root", "node").alias("component")))
    return (prints.join(classes, "print")
            .select(id_out("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    id_out("component").alias("component_id")))
