"""Remove passages that an earlier document already has, by super-k-mer partitioning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.packets import bucket_of, pack, unpack
from gridlens.llm.storage import id_in, id_out, settle, shuffle_width
from gridlens.llm.words import WordTable, mix, text_chunks

_SHINGLE = 3  # words of a minimiser


def repeated_windows(table: WordTable, window: int, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each window starts, and whether a smaller owner has the same words.

    ``owner`` names the document of each text. Sorting by hash brings equal windows
    together, smallest owner first; their words are then compared.
    """
    at = np.flatnonzero(table.whole(window))
    owner, hashes = owner[table.text[at]], table.runs(window)[at]
    repeated = np.zeros(len(at), bool)
    if not len(at):
        return at, repeated
    order = np.lexsort((owner, hashes))
    hashes = hashes[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    sizes = np.diff(np.r_[first, len(at)])
    lead = np.repeat(order[first], sizes)
    later = np.flatnonzero(owner[order] > owner[lead])
    same = table.same(at[order[later]], at[lead[later]], window)
    repeated[order[later[same]]] = True
    # Different words under one hash: go by the words alone.
    for k in np.unique(np.searchsorted(first, later[~same], "right") - 1):
        holder: dict[bytes, int] = {}
        for i in order[first[k]:first[k] + sizes[k]]:
            words = table.data[table.starts[at[i]]:table.ends[at[i] + window - 1]]
            repeated[i] = holder.setdefault(words, owner[i]) < owner[i]
    return at, repeated


def _spans(flag: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of flagged neighbours with one label."""
    at = np.flatnonzero(flag)
    if not len(at):
        return at, at
    cut = np.flatnonzero((np.diff(at) > 1) | (label[at[1:]] != label[at[:-1]])) + 1
    return at[np.r_[0, cut]], at[np.r_[cut, len(at)] - 1]


def _pieces(table: WordTable, window: int, lo: np.ndarray, hi: np.ndarray, bucket: np.ndarray,
            *columns: np.ndarray) -> list[tuple[int, bool, bytes]]:
    """One packet per bucket with the words of its runs of windows and a value per run from each column."""
    order = np.argsort(bucket, kind="stable")
    lo, hi, bucket, columns = lo[order], hi[order], bucket[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    starts, ends = table.starts[lo].tolist(), table.ends[hi + window - 1].tolist()
    return [(int(bucket[a]), False, pack(*(c[a:b] for c in columns), text=b"\n".join(
                [table.data[s:e] for s, e in zip(starts[a:b], ends[a:b])])))
            for a, b in zip([0, *cuts], [*cuts, len(lo)]) if b > a]


def _send(window: int, buckets: int, common: np.ndarray):
    """Windows of some documents, as packets of neighbours that share a minimiser."""
    def run(batches):
        task = TaskContext.get().partitionId()
        for ids, texts in text_chunks(batches):
            table = WordTable(texts)
            if len(table) < window:
                continue
            owner, place = ids[table.text].astype("<i8"), (np.arange(len(table)) - table.first[table.text]).astype("<i4")
            # With the id it tells texts apart; equals Spark's xxhash64.
            text_print = np.array([xxhash.xxh64_intdigest(t, 42) for t in texts], np.uint64).view("<i8")[table.text]
            whole = table.whole(window)
            at, repeated = repeated_windows(table, window, ids)
            known = np.zeros(len(whole), bool)
            known[at] = repeated

            lo, hi = _spans(known, table.text)
            rows = [(int(ids[0]) % buckets, True, pack(owner[lo], place[lo], place[hi] + np.int32(window), text_print[lo]))]

            shingles = table.runs(_SHINGLE) >> np.uint64(1)
            if len(common):
                found = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                shingles |= (common[found] == shingles).astype(np.uint64) << np.uint64(63)
            least = shingles[:len(whole)].copy()
            for k in range(1, window - _SHINGLE + 1):
                np.minimum(least, shingles[k:k + len(whole)], out=least)
            # A text's last windows reach into the next text and are not whole.
            lo, hi = _spans(whole & ~known, least)
            bucket = bucket_of(mix(least[lo] << np.uint64(1)), buckets)  # least hashes are small ones
            rows += _pieces(table, window, lo, hi, bucket, owner[lo], place[lo], text_print[lo])
            yield _batch(rows, task)
    return run


def _batch(rows: list[tuple[int, bool, bytes]], run: int) -> pa.RecordBatch:
    bucket, known, data = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int32()), pa.array([run] * len(rows), pa.int64()), pa.array(known), pa.array(data, pa.binary())],
        ["bucket", "run", "known", "data"])


def _meet(window: int, fan_in: int, last: bool):
    """Settle the windows that several packets of a group have.

    In the last round the result is all spans that an earlier document has too. Before,
    it is packets again: the spans found, and what is left of the pieces.
    """
    def run(packets: pa.Table) -> pa.Table:
        found, sent, lines, buckets = [], [], [], []
        for bucket, known, data in zip(*(packets[c].to_pylist() for c in ("bucket", "known", "data"))):
            columns, text = unpack(data)
            if known:
                found.append(columns)
                continue
            sent.append(columns)
            lines.append(text)
            buckets.append(np.full(len(columns[0]), bucket))
        left = []
        if sent:
            owner, place, text_print = (np.concatenate(c) for c in zip(*sent))
            table = WordTable(lines, joined=True)  # every line is a piece of text
            at, repeated = repeated_windows(table, window, owner)
            flag = np.zeros(len(table), bool)

            def runs(windows):
                flag[:] = False
                flag[at[windows]] = True
                lo, hi = _spans(flag, table.text)
                piece = table.text[lo]
                start = place[piece] + (lo - table.first[piece]).astype("<i4")
                return lo, hi, piece, start

            lo, hi, piece, start = runs(repeated)
            found.append([owner[piece], start, start + (hi - lo + window).astype("<i4"), text_print[piece]])
            if not last:
                lo, hi, piece, start = runs(~repeated)
                left = _pieces(table, window, lo, hi, np.concatenate(buckets)[piece], owner[piece], start, text_print[piece])
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in ("<i8", "<i4", "<i4", "<i8")]
        if last:
            return pa.table(dict(zip(("id", "start", "stop", "print"), columns)))
        spans = (packets["bucket"][0].as_py(), True, pack(*columns))
        return pa.Table.from_batches([_batch([spans, *left], packets["run"][0].as_py() // fan_in)])
    return run


_PACKET = "bucket int, run long, known boolean, data binary"


def merge_round(packets: DataFrame, window: int, fan_in: int, runs: int) -> DataFrame:
    """Let the packets of each ``fan_in`` of ``runs`` runs meet, in as many groups as there are buckets.

    Of windows that many runs share, one run's go on.
    """
    merged = -(-runs // fan_in)
    return settle(packets.groupBy(F.floor(F.col("bucket") / merged), F.floor(F.col("run") / fan_in))
                  .applyInArrow(_meet(window, fan_in, last=False), _PACKET), "passage-round")


def common_shingles(documents: DataFrame, rows: int, sample_rows: int = 2000, share: float = 0.01) -> np.ndarray:
    """Hashes of three-word runs found in over ``share`` of a sample of documents.

    They make poor minimisers: windows from many documents would crowd into a few
    buckets. The list only steers where windows go, never which ones count as equal, and
    holds no more entries than an average document has words, over ``share``.
    """
    def shingles(batches):
        for _, texts in text_chunks(batches):
            table = WordTable(texts)
            at = np.flatnonzero(table.whole(_SHINGLE))
            runs = table.runs(_SHINGLE)[at] >> np.uint64(1)
            found = np.unique(np.column_stack([table.text[at].astype(np.uint64), runs]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 1].astype(np.int64))], ["shingle"])

    rows = max(1, rows)
    sample = documents.sample(min(1.0, sample_rows / rows), seed=1)
    counts = sample.mapInArrow(shingles, "shingle long").groupBy("shingle").count()
    often = counts.where(F.col("count") > max(2, share * min(rows, sample_rows))).select("shingle")
    return np.sort(np.array([r[0] for r in often.collect()], np.uint64))


def _remove(batches):
    for batch in batches:
        rows = []
        for text, cuts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = text.split()
            drop = np.zeros(len(words) + 1, np.int64)
            for cut in cuts or ():
                drop[cut["start"]] += 1
                drop[cut["stop"]] -= 1
            if cuts:
                keep = np.cumsum(drop[:-1]) == 0
                kept = [w for w, k in zip(words, keep.tolist()) if k]
            else:
                kept = words
            rows.append((b" ".join(kept), len(words), len(words) - len(kept)))
        text, n, removed = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text, pa.binary()), pa.array(n, pa.int64()),
                                          pa.array(removed, pa.int64())], ["id", "kept_text", "n_words", "n_removed"])


def remove_repeated_passages(documents: DataFrame, window: int = 13, id_col: str = "doc_id",
                             text_col: str = "text", fan_in: int = 1024) -> DataFrame:
    """Remove every word in a run of ``window`` words that a document with a smaller id also has.

    Neighbouring windows with the same minimiser (the least hash among their runs of three
    words) travel as one piece of text to the minimiser's bucket, where sorting brings equal
    windows together; where hashes agree, words are compared. A window that an earlier
    document of the same 4 MB of text has is settled before that. With more than ``fan_in``
    input partitions, packets first meet in rounds of ``fan_in`` partitions each, so a passage
    that all documents share never sends more than those partitions' copies to one group.

    Returns one row per input row: ``id_col``, ``kept_text`` (the remaining words joined by
    one space), ``n_words`` and ``n_removed``. Windows are judged on the input. A null text
    has no words. Rows with one id, whatever their texts, don't remove each other's words. Null ids rank as the smallest.
    """
    plain = documents.select(id_in(id_col).alias("id"),
                             F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    buckets = 4 * shuffle_width(documents)
    size = (plain.select(F.spark_partition_id().alias("run"))
            .agg(F.count("*").alias("rows"), (F.max("run") + 1).alias("runs")).first())
    packets, runs = plain.mapInArrow(_send(window, buckets, common_shingles(plain, size["rows"])), _PACKET), size["runs"] or 1
    while runs > fan_in:
        packets, runs = merge_round(packets, window, fan_in, runs), -(-runs // fan_in)
    spans = packets.groupBy("bucket").applyInArrow(_meet(window, fan_in, last=True), "id long, start int, stop int, print long")
    cuts = settle(spans.groupBy("id", "print").agg(F.collect_list(F.struct("start", "stop")).alias("cuts")), "passages")
    kept = plain.withColumn("print", F.xxhash64("text")).join(cuts, ["id", "print"], "left").select("id", "text", "cuts").mapInArrow(
        _remove, "id long, kept_text binary, n_words long, n_removed long")
    return kept.select(id_out("id").alias(id_col), F.col("kept_text").cast("string").alias("kept_text"),
                       "n_words", "n_removed")
