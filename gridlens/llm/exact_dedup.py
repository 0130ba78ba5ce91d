"""Exact duplicates: a tree merge of sorted digest runs."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import id_in, id_out, settle, shuffle_width

_KEY = ["digest", "n_bytes", "check"]
_RUN = "run long, digest binary, n_bytes long, check long, best long, copies long"


def _digests(batches):
    for batch in batches:
        ids, texts, runs = batch.columns
        rows = [(hashlib.sha256(t).digest(), len(t), xxhash.xxh64_intdigest(t) - (1 << 63))
                for t in (x.lower() for x in texts.to_pylist())]
        digest, size, check = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [ids, runs, pa.array(digest, pa.binary()), pa.array(size, pa.int64()),
             pa.array(check, pa.int64())], ["id", "run", *_KEY])


def _collapse(batches):
    """Merge equal neighbours of a sorted stream into one row each."""
    held = None
    for batch in batches:
        parts = [batch] if held is None else [held, batch]
        table = pa.table({c: pa.chunked_array([p[c] for p in parts]) for c in batch.schema.names}).combine_chunks()
        if not table.num_rows:
            continue
        words = np.frombuffer(b"".join(table["digest"].to_pylist()), "<u8").reshape(-1, 4)
        plain = np.column_stack([table[c].to_numpy() for c in ("run", "n_bytes", "check")])
        new = np.ones(table.num_rows, bool)
        new[1:] = (words[1:] != words[:-1]).any(axis=1) | (plain[1:] != plain[:-1]).any(axis=1)
        at = np.flatnonzero(new)
        merged = table.select(["run", *_KEY]).take(pa.array(at))
        merged = merged.append_column("best", pa.array(np.maximum.reduceat(table["best"].to_numpy(), at)))
        merged = merged.append_column("copies", pa.array(np.add.reduceat(table["copies"].to_numpy(), at)))
        done = merged.combine_chunks().to_batches()[0]
        if done.num_rows > 1:
            yield done.slice(0, done.num_rows - 1)
        held = done.slice(done.num_rows - 1)
    if held is not None:
        yield held


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest", fan_in: int = 16) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z, and say which one stays.

    Every input partition sorts its digests into a run with one row per distinct
    text. In each round ``fan_in`` runs merge: equal digests of those runs meet,
    spread over all tasks by digest, and again one row per text goes on. A text
    with millions of copies therefore sends at most one row per run into any
    round. Equal SHA-256 digests count as equal texts only if length and a second
    hash agree too.

    Returns one row per input row: ``id_col``, ``keep_id`` (the largest or smallest
    id of the group, as ``keep`` says), ``group_size``, ``kept`` and ``text_sha256``.
    A null text is an empty one. Null ids rank as the smallest. Rows repeated under
    one id are copies of each other: both carry ``kept`` if that id stays.
    """
    sign = {"largest": 1, "smallest": -1}[keep]
    plain = documents.select(id_in(id_col).alias("id"),
                             F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                             F.spark_partition_id().cast("long").alias("run"))
    digests = settle(plain.mapInArrow(
        _digests, "id long, run long, digest binary, n_bytes long, check long"), "digests")

    width = shuffle_width(documents)
    rank = F.col("id") if sign > 0 else -1 - F.col("id")  # reversed order without overflow
    runs = digests.select("run", *_KEY, rank.alias("best"), F.lit(1).cast("long").alias("copies"))
    runs = runs.sortWithinPartitions("run", *_KEY).mapInArrow(_collapse, _RUN)
    last = digests.agg(F.max("run")).first()[0] or 0
    merged = False
    while last > 0 or not merged:
        last, merged = last // fan_in, True
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in))
                .repartition(width, "run", "digest").sortWithinPartitions("run", *_KEY)
                .mapInArrow(_collapse, _RUN))
    best = F.col("best") if sign > 0 else -1 - F.col("best")
    winners = runs.select(*_KEY, best.alias("winner"), F.col("copies").alias("group_size"))
    return (digests.join(winners, _KEY)
            .select(id_out("id").alias(id_col), id_out("winner").alias("keep_id"), "group_size",
                    (F.col("id") == F.col("winner")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
