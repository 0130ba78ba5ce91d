"""Pack tokenized documents into training sequences by vector best fit."""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import id_in, id_out, settle

# How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space in one run that tokenizers encodes; tiktoken's stack overflows at a million characters.
_LONG_SPACE = 100_000
_long_space = re.compile(rf"(?<!\s)\s{{{_LONG_SPACE}}}")
_encoders: dict[int, Callable[[str], list[int]]] = {}


def byte_bpe(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids under the JSON text of a byte-level BPE tokenizer.

    The ids are those of tokenizers. Texts with an added token or very long white space go
    through it; for all others tiktoken gives the same ids faster, as ids follow the merges.
    Built once per Python worker.
    """
    key = zlib.crc32(vocabulary.encode())
    if key not in _encoders:
        import tiktoken

        # Vocabulary files write printable bytes as themselves and the others, in order, from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        spec = json.loads(vocabulary)
        added = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in added}
        fast = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

        @cache
        def exact():
            from tokenizers import Tokenizer

            return Tokenizer.from_str(vocabulary)

        def encode(text: str) -> list[int]:
            if any(token in text for token in added) or (len(text) >= _LONG_SPACE and _long_space.search(text)):
                return exact().encode(text, add_special_tokens=False).ids
            return fast.encode_ordinary(text)

        _encoders[key] = encode
    return _encoders[key]


def _pieces(vocabulary: str, capacity: int):
    def cut(batches):
        encode = byte_bpe(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encode(text), 0], "<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc, k, lo, hi - lo, zlib.crc32(ids[lo:hi].tobytes()))
                         for k, (lo, hi) in enumerate(zip(edges, edges[1:]))]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["id", "piece", "start", "length", "ids_crc32"])
    return cut


def best_fit(lengths: np.ndarray, capacity: int, max_documents: int, max_attention: float) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, longest first, into as few sequences as three limits allow.

    A sequence has room for tokens, documents and attention cost (the sum of squared
    lengths). Each piece goes to the open sequence that could take it under every limit
    and whose room left afterwards, as a vector of shares of the limits, is shortest;
    tokens weigh most. A piece beyond a limit by itself gets its own sequence. Returns the
    sequence and the offset of each piece.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tokens, documents, attention, number = (np.empty(1024) for _ in range(4))  # room left in open sequences
    open_ = made = 0
    shortest = lengths[-1] if len(lengths) else 0
    for i, length in enumerate(lengths.tolist()):
        t, d, a = tokens[:open_] - length, documents[:open_] - 1, attention[:open_] - float(length) ** 2
        left = (t / capacity) ** 2 + 0.01 * (d / max_documents) ** 2 + 0.01 * (a / max_attention) ** 2
        left[(t < 0) | (d < 0) | (a < 0)] = np.inf
        at = int(left.argmin()) if open_ else 0
        if not open_ or left[at] == np.inf:
            if open_ == len(tokens):
                tokens, documents, attention, number = (np.append(x, x) for x in (tokens, documents, attention, number))
            at, open_, made = open_, open_ + 1, made + 1
            tokens[at], documents[at], attention[at], number[at] = capacity, max_documents, max_attention, made
        sequence[i], offset[i] = number[at], capacity - tokens[at]
        tokens[at] -= length
        documents[at] -= 1
        attention[at] -= float(length) ** 2
        if tokens[at] < shortest or documents[at] < 1:  # nothing that follows fits
            open_ -= 1
            for x in (tokens, documents, attention, number):
                x[at] = x[open_]
    return sequence, offset


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 2048, max_documents: int | None = None,
                   max_attention: float | None = None, block_documents: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer. Each document ends with
    token 0. Only documents longer than a sequence are cut; their first piece takes the
    remainder, so all others fill a sequence. ``max_documents`` and ``max_attention`` limit
    the pieces and the summed squared lengths of a sequence; by default only tokens bind.
    Pieces are dealt by id into blocks of about ``block_documents`` documents, packed apart:
    that costs at most one sequence with room left per block.

    Returns one row per piece: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. A null or empty text is one token. Repeated rows are
    packed as often as they occur.
    """
    plain = documents.select(id_in(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = settle(plain.mapInArrow(_pieces(vocabulary, capacity),
                                     "id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    blocks = max(1, math.ceil(pieces.where("piece = 0").count() / block_documents))
    limits = (capacity, max_documents or capacity, max_attention or float(capacity) ** 2)

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(table["length"].to_numpy(), *limits)
        # The block's number in the upper bits keeps sequence ids apart.
        ids = sequence + (key[0].as_py() << 40)
        return table.drop(["block"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    packed = (pieces.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("long")).groupBy("block")
              .applyInArrow(pack, "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
    return packed.withColumn("id", id_out("id")).withColumnRenamed("id", id_col)


def default_vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()
