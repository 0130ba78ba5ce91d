"""Align two tokenizers over a corpus: which of their tokens cover the same bytes, and how often."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.packing import byte_bpe, default_vocabulary
from gridlens.llm.storage import id_in, id_out, settle

_CHUNK_TOKENS = 100_000  # tokens whose matrices are in memory at once, unless one text has more
# At most this many id pairs travel by broadcast (24 bytes each): the most frequent ones.
_BROADCAST_PAIRS = 500_000
_PAIR_BASE = 1 << 20  # a pair of ids as one long, first * base + second; so ids lie below a million
_pieces: dict[int, tuple] = {}


@dataclass
class Csr:
    """A sparse 0/1 matrix: row ``i`` has ones in the columns ``indices[indptr[i]:indptr[i + 1]]``."""

    indptr: np.ndarray
    indices: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.indptr) - 1), np.diff(self.indptr))

    def transposed(self, columns: int) -> Csr:
        starts = np.cumsum(np.bincount(self.indices, minlength=columns))
        return Csr(np.r_[0, starts], self.rows()[np.argsort(self.indices, kind="stable")])


def incidence(lengths: np.ndarray) -> Csr:
    """Which bytes each token covers, for tokens that follow one another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return Csr(np.r_[0, ends], np.arange(ends[-1] if len(ends) else 0))


def product(left: Csr, right: Csr) -> Csr:
    """Where the matrix product isn't zero, row by row: each row joins the rows of ``right`` that ``left`` names.

    Needs rows whose joined columns never fall, as those of tokens in text order.
    """
    sizes = np.diff(right.indptr)[left.indices]
    row = np.repeat(left.rows(), sizes)
    shift = np.repeat(right.indptr[left.indices] - (np.cumsum(sizes) - sizes), sizes)
    column = right.indices[shift + np.arange(len(shift))]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    return Csr(np.r_[0, np.cumsum(np.bincount(row[new], minlength=len(left.indptr) - 1))], column[new])


def _byte_pieces(model: bytes):
    """A sentencepiece model's encoder and the bytes of each of its pieces; built once per Python worker."""
    key = hash(model)
    if key not in _pieces:
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        text = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
        _pieces[key] = encoder, [bytes([int(t[1:-1], 16)]) if encoder.is_byte(i) else t.replace("▁", " ").encode()
                                 for i, t in enumerate(text)]
    return _pieces[key]


def _byte_tokens(vocabulary: str) -> list[bytes]:
    """The bytes of each id of a byte-level BPE vocabulary, in which every character stands for a byte."""
    from tokenizers import decoders, pre_tokenizers

    # The first 256 characters of the alphabet, in the order of their code points, with the byte each stands for.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(sorted(set(range(256)) - set(printable)))
    byte_of = {c: ord(c) if ord(c) < 256 else next(others) for c in sorted(pre_tokenizers.ByteLevel.alphabet())}
    ids = json.loads(vocabulary)["model"]["vocab"]
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(byte_of[c] for c in token)
    return tokens


def _encode(vocabulary: str, model: bytes):
    # Without added tokens their strings are text like any other.
    plain = json.dumps(json.loads(vocabulary) | {"added_tokens": []})

    def run(batches):
        first, tokens = byte_bpe(plain), _byte_tokens(vocabulary)
        second, pieces = _byte_pieces(model)
        types = [_id_type(side) for side in (tokens, pieces)]
        for batch in batches:
            for lo in range(0, batch.num_rows, 50):
                part = batch.slice(lo, 50)
                ids = []
                for text in part["text"].to_pylist():
                    whole = f" {text}".encode()
                    a, b = (first(f" {text}"), second.encode(text, num_threads=1)) if text else ([], [])
                    same = b"".join([tokens[i] for i in a]) == whole == b"".join([pieces[i] for i in b])
                    a, b = (a, b) if same else ([], [])
                    ids.append((len(a), len(b), *(np.array(x, t).tobytes() for x, t in zip((a, b), types))))
                columns = [pa.array(c, t) for c, t in zip(zip(*ids), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part["row"], part["id"], *columns], ["row", "id", "n_a", "n_b", "a_ids", "b_ids"])
    return run


def _id_type(vocabulary: list) -> np.dtype:
    """The smallest type that holds every id of a vocabulary."""
    return np.min_scalar_type(len(vocabulary))


def align_documents(documents: DataFrame, vocabulary: str, model: bytes,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with both tokenizers, once; the other functions of this module read the result.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer, ``model`` a sentencepiece
    model with byte fallback that puts a space before a text; the first tokenizer gets that
    space too. Texts that are null or empty, or that either tokenizer changes, get no tokens.

    Returns one row per input row, repeated ones too: ``row`` (a number of its own),
    ``id_col``, the numbers of tokens ``n_a`` and ``n_b``, and their ids ``a_ids`` and
    ``b_ids``, packed as unsigned integers of the smallest size that fits the vocabulary.
    """
    plain = documents.select(F.monotonically_increasing_id().alias("row"), id_in(id_col).alias("id"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tokens = settle(plain.mapInArrow(_encode(vocabulary, model), "row long, id long, n_a long, n_b long, a_ids binary, b_ids binary"),
                    "aligned-tokens", compression="zstd")
    return tokens.withColumn("id", id_out("id")).withColumnRenamed("id", id_col)


class _Chunk:
    """The tokens of some documents in a row, as if they were one text."""

    def __init__(self, batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray]):
        self.row = batch["row"].to_numpy()
        self.ids = [np.frombuffer(b"".join(batch[c].to_pylist()), _id_type(n)) for c, n in zip(("a_ids", "b_ids"), lengths)]
        self.first = [np.r_[0, np.cumsum(batch[c].to_numpy())] for c in ("n_a", "n_b")]
        self.lengths = [n[i] for n, i in zip(lengths, self.ids)]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Document and id pair of every two tokens that share a byte."""
        a, b = (incidence(n) for n in self.lengths)
        shared = product(a, b.transposed(len(b.indices)))
        token = shared.rows()
        document = np.repeat(np.arange(len(self.row)), np.diff(self.first[0]))[token]
        return document, self.ids[0][token].astype(np.int64) * _PAIR_BASE + self.ids[1][shared.indices]

    def group_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens of each side end a group, that is where both sides end one."""
        ends = [np.cumsum(n) for n in self.lengths]
        return np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)


def _chunks(batches, lengths):
    for batch in batches:
        tokens = np.cumsum(batch["n_a"].to_numpy())
        cuts = np.r_[0, np.flatnonzero(np.diff(tokens // _CHUNK_TOKENS)) + 1, batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            if hi > lo:
                yield _Chunk(batch.slice(lo, hi - lo), lengths)


def _times(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each occurs."""
    keys = np.sort(keys)
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[at], np.diff(np.r_[at, len(keys)])


def _lengths(vocabulary: str, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.array([len(t) for t in side]) for side in (_byte_tokens(vocabulary), _byte_pieces(model)[1]))


def token_groups(aligned: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Cut each document into the shortest stretches that both tokenizers end together.

    Returns ``row``, ``n_groups``, ``n_group_links`` (pairs of tokens in one group) and
    ``groups``: its groups joined by ``;``, each as first ids, ``|``, second ids, with commas.
    Every pair of a group is a link of the product of both group-incidence matrices; as that
    can be far longer than the text, it is given by its factors and its size.
    """
    lengths = _lengths(vocabulary, model)
    digits = len(str(max(map(len, lengths))))

    def run(batches):
        numbers = [str(i) for i in range(max(map(len, lengths)))]
        words = np.array([n + mark for mark in ",|;" for n in numbers], f"S{digits + 1}")
        for chunk in _chunks(batches, lengths):
            ends = chunk.group_ends()
            # Tokens of both sides in the order they are written: by group, first side first.
            group = [np.cumsum(e) - e for e in ends]
            sizes = [np.bincount(g, minlength=int(e.sum())) for g, e in zip(group, ends)]
            before = [np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])]
            text = np.empty(len(group[0]) + len(group[1]), np.int64)
            for side, end_mark in ((0, 1), (1, 2)):
                at = np.arange(len(group[side])) + before[side][group[side]]
                text[at] = chunk.ids[side] + len(numbers) * end_mark * ends[side]
            cuts = chunk.first[0] + chunk.first[1]
            groups = [words[text[lo:hi]].tobytes().translate(None, b"\0")[:-1] for lo, hi in zip(cuts, cuts[1:])]
            n_groups = np.diff(np.r_[0, np.cumsum(ends[0])][chunk.first[0]])
            links = np.diff(np.r_[0, np.cumsum(sizes[0] * sizes[1])][np.r_[0, np.cumsum(n_groups)]])
            yield pa.RecordBatch.from_arrays([pa.array(chunk.row), pa.array(n_groups), pa.array(links), pa.array(groups, pa.binary()).cast(pa.string())],
                                             ["row", "n_groups", "n_group_links", "groups"])

    return aligned.select("row", "n_a", "n_b", "a_ids", "b_ids").mapInArrow(run, "row long, n_groups long, n_group_links long, groups string")


def pair_counts(aligned: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """How often the corpus links each pair of ids.

    Returns ``a_id``, ``b_id``, ``links`` and ``best`` (whether no other first id has more
    links with this second id).
    """
    lengths = _lengths(vocabulary, model)

    def run(batches):
        held, size = [], 0

        def flush():
            pairs, times = _times(np.concatenate(held) if held else np.zeros(0, np.int64))
            return pa.RecordBatch.from_arrays([pa.array(pairs // _PAIR_BASE), pa.array(pairs % _PAIR_BASE), pa.array(times)], ["a_id", "b_id", "links"])

        for chunk in _chunks(batches, lengths):
            held.append(chunk.links()[1])
            size += len(held[-1])
            if size > 1_000_000:
                yield flush()
                held, size = [], 0
        yield flush()

    counts = settle(aligned.select("row", "n_a", "n_b", "a_ids", "b_ids").mapInArrow(run, "a_id long, b_id long, links long")
                    .groupBy("a_id", "b_id").agg(F.sum("links").alias("links")), "pair-counts")
    # One row per id of the second vocabulary.
    most = counts.groupBy("b_id").agg(F.max("links").alias("most"))
    return counts.join(F.broadcast(most), "b_id").select("a_id", "b_id", "links", (F.col("links") == F.col("most")).alias("best"))


def link_strength(aligned: DataFrame, counts: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Sum up each document's links by how usual their id pairs are in the corpus.

    The counts of the most frequent pairs go to all tasks, and settle most links there; the
    others are joined by pair.

    Returns ``row``, ``n_links``, ``n_best`` (links with a best pair) and ``count_sum`` (the
    counts of all its links' pairs together).
    """
    lengths = _lengths(vocabulary, model)
    # Fewer than _BROADCAST_PAIRS pairs can have more links than this.
    often = (counts.agg(F.sum("links")).first()[0] or 0) // _BROADCAST_PAIRS
    pair = (F.col("a_id") * _PAIR_BASE + F.col("b_id")).alias("pair")
    usual = counts.where(F.col("links") > often).select(pair, "links", "best").sort("pair").toArrow()
    usual = aligned.sparkSession.sparkContext.broadcast(tuple(c.to_numpy() for c in usual.columns))

    def run(batches):
        pairs, links, best = usual.value
        for chunk in _chunks(batches, lengths):
            document, pair = chunk.links()
            both, times = _times(document * _PAIR_BASE ** 2 + pair)
            document, pair = np.divmod(both, _PAIR_BASE ** 2)
            place = np.minimum(np.searchsorted(pairs, pair), max(0, len(pairs) - 1))
            known = pairs[place] == pair if len(pairs) else np.zeros(len(pair), bool)

            def total(values):
                sums = np.r_[0, np.cumsum(values)]
                edge = np.searchsorted(document, np.arange(len(chunk.row) + 1))
                return sums[edge[1:]] - sums[edge[:-1]]

            found = times * known
            own = [total(times), *(total(found * x[place] if len(x) else found) for x in (best, links))]
            # A document's own row has a pair of its own, below zero, which nothing matches.
            rest = np.flatnonzero(~known)
            none = np.zeros(len(rest), np.int64)
            columns = [np.r_[chunk.row, chunk.row[document[rest]]], np.r_[-1 - chunk.row, pair[rest]],
                       np.r_[np.zeros(len(chunk.row), np.int64), times[rest]], *(np.r_[o, none] for o in own)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "pair", "times", "n_links", "n_best", "count_sum"])

    parts = aligned.select("row", "n_a", "n_b", "a_ids", "b_ids").mapInArrow(
        run, "row long, pair long, times long, n_links long, n_best long, count_sum long")
    rare = counts.where(F.col("links") <= often).select(pair, "links", F.col("best").cast("long").alias("best"))
    return (parts.join(rare, "pair", "left").groupBy("row").agg(
        F.sum("n_links").alias("n_links"),
        F.sum(F.col("n_best") + F.col("times") * F.coalesce("best", F.lit(0))).alias("n_best"),
        F.sum(F.col("count_sum") + F.col("times") * F.coalesce("links", F.lit(0))).alias("count_sum")))


def default_model() -> bytes:
    """The sentencepiece model in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()
