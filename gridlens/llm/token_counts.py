"""Count unigram-model tokens without building them."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import id_in, id_out

_START = "▁"  # stands for the white space before a word
_UNKNOWN_PENALTY = 10.0
_MEMO_WORDS = 500_000


class UnigramCounter:
    """Number of pieces in the best segmentation of a word under a unigram model.

    Aho-Corasick lists every vocabulary piece that ends at a position, and dynamic
    programming carries the best score and the number of pieces up to there. Ties go to
    the longest last piece. A character that is no piece itself can stand as an unknown one,
    at the lowest score less ten; neighbouring unknown characters count as one piece.
    These are the rules of common unigram tokenizers, so the counts agree with theirs.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - _UNKNOWN_PENALTY
        self.memo: dict[bytes, int] = {}

    def count(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.pieces.iter(word):
            ends[end].append(piece)
        best, count, unknown = [0.0], [0], [False]
        for end, pieces in enumerate(ends, 1):
            top, n, odd, single = -math.inf, 0, False, False
            for length, score in sorted(pieces, reverse=True):
                single |= length == 1
                if best[end - length] + score > top:
                    top, n, odd = best[end - length] + score, count[end - length] + 1, False
            if not single and best[end - 1] + self.unknown > top:
                top, n, odd = best[end - 1] + self.unknown, count[end - 1] + (not unknown[end - 1]), True
            best.append(top)
            count.append(n)
            unknown.append(odd)
        return count[-1]

    def total(self, text: bytes) -> tuple[int, int]:
        """Words and pieces of a text; each word starts with the white-space mark."""
        words = text.split()
        if len(self.memo) > _MEMO_WORDS:  # bounds memory; counts don't depend on it
            self.memo.clear()
        memo = self.memo
        for word in set(words).difference(memo):
            memo[word] = self.count(_START + word.decode("utf-8", "replace"))
        return len(words), sum(map(memo.__getitem__, words))


_counters: dict[int, UnigramCounter] = {}


def zipf_unigrams(pieces: list[str]) -> list[tuple[str, float]]:
    """Score pieces listed from most to least frequent by Zipf's law: the log of 1 / rank, normalised."""
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1))) if pieces else 0.0
    return [(piece, -math.log(r) - total) for r, piece in enumerate(pieces, 1)]


def default_unigrams() -> list[tuple[str, float]]:
    """Unigrams from the piece vocabulary in the folder that ``TOKENIZER_DIR`` names.

    Its pieces stand in the order in which they were merged, frequent ones first;
    control, unknown and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = [i for i in range(model.vocab_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return zipf_unigrams([model.id_to_piece(i) for i in sorted(plain, key=lambda i: (-model.get_score(i), i))])


def count_tokens(documents: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count the tokens of each whole text under a unigram ``vocabulary`` of (piece, log-probability).

    Words split at ASCII white space and don't share pieces. One pass, no shuffle.
    Returns one row per input row: ``id_col``, ``n_words`` and ``n_tokens``. A null text has none.
    """
    key = hash(tuple(vocabulary))

    def counts(batches):
        if key not in _counters:  # once per Python worker
            _counters[key] = UnigramCounter(vocabulary)
        counter = _counters[key]
        for batch in batches:
            totals = np.array([counter.total(t) for t in batch.column(1).to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals[:, 0]), pa.array(totals[:, 1])], ["id", "n_words", "n_tokens"])

    plain = documents.select(id_in(id_col).alias("id"),
                             F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return (plain.mapInArrow(counts, "id long, n_words long, n_tokens long")
            .withColumn("id", id_out("id")).withColumnRenamed("id", id_col))
