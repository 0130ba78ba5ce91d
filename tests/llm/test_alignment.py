"""Tokenizer alignment against a token-by-token version with the tokenizers themselves."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from gridlens.llm import alignment, queries
from gridlens.llm.packing import default_vocabulary


def byte_lengths(tokenizer, ids):
    """Every character of a byte-level token stands for one byte."""
    return [len(tokenizer.id_to_token(i)) for i in ids]


def encode_both(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=alignment.default_model())
    for text in texts:
        if not text or "▁" in text:  # the second one reads this mark as a space
            yield [], []
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        sizes = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        ends = [np.cumsum(s).tolist() for s in (byte_lengths(first, a), sizes)]
        assert ends[0][-1] == ends[1][-1] == len(text.encode()) + 1
        yield list(zip([0, *ends[0]], ends[0], a)), list(zip([0, *ends[1]], ends[1], b))


def brute_force(rows):
    spans = list(encode_both([r[1] for r in rows]))
    links = []
    for a, b in spans:
        own, low = [], 0
        for start, stop, i in a:
            while b[low][1] <= start:
                low += 1
            k = low
            while k < len(b) and b[k][0] < stop:
                own.append((i, b[k][2]))
                k += 1
        links.append(own)
    counts = Counter(pair for own in links for pair in own)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for (doc, *_), (a, b), own in zip(rows, spans, links):
        both = sorted({stop for _, stop, _ in a} & {stop for _, stop, _ in b})
        groups, start = [], 0
        for end in both:
            groups.append("|".join(",".join(str(i) for lo, hi, i in side if start <= lo and hi <= end) for side in (a, b)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield (doc, len(a), len(b), len(groups), len(own), sum(counts[p] == best[p[1]] for p in own),
               sum(counts[p] for p in own), digest)


ODD = ["a <|endoftext|> b", "<s> x </s> <unk> <0x41>", "the▁mark", "  two  spaces ", "\ttab\r\n", "漢字かな 🙂 é é", "\x00 nul", "z" * 5000]


@pytest.mark.parametrize("broadcast", [alignment._BROADCAST_PAIRS, 40])
def test_alignment(spark, rows, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "_BROADCAST_PAIRS", broadcast)
    monkeypatch.setattr(alignment, "_CHUNK_TOKENS", 2000)
    short = [r[:2] for r in rows if len(r[1] or "") < 2000] + [(50_000 + k, t) for k, t in enumerate(ODD)]
    spark.createDataFrame([(*r, 1) for r in short], "doc_id long, text string, row int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.tokenizer_alignment(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == sorted(brute_force(short))


def test_repeated_rows_count_each_time(spark):
    tokenizers = default_vocabulary(), alignment.default_model()
    aligned = alignment.align_documents(spark.createDataFrame([(1, "one two"), (1, "one two"), (None, None)], "doc_id long, text string"), *tokenizers)
    got = alignment.link_strength(aligned, alignment.pair_counts(aligned, *tokenizers), *tokenizers).collect()
    assert sorted((r.n_links, r.n_best, r.count_sum) for r in got) == [(0, 0, 0), (2, 2, 4), (2, 2, 4)]


def test_no_rows(nothing, tmp_path):
    nothing.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.tokenizer_alignment(nothing.sparkSession, str(tmp_path)).count() == 0


def test_sparse_product():
    rng = np.random.default_rng(5)
    left, right = (rng.integers(1, 6, n) for n in (40, 60))
    size = int(min(left.sum(), right.sum()))
    dense = []
    for lengths in (left, right):
        one = np.zeros((len(lengths), size), int)
        for i, (lo, n) in enumerate(zip(np.cumsum(lengths) - lengths, lengths)):
            one[i, lo:lo + n] = 1
        dense.append(one)
    sparse = [alignment.Csr(np.r_[0, np.cumsum(d.sum(axis=1))], np.nonzero(d)[1]) for d in dense]
    got = alignment.product(sparse[0], sparse[1].transposed(size))
    assert sorted(zip(got.rows().tolist(), got.indices.tolist())) == sorted(zip(*(x.tolist() for x in np.nonzero(dense[0] @ dense[1].T))))
