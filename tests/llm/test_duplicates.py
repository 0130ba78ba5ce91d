"""Exact, near and passage duplicates against brute force."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from gridlens.llm.components import connected_components
from gridlens.llm.exact_dedup import exact_duplicates
from gridlens.llm.packets import unpack
from gridlens.llm.simhash import GrayIndex, gray_rank, near_duplicates
from gridlens.llm.substrings import _PACKET, _send, merge_round, remove_repeated_passages, repeated_windows
from gridlens.llm.words import WordTable


def lowered(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_groups(documents, rows, keep):
    groups = defaultdict(list)
    for r in rows:
        groups[lowered(r[1])].append(r[0])
    pick = max if keep == "largest" else min
    want = {r[0]: (pick(g := groups[lowered(r[1])]), len(g), pick(g) == r[0], hashlib.sha256(lowered(r[1])).hexdigest())
            for r in rows}
    got = exact_duplicates(documents, keep=keep, fan_in=2).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(rows)


def test_exact_repeated_rows_and_null_ids(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, "b")], "doc_id long, text string")
    got = sorted(exact_duplicates(df).select("doc_id", "keep_id", "group_size", "kept").collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]


def simhash(text, n):
    words = lowered(text).split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reach(nodes, near):
    """Smallest node that each node reaches over ``near`` pairs."""
    root = dict(zip(nodes, nodes))
    changed = True
    while changed:
        changed = False
        for a in nodes:
            least = min(root[b] for b in nodes if near(a, b))
            if least < root[a]:
                root[a], changed = least, True
    return root


@pytest.mark.parametrize("group_rows", [4_000_000, 3])
def test_near_groups(documents, rows, group_rows):
    prints = {r[0]: simhash(r[1], 4) for r in rows}
    root = reach(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = near_duplicates(documents, group_rows=group_rows).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {d: (f"{p:016x}", root[d]) for d, p in prints.items()}
    assert len({r[2] for r in got}) < len(rows)


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_gray_index_finds_every_link(distance):
    rng = np.random.default_rng(distance)
    seeds = np.repeat(rng.integers(0, 2**63, 20, dtype=np.uint64), 15)
    flips = np.uint64(1) << rng.integers(0, 64, (2, len(seeds)), dtype=np.uint64)
    prints = np.unique(seeds ^ flips[0] ^ flips[1])
    group = (prints >> np.uint64(62)).astype(np.int64)
    order = np.lexsort((gray_rank(prints), group))
    group, prints = group[order], prints[order]
    want = reach(range(len(prints)), lambda a, b: group[a] == group[b]
                 and (int(prints[a]) ^ int(prints[b])).bit_count() <= distance)
    assert GrayIndex(group, prints).components(distance).tolist() == [want[i] for i in range(len(prints))]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 105), (105, 103), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "u long, v long"))
    assert {r.u: r.root for r in got.collect()} == {i: 0 for i in range(1, 61)} | {105: 100, 103: 100}


@pytest.mark.parametrize("window", [13, 4])
def test_repeated_passages(documents, rows, window):
    texts = {r[0]: (r[1] or "").encode().split() for r in rows}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - window + 1):
            first.setdefault(tuple(texts[d][i:i + window]), d)
    want = {}
    for d, words in texts.items():
        drop = {i + k for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < d for k in range(window)}
        want[d] = (b" ".join(w for i, w in enumerate(words) if i not in drop).decode(), len(words), len(drop))
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(documents, window).collect()}
    assert got == want
    in_rounds = remove_repeated_passages(documents.repartition(9), window, fan_in=2)
    assert {r[0]: tuple(r[1:]) for r in in_rounds.collect()} == want
    assert sum(r[2] for r in got.values()) > 1000


def test_repeated_passages_of_texts_that_share_an_id(spark):
    rows = [(1, "a b c d"), (2, "x y a b c d z"), (2, "u"), (2, "k l m n o p q r"), (None, "g h i j"), (None, "g h i j e")]
    kept = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert sorted(r.kept_text for r in kept) == ["a b c d", "g h i j", "g h i j e", "k l m n o p q r", "u", "x y z"]


def test_windows_are_told_apart_by_words_where_hashes_agree():
    class Colliding(WordTable):
        def runs(self, n, seed=0):
            return super().runs(n, seed) & np.uint64(3)

    rng = np.random.default_rng(5)
    words = ["a", "b", "longer-than-eight", "longer-than-eighty", "é"]
    texts = [" ".join(rng.choice(words, 30)).encode() for _ in range(20)] + [b"", None, b"a"]
    owner = rng.permutation(len(texts)) // 2  # some owners have two texts
    first, want = {}, []
    windows = [(owner[t], tuple(x[i:i + 4])) for t, x in enumerate((text or b"").split() for text in texts) for i in range(len(x) - 3)]
    for o, w in windows:
        first[w] = min(o, first.get(w, o))
    want = [first[w] < o for o, w in windows]
    for table in (Colliding(texts), WordTable(texts)):
        assert repeated_windows(table, 4, owner)[1].tolist() == want
    assert any(want) and not all(want)


def test_a_passage_in_every_document_meets_in_bounded_groups(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = spark.range(64).selectExpr("id", f"encode(concat('x', id, ' {passage} y', id), 'UTF-8') AS text").repartition(16)
    packets, runs = docs.mapInArrow(_send(13, 8, np.zeros(0, np.uint64)), _PACKET), 16

    def copies(packets, group):
        """Most copies of one window of the passage that the packets of ``group`` runs hold."""
        one = " ".join(f"p{i}" for i in range(3, 16)).encode()
        held = Counter()
        for r in packets.where("NOT known").collect():
            held[r.run // group] += unpack(bytes(r.data))[1].count(one)
        return max(held.values())

    assert copies(packets, 16) == 16  # one per partition
    while runs > 2:
        assert copies(packets, 2) == 2
        packets, runs = merge_round(packets, 13, 2, runs), runs // 2
    assert copies(packets, 2) == 2


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_passages])
def test_no_rows(nothing, operator):
    assert operator(nothing).count() == 0
