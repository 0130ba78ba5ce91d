"""Shared lines against brute force."""

from collections import defaultdict

import pytest

from gridlens.llm import line_dedup
from gridlens.llm.line_dedup import remove_shared_lines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def brute_force(rows, min_documents, min_length):
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := key(x)) < min_length or len(holders[k]) < min_documents or max(holders[k]) == doc]
        yield doc, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("broadcast", [line_dedup._BROADCAST_LINES, 20])
@pytest.mark.parametrize("limits", [(3, 20), (2, 4), (4, 0)])
def test_shared_lines(documents, rows, monkeypatch, limits, broadcast):
    monkeypatch.setattr(line_dedup, "_BROADCAST_LINES", broadcast)
    want = sorted(brute_force(rows, *limits))
    assert sorted(tuple(r) for r in remove_shared_lines(documents, *limits).collect()) == want
    assert sum(r[3] for r in want) > 500


def test_case_white_space_and_repeats(spark):
    line = "Share this page with Ärzte"
    rows = [(1, f"a\n{line}"), (2, f"\t{line.replace('S', 's')}\x0b\nb\n"), (3, f"{line} \n\n {line}\r\nc"), (4, line.replace("Ä", "ä")),
            (5, f"twice\n{line[:20]}\n{line[:20]}"), (5, line[:20]), (6, f"{line[:20]}")]
    got = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kept_text, r.n_dropped) for r in got) == sorted(
        [(1, "a", 1), (2, "b\n", 1), (3, rows[2][1], 0), (4, rows[3][1], 0), (5, rows[4][1], 0), (5, rows[5][1], 0), (6, rows[6][1], 0)])


def test_no_rows(nothing):
    assert remove_shared_lines(nothing).count() == 0
