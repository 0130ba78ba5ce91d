"""Words of a text: runs of characters other than ASCII white space."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"

_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordTable:
    """All words of several texts as arrays: where each lies, its text and its hash.

    ``data`` holds the words of each text joined by one space, a line per text,
    so consecutive words of a text are one slice of it.
    """

    def __init__(self, texts: list[bytes | None], joined: bool = False):
        """``joined``: the words are already joined by one space, and every line is a text."""
        lines = texts if joined else [b" ".join(t.split()) if t else b"" for t in texts]
        self.data = b"\n".join(lines) + b"\n" if lines else b""
        flat = np.frombuffer(self.data, np.uint8)
        ends = np.flatnonzero((flat == 32) | (flat == 10))
        starts = np.empty_like(ends)
        if len(ends):
            starts[0], starts[1:] = 0, ends[:-1] + 1
        line = np.cumsum(flat[ends] == 10) - (flat[ends] == 10)
        real = ends > starts
        self.starts, self.ends, self.text = starts[real], ends[real], line[real]
        self.hash = self._hash()
        self.first = np.searchsorted(self.text, np.arange(self.data.count(b"\n") + 1))

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self) -> np.ndarray:
        """64-bit hash of each word, eight bytes at a time for all words at once."""
        padded = self.data + bytes(8)
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        left, at = self.ends - self.starts, self.starts.copy()
        out = mix(left.astype(np.uint64) + np.uint64(1))
        live = np.arange(len(left))
        while len(live):
            part = eight[at[live]] & _MASKS[np.minimum(left[live], 8)]
            out[live] = mix(out[live] ^ part) + part
            left[live] -= 8
            at[live] += 8
            live = live[left[live] > 0]
        return out

    def runs(self, n: int, seed: int = 0) -> np.ndarray:
        """Hash of the ``n`` words from each position, for the first ``len - n + 1`` positions.

        Positions whose words cross into the next text are hashed too; see ``whole``.
        """
        size = max(0, len(self) - n + 1)
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * seed)
        out = np.full(size, n, np.uint64)
        for k in range(n):
            out *= factor
            out += self.hash[k:k + size]
        return mix(out)

    def same(self, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
        """Whether the ``n`` words from each position in ``a`` equal those from the position in ``b``."""
        eight = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))
        at, other = self.starts[a], self.starts[b]
        left = self.ends[a + n - 1] - at
        out = left == self.ends[b + n - 1] - other
        live = np.flatnonzero(out)
        done = 0
        while len(live):
            rest = left[live] - done
            equal = ((eight[at[live] + done] ^ eight[other[live] + done]) & _MASKS[np.minimum(rest, 8)]) == 0
            out[live[~equal]] = False
            live = live[equal & (rest > 8)]
            done += 8
        return out

    def whole(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each position lie in one text."""
        size = max(0, len(self) - n + 1)
        return self.text[:size] == self.text[n - 1:n - 1 + size] if size else np.zeros(0, bool)


def text_chunks(batches, limit: int = 4 << 20):
    """Cut Arrow batches of (id, binary text) into pieces of about ``limit`` bytes of text.

    Yields the ids as an array and the texts as a list, so memory depends on the
    limit (or the longest single text) and not on the size of a partition.
    """
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        piece = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(ids)] if len(ids) else []
        for lo, hi in zip(cuts, cuts[1:]):
            yield ids[lo:hi], texts.slice(lo, hi - lo).to_pylist()
