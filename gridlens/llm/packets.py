"""Sorted or repetitive columns packed into one compressed value for a shuffle."""

from __future__ import annotations

import struct

import numpy as np
import zstandard

_TYPES = {b"a": np.dtype("<u8"), b"b": np.dtype("<i8"), b"c": np.dtype("<i4")}


def pack(*columns: np.ndarray, text: bytes = b"") -> bytes:
    """Store each column byte plane by byte plane, sorted ones as differences, then the text."""
    body, head = [], [struct.pack("<B", len(columns))]
    for column in columns:
        code = next(k for k, t in _TYPES.items() if t == column.dtype)
        rising = bool((column[1:] >= column[:-1]).all())
        head.append(struct.pack("<c?I", code, rising, len(column)))
        steps = np.diff(column, prepend=column.dtype.type(0)) if rising else np.ascontiguousarray(column)
        body.append(steps.view(np.uint8).reshape(-1, column.dtype.itemsize).T.tobytes())
    return zstandard.compress(b"".join(head + body) + text, 1)


def unpack(data: bytes) -> tuple[list[np.ndarray], bytes]:
    data = zstandard.decompress(data)
    head = [struct.unpack_from("<c?I", data, 1 + 6 * k) for k in range(data[0])]
    at, columns = 1 + 6 * len(head), []
    for code, rising, n in head:
        kind = _TYPES[code]
        planes = np.frombuffer(data, np.uint8, n * kind.itemsize, at).reshape(kind.itemsize, n)
        column = np.ascontiguousarray(planes.T).view(kind).ravel()
        columns.append(np.cumsum(column, dtype=kind) if rising else column)
        at += n * kind.itemsize
    return columns, data[at:]


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Deal 64-bit hashes to buckets so that larger hashes never get a smaller bucket."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
