"""Bit-plane and byte-plane packing of integers: like bytes stand together and compress well."""

from __future__ import annotations

import numpy as np
import zstandard


def to_planes(values: np.ndarray, bits: bool = False) -> list[bytes]:
    """Transpose little-endian integers into one plane per byte, or per bit with ``bits``."""
    width = values.dtype.itemsize
    table = np.ascontiguousarray(values).view(np.uint8).reshape(-1, width)
    if bits:
        table = np.unpackbits(table, axis=1, bitorder="little")
        return [np.packbits(table[:, k], bitorder="little").tobytes() for k in range(8 * width)]
    return [np.ascontiguousarray(table[:, k]).tobytes() for k in range(width)]


def from_planes(planes: list[bytes], count: int, dtype: str, bits: bool = False) -> np.ndarray:
    """The inverse of ``to_planes`` for ``count`` values."""
    table = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if bits:
        table = np.unpackbits(table, axis=1, count=count, bitorder="little").T
        table = np.packbits(table, axis=1, bitorder="little")
    else:
        table = table.T
    return np.ascontiguousarray(table).reshape(-1).view(dtype)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Several integer arrays as one compressed string, byte plane by byte plane."""
    head = np.array([len(arrays), *(n for a in arrays for n in (len(a), a.dtype.itemsize))], "<u4")
    body = b"".join(b"".join(to_planes(a)) for a in arrays if len(a))
    return zstandard.ZstdCompressor(level=1).compress(head.tobytes() + body)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """The arrays of ``pack_arrays``, as unsigned integers of their widths."""
    data = zstandard.ZstdDecompressor().decompress(packed)
    count = int(np.frombuffer(data, "<u4", 1)[0])
    head = np.frombuffer(data, "<u4", 2 * count, 4)
    at, out = 4 + 8 * count, []
    for n, width in head.reshape(-1, 2).tolist():
        table = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n)
        out.append(np.ascontiguousarray(table.T).reshape(-1).view(f"<u{width}"))
        at += n * width
    return out
