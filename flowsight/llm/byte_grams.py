"""Hashed byte n-grams of whole texts, summed or counted per text with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins; every text starts and ends with a space."""
    padded = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), " ", "").cast(pa.large_binary())
    bounds = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset:padded.offset + len(padded) + 1]
    return np.frombuffer(padded.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(texts: pa.Array) -> list[pa.Array]:
    """Runs of texts of about ``SLICE_BYTES``, one text at least."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(total // SLICE_BYTES)) + 1, [len(texts)]]))
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]


def gram_codes(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A code below ``2**bits`` for the ``n`` bytes from every position, 0s following the last."""
    code = np.zeros(len(data), np.uint32)
    for j in range(n):
        code *= np.uint32(0x01000193)
        code[:max(0, len(data) - j)] += data[j:] + np.uint32(1)
    code *= np.uint32(0x9E3779B1)
    return code >> np.uint32(32 - bits)
