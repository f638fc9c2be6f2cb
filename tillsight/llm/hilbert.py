"""Compute Hilbert curve indices using the transpose algorithm of Skilling (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits_per_axis: int) -> np.ndarray:
    """Return the Hilbert index for each row of grid coordinates, limited to 63 bits across all axes.

    Cells with consecutive keys always share a face.
    """
    if bits_per_axis * cells.shape[1] > 63:
        raise ValueError("a Hilbert key has 63 bits at most")
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits_per_axis - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits_per_axis - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    # The interleaved bits are the key's Gray code, so decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
