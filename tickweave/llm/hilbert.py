"""Positions of points on a Hilbert curve, computed for whole arrays at once."""

from __future__ import annotations

import numpy as np


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve position of every row of ``cells`` (integer coordinates below ``2 ** bits``).

    Works down from the highest bit plane: at each level the quadrant's orientation is
    undone by reflecting or swapping the lower bits of the coordinates, after which the
    planes form a Gray code of the position. ``dimensions * bits`` must not exceed 63.
    """
    points, dimensions = cells.shape
    if dimensions * bits > 63:
        raise ValueError("a curve position must fit in 63 bits")
    axes = [cells[:, d].astype(np.int64) for d in range(dimensions)]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for d in range(dimensions):
            turned = (axes[d] >> level) & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axes[d]) & below)
            axes[0] = np.where(turned, axes[0] ^ below, axes[0] ^ swap)
            axes[d] = axes[d] ^ swap
    position = np.zeros(points, dtype=np.int64)
    parity = np.zeros(points, dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for d in range(dimensions):
            parity = parity ^ ((axes[d] >> level) & 1)
            position = (position << 1) | parity
    return position
