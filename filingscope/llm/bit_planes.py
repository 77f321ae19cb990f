"""Exact integer inner products using the Method of Four Russians (Arlazarov et al., 1970).

Each candidate vector is split into two's complement bit planes, and each plane is packed into bytes covering eight
dimensions each. For every such group, an anchor has a lookup table of the 256 subset sums of its components. The inner
product of a plane and an anchor then takes one lookup per byte, and shifting and adding the results gives the score.
"""

import numpy as np

GROUP_SIZE = 8


def bits_needed(vectors: np.ndarray) -> np.ndarray:
    """Return the minimum bit width that fits all components of each row, including the sign bit."""
    max_magnitude = np.where(vectors < 0, ~vectors, vectors).max(axis=1, initial=0)
    return np.searchsorted(1 << np.arange(63), max_magnitude, "right") + 1


def pack_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Pack vectors into bytes indexed by (vector, plane, group), lowest plane first. The last group is zero-padded."""
    planes = [
        np.packbits((vectors >> plane & 1).astype(bool), axis=1, bitorder="little")
        for plane in range(bits)
    ]
    return np.stack(planes, axis=1)


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    weights = 1 << np.arange(planes.shape[1])
    weights[-1] *= -1
    return np.einsum(
        "vpd,p->vd", np.unpackbits(planes, axis=2, bitorder="little"), weights
    )


def _integer_type(max_value: int) -> type:
    for dtype in (np.int16, np.int32, np.int64):
        if max_value <= np.iinfo(dtype).max:
            return dtype
    raise OverflowError(
        "these vectors' scores may not fit 64 bits; quantize them with a smaller scale"
    )


class SubsetSums:
    """Subset-sum lookup tables for a batch of anchors. Each entry holds all anchors' sums, so one lookup serves all."""

    def __init__(self, anchors: np.ndarray):
        self._largest_sum = int(np.abs(anchors).sum(axis=1, dtype=object).max())
        by_group = anchors.T.reshape(-1, GROUP_SIZE, len(anchors)).astype(
            _integer_type(self._largest_sum)
        )
        self.tables = np.zeros(
            (len(by_group), 1 << GROUP_SIZE, len(anchors)), by_group.dtype
        )
        for bit in range(GROUP_SIZE):
            self.tables[:, 1 << bit : 2 << bit] = (
                self.tables[:, : 1 << bit] + by_group[:, bit, None]
            )

    def _plane_products(self, plane: np.ndarray) -> np.ndarray:
        total = np.zeros((len(plane), self.tables.shape[2]), self.tables.dtype)
        for table, subset_masks in zip(self.tables, plane.T):
            total += table.take(subset_masks, axis=0)
        return total

    def scores(self, planes: np.ndarray) -> np.ndarray:
        """Return the inner products of packed candidates (rows) and anchors (columns) over their shared dimensions."""
        bits = planes.shape[1]
        score_bound = self._largest_sum << bits - 1
        if score_bound >> 63:
            score_bound = self._largest_sum * int(np.abs(unpack_planes(planes)).max())
        scores = -self._plane_products(planes[:, -1]).astype(_integer_type(score_bound))
        for plane in reversed(range(bits - 1)):
            scores <<= 1
            scores += self._plane_products(planes[:, plane])
        return scores
