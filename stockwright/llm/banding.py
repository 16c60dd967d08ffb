"""Banding parameter selection for MinHash locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from typing import NamedTuple


class Banding(NamedTuple):
    """LSH parameters. Two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(similarity: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding that achieves ``recall`` at ``similarity`` within ``max_hashes`` hashes."""
    if not (0 < similarity <= 1 and 0 < recall < 1):
        raise ValueError("The similarity must lie in (0, 1] and the recall in (0, 1).")
    best_banding = None
    for rows in range(1, max_hashes + 1):
        bands = (
            1
            if similarity == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
        )
        if bands * rows > max_hashes:
            break
        best_banding = Banding(bands, rows)
    if best_banding is None:
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}."
        )
    return best_banding
