"""Statistical tests for whether a token was sampled at random from its encoding's alphabet.

Three statistics each follow a chi-squared distribution for a random token: character uniformity, runs up and down,
and serial correlation. Their sum is used in an equivalence test. The null hypothesis is that the token is
*structured*, deviating from randomness by at least ``STRUCTURE_PER_CHARACTER``, so a small p-value is evidence of
randomness. The test has low power for short tokens.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby, pairwise
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

# Alphabets are ordered by size, smallest first, and their symbols by numeric value.
ENCODINGS = {
    "base16": digits + "abcdef",
    "base16upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base32lower": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate(alphabet)}
    for name, alphabet in ENCODINGS.items()
}

# Tokens are too short for per-symbol frequencies. These bins separate the most common letters in prose from the rest.
CHARACTER_BINS = (
    "01234",
    "56789",
    "etaoinsrh",
    "bcdfgjklmpquvwxyz",
    "ETAOINSRH",
    "BCDFGJKLMPQUVWXYZ",
    "+/-_",
)
BINS_BY_ENCODING = {
    name: [own for cell in CHARACTER_BINS if (own := values.keys() & cell)]
    for name, values in SYMBOL_VALUES.items()
}
STRUCTURE_PER_CHARACTER = 0.9


class RandomnessStats(NamedTuple):
    """Randomness test statistics for one token; ``runs`` and ``serial`` are z-scores."""

    uniformity: float
    runs: float
    serial: float
    p_value: float


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet covering the token, if any. Plain numbers and words return None."""
    if (
        token.isdigit()
        or token.isalpha()
        and (token.islower() or token.isupper() or token.istitle())
    ):
        return None
    symbols = set(token)
    return next(
        (name for name, values in SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def run_randomness_tests(token: str, encoding: str) -> RandomnessStats:
    """Run the randomness tests on a token of at least two symbols in the given encoding."""
    values = [SYMBOL_VALUES[encoding][symbol] for symbol in token]
    radix = len(SYMBOL_VALUES[encoding])
    length = len(token)
    bin_counts = [
        (sum(map(token.count, char_bin)), length * len(char_bin) / radix)
        for char_bin in BINS_BY_ENCODING[encoding]
    ]
    uniformity = sum(
        (observed - expected) ** 2 / expected for observed, expected in bin_counts
    )
    runs = _runs_z_score(values, radix)
    serial = _serial_correlation_z_score(values, radix)
    chi2 = uniformity + runs**2 + serial**2
    dof = len(bin_counts) + 1
    return RandomnessStats(
        uniformity,
        runs,
        serial,
        noncentral_chi2_cdf(chi2, dof, STRUCTURE_PER_CHARACTER * length),
    )


def noncentral_chi2_cdf(value: float, dof: int, noncentrality: float) -> float:
    """Compute the noncentral chi-squared CDF using Ding's series (Applied Statistics, 1992)."""
    if value <= 0:
        return 0.0
    steps = np.arange(1, value / 2 + 6 * math.sqrt(value) + 20)

    def poisson_terms(mean: float, start: float) -> np.ndarray:
        log_first_term = start * math.log(mean) - mean - math.lgamma(start + 1)
        return np.exp(
            np.cumsum(np.append(log_first_term, np.log(mean / (start + steps))))
        )

    return min(
        float(
            poisson_terms(value / 2, dof / 2)
            @ np.cumsum(poisson_terms(noncentrality / 2, 0))
        ),
        1.0,
    )


def apply_benjamini_hochberg(
    p_values: Sequence[float], weights: Sequence[float], fdr: float
) -> list[int]:
    """Return the indices of hypotheses rejected by weighted Benjamini-Hochberg at false discovery rate ``fdr``."""
    total_weight = sum(weights)
    ranked = sorted(
        (p * total_weight / weight, index)
        for index, (p, weight) in enumerate(zip(p_values, weights, strict=True))
    )
    num_rejected = max(
        (
            rank
            for rank, (weighted_p, _) in enumerate(ranked, 1)
            if weighted_p <= fdr * rank
        ),
        default=0,
    )
    return sorted(index for _, index in ranked[:num_rejected])


def _runs_z_score(values: list[int], radix: int) -> float:
    """Return the z-score of the runs up-and-down test, ignoring consecutive duplicates."""
    is_increasing = [
        curr > prev for prev, curr in pairwise(value for value, _ in groupby(values))
    ]
    turning_points = sum(first != second for first, second in pairwise(is_increasing))
    expected = max(len(is_increasing) - 1, 0) * (2 * radix - 1) / (3 * radix - 3)
    return (turning_points - expected) / math.sqrt(
        max(16 * len(is_increasing) - 13, 3) / 90
    )


def _serial_correlation_z_score(values: list[int], radix: int) -> float:
    """Return the z-score of the lag-1 serial correlation, relative to zero correlation."""
    mean = (radix - 1) / 2
    variance = (radix**2 - 1) / 12
    product_sum = sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values))
    return product_sum / variance / math.sqrt(len(values) - 1)
