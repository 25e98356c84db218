"""Gaussian breakpoints and letter expressions for symbolic aggregate approximation."""

from __future__ import annotations

from collections.abc import Iterable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ALPHABET = 26


def breakpoints(a: int) -> list[float]:
    """Standard normal quantiles of i/a for i = 1..a-1, in increasing order."""
    if not isinstance(a, int) or a < 2 or a > MAX_ALPHABET:
        raise ValueError(f"alphabet size must be an integer in 2..{MAX_ALPHABET}, got {a!r}")
    nd = NormalDist()
    return [nd.inv_cdf(i / a) for i in range(1, a)]


def letter(value: Column, a: int) -> Column:
    """Letter of ``value``: the (n+1)-th lower-case letter, n = breakpoints strictly below.

    A value equal to a breakpoint takes the lower letter. Null stays null.
    """
    below = sum((F.lit(b) < value).cast("int") for b in breakpoints(a))
    return F.when(value.isNotNull(), F.chr(F.lit(97) + below))


def letter_by_size(value: Column, a: Column, sizes: Iterable[int]) -> Column:
    """Like ``letter`` with the alphabet size taken from column ``a`` (grid runs)."""
    pairs = []
    for s in sorted(set(sizes)):
        pairs += [F.lit(s), F.array(*[F.lit(b) for b in breakpoints(s)])]
    bps = F.element_at(F.create_map(*pairs), a)
    return F.when(value.isNotNull(),
                  F.chr(F.lit(97) + F.size(F.filter(bps, lambda b: b < value))))
