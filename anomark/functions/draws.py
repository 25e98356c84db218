"""Seeded random draws as pure column expressions.

A draw depends only on the seed and the row's key columns, never on the
partitioning, the task order or a retry, so a lost executor recomputes the
same values. Two 52-bit uniforms come from one MD5 digest of the key:
u = (h + 0.5) / 2^52 with h the first (or next) 13 hex digits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def _digest(seed: Column | int, *key: Column | str) -> Column:
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    parts = [seed_col.cast("string")] + [(F.col(k) if isinstance(k, str) else k).cast("string")
                                        for k in key]
    return F.md5(F.concat_ws("|", *parts))


def _hex52(digest: Column, start: int) -> Column:
    return F.conv(F.substring(digest, start, 13), 16, 10).cast("double")


def uniform(seed: Column | int, *key: Column | str) -> Column:
    """A uniform draw in (0, 1) determined by the seed and key."""
    return (_hex52(_digest(seed, *key), 1) + F.lit(0.5)) / F.lit(_TWO_52)


def normal(seed: Column | int, *key: Column | str) -> Column:
    """A standard normal draw (Box-Muller on two uniforms of one digest)."""
    d = _digest(seed, *key)
    u1 = (_hex52(d, 1) + F.lit(0.5)) / F.lit(_TWO_52)
    u2 = (_hex52(d, 14) + F.lit(0.5)) / F.lit(_TWO_52)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
