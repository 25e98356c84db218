"""Text columns as byte buffers, for vectorised NumPy work inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space of the corpus contracts: space and the ASCII controls 9 to 13.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 20
PAD = 8


def whole(text: Column | str) -> Column:
    """The text, null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def bounded(text: Column | str) -> Column:
    """The lower-case text between spaces, so that no byte window spans two rows."""
    return F.concat(F.lit(" "), F.lower(whole(text)), F.lit(" " * PAD))


def _parts(column: pa.Array) -> tuple[np.ndarray, pa.Buffer | None]:
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(1, np.int64), None
    _, places, data = column.buffers()
    return np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1], data


def fenced(text: Column | str) -> Column:
    """The text as it is, after one space and before eight."""
    return F.concat(F.lit(" "), whole(text), F.lit(" " * PAD))


def word_hashes(data: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of words by their first and last eight bytes and their size."""
    eight, masks = words8(data), np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
    first = eight[at] & masks[np.minimum(sizes, 8)]
    last = eight[np.maximum(at + sizes - 8, at)] & masks[np.minimum(sizes, 8)]
    return ((first * MIX) ^ (last + sizes.astype(np.uint64))) * MIX


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, padded by eight, and its n + 1 row offsets."""
    at, data = _parts(column)
    out = np.zeros(int(at[-1] - at[0]) + PAD, np.uint8)
    if len(out) > PAD:
        out[:-PAD] = np.frombuffer(data, np.uint8)[at[0]:at[-1]]
    return out, at - at[0]


def words8(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as little-endian integers."""
    return np.ndarray((len(data) - PAD + 1,), "<u8", data, 0, (1,))


def low_bytes(values: np.ndarray, n: int) -> np.ndarray:
    return values & np.uint64((1 << (8 * n)) - 1)


def row_slices(column: pa.Array, limit: int = 4 * BLOCK) -> Iterator[pa.Array]:
    """Consecutive rows of about ``limit`` bytes together; a longer text stands alone."""
    start, held = 0, 0
    for i, size in enumerate(np.diff(_parts(column)[0]).tolist()):
        if held and held + size > limit:
            yield column.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(column):
        yield column.slice(start)


def binary_array(values: Iterable[bytes | None]) -> pa.Array:
    """A binary column of values as they come; they are never all held as objects beside it."""
    data, ends, known = bytearray(), [0], []
    for value in values:
        data += value or b""
        ends.append(len(data))
        known.append(value is not None)
    return pa.Array.from_buffers(pa.binary(), len(known), [
        pa.array(known, pa.bool_()).buffers()[1], pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(data)])


def hash_share(key: str, share: float | Column, seed: int) -> Column:
    """True for about ``share`` of the keys, the same ones on every run."""
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(1 << 30))
    return draw < (share * F.lit(1 << 30)).cast("long")


def bounded_sample(rows: DataFrame, key: str, most: int, seed: int = 7) -> DataFrame:
    """About ``most`` rows, chosen by a hash of their key; all rows if there are fewer."""
    n = rows.count()
    return rows if n <= most else rows.where(hash_share(key, most / n, seed))


def bounded_samples(rows: DataFrame, key: str, group: str, most: int, seed: int = 7) -> DataFrame:
    """About ``most`` rows of every group, chosen by a hash of their key; all rows of smaller groups."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    return (rows.join(F.broadcast(sizes), group)
            .where((F.col("_size") <= most) | hash_share(key, most / F.col("_size"), seed)).drop("_size"))
