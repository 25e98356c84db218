"""Fill-in-the-middle training examples: a text cut in three, with the middle moved last.

The cuts are counted in code points but made in UTF-8 bytes. The bytes of many
texts are read as 64-bit words: the bytes that end a code point are marked
arithmetically in all eight bytes of a word at once and counted per word. The
k-th end is then found by a search over the running count and by a select
within one word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from anomark.llm import text as tx

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
# Per cent of the texts that are left as they are, and of the others that put the suffix first.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20
LOW, HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


def unit_ends(words: np.ndarray) -> np.ndarray:
    """For UTF-8 as little-endian words, a 1 in every byte that ends a code point.

    A byte ends one if the next is no continuation byte (10xxxxxx).
    """
    starts = ((words >> np.uint64(7)) & ~(words >> np.uint64(6)) & LOW) ^ LOW
    return (starts >> np.uint64(8)) | (np.append(starts[1:], LOW) << np.uint64(56))


class Ends:
    """Code points counted up to any byte, and found by their number."""

    def __init__(self, data: np.ndarray):
        self.marks = unit_ends(np.append(data, np.zeros(-len(data) % 8, np.uint8)).view("<u8"))
        self.total = np.cumsum(np.append(0, np.bitwise_count(self.marks)), dtype=np.int64)

    def before(self, byte: np.ndarray) -> np.ndarray:
        """How many code points end before the given bytes."""
        word = byte >> 3
        below = (np.uint64(1) << (8 * (byte & 7)).astype(np.uint64)) - np.uint64(1)
        return self.total[word] + np.bitwise_count(self.marks[word] & below)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The byte after the code point with the given number, counted from 1."""
        word = np.searchsorted(self.total, number) - 1
        left = (number - self.total[word]).astype(np.uint64)
        reached = ((self.marks[word] * LOW | HIGH) - left * LOW) & HIGH
        return 8 * word + 9 - np.bitwise_count(reached)


def cut(column: pa.Array, first: np.ndarray, second: np.ndarray) -> pa.Array:
    """Code points ``n`` of each text, and its two cuts in code points and in bytes.

    A draw h cuts after ``h mod (n + 1)`` code points.
    """
    out, row = [], 0
    for part in tx.row_slices(column):
        data, at = tx.buffer(part)
        ends = Ends(data)
        begin = ends.before(at)
        n = np.diff(begin)
        draws = np.stack([first[row:row + len(part)], second[row:row + len(part)]]) % (n + 1)
        units = np.sort(draws, axis=0)
        places = np.where(units > 0, ends.after(np.maximum(begin[:-1] + units, 1)) - at[:-1], 0)
        out.append(np.stack([n, *units, *places]))
        row += len(part)
    fields = np.concatenate(out, axis=1) if out else np.zeros((5, 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(f) for f in fields.astype(np.int64)], ["n", "a", "b", "a_byte", "b_byte"])


def rearranged(text: Column | str, key: Column | str, seed: int = 1, plain_share: int = PLAIN_SHARE,
               suffix_first_share: int = SUFFIX_FIRST_SHARE) -> Column:
    """A struct of ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text as it is, without lengths. Null and empty texts and
    texts that hold one of the marks are plain. All choices follow from a hash of
    ``seed`` and the key, so reruns agree and rows with equal keys share their draws; a
    null key counts as empty text.
    """
    whole = tx.whole(text)
    key = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cuts = F.arrow_udf(lambda t, a, b: cut(t, a.to_numpy(), b.to_numpy()),
                       "n long, a long, b long, a_byte long, b_byte long").asNondeterministic()

    def assembled(c: Column) -> Column:
        data = F.encode(whole, "UTF-8")

        def part(start: Column, end: Column) -> Column:
            return F.decode(F.substring(data, (start + 1).cast("int"), (end - start).cast("int")), "UTF-8")

        prefix, middle = part(F.lit(0), c["a_byte"]), part(c["a_byte"], c["b_byte"])
        suffix = part(c["b_byte"], F.octet_length(whole))
        marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
        plain = (whole == "") | marked | (h[2] % 100 >= 100 - plain_share)
        form = F.when(plain, "plain").when(h[3] % 100 < suffix_first_share, "spm").otherwise("psm")
        return F.transform(F.array(form), lambda f: F.struct(
            c["n"].alias("n"), f.alias("form"),
            F.when(f != "plain", c["a"]).alias("prefix_chars"),
            F.when(f != "plain", c["b"] - c["a"]).alias("middle_chars"),
            F.when(f == "plain", whole)
            .when(f == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
            .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).alias("output")))[0]

    return F.transform(F.array(cuts(whole, h[0], h[1])), assembled)[0]


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an example was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
