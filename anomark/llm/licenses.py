"""Licence notices in whole texts: fingerprints find candidates, alignment confirms them.

The winnowed fingerprints of all templates (three-word windows, the smallest
hash of every two neighbours) form a small inverted index. A window of a
document that is in the index proposes a template and where it would start. A
banded alignment of template and document words around that place tells how
much of the template is there, and where. The words that tell variants of a
licence apart (version numbers, NonCommercial, Lesser and the like) must be the
same in both.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomark.llm import text as tx
from anomark.llm.license_texts import TEMPLATES
from anomark.llm.toxicity import word_starts

WINDOW = 3
NEIGHBOURS = 2
# Words that may be missing or added between template and document.
BAND = 8
LEAST_COVERAGE = 0.8

# Letters in lower case, digits and other scripts as they are, all else as spaces.
PLAIN = np.array([c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                  for c in range(256)], np.uint8)


def tokens(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and hash of every word; punctuation separates words."""
    plain = PLAIN[data]
    at, sizes = word_starts(plain)
    return at, sizes, tx.word_hashes(plain, at, sizes)


def _hashes(names: list[str]) -> dict[int, str]:
    data = np.frombuffer(f" {' '.join(names)} ".encode() + b" " * tx.PAD, np.uint8)
    return dict(zip(tokens(data)[2].tolist(), names))


VARIANTS = {"nc": "nc", "noncommercial": "nc", "sa": "sa", "sharealike": "sa", "nd": "nd", "noderivatives": "nd", "noderivs": "nd",
            "lesser": "lesser", "library": "library", "affero": "affero", "neither": "neither"}
VARIANT_HASHES = _hashes(list(VARIANTS))
NUMBER_HASHES = _hashes([f"{v}{n}" for v in ("", "v") for n in range(10)])
# A number after one of these is a version; others number sections.
NUMBERED_HASHES = _hashes(["version", "v", "license", "licence", "by", "attribution", "gpl", "lgpl", "agpl", "mpl", "cc0", *VARIANTS])
MARK_HASHES = np.array([*VARIANT_HASHES, *NUMBER_HASHES], np.uint64)


def variant_marks(at: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> list[tuple[int, str]]:
    """Places and names of the words that tell variants apart; a version's zeros do not count."""
    marks, version_at = [], -2
    for i in np.flatnonzero(np.isin(words, MARK_HASHES)).tolist():
        word = int(words[i])
        if word in VARIANT_HASHES:
            marks.append((i, VARIANTS[VARIANT_HASHES[word]]))
            continue
        number = NUMBER_HASHES[word]
        gap = int(at[i] - at[i - 1] - sizes[i - 1]) if i else 0
        before = int(words[i - 1]) if i else 0
        if (number[0] == "v" or (version_at == i - 1 and gap == 1)
                or (before in NUMBERED_HASHES and (gap == 1 or NUMBERED_HASHES[before] in ("version", "v")))):
            version_at = i
            if number[-1] != "0":
                marks.append((i, number[-1]))
    return marks


def same_variant(template: list[str], marks: list[tuple[int, str]], first: int, last: int) -> bool:
    """Whether the marks from ``first`` to ``last``, with a variant just before and a number just after, are the template's."""
    return template == [m for i, m in marks if first <= i <= last or (i == first - 1 and not m.isdigit()) or (i == last + 1 and m.isdigit())]


def windows(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of three words."""
    n = max(len(words) - WINDOW + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        out = out * tx.MIX + words[i:i + n]
    return out * tx.MIX


class TemplateIndex:
    """Winnowed fingerprints of the templates and where they occur in them."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.words, self.marks, found = [], [], defaultdict(set)
        for t, (_, text) in enumerate(templates):
            data = np.frombuffer(f" {text} ".encode() + b" " * tx.PAD, np.uint8)
            at, sizes, words = tokens(data)
            self.words.append(words)
            self.marks.append([m for _, m in variant_marks(at, sizes, words)])
            prints = windows(words)
            for i in range(max(len(prints) - NEIGHBOURS + 1, min(len(prints), 1))):
                place = i + int(prints[i:i + NEIGHBOURS].argmin())
                found[int(prints[place])].add((t, place))
        self.prints = np.array(sorted(found), np.uint64)
        self.places = [sorted(found[p]) for p in sorted(found)]
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.prints >> np.uint64(48)).astype(np.int64)] = True

    def lookup(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``prints`` that are in the index, and their entries."""
        at = np.flatnonzero(self.maybe[(prints >> np.uint64(48)).astype(np.int64)])
        entry = np.minimum(np.searchsorted(self.prints, prints[at]), len(self.prints) - 1)
        hit = self.prints[entry] == prints[at]
        return at[hit], entry[hit]


def align(template: np.ndarray, words: np.ndarray, start: int) -> tuple[int, int, int]:
    """Best alignment of the whole template near ``start``: matched words, first and
    last matched place in ``words``.

    Column ``c`` of row ``i`` is document word ``start - BAND + i + c``; skipping
    words on either side costs nothing but the match, so the count of matched
    words is maximised, within the band.
    """
    nothing = (0, 0, -1)
    row = [nothing] * (2 * BAND + 1)
    for i, word in enumerate(template):
        new = []
        for c in range(2 * BAND + 1):
            place = start - BAND + i + c
            best = row[c]
            if 0 <= place < len(words) and words[place] == word:
                n, first, _ = best
                best = (n + 1, first if n else place, place)
            if c < 2 * BAND and row[c + 1][0] > best[0]:  # the template word is missing
                best = row[c + 1]
            if c and new[-1][0] > best[0]:  # the document has another word
                best = new[-1]
            new.append(best)
        row = new
    return max(row, key=lambda x: (x[0], x[1] - x[2]))


FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] = TEMPLATES,
         least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """One row per document: ``key`` and ``licenses``, the notices found in its whole text.

    A notice has the licence's name, the covered share of the template and its
    span in code points, end exclusive. Of overlapping notices the one with
    more matched words stays. Null and empty texts have none.
    """
    index = TemplateIndex(templates)

    def notices(column: pa.Array) -> pa.Array:
        out = []
        for part in tx.row_slices(column):
            data, offsets = tx.buffer(part)
            at, sizes, words = tokens(data)
            row = np.searchsorted(offsets, at, side="right") - 1
            hits, entries = index.lookup(windows(words))
            spread = row[hits] == row[np.minimum(hits + WINDOW - 1, len(row) - 1)]
            proposals = defaultdict(set)
            for hit, entry in zip(hits[spread].tolist(), entries[spread].tolist()):
                for t, place in index.places[entry]:
                    proposals[int(row[hit])].add((t, hit - place))
            rows = [[] for _ in range(len(part))]
            for i, proposed in proposals.items():
                first, last = np.searchsorted(row, [i, i + 1])
                rows[i] = _confirmed(proposed, index, words[first:last], int(first), least_coverage,
                                     variant_marks(at[first:last], sizes[first:last], words[first:last]))
                raw = data[offsets[i] + 1:offsets[i + 1]].tobytes()
                base = int(offsets[i]) + 1
                for notice in rows[i]:
                    a, b = notice["start"], notice["end"]
                    notice["start"] = len(raw[:at[a] - base].decode())
                    notice["end"] = len(raw[:at[b] + sizes[b] - base].decode())
            out.extend(rows)
        return pa.array(out, pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                                                 ("start", pa.int32()), ("end", pa.int32())])))

    return docs.select(key, F.arrow_udf(notices, FOUND)(tx.fenced(text)).alias("licenses"))


def _confirmed(proposed: set, index: TemplateIndex, words: np.ndarray, first: int, least_coverage: float,
               marks: list[tuple[int, str]]) -> list[dict]:
    """Aligned notices of one document that reach the coverage and do not overlap."""
    aligned, reach = [], {}
    for t, start in sorted(proposed):
        if start <= reach.get(t, -1 << 40):  # inside the band of the alignment before
            continue
        reach[t] = start + BAND // 2
        n, a, b = align(index.words[t], words, start - first)
        if n and n >= least_coverage * len(index.words[t]) and same_variant(index.marks[t], marks, a, b):
            aligned.append((-n, a + first, b + first, t))
    kept = []
    for n, a, b, t in sorted(aligned):
        if all(b < x["start"] or a > x["end"] for x in kept):
            kept.append({"license": index.names[t], "coverage": -n / len(index.words[t]), "start": a, "end": b})
    return sorted(kept, key=lambda x: x["start"])
