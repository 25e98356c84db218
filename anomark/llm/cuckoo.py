"""A cuckoo filter over stored digests: insertion, deletion, verified lookups."""

from __future__ import annotations

import numpy as np

from anomark.llm.text import MIX

SLOTS = 4
ROUNDS = 64


class CuckooIndex:
    """Live 256-bit digests, each with the smallest row key and the number of rows.

    A bucket has four slots. A slot holds a 16-bit tag of a digest and the place
    of the stored digest itself, so a tag that matches is verified against the
    content of its bucket and a false positive never merges two digests. When
    digests keep displacing each other, the filter is doubled and refilled from
    the stored digests.
    """

    def __init__(self, buckets: int = 1 << 10):
        self.digests = np.zeros((SLOTS * buckets, 4), np.uint64)
        self.keys = np.zeros(SLOTS * buckets, np.int64)
        self.counts = np.zeros(SLOTS * buckets, np.int64)
        self.used = 0
        self._empty(buckets)

    def __len__(self) -> int:
        return int(np.count_nonzero(self.counts[:self.used]))

    def _empty(self, buckets: int) -> None:
        self.tags = np.zeros((buckets, SLOTS), np.uint16)
        self.places = np.zeros((buckets, SLOTS), np.int64)

    def _homes(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tags = (digests[:, 0] & np.uint64(0xFFFF)).astype(np.uint16)
        tags[tags == 0] = 1
        return tags, (digests[:, 1] & np.uint64(len(self.tags) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return bucket ^ (tags.astype(np.uint64) * MIX >> np.uint64(20) & np.uint64(len(self.tags) - 1)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Where each digest is stored; -1 if it is not live."""
        tags, first = self._homes(digests)
        found = np.full(len(digests), -1)
        for bucket in (first, self._other(first, tags)):
            for slot in range(SLOTS):
                hit = np.flatnonzero(self.tags[bucket, slot] == tags)
                place = self.places[bucket[hit], slot]
                same = (self.digests[place] == digests[hit]).all(axis=1)
                found[hit[same]] = place[same]
        return found

    def insert(self, digests: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add distinct digests that are not live."""
        n = len(digests)
        while self.used + n > len(self.keys):
            self.digests = np.concatenate([self.digests, np.zeros_like(self.digests)])
            self.keys, self.counts = np.resize(self.keys, 2 * len(self.keys)), np.resize(self.counts, 2 * len(self.keys))
        where = np.arange(self.used, self.used + n)
        self.digests[where], self.keys[where], self.counts[where] = digests, keys, counts
        self.used += n
        if not self._place(where):
            self._refill()

    def _refill(self) -> None:
        """Double the filter until all live digests find a slot."""
        live, buckets = np.flatnonzero(self.counts[:self.used]), len(self.tags)
        while True:
            buckets *= 2
            self._empty(buckets)
            if self._place(live):
                return

    def _place(self, places: np.ndarray) -> bool:
        """Put stored digests into free slots, displacing others where there is none."""
        tags, bucket = self._homes(self.digests[places])
        for turn in range(ROUNDS):
            for _ in range(2):
                for slot in range(SLOTS):
                    free = np.flatnonzero(self.tags[bucket, slot] == 0)
                    one = free[np.unique(bucket[free], return_index=True)[1]]
                    self.tags[bucket[one], slot], self.places[bucket[one], slot] = tags[one], places[one]
                    left = np.ones(len(places), bool)
                    left[one] = False
                    tags, bucket, places = tags[left], bucket[left], places[left]
                if not len(places):
                    return True
                bucket = self._other(bucket, tags)
            # One digest per full bucket takes a slot; the one it displaces looks for its other bucket.
            one, slot = np.unique(bucket, return_index=True)[1], turn % SLOTS
            home = bucket[one]
            out_tags, out_places = self.tags[home, slot], self.places[home, slot]
            self.tags[home, slot], self.places[home, slot] = tags[one], places[one]
            tags[one], places[one] = out_tags, out_places
            bucket[one] = self._other(home, out_tags)
        return False

    def delete(self, digests: np.ndarray) -> None:
        """Forget live digests; unknown ones are ignored."""
        tags, first = self._homes(digests)
        found = self.find(digests)
        for bucket in (first, self._other(first, tags)):
            for slot in range(SLOTS):
                hit = (found >= 0) & (self.places[bucket, slot] == found) & (self.tags[bucket, slot] == tags)
                self.tags[bucket[hit], slot] = 0
        self.counts[found[found >= 0]] = 0
        if self.used > 2 * max(len(self), 1 << 12):
            self._compact()

    def _compact(self) -> None:
        live = np.flatnonzero(self.counts[:self.used])
        for kept in (self.digests, self.keys, self.counts):
            kept[:len(live)] = kept[live]
        self.counts[len(live):] = 0
        self.used = len(live)
        self._empty(len(self.tags))
        if not self._place(np.arange(self.used)):
            self._refill()

    def merge(self, digests: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> None:
        """Count rows: known digests are updated, new ones inserted."""
        _, first, group = np.unique(np.ascontiguousarray(digests).view("V32").ravel(),
                                    return_index=True, return_inverse=True)
        smallest = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, keys)
        total = np.bincount(group, counts, len(first)).astype(np.int64)
        known = self.find(digests[first])
        old = known >= 0
        self.keys[known[old]] = np.minimum(self.keys[known[old]], smallest[old])
        self.counts[known[old]] += total[old]
        self.insert(digests[first][~old], smallest[~old], total[~old])

    def live(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.flatnonzero(self.counts[:self.used])
        return self.digests[rows], self.keys[rows], self.counts[rows]
