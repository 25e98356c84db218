"""Plain-Python versions of the symbolic detector, used as test oracles.

Everything here works on in-memory lists, one series at a time, written for
clarity rather than speed: segment means, letters, words, the Markov model,
edit distance, nearest states, decisions and the metrics.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import NormalDist

import numpy as np


def paa_segments(n: int, w: int) -> list[tuple[int, int]]:
    """(first, last) positions of the k = n // w segments, longer ones first."""
    k = n // w
    if k == 0:
        return []
    q, r = divmod(n, k)
    out, start = [], 0
    for i in range(k):
        size = q + 1 if i < r else q
        out.append((start, start + size - 1))
        start += size
    return out


def letters_of(means, a: int) -> str:
    bps = [NormalDist().inv_cdf(i / a) for i in range(1, a)]
    return "".join(chr(97 + sum(1 for b in bps if b < m)) for m in means)


def encode(values, w: int, a: int, labels=None):
    """Words of one series: list of (step, word, first_pos, last_pos, label)."""
    segs = paa_segments(len(values), w)
    means = [float(np.mean(values[f:l + 1])) for f, l in segs]
    text = letters_of(means, a)
    out = []
    for i in range(len(text) - w + 1):
        f, l = segs[i][0], segs[i + w - 1][1]
        y = max(labels[f:l + 1]) if labels is not None else None
        out.append((i, text[i:i + w], f, l, y))
    return out


def fit(train_sequences):
    """States (Counter) and edge probabilities {(src, dst): (n, p)}."""
    states = Counter()
    pairs = Counter()
    for words in train_sequences:
        states.update(words)
        pairs.update(zip(words, words[1:]))
    out_tot = defaultdict(int)
    for (s, _), n in pairs.items():
        out_tot[s] += n
    edges = {k: (n, n / out_tot[k[0]]) for k, n in pairs.items()}
    return states, edges


def levenshtein(x: str, y: str) -> int:
    prev = list(range(len(y) + 1))
    for i, cx in enumerate(x, 1):
        cur = [i]
        for j, cy in enumerate(y, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (cx != cy)))
        prev = cur
    return prev[-1]


def nearest(word: str, states) -> tuple[str, int]:
    return min(((s, levenshtein(word, s)) for s in states), key=lambda t: (t[1], t[0]))


def decide(words, states, edges, threshold=0.10):
    """Decisions of one test sequence: list of dicts for steps 1..P-2."""
    def mapped(wd):
        return (wd, None) if wd in states else nearest(wd, states)

    out = []
    for i in range(1, len(words) - 1):
        p, c, n = words[i - 1], words[i], words[i + 1]
        mp, mc, mn = mapped(p)[0], mapped(c), mapped(n)[0]
        p1 = edges.get((mp, mc[0]), (0, 0.0))[1]
        p2 = edges.get((mc[0], mn), (0, 0.0))[1]
        prob = p1 * p2
        out.append({"step": i, "pattern": c, "prev": p, "next": n, "mapped_prev": mp,
                    "mapped_current": mc[0], "mapped_next": mn,
                    "unseen": any(x not in states for x in (p, c, n)),
                    "distance": mc[1], "prob_prev_cur": p1, "prob_cur_next": p2,
                    "probability": prob, "decision": int(prob < threshold)})
    return out


def rates(y_true, y_pred) -> dict[str, float]:
    tp = sum(1 for t, p in zip(y_true, y_pred) if t == 1 and p == 1)
    fp = sum(1 for t, p in zip(y_true, y_pred) if t == 0 and p == 1)
    tn = sum(1 for t, p in zip(y_true, y_pred) if t == 0 and p == 0)
    fn = sum(1 for t, p in zip(y_true, y_pred) if t == 1 and p == 0)

    def r(a, b):
        return a / b if b else 0.0

    return {"accuracy": r(tp + tn, tp + fp + tn + fn), "precision": r(tp, tp + fp),
            "recall": r(tp, tp + fn), "f1": r(2 * tp, 2 * tp + fp + fn)}


def roc_auc(y_true, scores):
    pos = [s for t, s in zip(y_true, scores) if t == 1]
    neg = [s for t, s in zip(y_true, scores) if t == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def average_precision(y_true, scores):
    P = sum(y_true)
    if P == 0 or P == len(y_true):
        return None
    total, prev_recall = 0.0, 0.0
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for t, x in zip(y_true, scores) if x >= s and t == 1)
        k = sum(1 for x in scores if x >= s)
        recall = tp / P
        total += (recall - prev_recall) * tp / k
        prev_recall = recall
    return total


def first_component(x: np.ndarray):
    """Unit leading eigenvector of the population covariance (largest-magnitude
    entry positive) and the explained-variance ratio."""
    c = np.cov(x, rowvar=False, bias=True)
    vals, vecs = np.linalg.eigh(c)
    v = vecs[:, -1]
    if v[np.argmax(np.abs(v))] < 0:
        v = -v
    return v, vals[-1] / np.trace(c)
