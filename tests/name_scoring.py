"""The name score and best-match search written in plain Python, to check the Spark versions against."""

from __future__ import annotations

import math
import re
import unicodedata


def py_norm(s: str | None) -> str | None:
    if s is None:
        return None
    folded = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return re.sub(r"[^a-z0-9]+", " ", folded.lower()).strip()


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def sim(a: str, b: str, w: int) -> int:
    m = max(len(a), len(b))
    return math.floor(w * (m - lev(a, b)) / m)


def py_score(a: str, b: str) -> int:
    ta, tb = sorted(set(a.split(" "))), sorted(set(b.split(" ")))
    shared = len(set(ta) & set(tb))
    return max(sim(a, b, 100), sim(" ".join(ta), " ".join(tb), 95),
               math.floor(90 * shared / min(len(ta), len(tb))), 90 if (a in b or b in a) else 0)


def py_best(names, cands):
    cn = [(c, py_norm(c)) for c in set(cands) if c is not None and py_norm(c)]
    out = {}
    for n in set(names):
        if n is None or not py_norm(n):
            continue
        a = py_norm(n)
        scored = [(-py_score(a, bn), bn, c) for c, bn in cn]
        neg, _, c = min(scored)
        out[n] = (c, -neg)
    return out
