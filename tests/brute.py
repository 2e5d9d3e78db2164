"""Brute-force pandas versions of the text and distribution reports.

Written row by row in plain Python over the raw tables (tokenizer from the
``regex`` package, stems from ``porter_check``), to cross-check the Spark
plans on small inputs.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import regex

import porter_check

TOKEN = regex.compile(r"[\p{L}\p{Nd}]+")
WORD = regex.compile(r"[^ \t\n\r\f]+")


def read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def tokens(text):
    toks = [t.lower() for t in TOKEN.findall(text)]
    return [t for t in toks if len(t) <= 255]


def lines(folder):
    c = read(folder, "comments")
    s = read(folder, "submissions")
    out = []
    for r in c.itertuples(index=False):
        out.append(dict(kind="comment", post_id=r.comment_id, month=r.dump[3:], author=r.author or "",
                        community=r.subreddit if r.subreddit is not None else "", score=r.score,
                        raw=r.created_utc, fields=[("body", r.body)]))
    for r in s.itertuples(index=False):
        out.append(dict(kind="submission", post_id=r.submission_id, month=r.dump[3:], author=r.author or "",
                        community=r.subreddit if r.subreddit is not None else "", score=r.score,
                        raw=r.created_utc, fields=[("title", r.title), ("selftext", r.selftext)]))
    for line in out:
        line["score"] = None if pd.isna(line["score"]) else int(line["score"])
        line["fields"] = [(f, t) for f, t in line["fields"] if t is not None]
    return out


def roster(folder):
    names = set()
    for line in read(folder, "roster")["line"]:
        t = line.strip(" \t\r\n")
        if t.startswith("u/"):
            t = t[2:]
        if t:
            names.add(t)
    return names


def cohort(line, names):
    return "flagged" if line["author"] in names else "baseline"


def stem_lexicon(folder):
    per = Counter()
    for line in read(folder, "lexicon")["line"]:
        toks = tokens(line)
        if toks:
            per[(" ".join(porter_check.stem(t) for t in toks), len(toks))] += 1
    return pd.DataFrame([(s, n, c) for (s, n), c in per.items()], columns=["stem", "n_tokens", "lines"])


def lexicon_stems(folder):
    sl = stem_lexicon(folder)
    return set(sl[sl.n_tokens == 1].stem)


def build_vocabulary(folder):
    tv = read(folder, "term_variants")
    terms = {v.lower() for v in tv.vocabulary} | {v.lower() for v in tv.variant_of if v is not None}
    return sorted(terms)


def token_table(folder, stop=None):
    rows = []
    for line in lines(folder):
        for field, text in line["fields"]:
            for pos, tok in enumerate(tokens(text)):
                if stop is not None and tok in stop:
                    continue
                rows.append((line["kind"], line["post_id"], field, pos, tok, porter_check.stem(tok)))
    return pd.DataFrame(rows, columns=["kind", "post_id", "field", "pos", "token", "stem"])


def stop_words(folder):
    return set(read(folder, "stop_words")["word"])


def lexicon_rate(folder, key):
    stems = lexicon_stems(folder)
    names = roster(folder)
    hits, toks = Counter(), Counter()
    for line in lines(folder):
        k = (line["kind"], cohort(line, names) if key == "cohort" else line[key])
        for _, text in line["fields"]:
            for tok in tokens(text):
                toks[k] += 1
                hits[k] += porter_check.stem(tok) in stems
    rows = [(k[0], k[1], hits[k], n, hits[k] / n) for k, n in toks.items()]
    return pd.DataFrame(rows, columns=["kind", key, "hits", "tokens", "rate"])


def scores(folder, key):
    total, seen = defaultdict(int), defaultdict(bool)
    for line in lines(folder):
        if line["score"] is not None:
            total[line[key]] += line["score"]
            seen[line[key]] = True
    return {k: total[k] for k in seen}


def weighted(folder, key):
    rates = lexicon_rate(folder, key)
    rates = rates[rates.rate > 0]
    sc = scores(folder, key)
    rows = []
    for r in rates.itertuples(index=False):
        k = getattr(r, key)
        s = sc.get(k)
        rows.append((r.kind, k, r.rate, s, r.rate if s is None else r.rate * s))
    return pd.DataFrame(rows, columns=["kind", key, "rate", "score", "weighted"])


def term_frequency(folder, by_month=False):
    names, stop = roster(folder), stop_words(folder)
    n = Counter()
    for line in lines(folder):
        k = (line["kind"], cohort(line, names)) + ((line["month"],) if by_month else ())
        for _, text in line["fields"]:
            for tok in tokens(text):
                if tok not in stop:
                    n[k + (porter_check.stem(tok),)] += 1
    cols = ["kind", "cohort"] + (["month"] if by_month else []) + ["stem", "n"]
    return pd.DataFrame([k + (v,) for k, v in n.items()], columns=cols)


def ecdf(values):
    values = sorted(values)
    n = len(values)
    return [(v, None if n == 1 else i / (n - 1)) for i, v in enumerate(values)]


def ks(a, b):
    a, b = np.sort(a), np.sort(b)
    pts = np.union1d(a, b)
    d = float(np.max(np.abs(np.searchsorted(a, pts, "right") / len(a) - np.searchsorted(b, pts, "right") / len(b))))
    m = len(a) * len(b) / (len(a) + len(b))
    lam = (math.sqrt(m) + 0.12 + 0.11 / math.sqrt(m)) * d
    if lam < 0.2:
        p = 1.0
    else:
        p = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101))
        p = min(1.0, max(0.0, p))
    return d, p


def histogram(values, lo, hi, bins=49):
    edges = 10.0 ** np.linspace(math.log10(lo), math.log10(hi), bins + 1)
    vals = [v for v in values if v > 0 and lo <= v <= hi]
    counts, _ = np.histogram(vals, bins=edges)
    return [(b + 1, float(edges[b]), float(edges[b + 1]), int(counts[b])) for b in range(bins)]
