"""Phrase mining against plain counting; the texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from lakeferry.llm import collocations


def by_hand(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, words, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            parts = re.findall(r"[^ \t]+", piece)
            words[lang] += len(parts)
            counts[lang].update(tuple(parts[i : i + n]) for n in range(1, 5) for i in range(len(parts) - n + 1))
    for lang, of in counts.items():
        often = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inner = {
            q[i : i + n] for q, f in often.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)
            if 100 * f >= 80 * often[q[i : i + n]]
        }
        scored = []
        for p in often.keys() - inner:
            score, k = min((2_000_000 * of[p] // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -of[p], " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(found)


def texts() -> list[tuple]:
    draw = random.Random(8)
    pool = ["new", "york", "city", "the", "é", "of", "Old", "town's", "日本"]
    chunks = [*pool, "new York city", "city of the dead", "the, of", "york\tcity", "dead\nnew"]
    rows = [(draw.choice(["en", "fr", None]), " ".join(draw.choices(chunks, k=draw.randint(0, 60)))) for _ in range(200)]
    return rows + [("en", None), ("de", ""), ("de", " . \n"), ("en", "of the " * 5000), rows[0], rows[0]]


def test_phrases_equal_plain_counting(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, phrase int")
    found = collocations.top_phrases(docs, top=25, least=12, filter_bits=1 << 20)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 12, 25)
    assert collocations.top_phrases(docs.limit(0), filter_bits=1 << 20).collect() == []


def test_a_full_filter_changes_nothing(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = collocations.top_phrases(docs, top=25, least=12, filter_bits=1 << 9)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 12, 25)


def test_small_summaries_keep_every_frequent_hash():
    draw = np.random.default_rng(4)
    stream = np.concatenate([np.repeat(np.arange(40, dtype=np.uint64), 30), draw.integers(100, 10**9, 20_000).astype(np.uint64)])
    draw.shuffle(stream)
    summary = collocations.Summary(capacity=len(stream) // 30 + 1, least=30)
    for part in np.array_split(stream, 50):
        summary.add(*np.unique(part, return_counts=True))
    assert set(range(40)) <= set(summary.frequent().tolist())
    assert summary.lost < 30 and len(summary.keys) <= len(stream) // 30 + 1
