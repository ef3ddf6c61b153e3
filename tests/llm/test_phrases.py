"""Phrases against plain counting in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from quire.llm import phrases


def plain_phrases(rows: list[tuple], top: int) -> list[tuple]:
    """Rows are (lang, text)."""
    counts: dict[str, Counter] = defaultdict(Counter)
    sizes: Counter = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        longer: Counter = Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for p, a in candidates.items():
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if len(p) == 3 or 100 * longer[p] < 50 * a:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", "a", "new", "york", "times", "é", "漢", "x\x01", "\x0e", "-", "was", "é-b", "  ", "\t"]
    ends = ["", "", "", "", ".", ",", "\n", "\r", "\x0b", "!"]
    rows = [
        (rng.choice(["en", "en", "fr", None, "und"]),
         " ".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))))
        for _ in range(1500)
    ]
    rows += [("en", None), ("de", None), ("de", ""), ("en", "new york times " * 3000), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, part int")
    for top in (5, 2000):
        found = phrases.collocations(docs.repartition(3), top=top)
        assert sorted(map(tuple, found.collect())) == plain_phrases(rows, top)


def test_scores_are_exact_for_huge_counts(spark):
    a, left, right = 3_000_000_000_001, 3_000_000_000_003, 3_000_000_000_007
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases.cut_score("a", "l", "r"))
    assert row.first()[0] == 1_000_000 * a * a // (left * right)


def test_no_documents_have_no_phrases(no_docs):
    assert phrases.collocations(no_docs).count() == 0
