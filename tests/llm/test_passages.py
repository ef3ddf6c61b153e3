"""Repeated passages and the index behind them against plain searches."""

from __future__ import annotations

import random
import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from quire.llm import passages
from quire.llm.fmindex import WaveletTree, WordIndex


def test_wavelet_tree_counts():
    values = np.random.default_rng(1).integers(0, 37, 1000)
    tree = WaveletTree(values)
    places = np.arange(1001)
    for value in np.unique(values):
        assert tree.rank(np.full(1001, value), places).tolist() == [int((values[:i] == value).sum()) for i in places]


@pytest.mark.parametrize("window", [2, 3, 5, 8, 20])
def test_index_finds_earlier_windows(window):
    rng = np.random.default_rng(window)
    parts = [rng.integers(1, 4, rng.integers(window, 60)) for _ in range(40)]
    parts += parts[:5]
    text = np.concatenate([np.append(p, 0) for p in parts])
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = ends - [len(p) for p in parts]
    found = WordIndex(text, window).repeats(starts, ends)
    seen, wanted = set(), []
    for s, e in zip(starts, ends):
        for i in range(s, e - window + 1):
            key = tuple(text[i : i + window].tolist())
            wanted += [i] if key in seen else []
            seen.add(key)
    assert np.flatnonzero(found).tolist() == wanted


def plain_removal(rows: list[tuple]) -> list[tuple]:
    """Rows are (doc_id, text), all different."""
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        found.append((doc_id, len(words), len(gone), sha256(kept).hexdigest()))
    return found


@pytest.mark.parametrize("few", [3, 1000])
def test_removal_equals_a_plain_search(spark, monkeypatch, few):
    monkeypatch.setattr(passages, "FEW", few)
    rng = random.Random(few)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "\x01", "漢字", "A", "a"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n", "\t \r", "\x0b"]) for _ in range(n))
    shared = [text(n) for n in (19, 20, 21, 50, 90)]
    rows = [(i, text(rng.randint(0, 60)) + rng.choice(shared) + text(rng.randint(0, 40))) for i in range(200)]
    rows += [(300 + i, rows[i % 7][1]) for i in range(40)]
    rows += [(400, None), (401, ""), (402, " \n"), (403, "same " * 5000), (404, "a b " * 300), (None, rows[3][1])]
    rows += [(500, text(3000) + shared[4]), (501, rows[9][1].replace("w1", "v1"))]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, words string, place int")
    found = passages.repeated_passages(docs.repartition(4)).collect()
    by_id = lambda r: (r[0] is not None, r[0] or 0)
    assert sorted((tuple(r[:4]) for r in found), key=by_id) == plain_removal(rows)
    for r in found:
        assert r.n_removed == sum(int(b) - int(a) for a, b in (s.split(":") for s in r.removed.split(",") if s))


@pytest.mark.parametrize("period", [1, 2, 5, 12, 13, 19, 20, 31])
def test_a_text_that_only_repeats_itself(spark, period):
    rows = [(n, " ".join(f"p{n}w{i % period}" for i in range(n))) for n in (20, 21, 25, 32, 33, 40, 51, 52, 90)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r[:4]) for r in found) == plain_removal(rows)


def test_memory_of_the_anchor_scan_does_not_grow_with_the_texts():
    rows = pa.RecordBatch.from_pydict({"text_id": range(80), "text": ["of it is " * 20_000] * 80})
    for scan in (passages.frequent_anchors(0.01), passages.anchor_blocks(8, np.zeros(0, np.uint64))):
        tracemalloc.start()
        for _ in scan(iter([rows])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 150 << 20


def test_repeated_rows_and_empty_tables(spark, docs, no_docs):
    assert passages.repeated_passages(no_docs).count() == 0
    assert passages.repeated_passages(docs).count() == docs.count()
