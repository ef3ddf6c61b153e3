"""The Merkle manifest against a plain tree in memory."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256


import pytest

from quire.llm import merkle
from quire.session import new_run_root


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """Rows are (doc_id, source, lang, n_chars, text)."""

    def digest(*parts: str) -> str:
        return sha256("".join(parts).encode()).hexdigest()

    def leaf(*values) -> str:
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
        """The root, and for each node the siblings before and after it on every level."""
        places, steps = list(range(len(nodes))), [[] for _ in nodes]
        while len(nodes) > 1:
            for i, at in enumerate(places):
                run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
                steps[i].append((run[: at % 8], run[at % 8 + 1 :]))
                places[i] = at // 8
            nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        return nodes[0], steps

    order = lambda v: (v is not None, v if v is not None else 0)
    languages = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in languages:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (order(r[0]), leaf(*r)))
        trees.append((own, *tree([leaf(*r) for r in own])))
    root, above = tree([t[1] for t in trees])
    found = []
    for (own, subroot, steps), upper in zip(trees, above):
        for row, path in zip(own, steps):
            path = [*path, *upper]
            lowered = row[4]
            if lowered is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                lowered = re.sub("[A-Z]", lambda m: m[0].lower(), lowered)
            folded = leaf(*row[:4], lowered)
            for before, after in path:
                folded = digest(*before, folded, *after)
            proof = digest(*(x for before, after in path for x in [*before, *after]))
            found.append((row[0], leaf(*row), subroot, root, proof, folded, folded == root))
    return found


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, at string, n int, digest string"


@pytest.mark.parametrize("count", [1, 8, 9, 700])
def test_manifest_equals_a_plain_tree(spark, count):
    languages = ["en"] * 12 + ["fr", "", "é", "Z", None]
    rows = [
        (i, None if i % 5 == 0 else f"s{i % 3}", languages[i % 17 if count > 9 else 0], i, f"Text é {i}" * (i % 4))
        for i in range(count)
    ]
    if count > 9:
        rows += [(1000 + i, "s", f"lang {i}", 0, None) for i in range(9)]
        rows += [(7, "s", "en", None, "A"), (7, "s", "en", None, "A")]
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3)
    docs.write.parquet(folder := f"{new_run_root(spark, 'manifest-test')}/documents.parquet")
    found = merkle.document_manifest(spark, folder.rsplit("/", 1)[0]).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[4])
    assert sorted(map(tuple, found), key=key) == sorted(plain_manifest(rows), key=key)
    assert any(r.verified for r in found)
    assert count == 1 or not all(r.verified for r in found)


def test_no_documents_make_no_manifest(spark, no_docs):
    assert merkle.prove_documents(no_docs, fields=("doc_id", "text")).count() == 0
