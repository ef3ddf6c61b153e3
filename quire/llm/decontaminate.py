"""Find benchmark questions and answers that a corpus contains.

Both sides are reduced to lower-case words.  One automaton over all
benchmark items passes once over each text's words and finds what they share, 13
words in a row or more; that is mapped back to places in the original text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm.columns import numbered_columns
from quire.llm.texts import Texts, runs, runs_in_rows, with_text_results
from quire.session import cut_lineage
from quire.sources.tables import table_path

WINDOW = 13
ANCHOR = (WINDOW + 1) // 2
REACH = WINDOW - ANCHOR
# Bytes that end a word become spaces, A-Z lower case; all others stay, so words
# keep their places.
FOLD = bytes(
    b + 32 if chr(b) in string.ascii_uppercase
    else b if b > 0x7F or chr(b) in string.digits + string.ascii_lowercase
    else 32
    for b in range(256)
)
WORD = np.array([b != 32 for b in FOLD])


def word_ranges(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return runs(WORD[np.frombuffer(texts.data, np.uint8)])


def agreeing(one: tuple[int, ...], other: tuple[int, ...]) -> int:
    """How many items two sequences share from their start on."""
    n = 0
    for a, b in zip(one, other):
        if a != b:
            break
        n += 1
    return n


class BenchmarkScanner:
    """Automaton over the words of benchmark items.

    Every window of 13 words in an item holds one of the item's *anchors*, the 7 words from
    every 7th word on.  The automaton looks for anchors only, which keeps it as small as
    the items; around each one found, the text is compared with the 6 words that the
    item has on either side.  An item of fewer than 13 words is one anchor, found as a
    whole; one without words has none.  Items are known by the id's text; equal ids are
    one item.
    """

    def __init__(self, items: list[tuple[str, str]]):
        self.words: dict[bytes, int] = {}
        self.names = sorted({name for name, _ in items})
        place = {name: i for i, name in enumerate(self.names)}
        # for each anchor the words before (nearest first) and after it, and whose they are
        anchors: dict[tuple[int, ...], dict[tuple, set[int]]] = {}
        self.shortest = WINDOW if items else 0
        for name, text in items:
            words = tuple(
                self.words.setdefault(w, len(self.words) + 1)
                for w in text.encode().translate(FOLD).split()
            )
            if not words:
                continue
            self.shortest = min(self.shortest, len(words))
            size = ANCHOR if len(words) >= WINDOW else len(words)
            for at in range(0, len(words) - size + 1, size):
                end = at + size
                sides = words[max(0, at - REACH) : at][::-1], words[end : end + REACH]
                around = anchors.setdefault(words[at:end], {})
                around.setdefault(sides, set()).add(place[name])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for anchor, around in anchors.items():
            self.automaton.add_word(anchor, (len(anchor), list(around.items())))
        if anchors:
            self.automaton.make_automaton()

    def hits(self, texts: Texts) -> Iterator[tuple[int, int, set[int]]]:
        """(first word, word after the last, items) of each stretch that the texts share with
        an item, where words are numbered over all rows and no stretch spans two rows."""
        if not self.shortest:
            return
        known = self.words.get
        rows = texts.data.translate(FOLD)
        ids = np.fromiter((known(w, 0) for w in rows.split()), np.int64)
        first = np.searchsorted(word_ranges(texts)[0], texts.starts)
        starts, ends = runs_in_rows(ids > 0, first)
        long = ends - starts >= self.shortest
        for s, e in zip(starts[long].tolist(), ends[long].tolist()):
            for start, end, owners in self.shared_stretches(tuple(ids[s:e].tolist())):
                yield s + start, s + end, owners

    def shared_stretches(self, words: tuple[int, ...]) -> Iterator[tuple[int, int, set[int]]]:
        for last, (size, around) in self.automaton.iter(words):
            end = last + 1
            start = end - size
            before, after = words[max(0, start - REACH) : start][::-1], words[end : end + REACH]
            for (left, right), owners in around:
                n_left, n_right = agreeing(before, left), agreeing(after, right)
                if n_left + n_right >= min(REACH, len(left) + len(right)):
                    yield start - n_left, end + n_right, owners

    def measure(self, texts: Texts, earlier: pa.RecordBatch | None = None) -> dict[str, object]:
        """The columns of ``HIT_SCHEMA``, with what ``earlier`` has of them from other items."""
        word_starts, word_ends = word_ranges(texts)
        bounds = np.searchsorted(word_starts, texts.starts)
        change = np.zeros(len(word_starts) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(len(texts))]
        if earlier is not None:
            items = [set(found) for found in earlier["items"].to_pylist()]
            for first, edges in zip(bounds.tolist(), earlier["hit_words"].to_pylist()):
                change[[first + e for e in edges[::2]]] += 1
                change[[first + e for e in edges[1::2]]] -= 1
        for start, end, owners in self.hits(texts):
            change[start] += 1
            change[end] -= 1
            row = int(np.searchsorted(bounds, start, side="right")) - 1
            items[row].update(self.names[i] for i in owners)
        hit = np.cumsum(change[:-1]) > 0
        first, after = runs_in_rows(hit, bounds)
        n_words, total = np.diff(bounds), np.concatenate([[0], np.cumsum(hit)])
        n_hit = np.diff(total[bounds])
        edges = np.stack([first, after], axis=1)
        stretches = np.split(edges, np.searchsorted(first, bounds[1:-1]))
        return {
            "n_words": n_words,
            "n_hit": n_hit,
            "items": [sorted(found) for found in items],
            "hit_words": [(e - b).ravel() for e, b in zip(stretches, bounds)],
            "hit_spans": texts.written_spans(word_starts[first], word_ends[after - 1]),
            "contaminated": (n_hit > 0) & (20 * n_hit >= n_words),
        }


HIT_SCHEMA = (
    "n_words long, n_hit long, items array<string>, hit_words array<long>, hit_spans string, "
    "contaminated boolean"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, part_bytes: int = 8 << 20, keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with what each whole text shares with the items of ``benchmark``.

    ``benchmark`` has ``item_id`` and ``text``; rows without either are left out.
    ``n_hit`` counts the words of a text that lie in a window of 13 words of any
    item, ``items`` lists those items (sorted), ``hit_words`` where they stand in the text
    (from, to, from, to, ... by number of word) and ``hit_spans`` the same as ``start:end``
    in code points.  A text is ``contaminated`` if at least 5 % of its words are hit.
    Null and empty texts have no words.

    The automaton goes to every executor.  A benchmark of more than ``part_bytes`` of text
    is therefore scanned in parts of about that size, each in a pass over ``docs``.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string"), "text"
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(1, -(-size // part_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    keep = docs.columns if keep is None else keep
    found = docs
    for k in range(n_parts):
        shared = spark.sparkContext.broadcast(
            [(r[0], r[1]) for r in items.where(part == k).toLocalIterator()]
        )
        found = with_text_results(
            found if k == 0 else cut_lineage(found),
            lambda shared=shared: BenchmarkScanner(shared.value).measure,
            StructType.fromDDL(HIT_SCHEMA),
            keep=keep if k == n_parts - 1 else [*dict.fromkeys([*keep, "text"])],
            earlier=["items", "hit_words"] if k else None,
        )
    return found


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that stand in the benchmark, and the items they come from."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(tables, "benchmark"))
    return find_contamination(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The rows of ``docs`` that are not contaminated by the benchmark, unchanged."""
    benchmark = spark.read.parquet(table_path(tables, "benchmark"))
    plain, named_back = numbered_columns(docs, "text")
    return named_back(find_contamination(plain, benchmark).where("not contaminated"))
