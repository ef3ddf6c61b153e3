"""Remove passages that occur earlier in the corpus.

A *window* is 20 words in a row.  The corpus is searched with compressed indexes, one for
each shard, and shards are cut by content: a window belongs to its *anchor*, the run of
eight words with the least hash in it, so equal windows always meet in one shard and no
document is compared with the whole corpus.  Neighbours of the same anchor travel together,
as a *stretch* of text.

1. Every text is scanned for its anchors.  Windows whose anchor occurs once are unique, unless
   their own stretch says the same few words over and over.
2. The other stretches go to their shards.  Where an anchor is very common, its windows travel
   alone, each to a shard of its own choice, and equal ones are one from then on, known by the
   earliest.  So no passage, however common, is much work for one task.
3. Each shard builds an index of its stretches and streams them through it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm.fmindex import WordIndex
from quire.llm.texts import (
    SLICE_BYTES, WHITE, Texts, binary_array, gather, mixed, range_hashes, runs, sums_by_row, text_slices,
    with_text_results,
)
from quire.session import cut_lineage, ship_package, sized_partitions
from quire.sources.tables import table_path

WINDOW = 20
GRAM = 8
STRETCH = 32  # windows in a stretch at most; one bit each
SHARD_WORDS = 1 << 20
FEW = 50  # an anchor of fewer stretches is not common
SLICE = 3 << 20  # bytes of text whose anchors are handed on together; the scan needs far more memory


def slid(values: np.ndarray, n: int) -> np.ndarray:
    """``values`` moved ``n`` places to the front, filled up with the last one."""
    return np.concatenate([values[n:], np.repeat(values[-1:], min(n, len(values)))])


@dataclass
class Stretches:
    """The words of some texts, and their windows grouped by anchor.

    Word ``i`` is ``written[offsets[i]:offsets[i + 1] - 1]``; a space follows it.  Row ``r`` has the
    words from ``bounds[r]`` on and the stretches from ``rows[r]`` on.  A stretch has the windows
    that start at the words ``first`` up to ``first + size``.
    """

    written: bytes
    offsets: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Stretches:
        data = np.frombuffer(texts.data, np.uint8)
        starts, ends = runs(~WHITE[data])
        bounds = np.searchsorted(starts, texts.starts)
        words = range_hashes(data, starts, ends)
        grams = words
        for k in range(1, GRAM):
            grams = mixed(grams + slid(words, k))
        least, width = grams, 1
        while width < WINDOW - GRAM + 1:
            step = min(width, WINDOW - GRAM + 1 - width)
            least, width = np.minimum(least, slid(least, step)), width + step
        whole = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words)) >= WINDOW
        changes = np.ones(len(words) + 1, bool)
        changes[1:-1] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
        edges = np.flatnonzero(changes)
        first, length = edges[:-1], np.diff(edges)
        first, length = first[whole[first]], length[whole[first]]
        pieces = -(-length // STRETCH)
        nth = gather(pieces, np.zeros(len(pieces), np.int64))
        size = np.minimum(np.repeat(length, pieces) - nth * STRETCH, STRETCH)
        first = np.repeat(first, pieces) + nth * STRETCH
        offsets = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        kept = ~WHITE[data]
        kept[ends] = True  # a white byte follows every word
        written = data[kept]
        written[offsets[1:] - 1] = 32
        return cls(written.tobytes(), offsets, bounds, np.searchsorted(first, bounds), first, size, least[first], grams)

    def words(self, first: int, n: int) -> bytes:
        return self.written[self.offsets[first] : self.offsets[first + n] - 1]

    def common(self, anchors: np.ndarray) -> np.ndarray:
        """Numbers of the stretches whose anchor is in the sorted ``anchors``."""
        return np.flatnonzero(np.isin(self.anchor, anchors)) if len(anchors) else np.zeros(0, np.int64)

    def picked(self, picks: pa.Array, common: np.ndarray) -> np.ndarray:
        """Numbers of the stretches that ``picks`` name by their places in each row, without
        ``common`` ones.  What a row does not have is passed over."""
        row = np.repeat(np.arange(len(picks)), np.asarray(pc.fill_null(pc.list_value_length(picks), 0)))
        at = self.rows[row] + np.asarray(pc.list_flatten(picks), np.int64)
        return np.setdiff1d(at[at < self.rows[row + 1]], common)

    def repetitive(self) -> np.ndarray:
        """Numbers of the stretches that may have one window twice.

        Such a stretch has its anchor twice, and a window fits between the two at most."""
        again = np.zeros(len(self.grams) + 1, np.int32)
        for k in range(1, min(WINDOW - GRAM + 2, len(self.grams))):
            again[1:-k] |= self.grams[k:] == self.grams[:-k]
        total = np.cumsum(again, dtype=np.int32)
        return np.flatnonzero(total[self.first + self.size + WINDOW - GRAM] > total[self.first])

    def windows(self, stretches: np.ndarray) -> np.ndarray:
        return gather(self.size[stretches], self.first[stretches])

    def place(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each word and its place there."""
        row = np.searchsorted(self.bounds, words, side="right") - 1
        return row, words - self.bounds[row]

    def as_table(self, rows: pa.RecordBatch, first: np.ndarray, size: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        """Pieces of text with ``size`` windows each, the ``key`` of their shards, and their origin."""
        row, place = self.place(first)
        words = [self.words(a, n + WINDOW - 1) for a, n in zip(first.tolist(), size.tolist())]
        origin = rows.select(["doc_id", "text_id"]).take(pa.array(row))
        return pa.RecordBatch.from_arrays(
            [*origin.columns, pa.array(place), pa.array(key.view(np.int64)), pa.array(words, pa.binary())],
            names=["doc_id", "text_id", "place", "key", "words"],
        )


def per_slice(work: Callable[[pa.RecordBatch, Stretches], pa.RecordBatch], limit: int = SLICE) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text", limit):
                yield work(rows, Stretches.of(texts))

    return run


def frequent_anchors(share: float) -> Callable:
    """Anchors that have at least a quarter of the ``share`` in a slice; null for all stretches."""

    def work(rows: pa.RecordBatch, found: Stretches) -> pa.RecordBatch:
        anchors, counts = np.unique(found.anchor.view(np.int64), return_counts=True)
        often = counts >= max(2, share / 4 * len(found.anchor))
        return pa.RecordBatch.from_pydict(
            {"anchor": pa.array([None, *anchors[often].tolist()], pa.int64()),
             "n": pa.array([len(found.anchor), *counts[often].tolist()], pa.int64())}
        )

    return per_slice(work)


def common_anchors(keyed: DataFrame, share: float) -> np.ndarray:
    """All anchors that have the ``share`` of all stretches, and none that has less than half of it.

    So there are ``2 / share`` at most.  What a slice does not report is less than a quarter of the
    share, hence no common anchor is missed.
    """
    counts = cut_lineage(
        keyed.mapInArrow(frequent_anchors(share), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    )
    total = counts.where("anchor is null").agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("anchor").isNotNull() & (F.col("n") >= max(FEW, share / 2 * total)))
    return np.sort(np.array([r.anchor for r in common.select("anchor").collect()], np.int64).view(np.uint64))


def anchor_blocks(parts: int, common: np.ndarray) -> Callable:
    """Anchors that are not common, dealt out to ``parts``, with the stretches that have them.

    A repetitive stretch is listed twice, so that its anchor never counts as occurring once."""

    def work(rows: pa.RecordBatch, found: Stretches) -> pa.RecordBatch:
        often = found.common(common)
        numbers = np.setdiff1d(np.arange(len(found.anchor)), often)
        numbers = np.append(numbers, np.setdiff1d(found.repetitive(), often))
        part = (found.anchor[numbers] % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        numbers, part = numbers[order], part[order]
        used, bounds = np.unique(part, return_index=True)
        row = np.searchsorted(found.rows, numbers, side="right") - 1
        ids = np.asarray(rows["text_id"])[row]
        places = (numbers - found.rows[row]).astype(np.int32)
        cut = lambda values: pa.array([x.tobytes() for x in np.split(values, bounds[1:])][: len(used)], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), cut(found.anchor[numbers]), cut(ids), cut(places)],
            names=["part", "anchors", "ids", "places"],
        )

    return per_slice(work)


def shared_anchors(blocks: pa.Table) -> pa.Table:
    """For each text the places of its stretches whose anchor occurs more than once."""
    whole = lambda name, kind: np.frombuffer(b"".join(blocks[name].to_pylist()), kind)
    order = np.argsort(anchors := whole("anchors", np.int64))
    same = anchors[order][1:] == anchors[order][:-1]
    shared = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    ids, places = whole("ids", np.int64)[shared], whole("places", np.int32)[shared]
    by_text = np.argsort(ids, kind="stable")
    texts, bounds = np.unique(ids[by_text], return_index=True)
    offsets = pa.array(np.append(bounds, len(ids)), pa.int32())
    return pa.table({"text_id": texts, "picks": pa.ListArray.from_arrays(offsets, pa.array(places[by_text]))})


def picked_stretches(common: np.ndarray) -> Callable:
    def work(rows: pa.RecordBatch, found: Stretches) -> pa.RecordBatch:
        at = found.picked(rows["picks"], found.common(common))
        return found.as_table(rows, found.first[at], found.size[at], found.anchor[at])

    return per_slice(work, SLICE_BYTES)


def common_windows(common: np.ndarray) -> Callable:
    def work(rows: pa.RecordBatch, found: Stretches) -> pa.RecordBatch:
        first = found.windows(found.common(common))
        key = found.grams[first]
        for k in (GRAM, WINDOW - GRAM):
            key = mixed(key + found.grams[first + k])
        return found.as_table(rows, first, np.ones(len(first), np.int64), key)

    return per_slice(work, SLICE_BYTES)


def search_shard(stretches: pa.Table) -> pa.Table:
    """For each stretch a bit for every window that occurs earlier in the shard."""
    order = [("doc_id", "ascending"), ("text_id", "ascending"), ("place", "ascending")]
    stretches = stretches.take(pc.sort_indices(stretches, order, null_placement="at_start"))
    texts = Texts.of(stretches["words"].cast(pa.string()).to_pylist())
    data = np.frombuffer(texts.data, np.uint8)
    inside = (data != 32) & (data != 10)
    starts, ends = runs(inside)
    numbers = np.asarray(binary_array(data[inside], ends - starts).dictionary_encode().indices)
    bounds = np.searchsorted(starts, texts.starts)
    # a zero stands after each stretch
    text = np.insert(numbers.astype(np.int64) + 1, bounds[1:], 0)
    first = bounds[:-1] + np.arange(len(texts))
    size = np.diff(bounds) - WINDOW + 1
    found = WordIndex(text, WINDOW).repeats(first, first + np.diff(bounds))
    bits = found[gather(size, first)].astype(np.int64) << gather(size, np.zeros(len(size), np.int64))
    repeats = sums_by_row(bits, np.concatenate([[0], np.cumsum(size)]))
    return stretches.select(["doc_id", "text_id", "place"]).append_column("repeats", pa.array(repeats, pa.int64()))


def remove_repeats(common: np.ndarray) -> Callable[..., dict[str, object]]:
    """What is left of the texts.  ``firsts`` tells which windows of a stretch are repeats; a
    common window that is not there is one."""

    def work(texts: Texts, earlier: pa.RecordBatch) -> dict[str, object]:
        found = Stretches.of(texts)
        repeat = np.zeros(len(found.grams), bool)
        repeat[found.windows(found.common(common))] = True
        firsts = earlier["firsts"]
        row = np.repeat(np.arange(len(texts)), np.asarray(pc.fill_null(pc.list_value_length(firsts), 0)))
        known = pc.list_flatten(firsts)
        first = np.asarray(known.field("place"), np.int64) + found.bounds[row]
        bits = np.asarray(known.field("repeats"), np.int64)
        for k in range(STRETCH):
            inside = first + k < found.bounds[row + 1]
            repeat[first[inside] + k] |= (bits[inside] >> k & 1).astype(bool)
        repeat[first[bits == 0]] = False  # a common window, where it comes first
        total = np.concatenate([[0], np.cumsum(repeat)])
        at = np.arange(len(repeat))
        gone = total[1:] > total[np.maximum(at + 1 - WINDOW, 0)]
        lengths = np.diff(found.offsets)
        left = np.frombuffer(found.written, np.uint8)[np.repeat(~gone, lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(np.where(gone, 0, lengths))])[found.bounds]
        starts, stops = runs_of_rows(gone, found.bounds)
        spans: list[list[str]] = [[] for _ in range(len(texts))]
        row, place = found.place(starts)
        for r, a, b in zip(row.tolist(), place.tolist(), (place + stops - starts).tolist()):
            spans[r].append(f"{a}:{b}")
        return {
            "n_words": np.diff(found.bounds),
            "n_removed": sums_by_row(gone, found.bounds),
            "kept_sha256": [sha256(left[a:b][:-1]).hexdigest() for a, b in zip(ends[:-1], ends[1:])],
            "removed": [",".join(x) for x in spans],
        }

    return work


def runs_of_rows(wanted: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, none of which passes a row's end."""
    if not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = wanted & ~np.concatenate([[False], wanted[:-1]])
    inner = bounds[(bounds > 0) & (bounds < len(wanted))]
    begins[inner] = wanted[inner]
    stops = wanted & ~np.concatenate([wanted[1:], [False]])
    stops[inner - 1] = wanted[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_removed, kept_sha256, removed``.

    A word is removed if it lies in a window of 20 words that also starts earlier: in a smaller
    ``doc_id``, or in the same document further up.  ``removed`` lists the places of such words
    as ``start:end`` (from 0, end exclusive), and ``kept_sha256`` is the digest of the other
    words, joined by spaces.  Words are what stands between ASCII white space, unchanged.

    Null and empty texts have no words, and texts under 20 words keep all.  Different texts
    with the same doc_id go by their hashes; rows equal in both count as one and get the same
    result.  A null doc_id comes first.  Other columns play no part.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_id"))
    parts = 2 * sized_partitions(docs)
    common = common_anchors(keyed, 1 / (4 * parts))
    picks = cut_lineage(
        keyed.mapInArrow(anchor_blocks(parts, common), "part int, anchors binary, ids binary, places binary")
        .groupBy("part")
        .applyInArrow(shared_anchors, "text_id long, picks array<int>")
        .groupBy("text_id")
        .agg(F.flatten(F.collect_list("picks")).alias("picks"))
    )
    shared = picks.agg(F.sum(F.size("picks"))).first()[0] or 0
    shards = max(parts, shared * (WINDOW + GRAM) // SHARD_WORDS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = f"doc_id {kind}, text_id long, place long, key long, words binary"
    shard = F.pmod("key", F.lit(shards)).alias("shard")
    stretches = keyed.join(picks, "text_id").mapInArrow(picked_stretches(common), pieces)
    stretches = stretches.select(shard, "words", "doc_id", "text_id", "place")
    if len(common):
        alone = keyed.mapInArrow(common_windows(common), pieces).groupBy(shard, "words")
        first = F.min(F.struct("doc_id", "text_id", "place")).alias("first")
        stretches = stretches.union(alone.agg(first).select("shard", "words", "first.*"))
    firsts = (
        stretches.groupBy("shard")
        .applyInArrow(search_shard, f"doc_id {kind}, text_id long, place long, repeats long")
        # equal rows are one: none repeats the other
        .groupBy("text_id", "doc_id", "place").agg(F.bit_and("repeats").alias("repeats"))
        .groupBy("text_id").agg(F.collect_list(F.struct("doc_id", "place", "repeats")).alias("all"))
    )
    own = F.filter("all", lambda s: s.doc_id.eqNullSafe(F.col("doc_id")))
    return with_text_results(
        keyed.join(firsts, "text_id", "left").withColumn("firsts", own).drop("all"),
        lambda: remove_repeats(common),
        StructType.fromDDL("n_words long, n_removed long, kept_sha256 string, removed string"),
        keep=["doc_id"],
        earlier=["firsts"],
    )


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """The words of every document that repeat an earlier passage."""
    return repeated_passages(spark.read.parquet(table_path(tables, "documents")))
