"""Find phrases of two or three words that stand together more often than chance.

The work is laid out as in external language model estimation.  Tasks count the phrases of
their texts and pass them on as *count streams*: blocks of sorted phrases with their numbers.
Blocks with the same phrases are added up, and the streams of frequent phrases are then
merge-joined in two orders: sorted by their first words they meet the counts of their left
parts, sorted by their last words those of their right parts.  The same two orders tell a
pair of words how often it goes on to a third, or comes from one.

A phrase is counted in a block chosen by all of its words, so one very common word or pair
is no more work for any task than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.texts import Texts, binary_array, mixed, range_hashes, runs, text_slices
from quire.session import cut_lineage, ship_package, sized_partitions
from quire.sources.tables import table_path

SLICE = 12 << 20  # bytes of text whose phrases are counted together
STREAM_BYTES = 32 << 20  # bytes of input tables for each part of the count streams
STREAM = "lang string, part int, phrases binary, counts binary"

LOWER = bytes(range(256)).lower()  # A to Z only
GAPS = np.zeros(256, bool)
GAPS[[9, 32]] = True
SPACE, LINE_FEED, NOTHING = (pa.scalar(x, pa.large_binary()) for x in (b" ", b"\n", b""))
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True


def sorted_words(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different lower-case words in byte order, the place of each word of the texts
    among them, and the number of the piece (between two of ``ENDS``) that it stands in."""
    data = np.frombuffer(texts.data.translate(LOWER), np.uint8)
    ends = ENDS[data]
    inside = ~(GAPS[data] | ends)
    starts, stops = runs(inside)
    words = binary_array(data[inside], stops - starts).dictionary_encode()
    order = np.asarray(pc.sort_indices(words.dictionary))
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return words.dictionary.take(pa.array(order)), places[np.asarray(words.indices)], np.cumsum(ends)[starts]


def contents(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values, one after another, and where each begins (and the last ends)."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2], np.uint8), offsets


def counted_phrases(texts: Texts) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For one, two and three words: the different phrases in byte order of their words, each
    with a line feed at its end, a hash of each, and their numbers of occurrences."""
    vocabulary, words, pieces = sorted_words(texts)
    if not len(words):
        return
    data, offsets = contents(vocabulary)
    hashes = range_hashes(data[: offsets[-1]], offsets[:-1], offsets[1:])
    last_words = pc.binary_join_element_wise(vocabulary, NOTHING, LINE_FEED)
    yield last_words, hashes, np.bincount(words, minlength=len(vocabulary))
    together = pieces[1:] == pieces[:-1]
    pairs, numbers, counts = np.unique(
        (words[:-1] * len(vocabulary) + words[1:])[together], return_inverse=True, return_counts=True
    )
    first, last = np.divmod(pairs, len(vocabulary))
    keys = mixed(hashes[first] + mixed(hashes[last]))
    join = lambda *parts: pc.binary_join_element_wise(*parts, SPACE)
    yield join(vocabulary.take(pa.array(first)), last_words.take(pa.array(last))), keys, counts
    # the number of a pair and the word after it, both below 2**31
    number = np.zeros(len(together), np.int64)
    number[together] = numbers
    threes, counts = np.unique(
        (number[:-1] * len(vocabulary) + words[2:])[together[:-1] & together[1:]], return_counts=True
    )
    pair, third = np.divmod(threes, len(vocabulary))
    keys = mixed(keys[pair] + hashes[third])
    start = (vocabulary.take(pa.array(x[pair])) for x in (first, last))
    yield join(*start, last_words.take(pa.array(third))), keys, counts


def from_block(block: bytes) -> pa.Array:
    data = np.frombuffer(zstandard.decompress(block), np.uint8)
    ends = np.flatnonzero(data == 10)
    return binary_array(data[data != 10], np.diff(ends, prepend=-1) - 1)


def count_streams(parts: int) -> object:
    """Count the phrases of each language in a batch's texts, dealt out to ``parts`` streams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in text_slices(batch, "text", SLICE):
                table = pa.Table.from_batches([rows])
                for lang in pc.unique(rows["lang"]).to_pylist():
                    texts = table.filter(pc.equal(table["lang"], lang))["text"].to_pylist()
                    for phrases, hashes, counts in counted_phrases(Texts.of(texts)):
                        part = (hashes % np.uint64(parts)).astype(np.int32)
                        order = np.argsort(part, kind="stable")
                        bounds = np.searchsorted(part[order], np.arange(parts + 1))
                        used = np.flatnonzero(np.diff(bounds))
                        phrases, counts = phrases.take(pa.array(order)), counts[order].astype("<i8")
                        data, offsets = contents(phrases)
                        pack = lambda values, at: pa.array(
                            [zstandard.compress(values[at[bounds[k]] : at[bounds[k + 1]]], 1) for k in used], pa.binary()
                        )
                        yield pa.RecordBatch.from_pydict(
                            {
                                "lang": pa.array([lang] * len(used), pa.string()),
                                "part": pa.array(used, pa.int32()),
                                "phrases": pack(data, offsets),
                                "counts": pack(counts, np.arange(len(counts) + 1)),
                            }
                        )

    return run


def add_up(streams: pa.Table, least: int) -> pa.Table:
    """Phrases of one language and part that occur ``least`` times, in byte order, and one row
    without a phrase for the number of words."""
    blocks = pa.chunked_array([from_block(b) for b in streams["phrases"].to_pylist()]).combine_chunks()
    counts = np.concatenate(
        [np.frombuffer(zstandard.decompress(b), "<i8") for b in streams["counts"].to_pylist()]
    )
    found = blocks.dictionary_encode()
    totals = np.zeros(len(found.dictionary), np.int64)
    np.add.at(totals, np.asarray(found.indices), counts)
    spaces = np.asarray(pc.count_substring(found.dictionary, b" "))
    often = np.flatnonzero(totals >= least)
    phrases = found.dictionary.take(pa.array(often)).cast(pa.large_string()).cast(pa.string())
    result = pa.table({"phrase": phrases, "n_words": pa.array(spaces[often] + 1, pa.int32()), "f": totals[often]})
    words = pa.table(
        {
            "phrase": pa.array([None], pa.string()),
            "n_words": pa.array([0], pa.int32()),
            "f": [int(totals[spaces == 0].sum())],
        }
    )
    result = pa.concat_tables([result.sort_by("phrase"), words])
    return result.add_column(0, "lang", pa.array([streams["lang"][0].as_py()] * len(result), pa.string()))


def count_phrases(docs: DataFrame, least: int = 10) -> DataFrame:
    """``lang, phrase, n_words, f`` for phrases of one to three words that occur ``least`` times.

    Rows without a phrase add up to the number of words of the language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = 2 * sized_partitions(docs, STREAM_BYTES)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return (
        texts.mapInArrow(count_streams(parts), STREAM)
        .groupBy("lang", "part")
        .applyInArrow(lambda t: add_up(t, least), "lang string, phrase string, n_words int, f long")
    )


def cut_score(whole: str, left: str, right: str) -> Column:
    """floor(1,000,000 * whole**2 / (left * right)), exact beyond 64 bits."""
    big = lambda name: f"cast({name} as decimal(19, 0))"
    return F.expr(f"(1000000 * {big(whole)} * {big(whole)}) div ({big(left)} * {big(right)})")


def scored_phrases(counts: DataFrame, absorbed: int = 50) -> DataFrame:
    """``lang, phrase, a, l, r, score`` from ``count_phrases``.

    A pair of words gives way to a phrase of three that holds ``absorbed`` percent of its
    occurrences.  Every part of a frequent phrase is as frequent, so no join loses a row.
    """
    size = lambda n: counts.where(F.col("n_words") == n)
    first = F.substring_index("phrase", " ", 1)
    last = F.substring_index("phrase", " ", -1)
    words = size(1).select("lang", F.col("phrase").alias("word"), "f")
    pairs = (
        size(2).select("lang", "phrase", F.col("f").alias("a"), first.alias("first"), last.alias("last"))
        .join(words.select("lang", F.col("word").alias("first"), F.col("f").alias("l")).hint("merge"), ["lang", "first"])
        .join(words.select("lang", F.col("word").alias("last"), F.col("f").alias("r")).hint("merge"), ["lang", "last"])
        .select("lang", "phrase", "a", "l", "r")
    )
    pairs = cut_lineage(pairs)
    threes = size(3).select(
        "lang",
        "phrase",
        F.col("f").alias("a"),
        F.substring_index("phrase", " ", 2).alias("start"),
        F.substring_index("phrase", " ", -2).alias("end"),
    )
    lefts = pairs.select("lang", F.col("phrase").alias("start"), F.col("l").alias("l1"), F.col("a").alias("l2"))
    rights = pairs.select("lang", F.col("phrase").alias("end"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    by_cut = threes.join(lefts.hint("merge"), ["lang", "start"]).join(rights.hint("merge"), ["lang", "end"])
    by_cut = by_cut.withColumns({"first_cut": cut_score("a", "l1", "r1"), "second_cut": cut_score("a", "l2", "r2")})
    lower = lambda one, two: F.when(F.col("first_cut") <= F.col("second_cut"), F.col(one)).otherwise(F.col(two))
    longer = (
        threes.select("lang", F.col("start").alias("phrase"), "a")
        .union(threes.select("lang", F.col("end").alias("phrase"), "a"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    free = F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))
    return (
        pairs.join(longer.hint("merge"), ["lang", "phrase"], "left")
        .where(free)
        .select("lang", "phrase", "a", "l", "r", cut_score("a", "l", "r").alias("score"))
        .union(
            by_cut.select(
                "lang",
                "phrase",
                "a",
                lower("l1", "l2").alias("l"),
                lower("r1", "r2").alias("r"),
                F.least("first_cut", "second_cut").alias("score"),
            )
        )
    )


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, absorbed: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Letters A to Z count as lower case.  A phrase lies between two spaces or tabs and within
    the punctuation ``.,;:!?`` and line ends.  ``a`` is its number of occurrences, ``l`` and ``r``
    those of the two parts into which it falls most easily, and ``n`` the number of words of
    the language.  Equal scores go by occurrences, then by the phrase's bytes.

    Rows without ``lang`` are a language ``und``; null and empty texts have no phrases, and
    repeated rows count each time.  Texts may be of any length.  Other columns play no part.
    """
    counts = cut_lineage(count_phrases(docs, least))
    sizes = counts.where("phrase is null").groupBy("lang").agg(F.sum("f").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (
        scored_phrases(counts, absorbed)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
    )
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 most telling phrases of each language of the corpus."""
    return collocations(spark.read.parquet(table_path(tables, "documents")))
