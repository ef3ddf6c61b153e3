"""Quality rules from how a public vocabulary takes a text.

Running text of a language needs a steady number of tokens for its characters.
Noise, broken encodings and boilerplate do not: they break into short or byte
tokens, or repeat few tokens.  Three measures per document (characters per
token, share of byte tokens, entropy of the tokens) are held against a band
for its language and size, taken from all such documents.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm.texts import (
    WHITE,
    Texts,
    UnitTable,
    classes_of_ranges,
    distinct,
    ranks,
    runs,
    sums_by_row,
    with_text_results,
)
from quire.session import cut_lineage
from quire.sources.tables import table_path

WINDOW = 8
MOST_BANDS = 100_000  # rows of seven numbers that every executor may hold
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
FEW_TEXTS = 20  # different texts that a band needs for quartiles of its own
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
MEASURE_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, byte_share double, token_entropy double"
)


class PieceEncoder:
    """Pieces of distinct words under a sentencepiece vocabulary with byte fallback."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        self.is_byte = np.array([self.model.is_byte(i) for i in range(size)])
        self.words = UnitTable(self._words)

    def _words(self, new: list[bytes]) -> list[bytes]:
        encoded = self.model.encode([w.decode() for w in new], num_threads=1)
        return [array("i", ids).tobytes() for ids in encoded]


@lru_cache(2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def repeats(items: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur twice or more in their row, and which occur again there."""
    first, classes = distinct((rows << 32) | items)
    again = np.ones(len(items), bool)
    again[first] = False
    return np.bincount(classes, minlength=1)[classes] > 1, again


def measure_texts(texts: Texts, encoder: PieceEncoder) -> dict[str, object]:
    data = np.frombuffer(texts.data, np.uint8)
    solid = ~WHITE[data]
    starts, ends = runs(solid)
    bounds = np.searchsorted(starts, texts.starts)
    rows = texts.row_of(starts)
    words = classes_of_ranges(data, starts, ends)[1]

    # words in windows that the text repeats
    windows = max(0, len(words) - WINDOW + 1)
    inside = rows[:windows] == rows[WINDOW - 1 :] if windows else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    joined, width = words, 1
    while width < WINDOW:
        joined, width = ranks(joined[:-width], joined[width:]), 2 * width
    repeated = at[repeats(joined[at], rows[at])[0]]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + WINDOW, -1)
    covered = np.cumsum(change[:-1]) > 0

    # lines with a word that stood in the text before
    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_rows = texts.row_of(line_starts)
    again = repeats(classes_of_ranges(data, line_starts, line_ends)[1], line_rows)[1]

    heads = (data & 0xC0) != 0x80
    word_chars = sums_by_row(heads & solid, texts.starts)
    ids, lengths = encoder.words.of_ranges(texts.data, starts, ends, np.int32)
    token_bounds = np.concatenate([[0], np.cumsum(lengths)])[bounds]
    n_tokens = np.diff(token_bounds)
    return {
        "n_words": np.diff(bounds),
        "word_chars": word_chars,
        "n_symbols": sums_by_row(SYMBOL[data], texts.starts),
        "n_dup_lines": np.bincount(line_rows[again], minlength=len(texts)),
        "n_repeat_words": sums_by_row(covered, bounds),
        "chars_per_token": word_chars / np.maximum(n_tokens, 1),
        "byte_share": sums_by_row(encoder.is_byte[ids], token_bounds) / np.maximum(n_tokens, 1),
        "token_entropy": entropies(ids, n_tokens),
    }


def entropies(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Entropy in bits of the ids of each row, as a share of the most that so many
    tokens can have; 1 where a row has fewer than two."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    keys = np.sort((rows << 32) | ids)
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(np.append(new, len(keys)))
    own = (keys[new] >> 32).astype(np.int64)
    shares = counts / sizes[own]
    bits = -np.bincount(own, shares * np.log2(shares), minlength=len(sizes))
    return np.where(sizes > 1, bits / np.log2(np.maximum(sizes, 2)), 1.0)


def band(measure: str, width: float, least: float) -> list[Column]:
    """Lower and upper limit: ``width`` times the distance from the median to the
    quartile on each side, ``least`` of the median at least."""
    low, mid, high = (F.expr(f"percentile_approx({measure}, {q}, 10000)") for q in (0.25, 0.5, 0.75))
    return [
        (mid - F.greatest(width * (mid - low), least * mid)).alias(f"{measure}_low"),
        (mid + F.greatest(width * (high - mid), least * mid, F.lit(0.02))).alias(f"{measure}_high"),
    ]


def judge_fertility(
    docs: DataFrame,
    vocabulary: str,
    width: float = 6.0,
    least: float = 0.1,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with counts of each whole text, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words or with over 30 % of their
    words in repeated windows of 8.  Of the others, ``kept`` are those whose three
    token measures all lie in the band of their language and size (texts within a
    factor of two in words share a band, as do rows without ``lang``).  The bands
    come from all different texts that did not fail, each counted once, so that copies
    of a text do not make it usual: see ``band``.  Where a band has fewer than
    ``FEW_TEXTS`` of them, the limits of the language as a whole hold.
    Null and empty texts have no words and fail.  ``keep`` names the columns of
    ``docs`` to return; all but ``text`` by default.
    """
    keep = [c for c in docs.columns if c != "text"] if keep is None else keep
    names = {n.lower() for n in StructType.fromDDL(MEASURE_SCHEMA).names}
    keep = [c for c in keep if c.lower() not in {*names, "base_failed", "kept"}]

    def prepare() -> Callable[[Texts], dict[str, object]]:
        encoder = piece_encoder(vocabulary)
        return lambda texts: measure_texts(texts, encoder)

    measured = cut_lineage(
        with_text_results(
            docs.withColumn("_lang", F.col("lang")).withColumn("_key", F.md5("text")),
            prepare,
            StructType.fromDDL(MEASURE_SCHEMA),
            keep=[*keep, "_lang", "_key"],
        ).withColumn(
            "base_failed",
            (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        ).withColumn(
            "_band",
            F.struct("_lang", F.length(F.bin("n_words")).alias("_size")),
        )
    )
    texts = measured.where(~F.col("base_failed")).select("_band", "_key", *MEASURES).distinct()
    limits = [limit for m in MEASURES for limit in band(m, width, least)]
    names = [f"{m}_{end}" for m in MEASURES for end in ("low", "high")]
    own = texts.groupBy("_band").agg(F.count("*").alias("_n"), *limits)
    whole = (
        texts.select(F.struct("_band._lang").alias("_whole"), "_key", *MEASURES)
        .groupBy("_whole")
        .agg(F.struct(*limits).alias("_limits"))
    )
    bands = cut_lineage(
        own.join(whole, F.struct("_band._lang") == F.col("_whole")).select(
            F.col("_band").alias("_of"),
            *(F.when(F.col("_n") < FEW_TEXTS, F.col(f"_limits.{n}")).otherwise(F.col(n)).alias(n) for n in names),
        )
    )
    if bands.count() <= MOST_BANDS:  # else a join that Spark can split
        bands = F.broadcast(bands)
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    return (
        measured.join(bands, F.col("_band") == F.col("_of"), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .select(*keep, *StructType.fromDDL(MEASURE_SCHEMA).names, "base_failed", "kept")
    )


def document_quality(
    spark: SparkSession, tables: str, vocabulary: str | None = None
) -> DataFrame:
    """Quality counts of every document and whether it is kept for training.

    ``vocabulary`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text", "lang")
    judged = judge_fertility(docs, path, keep=["doc_id"])
    return judged.select(*(c for c in judged.columns if c not in MEASURES), *MEASURES)
