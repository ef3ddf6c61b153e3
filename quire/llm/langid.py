"""Identify the language of whole texts with character language models.

For each language of the labelled documents, an interpolated Kneser-Ney model
over up to four letters is built from the counts of all its text.  A text gets
the language whose model needs the fewest bits per letter; one that needs far
more than the language's own documents do is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm.texts import Texts, distinct, text_slices, with_text_results
from quire.llm.toxicity import HELD_OUT
from quire.session import cut_lineage, ship_package
from quire.sources.tables import table_path

ORDER = 4
MOST_ENTRIES = 2_000_000
SHARPNESS = 12.0


def fold_letters() -> np.ndarray:
    """For each code point below 2**16 its lower-case letter, or 0 if it is none."""
    folded = np.zeros(1 << 16, np.uint16)
    for point in range(1 << 16):
        letter = chr(point)
        if letter.isalpha():
            lower = ord(letter.lower()[0])
            folded[point] = lower if lower < 1 << 16 else point
    return folded


class LetterReader:
    """Texts as letters with one gap between words, in packed runs of ``ORDER``."""

    def __init__(self) -> None:
        self.folded = fold_letters()

    def grams(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """A number for each place that holds it and the letters before it, 16 bits each,
        and where each row's places begin.  Nothing before a row's start counts."""
        points = np.frombuffer(texts.data.decode().encode("utf-32-le"), np.uint32)
        codes = self.folded[np.minimum(points, 0xFFFF)]
        for at in np.flatnonzero(points > 0xFFFF).tolist():
            # letters beyond 16 bits share the private-use range
            codes[at] = 0xE000 + points[at] % 0x1900 if chr(points[at]).isalpha() else 0
        heads = (np.frombuffer(texts.data, np.uint8) & 0xC0) != 0x80
        starts = np.concatenate([[0], np.cumsum(heads)])[texts.starts]
        stays = codes != 0
        stays[1:] |= codes[:-1] != 0
        stays[starts[:-1]] = codes[starts[:-1]] != 0
        bounds = np.concatenate([[0], np.cumsum(stays)])[starts]
        codes = codes[stays].astype(np.uint64)
        grams = codes.copy()
        firsts = bounds[:-1][np.diff(bounds) > 0]
        for back in range(1, ORDER):
            before = np.zeros(len(codes), np.uint64)
            before[back:] = codes[:-back]
            for skip in range(back):
                before[np.minimum(firsts + skip, len(codes) - 1)] = 0
            grams |= before << np.uint64(16 * back)
        return grams, bounds


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n`` over all whole texts of ``docs``.

    Tasks send on sums of what they have read, whenever these reach a million entries.
    """
    ship_package(docs.sparkSession)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LetterReader()
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0

        def send() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                grams, counts = merged(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"],
                )

        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                grams, bounds = reader.grams(texts)
                langs = np.array(part.column(part.schema.get_field_index("lang")).to_pylist())
                sizes = np.diff(bounds)
                for lang in set(langs.tolist()):
                    found = np.unique(grams[np.repeat(langs == lang, sizes)], return_counts=True)
                    held.setdefault(lang, []).append(found)
                    size += len(found[0])
                if size > 1_000_000:
                    held = {k: [merged(v)] for k, v in held.items()}
                    size = sum(len(v[0][0]) for v in held.values())
                    if size > 500_000:
                        yield from send()
                        held, size = {}, 0
        yield from send()

    return (
        docs.select("lang", "text")
        .mapInArrow(sums, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, places = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    counts = np.concatenate([n for _, n in parts])
    return grams, np.bincount(places, counts, len(grams)).astype(np.int64)


def grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the sum of their values, and how often each occurs."""
    found, places = np.unique(keys, return_inverse=True)
    return found, np.bincount(places, values, len(found)), np.bincount(places, minlength=len(found))


class LetterModel:
    """Interpolated Kneser-Ney probabilities in sorted arrays of packed letters.

    The highest order uses counts; each lower one counts in how many different
    contexts its letters occur.  With ``whole``, ``grams`` are only those of some last
    letters but one; for these the chances are the same as with all grams.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, whole: Language | None = None):
        self.levels = []
        for order in range(ORDER, 0, -1):
            if whole and order == 1:
                grams, counts = whole.letters
            once, twice = whole.rare[order] if whole else ((counts == k).sum() for k in (1, 2))
            discount = int(once) / int(once + 2 * twice) if once and twice else 0.5
            self.levels.append((grams, counts, grouped(grams >> np.uint64(16), counts), discount))
            shorter = grams & np.uint64((1 << 16 * (order - 1)) - 1)
            grams, _, counts = grouped(shorter, counts)
        self.letters = len(self.levels[-1][0]) + 1

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that the last letter of each gram takes after those before it."""
        chance = np.full(len(grams), 1 / self.letters)
        for order in range(1, ORDER + 1):
            keys, counts, (contexts, totals, kinds), discount = self.levels[ORDER - order]
            wanted = grams & np.uint64((1 << 16 * order) - 1)
            at, known = self._find(keys, wanted)
            own = np.where(known, np.maximum(counts[at] - discount, 0), 0)
            at, known = self._find(contexts, wanted >> np.uint64(16))
            mixed = (own + discount * kinds[at] * chance) / totals[at]
            chance = np.where(known, mixed, chance)
        return -np.log2(chance)


@dataclass
class Language:
    """All letter runs of a language, to be fetched in parts, and what every part needs.

    ``rare`` has for each order how many runs occur once and twice, ``letters`` the
    single letters and in how many contexts they occur.  ``parts`` maps the number
    of a part to its range of last letters but one.
    """

    counts: DataFrame
    letters: tuple[np.ndarray, np.ndarray]
    rare: dict[int, tuple[int, int]] = field(default_factory=dict)
    parts: dict[int, tuple[int, int]] = field(default_factory=dict)


def by_language(table: pa.Table) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Each language of ``lang``, ``gram``, ``n`` with its sorted grams and their counts."""
    langs = np.array(table["lang"].to_pylist(), object)
    grams, n = table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()
    for lang in sorted(set(langs.tolist())):
        own = np.flatnonzero(langs == lang)
        own = own[np.argsort(grams[own])]
        yield lang, grams[own], n[own]


def learn_languages(docs: DataFrame, most_entries: int = MOST_ENTRIES) -> dict[str, Language]:
    """The languages of ``docs`` (``text``, ``lang``; rows without either are left out).

    Every text and every letter run counts.  The runs go to every executor, so they are
    dealt to parts of at most ``most_entries``, each for a pass of its own.  All that the
    chance of a letter depends on, but for single letters, shares the letter before it:
    a part has all runs of a language with certain last letters but one.
    """
    counts = cut_lineage(
        count_grams(docs.where("text is not null and lang is not null"))
        .withColumn("before_last", F.shiftrightunsigned("gram", 16).bitwiseAND(0xFFFF))
    )
    runs, rare = counts.drop("before_last"), []
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            shorter = F.col("gram").bitwiseAND((1 << 16 * order) - 1)
            runs = runs.groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n"))
        rare.append(
            runs.groupBy("lang", F.lit(order).alias("order"))
            .agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
        )
    found = {lang: Language(counts, (grams, n)) for lang, grams, n in by_language(runs.toArrow())}
    for r in reduce(DataFrame.union, rare).collect():
        found[r.lang].rare[r.order] = (r.once, r.twice)
    sizes = counts.groupBy("lang", "before_last").agg(F.count("*").alias("entries"))
    part, held = 0, 0
    for r in sorted(sizes.collect()):
        parts = found[r.lang].parts
        if held and held + r.entries > most_entries:
            if part in parts:
                parts[part] = (parts[part][0], r.before_last)
            part, held = part + 1, 0
        if part not in parts:
            parts[part] = (r.before_last if parts else 0, 1 << 16)
        held += r.entries
    return found


def fetch_part(languages: dict[str, Language], part: int) -> dict[str, tuple[int, int, LetterModel]]:
    """The models of one part, each with its range of last letters but one."""
    ranges = {lang: known.parts[part] for lang, known in languages.items() if part in known.parts}
    if not ranges:
        return {}
    wanted = reduce(
        Column.__or__,
        (
            (F.col("lang") == lang) & F.col("before_last").between(low, high - 1)
            for lang, (low, high) in ranges.items()
        ),
    )
    table = next(iter(languages.values())).counts.where(wanted).toArrow()
    return {
        lang: (*ranges[lang], LetterModel(grams, n, languages[lang]))
        for lang, grams, n in by_language(table)
    }


RESULT_SCHEMA = "lang_pred string, score double, letter_bits double"


def identify_languages(
    docs: DataFrame, languages: dict[str, Language], keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``lang_pred``, the language that needs the fewest bits per letter.

    ``letter_bits`` is that number and ``score`` (0 to 1) how far the language is
    ahead of the others.  A text without letters (null, empty) is ``und`` with score
    0; so is every text if no language was learned.  Equal languages: the first by
    name.
    """
    names, keep = list(languages), docs.columns if keep is None else keep
    last = max((part for known in languages.values() for part in known.parts), default=0)
    found = docs
    for part in range(last + 1):
        shared = docs.sparkSession.sparkContext.broadcast(fetch_part(languages, part))
        found = with_text_results(
            found if part == 0 else cut_lineage(found),
            lambda shared=shared, ends=part == last: letter_scorer(names, shared.value, ends),
            StructType.fromDDL(RESULT_SCHEMA if part == last else "_total_bits array<double>"),
            keep=keep if part == last else [*dict.fromkeys([*keep, "text"])],
            earlier=["_total_bits"] if part else None,
        )
    return found


def letter_scorer(
    names: list[str], models: dict[str, tuple[int, int, LetterModel]], ends: bool
) -> Callable[..., dict[str, object]]:
    """Adds up the bits that texts need in each language, and with ``ends`` compares them."""
    reader = LetterReader()

    def measure(texts: Texts, earlier: pa.RecordBatch | None = None) -> dict[str, object]:
        grams, bounds = reader.grams(texts)
        sizes = np.diff(bounds)
        bits = np.zeros((len(texts), len(names)))
        if earlier is not None:
            bits += np.array(earlier["_total_bits"].to_pylist())
        first, classes = distinct(grams)
        letters = (grams[first] >> np.uint64(16)) & np.uint64(0xFFFF)
        for k, name in enumerate(names):
            if name in models and len(grams):
                low, high, model = models[name]
                own = (letters >= low) & (letters < high)
                each = np.zeros(len(first))
                each[own] = model.bits(grams[first[own]])
                total = np.concatenate([[0], np.cumsum(each[classes])])
                bits[:, k] += total[bounds[1:]] - total[bounds[:-1]]
        if not ends:
            return {"_total_bits": list(bits)}
        if not names:
            n = len(texts)
            return {"lang_pred": ["und"] * n, "score": [0.0] * n, "letter_bits": [None] * n}
        rates = bits.T / np.maximum(sizes, 1)
        best = rates.argmin(axis=0)
        least = rates.min(axis=0)
        score = 1 / np.exp2(-SHARPNESS * (rates - least)).sum(axis=0)
        full = sizes > 0
        return {
            "lang_pred": [names[b] if f else "und" for b, f in zip(best, full)],
            "score": np.where(full, score, 0.0),
            "letter_bits": pa.array(least, mask=~full),
        }

    return measure


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``rejected`` marks texts that need more bits per letter than 99.9 % of the
    training documents found to be in that language: likely another one.
    """
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False))
    languages = learn_languages(docs.where(~held_out))
    found = cut_lineage(
        identify_languages(docs.withColumn("held_out", held_out), languages, ["doc_id", "held_out"])
    )
    usual = (
        found.where("not held_out")
        .groupBy("lang_pred")
        .agg(F.expr("percentile_approx(letter_bits, 0.999, 10000)").alias("most_bits"))
    )
    # one row per language
    return found.join(F.broadcast(usual), "lang_pred", "left").select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.coalesce(F.col("letter_bits") > F.col("most_bits"), F.lit(False)).alias("rejected"),
        "letter_bits",
    )
