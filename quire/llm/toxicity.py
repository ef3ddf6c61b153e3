"""Tag toxic spans and score whole texts for toxicity.

A linear-chain conditional random field gives each word its chance to belong to a
toxic span, from the word's beginnings and its neighbours' tags.  The chances of
a text's words (forward-backward marginals) add up to its score and say where
the offending places are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.llm.columns import numbered_columns
from quire.llm.decontaminate import FOLD, word_ranges
from quire.llm.texts import Texts, distinct, range_hashes, runs_in_rows, with_text_results
from quire.sources.tables import table_path

STRETCH = 64  # words of a text tagged in one row of a table
BEGINNINGS = (4, 5, 6, 8)  # bytes; the whole word counts too
SLOTS = 1 << 18
DECAY = 1.0  # pull of the weights towards 0
HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 4) = 2"


def word_features(texts: Texts) -> np.ndarray:
    """Slots of the features of every word: one column per beginning and one for all of it."""
    data = np.frombuffer(texts.data.translate(FOLD), np.uint8)
    starts, ends = word_ranges(texts)
    stops = [*(np.minimum(starts + n, ends) for n in BEGINNINGS), ends]
    hashes = range_hashes(data, np.tile(starts, len(stops)), np.concatenate(stops))
    kinds = np.repeat(np.arange(len(stops), dtype=np.uint64), len(starts))
    return ((hashes + kinds) % np.uint64(SLOTS)).astype(np.int32).reshape(len(stops), -1).T


def stretches(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers in rows of ``STRETCH``, -1 past a text's end, and which rows go on
    with the text of the row before."""
    sizes = np.diff(bounds)
    pieces = -(-sizes // STRETCH)
    row = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    places = nth[:, None] * STRETCH + np.arange(STRETCH)
    return np.where(places < sizes[row, None], bounds[row, None] + places, -1), nth > 0


def marginals(
    scores: np.ndarray, inside: np.ndarray, moves: np.ndarray, goes_on: np.ndarray | None = None
) -> np.ndarray:
    """Chance of the toxic tag at each place of each chain.

    ``scores`` are log-odds of the toxic tag from the word alone, ``moves`` the
    weights of going from tag to tag.  Places not ``inside`` end a chain.  Rows that
    ``goes_on`` marks continue the chain of the row before: all rows are worked out
    together, again and again until what they pass on to their neighbours stays the
    same.  As distant words hardly matter, that takes two or three times.
    """
    odds = np.exp(np.clip(scores, -30, 30))
    step = np.exp(moves)
    forward, backward = np.empty_like(odds), np.empty_like(odds)
    # ratios toxic : clean; a chain starts as if after a clean word
    entering, leaving = np.zeros(len(odds)), np.ones(len(odds))
    rows = np.flatnonzero(goes_on) if goes_on is not None else np.zeros(0, int)

    def ahead(after: np.ndarray) -> np.ndarray:
        return (step[1, 0] + step[1, 1] * after) / (step[0, 0] + step[0, 1] * after)

    while True:
        before = entering
        for t in range(odds.shape[1]):
            before = odds[:, t] * (step[0, 1] + before * step[1, 1]) / (step[0, 0] + before * step[1, 0])
            forward[:, t] = before
        backward[:, -1] = leaving
        for t in range(odds.shape[1] - 2, -1, -1):
            ratio = ahead(odds[:, t + 1] * backward[:, t + 1])
            backward[:, t] = np.where(inside[:, t + 1], ratio, 1)
        passed = forward[rows - 1, -1], ahead(odds[rows, 0] * backward[rows, 0])
        known = entering[rows], leaving[rows - 1]
        if all(np.allclose(new, old, rtol=1e-9, atol=0) for new, old in zip(passed, known)):
            break
        entering[rows], leaving[rows - 1] = passed
    both = forward * backward
    return np.where(inside, both / (1 + both), 0)


class ToxicTagger:
    """The random field's weights and the curve from a text's tags to its score."""

    def __init__(self) -> None:
        self.weights = np.zeros(SLOTS, np.float64)
        self.bias = -4.0
        self.moves = np.zeros((2, 2))
        self.curve = np.array([0.0, 1.0, 0.0])

    def tag(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Chance of the toxic tag of every word, and where each row's words begin."""
        features = word_features(texts)
        bounds = np.searchsorted(word_ranges(texts)[0], texts.starts)
        places, goes_on = stretches(bounds)
        chances = np.zeros(len(features))
        if len(places):
            scores = self.weights[features].sum(axis=1) + self.bias
            inside = places >= 0
            found = marginals(scores[places], inside, self.moves, goes_on)
            chances[places[inside]] = found[inside]
        return chances, bounds

    @staticmethod
    def signs(chances: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per row: 1, log-odds of its most toxic word, log of the expected toxic words."""
        most = np.maximum.reduceat(np.append(chances, 0), np.minimum(bounds[:-1], len(chances)))
        most = np.where(np.diff(bounds) > 0, most, 0)
        total = np.concatenate([[0], np.cumsum(chances)])
        top = np.clip(most, 1e-6, 1 - 1e-6)
        expected = np.maximum(total[bounds[1:]] - total[bounds[:-1]], 0)
        return np.stack(
            [np.ones(len(most)), np.log(top / (1 - top)), np.log1p(expected)], axis=1
        )

    def measure(self, texts: Texts) -> dict[str, object]:
        chances, bounds = self.tag(texts)
        starts, ends = word_ranges(texts)
        first, after = runs_in_rows(chances >= 0.5, bounds)
        score = 1 / (1 + np.exp(-np.clip(self.signs(chances, bounds) @ self.curve, -30, 30)))
        return {"score": score, "toxic_spans": texts.written_spans(starts[first], ends[after - 1])}


def toxic_words(features: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label words: those with a feature that toxic texts have far oftener than chance.

    The test is the log-likelihood ratio of the number of toxic texts among all
    texts that have the feature.
    """
    share = toxic.mean()
    found = np.zeros(len(features), bool)
    for column in features.T:
        pairs = np.unique((column.astype(np.int64) << 32) | rows)
        slots, texts = pairs >> 32, pairs & 0xFFFFFFFF
        n = np.bincount(slots, minlength=SLOTS)
        bad = np.bincount(slots, toxic[texts], minlength=SLOTS)
        part = np.clip(bad / np.maximum(n, 1), 1e-9, 1 - 1e-9)
        gain = bad * np.log(part / share) + (n - bad) * np.log((1 - part) / (1 - share))
        found |= ((part > 0.9) & (gain > 8))[column]
    return found


def train_tagger(values: list[str], labels: list[int], passes: int = 30) -> ToxicTagger:
    """Fit the random field to words labelled by ``toxic_words``, then, on every third
    text, which it has not seen, the curve from its tags to the labels of whole texts.

    Needs texts of either label; with one kind only, every score is that label's.
    """
    tagger, toxic = ToxicTagger(), np.array(labels, float)
    if len(set(labels)) < 2:
        tagger.curve = np.array([30.0 if sum(labels) else -30.0, 0, 0])
        return tagger
    # a few texts at a time: the hashes of all at once would fill the driver
    parts = [Texts.of(values[at : at + 100]) for at in range(0, len(values), 100)]
    features = np.concatenate([word_features(part) for part in parts])
    sizes = [np.diff(np.searchsorted(word_ranges(p)[0], p.starts)) for p in parts]
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    rows = np.repeat(np.arange(len(values)), np.diff(bounds))
    unseen = np.arange(len(values)) % 3 == 0
    if len(set(toxic[unseen])) < 2 or len(set(toxic[~unseen])) < 2:
        unseen[:] = False  # too few texts to hold any back
    tags = toxic_words(features, rows, toxic) & (toxic[rows] == 1)
    places, _ = stretches(bounds)
    places = places[~unseen[rows[places[:, 0]]]]
    # every stretch with a toxic word, and as many of the others
    marked = (tags[places] & (places >= 0)).any(axis=1)
    others = np.flatnonzero(~marked)
    step = max(1, len(others) // max(int(marked.sum()), 2000))
    places = places[np.sort(np.concatenate([np.flatnonzero(marked), others[::step]]))]
    inside = places >= 0
    words = features[places[inside]]
    slots, own = np.unique(words, return_inverse=True)
    own = own.reshape(words.shape)
    wanted = np.where(inside, tags[places], False).astype(float)
    from_clean = np.concatenate([np.zeros((len(places), 1)), wanted[:, :-1]], axis=1) == 0
    weights, squares = np.zeros(len(slots)), np.full(len(slots), 1e-3)
    # tag-to-tag weights by counts; emissions by gradient on the marginals
    counts = np.array(
        [[np.sum(inside & (from_clean == (a == 0)) & (wanted == b)) + 1 for b in (0, 1)] for a in (0, 1)],
        float,
    )
    follow = np.log(counts / counts.sum(axis=1, keepdims=True))
    tagger.moves = follow - follow[0] * np.array([1, 1])  # the share itself is the bias
    tagger.bias = follow[0, 1] - follow[0, 0]
    scores = np.zeros(places.shape)
    for _ in range(passes):
        scores[inside] = weights[own].sum(axis=1) + tagger.bias
        missing = (wanted - marginals(scores, inside, tagger.moves))[inside]
        slope = np.bincount(own.ravel(), np.repeat(missing, own.shape[1]), len(slots))
        slope -= DECAY * weights
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
    tagger.weights[slots] = weights
    signs = np.concatenate([tagger.signs(*tagger.tag(part)) for part in parts])
    if unseen.any():
        signs, toxic = signs[unseen], toxic[unseen]
    curve = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(signs @ curve, -30, 30)))
        bend = (signs * (p * (1 - p))[:, None]).T @ signs + 0.01 * np.eye(3)
        curve += np.linalg.solve(bend, signs.T @ (toxic - p) - 0.01 * curve)
    tagger.curve = curve
    return tagger


def labelled_sample(
    docs: DataFrame, labels: DataFrame, toxic: int, clean: int, longest: int = 20_000
) -> tuple[list[str], list[int]]:
    """At most ``toxic`` and ``clean`` texts with these labels, each of ``longest``
    characters at most: a bounded sample that always fits the driver."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    ).where(f"not ({HELD_OUT})")
    chosen = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for label, most in ((1, toxic), (0, clean))
    ]
    rows = (
        docs.where(F.length("text").between(1, longest))
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .select("text", "toxic")
        .limit(toxic + clean)
        .collect()
    )
    first: dict[str, int] = {}
    for text, label in sorted(map(tuple, rows)):
        first[text] = label
    return list(first), list(first.values())


SCORE_SCHEMA = "score double, toxic_spans string"


def score_toxicity(
    docs: DataFrame, tagger: ToxicTagger, keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) of each whole text and ``toxic_spans``, the
    places tagged as toxic, as ``start:end`` in code points.

    Texts without words (null, empty) have the score of a text without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def prepare() -> Callable[[Texts], dict[str, object]]:
        return shared.value.measure

    return with_text_results(docs, prepare, StructType.fromDDL(SCORE_SCHEMA), keep=keep)


def learn_toxicity(
    spark: SparkSession, tables: str, toxic: int = 1_000, clean: int = 3_000
) -> ToxicTagger:
    """A tagger from ``labels``, without the quarter of documents that is held out."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables, "labels"))
    return train_tagger(*labelled_sample(docs, labels, toxic, clean))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return score_toxicity(docs, learn_toxicity(spark, tables), keep=["doc_id"]).select(
        "doc_id",
        F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
        "toxic_spans",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The rows of ``docs`` whose score stays below 0.3, unchanged."""
    plain, named_back = numbered_columns(docs, "text")
    return named_back(score_toxicity(plain, learn_toxicity(spark, tables)).where("score < 0.3"))
