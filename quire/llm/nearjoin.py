"""Join documents whose word 5-grams are similar.

MinHash signatures are cut into bands; texts that agree on a whole band meet in
a bucket, and only there are their full 5-gram sets compared.  Texts with equal
sets are one *class* from the start and are never paired with each other.  A
large bucket is cut into blocks, and each pair of blocks is a group of its own,
so no task ever holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quire.llm.columns import numbered_columns
from quire.llm.decontaminate import FOLD, word_ranges
from quire.llm.texts import Texts, distinct, gather, mixed, range_hashes, with_text_results
from quire.operators.components import components
from quire.session import cut_lineage, ship_package
from quire.sources.tables import table_path

WORDS = 5
BLOCK_GRAMS = 200_000
BLOCK_CLASSES = 1_000
CHUNK = 4_096


def choose_bands(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that meet ``recall`` at ``similarity`` with the fewest
    false candidates, that is, with the most rows that ``most_hashes`` allow."""
    fitting = [
        (bands, rows)
        for rows in range(1, most_hashes + 1)
        if (bands := ceil(log(1 - recall) / log(1 - similarity**rows))) * rows <= most_hashes
    ]
    if not fitting:
        raise ValueError(f"{most_hashes} hashes can't reach a recall of {recall}")
    return max(fitting, key=lambda x: x[1])


def word_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five lower-case words, and where each row's begin.

    A text of one to four words has one gram, of all its words.
    """
    starts, ends = word_ranges(texts)
    words = range_hashes(np.frombuffer(texts.data.translate(FOLD), np.uint8), starts, ends)
    bounds = np.searchsorted(starts, texts.starts)
    n_words = np.diff(bounds)
    sizes = np.where(n_words >= WORDS, n_words - WORDS + 1, np.minimum(n_words, 1))
    at = gather(sizes, bounds[:-1])
    spans = np.repeat(np.minimum(n_words, WORDS), sizes)
    grams = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        inside = spans > k
        grams[inside] = mixed(grams[inside] + words[at[inside] + k])
    return grams, np.concatenate([[0], np.cumsum(sizes)])


def signatures(bands: int, rows: int) -> Callable[[Texts], dict[str, object]]:
    seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).reshape(2, -1)

    def measure(texts: Texts) -> dict[str, object]:
        grams, bounds = word_grams(texts)
        full = np.flatnonzero(np.diff(bounds))
        keys: list[bytes | None] = [None] * len(texts)
        sizes = [0] * len(texts)
        for i in full.tolist():
            own = np.unique(grams[bounds[i] : bounds[i + 1]])
            keys[i], sizes[i] = blake2b(own.tobytes(), digest_size=16).digest(), len(own)
        for i in np.flatnonzero((np.diff(bounds) == 0) & (np.diff(texts.starts) > 1)).tolist():
            # without words, only equal texts belong together
            keys[i] = blake2b(texts.row(i), digest_size=16, person=b"no words").digest()
        found: list[np.ndarray | None] = [None] * len(texts)
        if len(full):
            joined = np.zeros((bands, len(full)), np.uint64)
            for k, (add, times) in enumerate(seeds.T):
                least = np.minimum.reduceat((grams ^ add) * (times | np.uint64(1)), bounds[full])
                joined[k // rows] = mixed(joined[k // rows] + least + np.uint64(k))
            for i, own in zip(full.tolist(), joined.T.view(np.int64)):
                found[i] = own
        return {"set_key": keys, "n_grams": sizes, "bands": found}

    return measure


def gram_sets(texts: Texts) -> dict[str, object]:
    grams, bounds = word_grams(texts)
    return {"grams": [np.unique(grams[s:e]).tobytes() for s, e in zip(bounds[:-1], bounds[1:])]}


def common_grams(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """Sizes of the intersections of all sets in ``left`` with all in ``right``
    (None: with those in ``left``)."""
    sets = [*left, *(right or [])]
    sizes = np.array([len(s) for s in sets])
    members = np.repeat(np.arange(len(sets)), sizes)
    _, classes = distinct(np.concatenate(sets))
    shared = np.bincount(classes) > 1
    numbers = np.cumsum(shared) - 1
    inside = shared[classes]
    members, places = members[inside], numbers[classes[inside]]
    order = np.argsort(places, kind="stable")
    members, places = members[order], places[order]
    found = np.zeros((len(left), len(right or left)), np.float32)
    total = int(shared.sum())
    for at in range(0, total, CHUNK):
        s, e = np.searchsorted(places, [at, at + CHUNK])
        has = np.zeros((len(sets), min(CHUNK, total - at)), np.float32)
        has[members[s:e], places[s:e] - at] = 1
        found += has[: len(left)] @ (has[len(left) :] if right else has).T
    return found.astype(np.int64)


def linked_groups(links: np.ndarray) -> np.ndarray:
    """For each member of a symmetric matrix of links the first member it hangs together with."""
    group = np.full(len(links), -1)
    for first in range(len(links)):
        front = np.array([first]) if group[first] < 0 else np.zeros(0, int)
        while len(front):
            group[front] = first
            front = np.flatnonzero(links[front].any(axis=0) & (group < 0))
    return group


def verify_block_pair(rows: pa.Table, similarity: Fraction) -> pa.Table:
    """Links between the classes of one pair of blocks of a bucket.

    A pair that agrees on several bands counts in the bucket of the first only.
    Where one of two different blocks has no classes, there are no links.
    """
    block = np.array(rows["block"])
    order = np.argsort(block, kind="stable")
    rows, block = rows.take(pa.array(order)), block[order]
    cut = int(np.searchsorted(block, block[-1]))  # 0: a single block
    if not cut and rows["low"][0] != rows["high"][0]:
        none = rows["node"].slice(0, 0)
        zero = pa.array([], pa.int64())
        return pa.table({"node": none, "first": none, "n_links": zero, "n_classes": zero})
    sets = [np.frombuffer(x, np.uint64) for x in rows["grams"].to_pylist()]
    bands = np.array(rows["bands"].to_pylist(), np.int64)
    copies = np.array(rows["copies"])
    sizes = np.array([len(s) for s in sets])
    left = slice(0, cut or None)
    right = slice(cut, None)
    common = common_grams(sets[left], sets[right] if cut else None)
    over, under = similarity.numerator, similarity.denominator
    similar = common * (under + over) >= over * (sizes[left, None] + sizes[None, right])
    for band in range(rows["band"][0].as_py()):
        similar &= bands[left, None, band] != bands[None, right, band]
    n = len(sets)
    if cut:
        links = np.zeros((n, n), bool)
        links[left, right], links[right, left] = similar, similar.T
    else:
        links = similar & ~np.eye(n, dtype=bool)
    linked = np.flatnonzero(links.any(axis=0))
    group = linked_groups(links[np.ix_(linked, linked)])
    nodes = rows["node"].take(pa.array(linked))
    return pa.table(
        {
            "node": nodes,
            "first": nodes.take(pa.array(group)),
            "n_links": pa.array((links[linked] * copies).sum(axis=1), pa.int64()),
            "n_classes": pa.array(links[linked].sum(axis=1), pa.int64()),
        }
    )


def similar_documents(
    docs: DataFrame, similarity: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``n_links``, ``n_classes``,
    ``text_key`` (digest of the text) and ``class_key``.

    Two texts are linked if the Jaccard similarity of their sets of five lower-case
    words is ``similarity`` or more; ``recall`` is the chance to find a pair that is
    just so similar (a more similar one is likelier found).  ``n_links`` counts the
    other rows that a row is linked with, ``n_classes`` the different sets among
    them besides its own.  ``class_id`` is the least doc_id among all rows that hang
    together by links.  A text without words is linked with equal texts only; a null or
    empty one has no links and its own doc_id as class.  Repeated rows link with each
    other.  Where doc_ids repeat, ``class_key`` still tells classes apart; it is null for
    null and empty texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bands, per_band = choose_bands(similarity, recall)
    texts = docs.select("doc_id", "text", F.md5("text").alias("text_key"))
    rows = cut_lineage(
        with_text_results(
            texts,
            lambda: signatures(bands, per_band),
            StructType.fromDDL("set_key binary, n_grams long, bands array<bigint>"),
            keep=["doc_id", "text_key"],
        )
    )
    classes = cut_lineage(
        rows.where("set_key is not null").groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"),
            F.min("text_key").alias("text_key"),
            F.count("*").alias("copies"),
            F.first("n_grams").alias("n_grams"),
            F.first("bands").alias("bands"),
        )
    )
    placed = classes.select("set_key", "n_grams", F.posexplode("bands").alias("band", "bucket"))
    # Bands that bring together the same classes need one comparison, in the first.
    buckets = (
        placed.groupBy("bucket", "band")
        .agg(
            F.count("*").alias("n"),
            F.sum("n_grams").alias("n_grams"),
            F.bit_xor(F.xxhash64("set_key")).alias("who"),
            F.bit_xor(F.xxhash64("set_key", F.lit(1))).alias("who2"),
        )
        .where("n > 1")
        .groupBy("n", "n_grams", "who", "who2")
        .agg(F.min(F.struct("band", "bucket")).alias("first"))
        .select(
            "first.*",
            F.ceil(
                F.greatest(F.col("n_grams") / BLOCK_GRAMS, F.col("n") / BLOCK_CLASSES)
            ).cast("int").alias("n_blocks"),
        )
    )
    members = cut_lineage(placed.drop("n_grams").join(buckets, ["band", "bucket"]))
    # The least node of a group of linked classes has the least doc_id, a null one being last.
    node = F.struct(F.col("first_id").isNull().alias("unknown"), F.col("first_id").alias("id"), "set_key")
    wanted = members.select("set_key").distinct().join(classes, "set_key").withColumn("node", node)
    whole = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    sets = with_text_results(
        wanted.join(whole, "text_key").select("set_key", "node", "copies", "bands", "text"),
        lambda: gram_sets,
        StructType.fromDDL("grams binary"),
        keep=["set_key", "node", "copies", "bands"],
    )
    counted = StructType.fromDDL("n_links long, n_classes long").fields
    linked = StructType([StructField(name, sets.schema["node"].dataType) for name in ("node", "first")] + counted)
    threshold = Fraction(similarity).limit_denominator(1000)
    found = cut_lineage(
        members.withColumn("block", F.expr("cast(pmod(xxhash64(set_key, 2), n_blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .join(sets, "set_key")
        .groupBy("band", "bucket", "low", "high")
        .applyInArrow(
            lambda table: verify_block_pair(table, threshold),
            linked,
        )
    )
    together = components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    counts = found.groupBy("node.set_key").agg(F.sum("n_links").alias("n"), F.sum("n_classes").alias("k"))
    known = (
        classes.select("set_key", "first_id", "copies")
        .join(together.select("node.set_key", "component"), "set_key", "left")
        .join(counts, "set_key", "left")
    )
    result = known.select(
        "set_key",
        F.coalesce("component.set_key", "set_key").alias("class_key"),
        F.coalesce("component.id", "first_id").alias("class_id"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("k", F.lit(0)).alias("n_classes"),
    )
    alone = rows.where("set_key is null").selectExpr(
        "doc_id", "doc_id class_id", "0L n_links", "0L n_classes", "text_key", "set_key class_key"
    )
    return (
        rows.select("doc_id", "text_key", "set_key")
        .join(result, "set_key")
        .select(*alone.columns)
        .union(alone)
    )


def document_links(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return similar_documents(docs).drop("text_key", "class_key")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The rows of ``docs`` without those that hang together with an earlier one.

    Of each class the row with the least doc_id stays.  Null and empty texts all
    stay; rows with the same doc_id and text stay once.
    """
    found = similar_documents(docs)
    first = F.min(F.struct("doc_id", "text_key"))
    stay = cut_lineage(
        found.where("class_key is not null").groupBy("class_key").agg(first.alias("row"))
        .select("row.*")
        .union(found.where("class_key is null").select("doc_id", "text_key").distinct())
    )
    plain, named_back = numbered_columns(docs, "doc_id", "text")
    keyed = plain.withColumn("text_key", F.md5("text"))
    return named_back(
        keyed.join(
            stay,
            keyed.doc_id.eqNullSafe(stay.doc_id) & keyed.text_key.eqNullSafe(stay.text_key),
            "left_semi",
        ).dropDuplicates(["doc_id", "text_key"])
    )
