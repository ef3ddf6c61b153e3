"""Joins, mixing, sharding and the pipeline over made-up tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import corpus
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm import mixing, nearjoin, ring
from quire.operators.components import components
from quire.session import new_run_root


def grams(value: str | None) -> frozenset:
    words = corpus.lower_words(value)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_links_equal_a_comparison_of_all_pairs(spark):
    rows = [(i, r[1]) for i, r in enumerate(corpus.rows())]
    words = rows[20][1].split()
    for k in range(40):  # near copies, each with some words changed
        rows.append((1000 + k, " ".join(w if (i * 7 + k) % (30 + k) else f"w{k}" for i, w in enumerate(words))))
    sets = {i: grams(t) for i, t in rows}
    links, parent = Counter(), {i: i for i in sets}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                links.update((a, b))
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = nearjoin.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert links and {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (root(i), links[i]) for i in sets}


def test_blocks_of_a_large_bucket_lose_no_pair(spark, monkeypatch):
    words = [*corpus.rows()[50][1].split(), *corpus.rows()[58][1].split()]
    rows = [(k, " ".join([*words[:k], f"w{k}", *words[k + 1 :]])) for k in range(30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(map(tuple, nearjoin.similar_documents(frame).drop("class_key").collect()))
    monkeypatch.setattr(nearjoin, "BLOCK_CLASSES", 7)
    assert sorted(map(tuple, nearjoin.similar_documents(frame).drop("class_key").collect())) == whole
    assert all(r[2] == 29 for r in whole)


def test_blocks_without_classes_add_no_links(spark, monkeypatch):
    words = corpus.rows()[50][1].split()
    rows = [(2 * k + i, " ".join([f"t{k}", *(f"{w}{k}" for w in words), f"end{i}"])) for k in range(8) for i in (0, 1)]
    monkeypatch.setattr(nearjoin, "BLOCK_GRAMS", 100)  # two blocks for each pair of texts
    found = nearjoin.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.n_links, r.n_classes) for r in found} == {(i, i - i % 2, 1, 1) for i in range(16)}


def test_equal_texts_without_words_are_one_class(spark):
    texts = ["-----", "-----", "== ==", "-----", None, None, "", ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.n_links, r.n_classes) for r in nearjoin.similar_documents(frame).collect()}
    assert found == {i: (0, 2, 0) if t == "-----" else (i, 0, 0) for i, t in enumerate(texts)}
    assert {r.doc_id for r in nearjoin.keep_one_of_each(spark, frame, "").collect()} == {0, 2, 4, 5, 6, 7}


def test_bands_meet_the_recall():
    bands, rows = nearjoin.choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999
    with pytest.raises(ValueError):
        nearjoin.choose_bands(0.1, 0.9999, most_hashes=10)


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 31), (32, 31)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(21), 0), 30: 30, 31: 30, 32: 30}


def test_shards_are_even_and_gapless(docs, no_docs):
    for shards in (1, 5, 24):
        found = defaultdict(list)
        for r in ring.deal_to_shards(docs, shards, ["doc_id", "text"]).collect():
            found[r.shard].append(r.slot)
        sizes = [len(found[s]) for s in range(shards)]
        assert sum(sizes) == len(corpus.rows()) and max(sizes) - min(sizes) <= 1
        assert all(sorted(slots) == list(range(len(slots))) for slots in found.values())
    assert ring.deal_to_shards(no_docs, 3, ["doc_id"]).count() == 0


def test_another_shard_moves_few_rows(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    before, after = (ring.deal_to_shards(docs, n, ["doc_id"]).select("doc_id", "shard") for n in (10, 11))
    moved = before.join(after.withColumnRenamed("shard", "new"), "doc_id").where("shard != new").count()
    assert moved < 0.5 * 20_000  # a plain remainder would move 91 %


def test_mix_repeats_small_sources_within_the_limit(spark, no_docs):
    sizes = {"big": 4000, "mid": 1000, "small": 100, None: 50}
    rows = [(i, "one two three", s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = {r.source: (r.n, r.d) for r in mixing.mix_sources(docs, most_repeats=3).groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert {s: d for s, (_, d) in uses.items()} == sizes  # every document is used
    assert uses["big"][0] == 4000 and uses[None][0] == 150
    assert 1000 < uses["mid"][0] < uses["small"][0] * 30 and uses["small"][0] <= 300
    half = mixing.mix_sources(docs, most_repeats=1, budget=3 * 2575).count()
    assert half == pytest.approx(2575, rel=0.05)
    even = mixing.mix_sources(docs, least_entropy=1.99).groupBy("source").count().collect()
    assert max(r["count"] for r in even) < 1.4 * min(r["count"] for r in even)
    assert mixing.mix_sources(no_docs).count() == 0


def test_pipeline_keeps_clean_documents(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    secret = docs.where("doc_id = 30").first().text
    spark.createDataFrame([(1, secret)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.where("doc_id is not null").selectExpr("doc_id", "0 toxic").write.parquet(f"{scratch}/labels.parquet")
    found = corpus_pipeline.run(spark, scratch)
    rows = {r.doc_id: r.text for r in found.collect()}
    removed = {30, 104, 105, 106}  # in the benchmark; copies of document 0
    assert set(rows) == {r[0] for r in corpus.rows()} - removed
    assert {"lang", "source", "shard", "slot"} <= set(found.columns)


def test_stages_take_an_empty_table(spark, no_docs, scratch):
    for name, frame in (
        ("documents", no_docs),
        ("benchmark", spark.createDataFrame([], "item_id long, text string")),
        ("labels", spark.createDataFrame([], "doc_id long, quality int, toxic int")),
    ):
        frame.write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_similarity_is_exact_at_the_limit():
    assert Fraction(0.8).limit_denominator(1000) == Fraction(4, 5)


STAGES = dict(corpus_pipeline.STAGES)
OWN = ["score", "n_words", "_at", "_source", "_uses", "_use", "_block", "_text_key", "text_key", "parts", "part",
       "c0", "_place", "items", "file", "line", "odd name.", "Cell"]
REPLACED = ["size", "text_crc32", "shard", "slot"]


@pytest.fixture(scope="module")
def corpus_tables(spark, docs):
    """Documents with columns that operators use too; each value names its row and column."""
    folder = new_run_root(spark, "corpus-test")
    value = lambda c: F.concat_ws("/", F.lit(c), "doc_id", F.md5("text")).alias(c)
    kept = docs.select("doc_id", "text", "lang", "source")
    named = kept.select("*", *map(value, [*OWN, *REPLACED]))
    named.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "none of these words")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    docs.where("doc_id is not null").selectExpr("doc_id", "0 toxic").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name", list(STAGES))
def test_a_stage_leaves_the_columns_of_documents_alone(spark, corpus_tables, name):
    docs = spark.read.parquet(f"{corpus_tables}/documents.parquet")
    found = STAGES[name](spark, docs, corpus_tables)
    same = OWN + (REPLACED if name != "shards" else [])
    assert sorted(found.columns) == sorted(docs.columns)
    rows = found.select("*", F.md5("text").alias("key")).collect()
    assert len(rows) > 50
    for r in rows:
        own = [str(x) for x in (r.doc_id, r.key) if x is not None]
        assert all(r[c] == "/".join([c, *own]) for c in same)


def test_shards_keep_the_order_of_the_mix(spark, scratch):
    sizes = {"big": 3000, "small": 300}
    rows = [(i + 10_000 * k, "one two three", s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    mixing.mix_documents(spark, docs, "").write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    places = defaultdict(list)
    for r in mixing.mix_sources(docs).collect():
        places[r.doc_id].append(r._place)
    shards = defaultdict(list)
    for r in ring.shard_documents(spark, mixed, "", shards=4).collect():
        shards[r.shard].append((r.slot, r.doc_id))
    for found in shards.values():
        ids = [d for _, d in sorted(found)]
        once = [places[d][0] for d in ids if len(places[d]) == 1]
        assert once == sorted(once)
        where = defaultdict(list)
        for i, d in enumerate(ids):
            where[d].append(i)
        twice = [w for w in where.values() if len(w) > 1]
        assert twice and all(b - a > len(ids) / 10 for w in twice for a, b in zip(w, w[1:]))


def test_rows_from_memory_are_sharded_in_their_order(spark):
    docs = spark.range(100, numPartitions=3).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    found = defaultdict(list)
    for r in ring.shard_documents(spark, docs, "", shards=3).collect():
        found[r.shard].append((r.slot, r.doc_id))
    assert all([d for _, d in sorted(x)] == sorted(d for _, d in x) for x in found.values())
