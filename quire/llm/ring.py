"""Deal documents out to shards on a consistent-hash ring with bounded loads.

The ring is divided into cells of equal width.  Each shard stands at many places
(virtual nodes), and a cell belongs to the next shard clockwise.  When a shard is
full, what remains of a cell goes on clockwise to the next shard that has room.
So the shards are balanced whatever the keys are, and most keys keep their shard
when the number of shards changes.

Only DataFrame operations run.  The plan is one small row: its size depends on
the number of shards and cells, not on the data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.columns import numbered_columns
from quire.session import cut_lineage
from quire.sources.tables import table_path

CELLS = 1 << 10
PARTS = "array<struct<shard: int, first: bigint, last: bigint, slot: bigint>>"
NODES = 64


def clockwise_shards(spark: SparkSession, shards: int) -> DataFrame:
    """``cell`` and ``ahead``: all shards in the order in which they stand from there on."""
    place = F.pmod(F.xxhash64("shard", "node"), F.lit(CELLS))
    nodes = (
        spark.range(shards)
        .select(F.col("id").cast("int").alias("shard"))
        .withColumn("node", F.explode(F.sequence(F.lit(1), F.lit(NODES))))
        .select("shard", F.struct(place, F.xxhash64("node", "shard"), "shard").alias("stand"))
        .agg(F.sort_array(F.collect_list("stand")).alias("ring"))
    )
    return spark.range(CELLS).withColumnRenamed("id", "cell").join(F.broadcast(nodes)).select(
        "cell",
        F.expr(
            "array_distinct(transform(concat(filter(ring, x -> x.col1 >= cell), "
            "filter(ring, x -> x.col1 < cell)), x -> x.shard))"
        ).alias("ahead"),
    )


def fill_shards(cells: DataFrame, shards: int) -> DataFrame:
    """For each cell with rows the ``parts`` that go to shards, in the order of its rows.

    ``cells`` has ``cell``, ``ahead`` and ``n``.  A part takes the cell's rows from ``first`` up
    to ``last`` (exclusive) and puts them from slot ``slot`` on.  All shards take the same
    number of rows, or one more for the first ones if it does not come out even.
    """
    # One fold over the cells, with the free places of each shard as its state.
    step = f"""
      aggregate(c.ahead, named_struct('free', s.free, 'done', 0L, 'parts', cast(array() as {PARTS})),
        (t, k) -> if(t.done = c.n or t.free[k] = 0, t, named_struct(
          'free', transform(t.free, (f, i) -> if(i = k, f - least(f, c.n - t.done), f)),
          'done', t.done + least(t.free[k], c.n - t.done),
          'parts', concat(t.parts, array(named_struct('shard', k, 'first', t.done,
            'last', t.done + least(t.free[k], c.n - t.done), 'slot', s.room[k] - t.free[k]))))))
    """
    room = f"transform(sequence(0, {shards - 1}), i -> total div {shards} + if(i < total % {shards}, 1L, 0L))"
    return (
        cells.agg(
            F.sort_array(F.collect_list(F.struct("cell", "ahead", "n"))).alias("cells"),
            F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("total"),
        )
        .withColumn("room", F.expr(room))
        .withColumn(
            "plan",
            F.expr(
                f"""
                aggregate(cells, named_struct('room', room, 'free', room, 'plan',
                  cast(array() as array<struct<cell: bigint, parts: {PARTS}>>)),
                  (s, c) -> transform(array({step}), t -> named_struct('room', s.room, 'free', t.free,
                    'plan', concat(s.plan, array(named_struct('cell', c.cell, 'parts', t.parts)))))[0])
                """
            ),
        )
        .select(F.inline("plan.plan"))
    )


def deal_to_shards(docs: DataFrame, shards: int, key: list[str]) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in the shard from 0.

    The numbers of rows in any two shards differ by one at most.  A row's place on
    the ring comes from its ``key`` columns alone, null or not; columns of ``docs``
    called ``shard`` or ``slot`` are replaced.  Repeated rows are dealt one by one, in no
    particular order among themselves.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    plain, named_back = numbered_columns(docs)
    names = dict(zip((c.lower() for c in docs.columns), plain.columns))
    keys = [names[k.lower()] for k in key]
    placed = plain.withColumn("at", F.xxhash64(*keys))
    # Rows are numbered within fine cells, which a large table still fills evenly.
    placed = placed.withColumns(
        {"cell": F.pmod("at", F.lit(CELLS)), "fine": F.pmod(F.shiftright("at", 10), F.lit(CELLS))}
    )
    counts = cut_lineage(placed.groupBy("cell", "fine").agg(F.count("*").alias("n")))
    cells = counts.groupBy("cell").agg(F.sum("n").alias("n"))
    plan = fill_shards(cells.join(clockwise_shards(docs.sparkSession, shards), "cell"), shards)
    earlier = Window.partitionBy("cell").orderBy("fine").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "cell", "fine", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    ).join(plan, "cell")
    within = Window.partitionBy("cell", "fine").orderBy("at", *keys)
    return named_back(
        placed.withColumn("nth", F.row_number().over(within) - 1)
        .join(starts, ["cell", "fine"])
        .withColumn("nth", F.col("start") + F.col("nth"))
        .withColumn("part", F.expr("filter(parts, p -> nth >= p.first and nth < p.last)[0]"))
        .withColumns(
            {"shard": F.col("part.shard"), "slot": F.col("part.slot") + F.col("nth") - F.col("part.first")}
        ),
        leave=("shard", "slot"),
        add=("shard", "slot"),
    )


def with_order(docs: DataFrame) -> DataFrame:
    """``docs`` with ``file`` and ``line``, which tell where a row stands.

    They follow the files that ``docs`` is read from, in the order in which they were
    written.  Rows from elsewhere are stored first, in the order of their partitions.
    """
    try:
        file = docs.metadataColumn("_metadata")
        number = F.regexp_extract(file.file_name, r"^part-(\d+)", 1).try_cast("long")
        return docs.select("*", F.struct(number, file.file_path).alias("file"), file.row_index.alias("line"))
    except AnalysisException:
        stored = cut_lineage(docs.withColumn("line", F.monotonically_increasing_id()))
        part = F.shiftright("line", 33)
        return stored.withColumn("file", F.struct(part.alias("number"), F.lit("").alias("path")))


def shard_documents(
    spark: SparkSession, docs: DataFrame, tables: str, shards: int = 24
) -> DataFrame:
    """``docs`` with shard, slot, size and checksum: ready to be written by shard.

    The slots of a shard follow the order of ``docs`` (see ``with_order``), so a mix stays mixed.
    ``size`` is the text's UTF-8 bytes plus 8; null counts as empty.  These four columns replace
    others of the same name; all others are unchanged.
    """
    plain, named_back = numbered_columns(docs, "doc_id", "text")
    placed = with_order(with_manifest(plain))
    # the texts stay behind until every row has its place
    narrow = cut_lineage(placed.select("file", "line", "doc_id", "text_crc32"))
    dealt = cut_lineage(deal_to_shards(narrow, shards, ["doc_id", "text_crc32"]).select("file", "line", "shard"))
    counts = dealt.groupBy("shard", "file").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    in_file = F.row_number().over(Window.partitionBy("shard", "file").orderBy("line"))
    slots = (
        dealt.withColumn("nth", in_file)
        .join(starts, ["shard", "file"])
        .select("file", "line", "shard", (F.col("start") + F.col("nth") - 1).alias("slot"))
    )
    added = ("size", "text_crc32", "shard", "slot")
    return named_back(placed.join(slots, ["file", "line"]), leave=added, add=added)


def with_manifest(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns(
        {
            "size": F.octet_length(text).cast("long") + 8,
            "text_crc32": F.crc32(text.cast("binary")),
        }
    )


def document_shards(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with its size and checksum.

    ``law`` names what holds for the shards: their numbers of ``rows`` are equal, or one apart.
    """
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return deal_to_shards(
        with_manifest(docs).drop("text"), shards, ["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
