"""A Merkle manifest of a corpus: one digest that proves every document.

Each document is a leaf.  The leaves of a language form a tree in which up to eight
consecutive nodes share a parent, and the languages' roots form one more such tree.
A level is made by a *slot pivot*: conditional aggregates spread the children of each
parent into eight columns.  All columns together give the parent's digest; all but a
child's own are its siblings.

Whoever holds a document, its siblings up to the root and the root itself can check the
document without the rest of the corpus.

Only DataFrame operations run.  A level has an eighth of the rows of the level below, so
the levels above the leaves cost little, and every join is on a node's own key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.ordering import with_position
from quire.session import cut_lineage
from quire.sources.tables import table_path

FANOUT = 8
FEW_TREES = 10_000  # so many trees at most are broadcast with their sizes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before: string, after: string>>"


def encoded(value: Column) -> Column:
    """``-`` for null, else the UTF-8 byte count, ``:`` and the value."""
    written = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(written).cast("string"), F.lit(":"), written), F.lit("-"))


def leaf_digest(text: Column, fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a document's fields, with ``text`` in the place of its text."""
    return F.sha2(F.concat(*(encoded(text if f == "text" else F.col(f)) for f in fields)), 256)


def slots(first: int = 0, last: int = FANOUT) -> list[str]:
    return [f"s{k}" for k in range(first, last)]


def parents(nodes: DataFrame, *carried: str) -> DataFrame:
    """The next level of nodes ``tree, at, n, digest``; ``n`` is the tree's number of nodes there.

    ``s0`` to ``s7`` are the digests of a parent's children, null beyond the last.  The
    ``carried`` columns are pivoted alike, into ``<name>0`` to ``<name>7``.  The only node of
    a tree is its root and passes unchanged.
    """
    slot = F.pmod("at", F.lit(FANOUT))
    pivot = [
        F.max(F.when(slot == k, F.col(column))).alias(f"{name}{k}")
        for name, column in [("s", "digest"), *((c, c) for c in carried)]
        for k in range(FANOUT)
    ]
    return (
        nodes.groupBy("tree", F.expr(f"at div {FANOUT}").alias("at"))
        .agg(F.max("n").alias("below"), *pivot)
        .withColumn("n", F.ceil(F.col("below") / FANOUT))
        .withColumn(
            "digest",
            F.when(F.col("below") == 1, F.col("s0")).otherwise(F.sha2(F.concat_ws("", *slots()), 256)),
        )
    )


def with_child_steps(level: DataFrame) -> DataFrame:
    """One row per child: its place ``child`` and ``steps``, the siblings before and after it
    at its own level and then those of all its ancestors (``above``)."""
    child = [
        F.struct(
            (F.col("at") * FANOUT + k).alias("child"),
            F.when(
                F.col("below") > 1,
                F.concat(
                    F.array(
                        F.struct(
                            F.concat_ws("", *slots(0, k)).alias("before"),
                            F.concat_ws("", *slots(k + 1)).alias("after"),
                        )
                    ),
                    "above",
                ),
            ).otherwise(F.col("above")).alias("steps"),
            F.lit(k).alias("slot"),
            F.col(f"s{k}").alias("digest"),
        )
        for k in range(FANOUT)
    ]
    return level.withColumn("_child", F.explode(F.array(*child))).where("_child.digest is not null")


def build_levels(nodes: DataFrame, most: int, *carried: str) -> list[DataFrame]:
    """All levels above ``nodes``, from the lowest to the one where each tree has one node.

    ``most`` is the largest number of nodes that a tree has.
    """
    levels = [cut_lineage(parents(nodes, *carried))]
    while (most := -(-most // FANOUT)) > 1:
        levels.append(cut_lineage(parents(levels[-1].select("tree", "at", "n", "digest"))))
    return levels


def steps_to_root(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest level with ``above``: the steps from each of its nodes to the root.

    ``roots`` has ``tree`` and ``above`` for the top node of each tree; its other columns
    go to all nodes of the tree.
    """
    passed = [c for c in roots.columns if c not in ("tree", "above")]
    known = roots.withColumn("at", F.lit(0).cast("long"))
    for level in reversed(levels[1:]):
        known = cut_lineage(
            with_child_steps(level.join(known, ["tree", "at"])).select(
                "tree", F.col("_child.child").alias("at"), F.col("_child.steps").alias("above"), *passed
            )
        )
    return levels[0].join(known, ["tree", "at"])


def of_slot(name: str) -> Column:
    """The pivoted column ``name`` of the row's child."""
    return F.element_at(F.array(*(f"{name}{k}" for k in range(FANOUT))), F.col("_child.slot") + 1)


def prove_documents(
    docs: DataFrame, tampered_text: Column | None = None, fields: tuple[str, ...] = FIELDS
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``leaf`` is the digest of the ``fields``, ``subroot`` that of the language, ``root`` that of
    the corpus.  ``proof_sha256`` is the digest of all siblings on the way to the root.
    ``folded_root`` is the root worked out from these siblings and the document with
    ``tampered_text`` (by default its own text); ``verified`` says if it is the root.

    Nulls count in every field; rows without ``lang`` are a tree of their own, before the
    others.  Leaves stand in ascending ``doc_id``, null first, then by digest, so repeated rows
    have places next to each other.  Other columns of ``docs`` play no part, except that the
    text may be of any length.  An empty table gives no rows.
    """
    text = F.col("text")
    changed = leaf_digest(tampered_text if tampered_text is not None else text, fields)
    leaves = docs.select(
        # null first, then the languages in byte order
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"),
        "doc_id",
        leaf_digest(text, fields).alias("digest"),
        changed.alias("changed") if tampered_text is not None else F.lit(None).cast("string").alias("changed"),
    ).withColumn("changed", F.expr("nullif(changed, digest)"))
    placed = with_position(leaves, ["doc_id", "digest", "changed"], "at", start=-1, group=["tree"])
    sizes = cut_lineage(placed.groupBy("tree").agg(F.count("*").alias("n")))
    trees, most = sizes.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    placed = placed.join(F.broadcast(sizes) if trees <= FEW_TREES else sizes, "tree")
    levels = build_levels(placed, most, "doc_id", "changed")

    subroots = levels[-1].select(F.col("tree").alias("name"), "digest")
    ranked = with_position(subroots, ["name"], "at", start=-1)
    ranked = ranked.withColumns({"tree": F.lit(""), "n": F.lit(trees).cast("long")})
    over = build_levels(ranked, trees, "name")
    top = over[-1].select(
        "tree", F.expr(f"cast(array() as {STEPS})").alias("above"), F.col("digest").alias("root")
    )
    languages = cut_lineage(
        with_child_steps(steps_to_root(over, top)).select(
            of_slot("name").alias("tree"),
            F.col("_child.steps").alias("above"),
            F.col("_child.digest").alias("subroot"),
            "root",
        )
    )
    siblings = F.concat_ws("", F.transform("_child.steps", lambda s: F.concat(s.before, s.after)))
    folded = F.aggregate(
        "_child.steps",
        F.coalesce(of_slot("changed"), F.col("_child.digest")),
        lambda digest, s: F.sha2(F.concat(s.before, digest, s.after), 256),
    )
    return with_child_steps(steps_to_root(levels, languages)).select(
        of_slot("doc_id").alias("doc_id"),
        F.col("_child.digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Prove every document against the root, with a third of them tampered with.

    Where 3 divides the checksum of the doc_id, the letters A to Z of the text are lower-cased
    before the check, so ``verified`` is false where that changes the text.
    """
    docs = spark.read.parquet(table_path(tables, "documents"))
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", upper, upper.lower())
    return prove_documents(docs, F.when(chosen, lowered).otherwise(F.col("text")))
