"""Turn a table of documents into a sharded training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm.decontaminate import drop_contaminated
from quire.llm.mixing import mix_documents
from quire.llm.nearjoin import keep_one_of_each
from quire.llm.ring import shard_documents
from quire.llm.toxicity import drop_toxic
from quire.session import new_run_root
from quire.sources.tables import table_path

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_documents),
    ("shards", shard_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the sharded corpus.

    The stages' tables lie in a new folder below the session's checkpoint folder.
    """
    root = new_run_root(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
