"""Spark session settings and the shared working folder used by the jobs.

Every job in this package is a plain DataFrame transformation.  The few jobs
that write (new table versions, log appends, quarantine tables, stream sinks)
write below one *work root*.  On a cluster that root is the shared folder
named by ``spark.checkpoint.dir``; the same folder is used to cut lineage with
reliable checkpoints.  Only when the setting is absent (a laptop, a test) is a
fresh local folder created and registered.
"""

from __future__ import annotations

import logging
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are designed for: adaptive execution re-plans joins and
# coalesces small shuffles at run time, skewed join partitions are split, every
# timestamp is read and formatted in UTC, and a checkpoint goes when nothing uses it.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "quire",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the catalogue jobs.

    ``master`` is only needed outside ``spark-submit``.  ``conf`` entries
    override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering one if unset.

    The cluster's ``spark.checkpoint.dir`` wins.  Without it, a session on a
    single machine gets a new local folder, with a warning; on a cluster, whose
    executors would each write to their own disk, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return str(current)
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="quire-checkpoints-")
        log.warning(
            "spark.checkpoint.dir is not set; using local folder %s. "
            "Set it to a shared folder on a cluster.",
            configured,
        )
    sc.setCheckpointDir(configured)
    return str(sc.getCheckpointDir() or configured)


PARTITION_BYTES = 256 << 20


def sized_partitions(df: DataFrame, partition_bytes: int = PARTITION_BYTES) -> int:
    """Partitions for an explicit shuffle of ``df``: one per ``partition_bytes`` of
    the files it reads, at least as many as a checkpoint it reads has, and at
    least the configured shuffle partitions."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size, parts = 0, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName() == "LogicalRelation":
            size += int(leaf.stats().sizeInBytes())
        elif leaf.nodeName() == "LogicalRDD":
            parts = max(parts, leaf.rdd().getNumPartitions())
    return max(parts, -(-size // partition_bytes))


def cpu_partitions(df: DataFrame) -> int:
    """Partitions for CPU-bound stages over ``df`` (JSON decoding, HTML reading):
    ``sized_partitions``, and at least one per core.  Used as an explicit
    repartition count, which adaptive execution does not coalesce, so inputs that
    are small on disk but costly to process never collapse into a few tasks."""
    return max(df.sparkSession.sparkContext.defaultParallelism, sized_partitions(df))


def new_run_root(spark: SparkSession, purpose: str = "run") -> str:
    """A new, unique folder below the work root for one job's outputs."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/quire/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder.

    Used where a later step must see exactly the rows, partitioning and
    generated ids of an earlier one (ids derived from partition positions), and
    to keep long iterative lineages short.  Survives executor loss, unlike a
    local checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_shipped_lock = threading.Lock()
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Jobs that run Python on executors (HTML reading) call this first.  The
    package is zipped once per application and added with ``addPyFile``,
    which serves it from the driver to every executor; where the package is
    already installed on the executors this is harmless.
    """
    sc = spark.sparkContext
    with _shipped_lock:
        if sc.applicationId in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="quire-package-"), "quire.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        arcname = os.path.join(
                            "quire", os.path.relpath(path, package_dir)
                        )
                        zf.write(path, arcname)
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)
