"""Versioned tables and the appendable message log, kept in one folder.

Parquet files cannot be updated in place, and a job must never overwrite the
files it is reading.  So every write of a table makes a new version, in one of two forms:

* ``<root>/<table>/v<number>`` holds the whole table;
* ``<root>/<table>/s<number>`` holds a list of *parts*: where the newest files of each part
  are.  A table is split by a hash of its rows' keys, so an upsert of a few keys writes the
  parts that have them and lists the others as they were.

Spark's committer writes ``_SUCCESS`` as its last step, and the highest version that has it is
the current one.  So a version appears at once, and a failed job leaves the previous
one current.  Before the first write, a table is read from the *seed* folder of tables it
started from.  An incomplete folder is never read, and the next write takes the following
number, so a failure never blocks later writes.

The message log is the seed ``message_log`` plus the batches appended to it.  An appended batch
is written to ``<root>/message_log/batch-<batch_id>/attempt-<id>`` and counts from the moment
when its entry appears in ``<root>/message_log/committed``.  Both batch jobs and streams go by
these entries, so they read the same messages, whatever a failed attempt has left behind.
Appending never rewrites existing rows; a batch id can be appended once.

A single writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire import schemas
from quire.sources.tables import empty, read_paths, read_table, table_path

VERSION_DIR = re.compile(r"^([vs])(\d{10})$")
COMMITTED = re.compile(r"^(batch-(\d{12}))\.(attempt-[0-9a-f]+)$")
PART_LIST = "part int, parts int, last_id long, path string"


@dataclass(frozen=True)
class Parts:
    """How a table is split: the number of parts, the highest ``doc_id``, and for each
    part that has rows the folder of its files."""

    count: int
    last_id: int
    paths: dict[int, str]


class TableStore:
    """Tables of one catalogue: a read-only seed folder plus versions written
    below ``root``."""

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir
        self._made: dict[str, list[str]] = {}  # folders that this object has written, by table

    # -- file system -------------------------------------------------------
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def is_folder(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def children(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def make_folder(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)

    def _complete(self, path: str) -> bool:
        return self.exists(f"{path}/_SUCCESS")

    # -- versioned tables --------------------------------------------------
    def _versions(self, name: str) -> list[tuple[int, str]]:
        """Number and folder of all started versions of ``name``, the newest first."""
        folders = [m for child in self.children(f"{self.root}/{name}") if (m := VERSION_DIR.match(child))]
        return sorted(((int(m[2]), f"{self.root}/{name}/{m[0]}") for m in folders), reverse=True)

    def current_path(self, name: str) -> str | None:
        """Folder of the current version, the seed table, or None."""
        for _, path in self._versions(name):
            if self._complete(path):
                return path
        if self.seed_dir:
            seed = table_path(self.seed_dir, name)
            if self.exists(seed):
                return seed
        return None

    def parts(self, name: str) -> Parts | None:
        """How the current version is split, or None if it is whole."""
        path = self.current_path(name)
        if not path or not re.search(r"/s\d{10}$", path):
            return None
        rows = self.spark.read.schema(PART_LIST).parquet(path).collect()
        return Parts(rows[0].parts, rows[0].last_id, {r.part: r.path for r in rows if r.path})

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The current version of ``name`` with ``schema``; columns absent from
        the files (such as bookkeeping columns of a seed table) read as null."""
        parts = self.parts(name)
        if parts:
            return self.read_parts(name, schema, parts, parts.paths)
        path = self.current_path(name)
        return read_paths(self.spark, [path] if path else [], schema)

    def read_seed(self, name: str, schema: T.StructType) -> DataFrame:
        """``name`` as it was before this store wrote anything."""
        return read_table(self.spark, self.seed_dir, name, schema) if self.seed_dir else empty(self.spark, schema)

    def read_parts(self, name: str, schema: T.StructType, parts: Parts, wanted) -> DataFrame:
        """The rows of the ``wanted`` parts."""
        paths = [f"{self.root}/{name}/{parts.paths[k]}" for k in sorted(wanted) if k in parts.paths]
        return read_paths(self.spark, paths, schema)

    def _next(self, name: str, kind: str) -> str:
        started = self._versions(name)
        return f"{self.root}/{name}/{kind}{started[0][0] + 1 if started else 1:010d}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back
        from storage.  The previous version stays current if the job fails."""
        path = self._next(name, "v")
        self._made.setdefault(name, []).append(path)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_parts(self, name: str, df: DataFrame, part: str, count: int, before: Parts | None = None) -> None:
        """Write the parts in ``df`` (numbers from 0 to ``count`` - 1 in its column ``part``) as the
        next version; all other parts stay as they were ``before``.  Rows have a ``doc_id``."""
        folder = f"parts-{uuid.uuid4().hex}"
        files = f"{self.root}/{name}/{folder}"
        self._made.setdefault(name, []).append(files)
        df.repartition(part).write.partitionBy(part).parquet(files)
        paths = dict(before.paths) if before else {}
        last_id = before.last_id if before else 0
        written = {int(child.split("=")[1]) for child in self.children(files) if child.startswith(f"{part}=")}
        if written:
            paths |= {k: f"{folder}/{part}={k}" for k in written}
            ids = self.spark.read.schema("doc_id long").parquet(files)
            last_id = max(last_id, ids.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0])
        rows = [(k, count, last_id, path) for k, path in paths.items()] or [(0, count, last_id, None)]
        path = self._next(name, "s")
        self._made[name].append(path)
        self.spark.createDataFrame(rows, PART_LIST).coalesce(1).write.mode("errorifexists").parquet(path)

    def drop_superseded(self, name: str) -> None:
        """Remove the files of ``name`` that this object has written and that the current version
        no longer needs.  Frames read from them before can't be evaluated any more."""
        current = self.current_path(name)
        parts = self.parts(name)
        used = {f"{self.root}/{name}/{p.split('/')[0]}" for p in parts.paths.values()} if parts else set()
        for path in list(self._made.get(name, [])):
            if path != current and path not in used:
                p, fs = self._path(path)
                fs.delete(p, True)
                self._made[name].remove(path)

    # -- documents of one row ------------------------------------------------
    def replace_document(self, name: str, df: DataFrame) -> DataFrame:
        """Write the single row of ``df`` in the place of the stored one and return it.

        The new row appears at once, and what this object wrote before is removed.  Versions
        of earlier runs stay on disk unread: a job removes only what it made itself."""
        schema = self.write(name, df).schema
        self.drop_superseded(name)
        return self.read_document(name, schema)

    def read_document(self, name: str, schema: T.StructType) -> DataFrame:
        """The stored row, or none.  It is read at once, so that a later
        replacement does not matter to the frame."""
        while True:
            path = self.current_path(name)
            if path is None:
                return empty(self.spark, schema)
            try:
                rows = read_paths(self.spark, [path], schema).limit(1).collect()
                return self.spark.createDataFrame(rows, schema)
            except Exception:
                if self.current_path(name) == path:
                    raise  # it was not replaced meanwhile

    # -- message log --------------------------------------------------------
    @property
    def committed_dir(self) -> str:
        """Folder with one small file per appended batch: the folder of its messages."""
        return f"{self.root}/message_log/committed"

    def _committed(self) -> list[re.Match]:
        return [m for child in self.children(self.committed_dir) if (m := COMMITTED.match(child))]

    def log_paths(self) -> list[str]:
        paths = []
        if self.seed_dir:
            seed = table_path(self.seed_dir, "message_log")
            if self.exists(seed):
                paths.append(seed)
        return paths + [f"{self.root}/message_log/{m[1]}/{m[3]}" for m in self._committed()]

    def last_appended_batch(self) -> int:
        """The number of the last batch appended here; 0 if there is none."""
        return max((int(m[2]) for m in self._committed()), default=0)

    def read_log(self) -> DataFrame:
        return read_paths(self.spark, self.log_paths(), schemas.MESSAGE_LOG)

    def append_log(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append the rows of one new batch to the log; returns them as stored.  Several
        new batches can go in at once: ``batch_id`` is then the last one's."""
        if any(int(m[2]) == batch_id for m in self._committed()):
            raise ValueError(f"batch {batch_id} is already in the log")
        folder, attempt = f"batch-{batch_id:012d}", f"attempt-{uuid.uuid4().hex}"
        path = f"{self.root}/message_log/{folder}/{attempt}"
        batch.select(*schemas.MESSAGE_LOG.fieldNames()).write.mode("errorifexists").parquet(path)
        self._create(f"{self.committed_dir}/{folder}.{attempt}", path)
        return self.spark.read.schema(schemas.MESSAGE_LOG).parquet(path)

    def _create(self, path: str, text: str) -> None:
        """Make a small text file that appears with its whole content."""
        folder, name = path.rsplit("/", 1)
        hidden, fs = self._path(f"{folder}/.{name}")
        out = fs.create(hidden, True)
        out.write(bytearray(text.encode()))
        out.close()
        if not fs.rename(hidden, self._path(path)[0]):
            raise OSError(f"cannot create {path}")
