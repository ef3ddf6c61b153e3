"""Token ids of a corpus in files that allow reading single documents.

Each document is an independent zstandard frame.  A file ends with a seek table
of the documents' ids, token counts, frame sizes and checksums, so a reader
fetches the table and then only the frames it wants.  Spark's own text writer
puts the bytes in place, so a retried or lost task never leaves a partial or
double file, on any store that Spark can write to.

Layout of a file: ``frame, gap, frame, gap, ..., table, gap``.  A *gap* is an
empty skippable frame, which decoders pass over.  The table is a skippable frame
too; its payload holds the columns of ``TABLE`` one after another and then the
number of documents and ``TABLE_MARK``.
"""

from __future__ import annotations

import io
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm.texts import WHITE, Texts, UnitTable, text_slices
from quire.llm.tokencounts import byte_letters
from quire.session import cut_lineage, new_run_root, ship_package, sized_partitions
from quire.sources.tables import table_path

GAP = b"P*M\x18\0\0\0\0"
TABLE_FRAME = b"\x5e*M\x18"
TABLE_MARK = b"docseek1"
TABLE = (("doc_id", "<i8"), ("has_id", "u1"), ("n_tokens", "<u4"), ("size", "<u4"), ("crc32", "<u4"))
FOOTER = struct.Struct("<I8s")

# All but Latin-1 text that composes and lower-cases character by character, and line feeds.
OTHER = re.compile("[^\n!-~À-ÖØ-öø-ÿ]")
# The pieces of lower-case words within which merges may happen; a line feed ends a word.
WORD_PIECES = re.compile("\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ\n]+")


class WordEncoder:
    """Ids under a vocabulary that lower-cases and drops white space, so that each
    word has the same ids wherever it stands.

    Distinct words are encoded once.  Plain Latin words go straight to the
    vocabulary's merges; all others through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.pieces: dict[str, bytes] = {}
        letters = byte_letters()
        self.letters = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(256)}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = UnitTable(self._words, limit=150_000)

    def _words(self, new: list[bytes]) -> list[bytes]:
        if not new:
            return []
        joined = b"\n".join(new).decode()
        words = joined.split("\n")
        ends = np.cumsum([len(w) + 1 for w in words])
        other = [m.start() for m in OTHER.finditer(joined)]
        rest = set(np.searchsorted(ends, other, side="right").tolist())
        for special in self.special:
            if special in joined:
                rest.update(i for i, w in enumerate(words) if special in w)
        encoded = self.tokenizer.encode_batch([words[i] for i in rest], add_special_tokens=False)
        for i in rest:
            words[i] = ""
        pieces = WORD_PIECES.findall("\n".join([*words, ""]).lower())
        known = self.pieces
        if len(known) > 150_000:
            known.clear()
        found = list(map(known.get, pieces))
        for i, ids in enumerate(found):
            if ids is None:
                found[i] = self._piece(pieces[i])
        ends = np.cumsum(list(map(len, found)))[[i for i, p in enumerate(pieces) if p == "\n"]].tolist()
        whole = b"".join(found)
        results = [whole[a:b] for a, b in zip([0, *ends], ends)]
        for i, e in zip(rest, encoded):
            results[i] = array("I", e.ids).tobytes()
        return results

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            letters = piece if piece.isascii() else piece.translate(self.letters)
            tokens = self.tokenize(letters) if piece != "\n" else []
            ids = self.pieces[piece] = array("I", [t.id for t in tokens]).tobytes()
        return ids

    def encode(self, texts: Texts) -> list[np.ndarray]:
        """The ids of each row."""
        solid = ~WHITE[np.frombuffer(texts.data, np.uint8)]
        edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        # words that differ in A to Z only are one, unless that makes up a special token
        data = texts.data.lower()
        if any(special.encode() in data for special in self.special):
            data = texts.data
        ids, lengths = self.words.of_ranges(data, starts, ends, np.uint32)
        before = np.concatenate([[0], np.cumsum(lengths)])
        return np.split(ids, before[np.searchsorted(starts, texts.starts[1:-1])])


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def seek_table(documents: list[tuple]) -> bytes:
    """The last frame of a file, from (doc_id, n_tokens, size, crc32) per document."""
    columns = zip(*((d or 0, d is not None, *rest) for d, *rest in documents))
    payload = b"".join(
        np.array(values).astype(kind).tobytes() for values, (_, kind) in zip(columns, TABLE)
    ) + FOOTER.pack(len(documents), TABLE_MARK)
    return TABLE_FRAME + struct.pack("<I", len(payload)) + payload


def read_seek_table(file: BinaryIO) -> dict[str, np.ndarray]:
    """The columns of ``TABLE`` and each frame's ``offset``, read from a file's end."""
    end = file.seek(0, os.SEEK_END) - len(GAP)
    file.seek(end - FOOTER.size)
    count, mark = FOOTER.unpack(file.read(FOOTER.size))
    if mark != TABLE_MARK:
        raise ValueError("not a token file: it does not end with a seek table")
    widths = [np.dtype(kind).itemsize * count for _, kind in TABLE]
    file.seek(end - FOOTER.size - sum(widths))
    table = {name: np.frombuffer(file.read(w), kind) for (name, kind), w in zip(TABLE, widths)}
    sizes = table["size"].astype(np.int64) + len(GAP)
    return table | {"offset": np.cumsum(sizes) - sizes}


def read_tokens(file: BinaryIO, table: dict[str, np.ndarray], document: int) -> np.ndarray:
    """Ids of the document at place ``document`` of the table; reads its frame only."""
    file.seek(int(table["offset"][document]))
    frame = file.read(int(table["size"][document]))
    ids = np.frombuffer(zstandard.ZstdDecompressor().decompress(frame), "<u4")
    if zlib.crc32(ids) != table["crc32"][document]:
        raise ValueError(f"checksum of document {document} does not match")
    return ids


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, file_bytes: int = 32 << 20
) -> None:
    """Encode every whole text of ``docs`` and write the ids, in order of doc_id.

    Each document ends with ``end_id``; a null text is empty.  Rows without
    doc_id come first, repeated ids stand together in the order of their texts'
    hashes.  A file takes about ``file_bytes`` of the files that ``docs`` is read from, or less.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", "text")
    ordered = rows.repartitionByRange(
        sized_partitions(rows, file_bytes), F.col("doc_id")
    ).sortWithinPartitions("doc_id", F.xxhash64("text"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = word_encoder(vocabulary), zstandard.ZstdCompressor(level=1, write_checksum=True)
        documents = []
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                packed = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    packed.append(pack.compress(ids))
                    documents.append((doc_id, len(ids), len(packed[-1]), zlib.crc32(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["frame"])
        if documents:
            yield pa.RecordBatch.from_arrays(
                [pa.array([seek_table(documents)], pa.binary())], ["frame"]
            )

    ordered.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.option(
        "lineSep", GAP.decode()
    ).option("compression", "none").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files below ``path`` hold: one row per document with its doc_id, the
    number of tokens in all documents before it, its own, and their checksum.

    Every frame is decompressed and checked.
    """
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = io.BytesIO(content.as_buffer() or b"")
                if not file.getbuffer().nbytes:
                    continue
                table = read_seek_table(file)
                ids = [read_tokens(file, table, i) for i in range(len(table["doc_id"]))]
                sizes = np.array([len(x) for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part] * len(ids), pa.int64()),
                        pa.array(table["doc_id"], pa.int64(), mask=table["has_id"] == 0),
                        pa.array(np.cumsum(sizes) - sizes),
                        pa.array(sizes),
                        pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    ],
                    ["part", "doc_id", "before", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    rows = cut_lineage(
        files.select(
            F.regexp_extract("path", r"part-(\d+)-[^/]*$", 1).cast("long").alias("part"), "content"
        ).mapInArrow(
            documents,
            "part long, doc_id long, before long, n_tokens long, ids_crc32 long",
        )
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")
    )
    return rows.join(starts, "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(
    spark: SparkSession, tables: str, vocabulary: str | None = None, path: str | None = None
) -> DataFrame:
    """Write the ids of all documents for training and read the files back.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR,
    ``path`` to a new folder below the session's checkpoint folder.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = path or new_run_root(spark, "token-files")
    write_token_files(
        spark.read.parquet(table_path(tables, "documents")), path, vocabulary, end_id=1
    )
    return read_token_files(spark, path)
