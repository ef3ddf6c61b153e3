"""Exact token counts at every prefix of a text.

For a byte-level BPE vocabulary, a sequence of tokens is the encoding of its
bytes exactly if each neighbouring pair is the encoding of the pair's bytes.
So the encoding of a prefix is that of a shorter prefix plus one token that fits
the last one, and one pass from left to right gives the token count of every
prefix.  With these counts stored, cutting a text to a budget or asking what a
piece costs needs no further encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import sub
from os.path import commonprefix

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from quire.llm.texts import WHITE, Texts, UnitTable, sums_by_row, with_text_results
from quire.session import new_run_root
from quire.sources.tables import table_path

# How byte-level vocabularies of this family divide a text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# An ASCII or Latin-1 word: surely one piece.
WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MOST_PAIRS = 250_000


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class PrefixCounter:
    """Token counts of all prefixes under one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        added = tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        self.model = tokenizer.model
        # names the tokens that end at each place of a text, the longest first
        self.endings = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self.endings.add_word(token, token)
        self.endings.make_automaton()
        self.letters = dict(enumerate(byte_letters()))
        self.pairs: dict[tuple[str, str], bool] = {}
        # after a letter, these always begin a piece and never a special token
        self.closing = np.zeros(256, bool)
        self.closing[list(b'.,!?;:%&$#*)"-')] = True
        self.closing[[ord(c) for s in self.special for c in s if ord(c) < 128]] = False
        self.pieces = UnitTable(lambda new: [self._piece(p) for p in new])
        self.units = UnitTable(self._units)

    def _fits(self, before: str, token: str) -> bool:
        """Whether the two tokens stay as they are when their bytes are encoded."""
        if len(self.pairs) >= MOST_PAIRS:
            self.pairs.clear()
        parts = [t.value for t in self.model.tokenize(before + token)]
        known = self.pairs[before, token] = parts == ([before, token] if before else [token])
        return known

    def _piece(self, piece: bytes) -> bytes:
        """Counts at the prefixes of a piece within which merges may happen."""
        return array("i", self._piece_counts(piece)).tobytes()

    def _piece_counts(self, piece: bytes) -> list[int]:
        counts = [0]
        self._extend(piece.decode("latin-1").translate(self.letters), [""], counts)
        return counts[1:]

    def _extend(self, letters: str, last: list[str], counts: list[int]) -> None:
        """Carry the last token and the count at each prefix on to all of ``letters``."""
        pairs, known = self.pairs, len(last)
        for end, token in self.endings.iter(letters):
            if end + 1 == known:
                start = known - len(token)
                before = last[start]
                fits = pairs.get((before, token))
                if fits is None:
                    fits = self._fits(before, token)
                if fits:
                    last.append(token)
                    counts.append(counts[start] + 1)
                    known += 1

    def _counts(self, text: str) -> list[int]:
        """Counts at every byte prefix of a text without special tokens."""
        counts: list[int] = []
        before, space = 0, ""
        found = PIECES.findall(text)
        of = lambda parts: [
            np.frombuffer(r, np.int32).tolist()
            for r in self.pieces.results([p.encode() for p in parts])
        ]
        for piece, inner in zip(found, of(found)):
            total = inner[-1]
            if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():
                # cut short, the letters after the apostrophe stand alone
                inner = [1, *(1 + n for n in of([piece[1:]])[0][:-1]), total]
            at = len(counts)
            counts += [before + n for n in inner]
            if space and piece[0].isspace():
                # white space up to here is one piece if the text ends with it
                width = len(piece[0].encode())
                counts[at + width - 1] = before_space + of([space + piece[0]])[0][-1]
            space = piece if piece.isspace() else ""
            before_space = before
            before += total
        return counts

    def _unit(self, text: str) -> list[int]:
        at, special = min(
            ((text.find(s), s) for s in self.special if s in text), default=(-1, "")
        )
        if at < 0:
            return self._counts(text)
        head = text[:at]
        counts = self._counts(head + special[:-1])
        whole = (self._counts(head) or [0])[-1] + 1
        return [*counts, whole, *(whole + n for n in self._unit(text[at + len(special):]))]

    def _units(self, new: list[bytes]) -> list[bytes]:
        """In byte order, so that a word goes on from what it shares with the last."""
        steps = [b""] * len(new)
        before, last, counts = "", [""], [0]
        for i in sorted(range(len(new)), key=new.__getitem__):
            if WORD.fullmatch(new[i]):
                word = new[i].decode("latin-1").translate(self.letters)
                shared = len(commonprefix((before, word))) + 1
                del last[shared:], counts[shared:]
                self._extend(word, last, counts)
                before = word
                steps[i] = array("h", map(sub, counts[1:], counts)).tobytes()
            else:
                found = self._unit(new[i].decode())
                steps[i] = array("h", map(sub, found, [0, *found])).tobytes()
        return steps

    def steps(self, texts: Texts) -> np.ndarray:
        """Change of the token count at each byte of all rows; row ``i`` has the
        places ``starts[i] - i`` to ``starts[i + 1] - i - 1``."""
        starts, ends = self._ranges(texts)
        return self.units.of_ranges(texts.data, starts, ends, np.int16)[0]

    def _ranges(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Cut every row where white space follows a character that surely is
        none, and between a letter and closing punctuation: no piece ever spans
        such a place."""
        data = np.frombuffer(texts.data, np.uint8)
        plain = (data > 0x20) & (data < 0x7F)
        wide = np.zeros(len(data), bool)
        wide[1:] = (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (plain | wide)[:-1] & WHITE[data[1:]]
        cut[1:-1] |= LETTER[data[:-1]] & self.closing[data[1:]]
        stops = texts.starts[1:] - 1
        cut[texts.starts[:-1]] = True
        cut[stops] = False
        starts = np.flatnonzero(cut[:-1])
        rows = texts.row_of(starts)
        full = stops[rows] > starts
        starts, rows = starts[full], rows[full]
        ends = np.append(starts[1:], 0)
        return starts, np.where(np.append(np.diff(rows), 1) > 0, stops[rows], ends)

    def prefix_counts(self, text: str) -> np.ndarray:
        """Token count of each byte prefix of a text, from the empty one on."""
        return np.concatenate([[0], np.cumsum(self.steps(Texts.of([text])))])


@lru_cache(2)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def cut_to_budget(text: str, counts: np.ndarray, budget: int) -> str:
    """The longest prefix of whole characters up to which no more than ``budget``
    tokens are ever needed, from the stored ``counts``."""
    over = np.flatnonzero(counts > budget)
    return text.encode()[: over[0] - 1 if len(over) else None].decode(errors="ignore")


COUNT_SCHEMA = "n_bytes long, n_tokens long, over_limit boolean"


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    limit: int = 1024,
    store: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with the exact token count of each whole text.

    ``over_limit`` tells whether it takes more than ``limit`` tokens.  With
    ``store``, ``token_steps`` holds the change of the count at each byte as
    little-endian 16-bit integers; their running sum is the count at every
    prefix (``stored_counts``).  Null counts as empty.  No beginning or end tokens are added.
    """
    schema = StructType.fromDDL(COUNT_SCHEMA + ", token_steps binary" * store)

    def prepare() -> Callable[[Texts], dict[str, object]]:
        counter = prefix_counter(vocabulary)

        def measure(texts: Texts) -> dict[str, object]:
            steps = counter.steps(texts)
            bounds = texts.starts - np.arange(len(texts) + 1)
            totals = sums_by_row(steps, bounds).astype(np.int64)
            found = {"n_bytes": np.diff(bounds), "n_tokens": totals, "over_limit": totals > limit}
            if store:
                found["token_steps"] = [
                    steps[s:e].astype("<i2").tobytes() for s, e in zip(bounds[:-1], bounds[1:])
                ]
            return found

        return measure

    return with_text_results(docs, prepare, schema, keep=keep)


def stored_counts(token_steps: bytes) -> np.ndarray:
    """Token count at each byte prefix from a stored ``token_steps`` value."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(token_steps, "<i2"))])


def totals_of_stored(stored: DataFrame, limit: int = 1024) -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` of stored ``token_steps``, which give way to
    them.  Nothing is encoded, nor are the texts needed."""
    kept = [c for c in stored.columns if c != "token_steps"]
    schema = StructType([*stored.select(*kept).schema.fields, *StructType.fromDDL(COUNT_SCHEMA).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = [np.frombuffer(x.as_buffer(), "<i2") for x in batch["token_steps"]]
            totals = np.array([int(x.sum(dtype=np.int64)) for x in steps], np.int64)
            found = [np.array([len(x) for x in steps], np.int64), totals, totals > limit]
            columns = [batch[c] for c in kept] + [pa.array(x) for x in found]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return stored.mapInArrow(run, schema)


def document_token_counts(
    spark: SparkSession, tables: str, vocabulary: str | None = None, path: str | None = None
) -> DataFrame:
    """Store the token count at every prefix of every document, and tell from these counts
    how many tokens each has and which exceed a context of 1024.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR, ``path`` to a
    new folder below the session's checkpoint folder.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = path or new_run_root(spark, "token-counts")
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    counted = count_tokens(docs, vocabulary, store=True, keep=["doc_id"])
    counted.select("doc_id", "token_steps").write.option("compression", "zstd").parquet(path)
    return totals_of_stored(spark.read.parquet(path))
