"""Find secrets in whole texts.

One automaton over the keywords of all kinds passes over the text; only where a
keyword begins is the kind's regular expression tried, anchored there.  Token
formats that carry a checksum count only if it is right.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quire.llm.texts import Texts, runs, with_text_results
from quire.sources.tables import table_path

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def has_token_checksum(match: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the 30 before, in base 62."""
    body, check = match[1][:-6], match[1][-6:]
    value = 0
    for c in check:
        value = 62 * value + BASE62.index(c)
    return value == zlib.crc32(body.encode())


@dataclass(frozen=True)
class SecretKind:
    """A kind of secret: what it begins with, its full pattern, and the last test.

    ``keywords`` are in lower case and found in either case.  A kind without
    keywords begins at any run of at least 32 lower-case hexadecimal digits.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    holds: Callable[[re.Match], bool]


KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(
            r"(password|passwd|secret|token|api_?key)"
            r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        lambda m: len(m[2]) >= 8,
    ),
    SecretKind("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    SecretKind("hex", (), re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    SecretKind(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile("gh[opsur]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
        has_token_checksum,
    ),
    SecretKind(
        "npm",
        ("npm_",),
        re.compile("npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
        has_token_checksum,
    ),
)
HEX = np.zeros(256, dtype=bool)
HEX[list(b"0123456789abcdef")] = True


@lru_cache(1)
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for k, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word, (k, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(texts: Texts) -> list[list[tuple[int, int, int]]]:
    """For each row the (start, kind index, end) of its secrets, in that order.

    Matches of one kind are leftmost and do not overlap; those that fail the
    kind's last test are dropped.  Offsets count code points.
    """
    whole = texts.data.decode()
    starts: list[list[int]] = [[] for _ in KINDS]
    for end, (k, size) in keyword_automaton().iter(texts.data.lower().decode()):
        starts[k].append(end - size + 1)
    long_runs, ends = runs(HEX[np.frombuffer(texts.data, np.uint8)])
    long_runs = long_runs[ends - long_runs >= 32]
    plain = len(whole) == len(texts.data)

    def characters(positions: np.ndarray) -> np.ndarray:
        """Code points before each byte position."""
        if plain:
            return positions
        heads = (np.frombuffer(texts.data, np.uint8) & 0xC0) != 0x80
        return np.concatenate([[0], np.cumsum(heads)])[positions]

    for k, kind in enumerate(KINDS):
        if not kind.keywords:
            starts[k] = characters(long_runs).tolist()
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    spans = []
    for k, kind in enumerate(KINDS):
        after = 0
        for start in starts[k]:
            if start >= after and (m := kind.pattern.match(whole, start)):
                after = m.end()
                if kind.holds(m):
                    spans.append((start, k, after))
    if spans:
        firsts = characters(texts.starts)
        for start, k, end in sorted(spans):
            row = int(np.searchsorted(firsts, start, side="right")) - 1
            at = int(firsts[row])
            found[row].append((start - at, k, end - at))
    return found


def secret_columns() -> Callable[[Texts], dict[str, object]]:
    base = range(3)

    def measure(texts: Texts) -> dict[str, object]:
        found = find_secrets(texts)
        written = lambda spans: ",".join(f"{KINDS[k].name}:{s}:{e}" for s, k, e in spans)
        return {
            **{
                f"n_{KINDS[k].name}": [sum(x[1] == k for x in spans) for spans in found]
                for k in base
            },
            "base_sha256": [
                sha256(written([x for x in spans if x[1] in base]).encode()).hexdigest()
                for spans in found
            ],
            "spans": [written(spans) for spans in found],
        }

    return measure


SECRET_SCHEMA = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def scan_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the secrets of each whole text.

    ``spans`` lists all of them as ``kind:start:end`` (code points, end
    exclusive), ordered by start and then kind; ``base_sha256`` is the digest of
    those of the three general kinds, which ``n_assign``, ``n_access`` and
    ``n_hex`` count.  Null and empty texts have none.  Repeated rows each get
    their result; columns of ``docs`` with a result's name are replaced.
    """
    return with_text_results(docs, secret_columns, StructType.fromDDL(SECRET_SCHEMA), keep=keep)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, for redaction before training."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return scan_secrets(docs, keep=["doc_id"])
