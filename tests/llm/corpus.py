"""Small made-up documents with every odd row that the operators must take."""

from __future__ import annotations

import random
import re

WORDS = {
    "en": "the of and house river stone walks under bright morning with quiet hands over hill".split(),
    "fr": "le la maison rivière pierre marche sous matin avec des mains être où déjà forêt".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, score double, shard string, _at int"


def text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """Columns ``score``, ``shard`` and ``_at`` clash with names that operators use."""
    rng = random.Random(seed)
    made = []
    for i in range(n):
        lang = "en" if i % 3 else "fr"
        made.append((i, text(rng, lang, 30 + i), lang, f"s{i % 4}", 0.5, "x", 1))
    first = made[0][1]
    near = first.split()
    near[0] = "changed"
    odd = [None, "", "  \n\t ", "one", first, first, " ".join(near), text(rng, "en", 20_000), "日本語 テキスト。"]
    made += [(100 + i, t, None if i % 2 else "en", None, None, None, None) for i, t in enumerate(odd)]
    made += [(None, "a row without an id " * 8, None, "s1", 0.1, "y", 2), made[5], made[5]]
    return made


def lower_words(value: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
