"""Scans of whole texts against plain readings of the same rules."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
import zlib
from collections import Counter
from hashlib import sha256

import corpus
import numpy as np
import pytest
from tokenizers import Tokenizer

from quire.llm import decontaminate, fertility, langid, secretscan, tokencounts, tokenfile, toxicity
from quire.llm.texts import Texts, classes_of_ranges, range_hashes, runs_in_rows
from quire.session import new_run_root


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(parts: list[str], n: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_secrets_equal_a_plain_search():
    # made-up credentials for this test
    parts = ["password", "PassWD", '"', "'", " ", " = ", ":", "=", "api_key", "APIKEY", "token", "abcdefgh1",
             "AKIA", "ABCDEFGHIJKL", "0123456789abcdef" * 2, "a", "é", "\n", "x=", "secret"]
    texts = random_texts(parts, 3000)
    base = secretscan.KINDS[:3]
    wanted = []
    for t in texts:
        spans = [(m.start(), k, m.end()) for k, kind in enumerate(base) for m in kind.pattern.finditer(t) if kind.holds(m)]
        wanted.append(",".join(f"{base[k].name}:{s}:{e}" for s, k, e in sorted(spans)))
    found = secretscan.secret_columns()(Texts.of(texts))
    assert any(wanted)
    assert found["base_sha256"] == [sha256(w.encode()).hexdigest() for w in wanted]


def test_checksum_tells_tokens_from_noise():
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"  # made up for this test
    value, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = secretscan.BASE62[digit] + check
    found = secretscan.find_secrets(Texts.of([f"é ghp_{body}{check}", f"ghp_{body}000000"]))
    assert found == [[(2, 3, 42)], []]


def test_prefix_counts_equal_the_tokenizer():
    counter = tokencounts.PrefixCounter(vocabulary("byte_bpe_50k.json"))
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    parts = ["a", "b", " ", "\n", "'", "s", "re", "ll", "é", "1", "!", ".", "<|endoftext|>", "the", " the", "　", "漢", "\x85", "\x1d"]
    for t in ["x" * 300, "don't  'twas", *random_texts(parts, 400)]:
        counts = counter.prefix_counts(t)
        assert [counts[len(t[:i].encode())] for i in range(len(t) + 1)] == [count(t[:i]) for i in range(len(t) + 1)], t
    text = corpus.text(random.Random(2), "fr", 400)
    cut = tokencounts.cut_to_budget(text, counter.prefix_counts(text), 100)
    assert count(cut) <= 100 and text.startswith(cut) and len(cut) > 200


def clashing_words() -> tuple[str, str]:
    """Two made-up words that share every polynomial hash modulo 2**64."""
    word = "a"
    for _ in range(11):
        word += word.translate({97: 98, 98: 97})
    return word, word.translate({97: 98, 98: 97})


def test_words_that_share_a_hash_stay_apart():
    words = clashing_words()
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends = np.array([0, len(words[0]) + 1]), np.array([len(words[0]), len(data)])
    assert len(set(range_hashes(data, starts, ends).tolist())) == 1
    assert classes_of_ranges(data, starts, ends)[1].tolist() == [0, 1]
    path = vocabulary("word_bpe_49k.json")
    ids = tokenfile.WordEncoder(path).encode(Texts.of([" ".join(words)]))
    assert ids[0].tolist() == Tokenizer.from_file(path).encode(" ".join(words), add_special_tokens=False).ids
    lines = fertility.measure_texts(Texts.of(["\n".join(words)]), fertility.piece_encoder(vocabulary("piece_bpe_32k.model")))
    assert lines["n_dup_lines"].tolist() == [0]


def test_text_without_spaces_is_counted_in_good_time():
    counter = tokencounts.PrefixCounter(vocabulary("byte_bpe_50k.json"))
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rng = random.Random(8)
    for text in ("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(60_000)), "x" * 200_000):
        began = time.perf_counter()
        assert counter.prefix_counts(text)[-1] == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert time.perf_counter() - began < 5


def test_totals_come_from_stored_counts(spark, docs, no_docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    wanted = []
    for doc_id, text, *_ in corpus.rows():
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        wanted.append((doc_id or -1, len((text or "").encode()), n, n > 1024))
    found = tokencounts.document_token_counts(spark, scratch)
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens, r.over_limit) for r in found.collect()) == sorted(wanted)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]


def test_stored_steps_answer_without_encoding(docs):
    found = tokencounts.count_tokens(docs, vocabulary("byte_bpe_50k.json"), limit=50, store=True)
    for r in found.collect():
        counts = tokencounts.stored_counts(r.token_steps)
        assert counts[-1] == r.n_tokens and len(counts) == r.n_bytes + 1
        assert r.over_limit == (r.n_tokens > 50)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, no_docs):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    parts = ["a", "B", " ", "\n", "'", "T", "é", "É", "1", "<|endoftext|>", "<|EndOfText|>", " The", "漢", "\x85", "ß", "İ", "Σ", "́", "²", "×"]
    texts = random_texts(parts, 2000)
    ids = tokenfile.WordEncoder(path).encode(Texts.of(texts))
    assert [x.tolist() for x in ids] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]

    folder = new_run_root(spark, "token-test")
    tokenfile.write_token_files(docs, folder, path, end_id=1, file_bytes=20_000)
    read = tokenfile.read_token_files(spark, folder).orderBy("start").collect()
    rows = sorted(corpus.rows(), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in read] == [r[0] for r in rows]
    start = 0
    by_id = {r[0]: r[1] for r in rows}
    for r in read:
        ids = np.array([*tokenizer.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    empty = new_run_root(spark, "token-test")
    tokenfile.write_token_files(no_docs, empty, path, end_id=1)
    assert tokenfile.read_token_files(spark, empty).count() == 0


def test_quality_counts_equal_plain_ones(docs):
    def plain(value: str | None) -> tuple:
        t = value or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))

    encoder = fertility.PieceEncoder(vocabulary("piece_bpe_32k.model"))
    texts = [r[1] for r in corpus.rows()] + random_texts(["a ", "b ", "a b ", "#", "é\n", "c\n", "\x1c", " ", "\r"], 500)
    found = fertility.measure_texts(Texts.of(texts), encoder)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert list(zip(*(np.asarray(found[n]).tolist() for n in names))) == [plain(t) for t in texts]
    judged = fertility.judge_fertility(docs, vocabulary("piece_bpe_32k.model"))
    assert judged.count() == len(corpus.rows())
    assert all(r.base_failed and not r.kept for r in judged.collect() if r.n_words < 20)


def test_copies_and_lone_texts_do_not_make_noise_usual(spark):
    rng = random.Random(4)
    # made-up noise for this test
    noise = lambda n: " ".join("".join(rng.choice("ǂʬ҂۞ߐ") for _ in range(5)) for _ in range(n))
    rows = [(i, corpus.text(rng, "en", 100), "en") for i in range(40)]
    rows += [(100 + i, text, "en") for text in [noise(100)] for i in range(30)] + [(200, noise(1000), "en")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = fertility.judge_fertility(frame, vocabulary("piece_bpe_32k.model")).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if r.kept} == set(range(40))


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_benchmark_scan_equals_a_plain_one(spark, docs, part_bytes):
    rows = corpus.rows()
    items = [(1, rows[7][1]), (2, "One!"), (3, "!!"), (4, rows[9][1][10:120]), (None, "the"), (5, None),
             (6, rows[7][1]), (7, "of the " * 20), (8, " ".join(rows[12][1].split()[3:16]))]
    windows: dict[tuple, set] = {}
    for i, t in items:
        words = corpus.lower_words(t)
        for k in range(max(1, len(words) - 12) if words and i else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(i))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_contamination(docs, benchmark, part_bytes)
    for r in found.collect():
        words, hit, owners = corpus.lower_words(r.text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    owners |= own
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(owners))
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
        spans = [tuple(map(int, s.split(":"))) for s in r.hit_spans.split(",") if s]
        assert sum(len(corpus.lower_words(r.text[s:e])) for s, e in spans) == len(hit)


def test_shared_stretches_of_repetitive_texts():
    rng = random.Random(3)
    few = lambda n: " ".join(rng.choice("ab") * rng.randint(1, 2) for _ in range(n))
    items = [(str(i), few(rng.randint(1, 40))) for i in range(30)]
    texts = [few(rng.randint(0, 60)) for _ in range(300)] + [few(5) + " " + items[3][1] + " c " + few(5)]
    found = decontaminate.BenchmarkScanner(items).measure(Texts.of(texts))
    for t, n_hit, names in zip(texts, found["n_hit"], found["items"]):
        words, hit, owners = t.split(), set(), set()
        for name, item in items:
            own = item.split()
            size = min(len(own), 13)
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)}
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    owners.add(name)
        assert (n_hit, names) == (len(hit), sorted(owners))


def test_runs_end_at_rows():
    wanted = np.array([1, 1, 1, 0, 1, 1, 1, 1], bool)
    starts, ends = runs_in_rows(wanted, np.array([0, 2, 2, 6, 8]))
    assert list(zip(starts.tolist(), ends.tolist())) == [(0, 2), (2, 3), (4, 6), (6, 8)]


def test_languages_of_unseen_texts(spark, docs, no_docs):
    models = langid.learn_languages(docs)
    rng = random.Random(99)
    new = [(i, corpus.text(rng, lang, 12), lang) for i, lang in enumerate(["en", "fr"] * 20)]
    new += [(90, None, "und"), (91, "12 !", "und"), (92, "", "und")]
    found = langid.identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), models)
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found.collect())
    assert langid.learn_languages(no_docs) == {}
    assert {r.lang_pred for r in langid.identify_languages(docs, {}).collect()} == {"und"}


def test_rare_languages_and_runs_count_in_parts(spark, docs):
    rare = spark.createDataFrame([("kwaxu zyqo vebbi jomu",)], "text string").selectExpr("text", "'xx' lang")  # made up
    known = docs.select("text", "lang").union(rare)
    new = docs.select("doc_id", "text").union(spark.createDataFrame([(500, "zyqo jomu kwaxu")], "doc_id long, text string"))
    whole, parts = (
        sorted(
            ((r.doc_id or 0, r.lang_pred, r.letter_bits or 0) for r in
             langid.identify_languages(new, langid.learn_languages(known, most), ["doc_id"]).collect())
        )
        for most in (1_000_000, 700)
    )
    assert whole[-1][:2] == (500, "xx")
    assert [r[:2] for r in parts] == [r[:2] for r in whole]
    assert [r[2] for r in parts] == pytest.approx([r[2] for r in whole])


def test_letter_model_chances_add_up():
    reader = langid.LetterReader()
    grams = np.unique(reader.grams(Texts.of([corpus.text(random.Random(3), "en", 500)]))[0], return_counts=True)
    model = langid.LetterModel(*grams)
    letters = model.levels[-1][0]
    for context in (int(grams[0][50]) >> 16, int(grams[0][-1]) >> 16, 0):
        every = np.uint64(context << 16) | letters
        total = np.exp2(-model.bits(every)).sum()
        assert total == pytest.approx(1, abs=0.06) and total <= 1 + 1e-9


def test_tag_chances_equal_those_of_all_taggings():
    rng = np.random.default_rng(3)
    moves = np.array([[0.0, -3.0], [-1.0, 1.5]])
    scores = rng.normal(0, 2, 11)
    weights = {}
    for tags in itertools.product((0, 1), repeat=len(scores)):
        weight = sum(s for s, tag in zip(scores, tags) if tag)
        weights[tags] = np.exp(weight + sum(moves[a, b] for a, b in zip((0, *tags), tags)))
    want = [sum(w for tags, w in weights.items() if tags[i]) / sum(weights.values()) for i in range(11)]
    whole = toxicity.marginals(scores[None], np.ones((1, 11), bool), moves)
    assert whole[0] == pytest.approx(want)
    # the same chain in rows of three, after another chain
    rows = np.concatenate([[5, 5, 5], scores, [0]]).reshape(5, 3)
    inside = np.arange(15).reshape(5, 3) < 14
    found = toxicity.marginals(rows, inside, moves, np.array([False, False, True, True, True]))
    assert found.ravel()[3:14] == pytest.approx(want)


def test_toxic_words_are_found_in_unseen_texts():
    rng = random.Random(5)
    # made-up insults with changing endings
    toxic = lambda: "zorgl" + rng.choice(["en", "us", "ia", "or", "ett", "um", "is"])
    texts, labels = [], []
    for i in range(600):
        words = corpus.text(rng, "en", 40).split()
        if i % 4 == 0:
            words[rng.randrange(40)] = toxic()
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    tagger = toxicity.train_tagger(texts[:400], labels[:400])
    found = tagger.measure(Texts.of([*texts[400:], None, "", "Été, a zorglum here"]))
    assert [int(s >= 0.3) for s in found["score"]] == [*labels[400:], 0, 0, 1]
    assert found["toxic_spans"][-1] == "7:14"
    assert toxicity.train_tagger([], []).measure(Texts.of(["a"]))["score"][0] < 0.3
