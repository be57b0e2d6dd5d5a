"""License phrases, benchmark windows and token counts against brute force, on texts made up for the tests."""

import random
import re

import pytest

from eventide.llm import decontaminate, licenses, token_counts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " ", "é", "\x00", "a" * 5000]


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def random_texts(words, n, longest, seed):
    draw = random.Random(seed)
    joints = [" ", "  ", "-", "\n", ". "]
    return ["".join(draw.choice(words) + draw.choice(joints) for _ in range(draw.randrange(longest))) for _ in range(n)]


def test_base_phrases_are_found_at_every_place(spark):
    texts = ODD + random_texts(["CC", "by", "general", "Public", "license", "all", "rights", "reserved", "accby", "é"], 400, 25, 1)
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, found long")
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for row in licenses.scan_licenses(docs).collect():
        words = words_of(texts[row.doc_id])
        want = sorted((i, label) for phrase, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase)
        assert (row.found, row.n_words, [(b.start, b.label) for b in row.license.base]) == (row.doc_id, len(words), want)
        assert {label for _, label in want} <= set(row.license.labels)


@pytest.mark.parametrize("items_a_pass", [3, 1000])
def test_benchmark_hits_equal_brute_force_in_one_pass_or_several(spark, monkeypatch, items_a_pass):
    monkeypatch.setattr(decontaminate, "ITEMS_A_PASS", items_a_pass)
    items = [None, "", "a b a", "a B-a", "é"] + random_texts("ab", 6, 9, 2)
    texts = ODD + random_texts("abc", 300, 30, 3) + ["a b a b a b " * 50]
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, hits_0 long")
    benchmark = spark.createDataFrame([(f"i{i}", text) for i, text in enumerate(items)], "item_id string, text string")
    size, got = 4, decontaminate.find_items(docs, benchmark, window=4).collect()
    assert len(got) == len(texts)
    for row in got:
        words, hit, found = words_of(texts[row.doc_id]), set(), set()
        for i, item in enumerate(items):
            pattern = words_of(item)
            n = min(size, len(pattern))
            for part in [pattern[k : k + n] for k in range(len(pattern) - n + 1)] if n else []:
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == part:
                        hit.update(range(at, at + n))
                        found.add(f"i{i}")
        assert (row.hits_0, row.n_words, row.hit_items) == (row.doc_id, len(words), sorted(found))
        assert [k for s in row.hit_spans for k in range(s.start, s.end)] == sorted(hit)


def test_token_counts_equal_greedy_splitting(spark):
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b" ab", b"abab", b"ba", b"bab", b" abc", b"cab", b"bb", "é".encode()]
    texts = ODD + random_texts(["a", "ab", "abab", "babc", "ccab", "é", "bbbab"], 300, 12, 4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known, longest = set(pieces), max(map(len, pieces))

    def tokens(word):
        n, at, data = 0, 0, b" " + word.encode()
        while at < len(data):
            at += next(k for k in range(longest, 0, -1) if data[at : at + k] in known and at + k <= len(data))
            n += 1
        return n

    for row in token_counts.count_tokens(docs, pieces).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        assert (row.n_words, row.n_tokens) == (len(words), sum(map(tokens, words))), texts[row.doc_id]
    empty = token_counts.count_tokens(docs.where("false"), pieces)
    assert empty.count() == 0 and empty.columns == ["doc_id", "text", "n_bytes", "n_words", "n_tokens"]
