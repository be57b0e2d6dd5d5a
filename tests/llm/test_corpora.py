"""Corpus operators on small rows made up for the tests, against brute force or held-out accuracy."""

import math
import random
import re
from collections import Counter

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import decontaminate, embedding_links, language, language_model, licenses, mixing, near_duplicates, quality, repeated_passages, token_counts
from eventide.llm.words import Words, windows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score double, there int"


def sentence(seed: int, n: int) -> str:
    """Invented words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") for _ in range(3)) for _ in range(n))


PASSAGE = sentence(1, 60)
BASE = sentence(2, 300)
TEXTS = [
    (1, BASE), (2, BASE), (2, BASE), (3, BASE.replace(BASE.split()[100], "other")), (4, None), (5, ""), (6, "?! 12"), (7, "ça"),
    (8, f"{sentence(3, 80)} {PASSAGE} {sentence(4, 30)}"), (9, f"{sentence(5, 10)}\n{PASSAGE}. {sentence(6, 90)}"), (10, sentence(7, 20_000)), (None, sentence(8, 40)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", None if n % 4 == 3 else f"s{n % 4}", len(t or ""), "own", 1.5, n) for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def test_near_duplicates_link_copies_and_survive_odd_rows(spark, docs):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {(i, c) for i, _, c in got} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 9), (10, 10), (None, None)}
    assert {i: n for i, n, _ in got}[4] == 0
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_name_the_earlier_document(spark, docs):
    got = {r.doc_id: r.passages for r in repeated_passages.repeated_passages(docs).collect()}
    assert [(p.start, p.end, p.sources) for p in got[9]] == [(10, 70, [8])]
    assert 8 not in got
    assert got[2][0].end == 300
    left = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs).collect()}
    assert PASSAGE in left[8]
    assert left[9].split() == f"{sentence(5, 10)} {sentence(6, 90)}".split()


def repeats(texts: dict[int, str], least: int = 50) -> dict[int, set[int]]:
    """By brute force: the words of each text that lie in ``least`` words which stand further up."""
    seen, found = set(), {}
    for i, text in sorted(texts.items()):
        words = text.split()
        for at in range(len(words) - least + 1):
            stretch = tuple(words[at : at + least])
            if stretch in seen:
                found.setdefault(i, set()).update(range(at, at + least))
            seen.add(stretch)
    return found


def listed(spark, texts: dict[int, str]) -> dict[int, set[int]]:
    rows = repeated_passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    return {r.doc_id: {w for p in r.passages for w in range(p.start, p.end)} for r in rows}


def test_passages_that_end_in_a_frequent_line_are_found(spark):
    line, texts = sentence(100, 18), {}
    for n in range(60):
        own = sentence(200 + n, 42)
        texts[n], texts[100 + n] = (f"{sentence(300 + n + more, 30)} {own} {line} {sentence(400 + n + more, 30)}" for more in (0, 500))
    assert listed(spark, texts) == repeats(texts) == {100 + n: set(range(30, 90)) for n in range(60)}


def marked_line() -> str:
    """Eight words whose hash is so low that they are the start of nearly every passage that holds them."""
    words = Words(pa.array([sentence(1100, 20_000)]))
    at = int(np.argmin(windows(words.hashes(), repeated_passages.SEED)))
    return " ".join(sentence(1100, 20_000).split()[at : at + repeated_passages.SEED])


def test_passages_do_not_depend_on_the_batch_size(spark):
    line = marked_line()
    texts = {n: f"{sentence(800 + n, 3)} {sentence(850 + n // 2, 21)} {line} {sentence(900 + n // 2, 21)} {sentence(1000 + n, 3)}" for n in range(40)}
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
        assert listed(spark, texts) == repeats(texts) == {n: set(range(3, 53)) for n in range(1, 40, 2)}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)


def test_passages_that_begin_between_two_equal_lines_are_found(spark):
    line, texts = marked_line(), {}
    for n in range(20):
        shared = f"{sentence(1200 + n, 20)} {line} {sentence(1300 + n, 24)}"
        texts[n], texts[100 + n] = f"{sentence(1400 + n, 60)} {line} {shared} {sentence(1500 + n, 60)}", f"{sentence(1600 + n, 60)} {shared} {sentence(1700 + n, 60)}"
    assert listed(spark, texts) == repeats(texts) == {100 + n: set(range(60, 112)) for n in range(20)}


def test_benchmark_windows_mark_their_words(spark, docs):
    words = PASSAGE.upper().split()
    items = spark.createDataFrame([(7, " ".join(words[5:17])), (8, "ÇA?"), (9, None), (10, "ça")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_items(docs, items).collect()}
    assert [(s.start, s.end) for s in got[9].hit_spans] == [(15, 27)]
    assert got[9].hit_items == ["7"]
    assert got[7].hit_items == ["10"]
    assert got[4].n_words == 0
    assert {r.doc_id for r in decontaminate.clean_documents(docs, items).collect()} == {1, 2, 3, 4, 5, 6, 10, None}


def test_languages_are_told_apart(spark):
    kinds = {"aa": "bdfgk", "bb": "lmnpr"}
    rows = []
    for n in range(60):
        kind, pick = ("aa", "bb")[n % 2], random.Random(n)
        rows.append((n, " ".join("".join(pick.choice(kinds[kind]) + pick.choice("aeiou") for _ in range(3)) for _ in range(40)), kind))
    docs = spark.createDataFrame([*rows, (97, None, None), (98, "12 !", "aa"), (99, "", "bb")], "doc_id long, text string, lang string")
    samples = language.learn_languages(docs.where("doc_id < 40"))
    got = {r.doc_id: r for r in language.identify_languages(docs, samples).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert {got[i].lang_pred for i in (97, 98, 99)} == {"und"}
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}


def test_copies_of_a_text_take_one_place_in_the_language_sample(spark):
    rows = [(sentence(n, 10), "aa") for n in range(20)]
    copied = spark.createDataFrame(rows * 30, "text string, lang string")
    assert language.learn_languages(copied, texts=15)["aa"].count(b"\n") == 14


def test_unlabelled_documents_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None), (4, "ça", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.documents_in_a_language(docs).collect()} == {1, 4}


def test_quality_tells_junk_from_prose():
    good = [(f"{sentence(n, 60)}.", 1) for n in range(60)]
    junk = [(" ".join(f"{w.upper()}!!" for w in sentence(n + 900, 60).split()), 0) for n in range(60)]
    model = quality.learn_quality([*good[:40], *junk[:40]])
    import numpy as np

    texts = [t.encode() for t, _ in [*good[40:], *junk[40:]]]
    scores = model.scores(np.concatenate([[0], np.cumsum([len(t) for t in texts])]), np.frombuffer(b"".join(texts), np.uint8))
    assert (scores[:20] > 0.7).all()
    assert (scores[20:] < 0.3).all()
    assert 0 < quality.learn_quality([]).intercept + 1 < 2


def test_token_counts_take_the_longest_piece(spark, docs):
    pieces = [b" ba", b"ba", b" bad", b"ded", b"da"]
    table = spark.createDataFrame([("badeda bada",), (None,), ("",)], "text string")
    assert [r.n_tokens for r in token_counts.count_tokens(table, pieces).collect()] == [2 + 1 + 1 + 1, 0, 0]


def test_model_probabilities_and_unigrams(spark, docs):
    got = language_model.score_texts(docs.withColumn("train", F.lit(True)), "train").collect()
    tokens = Counter(w for _, t in TEXTS for w in [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None])
    assert {r.train_tokens for r in got} == {sum(tokens.values())}
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in got)
    assert {r.doc_id: r.n_tokens for r in got}[4] == 1


@pytest.mark.parametrize(("frequent", "counted"), [(1_500_000, 3_000_000), (40, 100)])
def test_model_follows_the_running_text(spark, monkeypatch, frequent, counted):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "COUNTED", counted)
    texts = [(n, sentence(n % 3, 12), n < 6) for n in range(7)] + [(7, " ".join(sorted(sentence(0, 12).split())), False), (8, "Zq  bada", False), (9, None, False)]
    got = {r.i: r.score for r in language_model.score_texts(spark.createDataFrame(texts, "i int, text string, train boolean"), "train").collect()}
    depth, seen = language_model.DEPTH, {}

    def steps(text):
        run = "\n" * depth + "".join(f"{w} " for w in (text or "").lower().split()) + "\n"
        return [(run[at - depth : at], run[at]) for at in range(depth, len(run))]

    for context, byte in (step for _, text, train in texts if train for step in steps(text)):
        for k in range(depth + 1):
            seen.setdefault(context[k:], Counter())[byte] += 1

    def chance(context, byte):
        p, out = 1.0, set()
        for k in range(depth + 1):
            fresh = {b: n for b, n in seen.get(context[k:], {}).items() if b not in out}
            weight = sum(fresh.values()) + len(fresh)
            if byte in fresh:
                return p * fresh[byte] / weight
            p, out = p * (len(fresh) / weight if weight else 1), out | set(fresh)
        return p / (256 - len(out))

    assert got == {i: pytest.approx(sum(math.log10(chance(*step)) for step in steps(text))) for i, text, _ in texts}
    assert got[7] < got[0]


def test_base_score_counts_tokens_alike_when_few_are_held(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 3)
    texts = [(1, "a b a", True), (2, "A c", True), (3, "a z", False), (4, None, False)]
    got = {r.i: r for r in language_model.score_texts(spark.createDataFrame(texts, "i int, text string, train boolean"), "train").collect()}
    seen = Counter(["a", "b", "a", None, "a", "c", None])
    for i, text, _ in texts:
        tokens = [*(text or "").lower().split(), None]
        assert got[i].base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (7 + 4 + 1)) for t in tokens))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(t in seen for t in tokens), 7)


def test_license_rules_let_the_longer_signature_stand(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "x CC BY-NC 4.0 y cc by", None, "", "the general public license"]
    got = [r.license for r in licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)).collect()]
    assert got[0].labels == ["apache-2.0"]
    assert [b.start for b in got[1].base] == [1, 7]
    assert got[2].labels == got[3].labels == []
    assert got[4].labels == ["gpl"]
    roots = re.compile("|".join(map(re.escape, licenses.ROOTS)))
    assert all(roots.search(e.replace("(?<= )(?:", " ")) for *_, e in licenses.signature_rules())


def test_mix_meets_targets_and_copies_at_most_three_times(spark, docs):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 5).alias("source"), F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"))
    got = mixing.plan_mix(rows, block_words=2000, shard_words=10_000).select("source", "mix.*").withColumn("taken", F.col("size") * F.size("shards"))
    for r in got.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max(F.size("shards")).alias("most")).collect():
        assert abs(r.taken - r.target) <= 40
        assert r.most <= 3
    assert got.agg(F.count("*")).first()[0] == 3000
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_vector_links_match_brute_force(spark):
    import numpy as np

    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + pick.normal(size=16) * 0.35).tolist()) for i in range(400)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, []), (904, [None] * 16)]
    got = {r.id: r.n_links for r in embedding_links.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = ((x @ x.T) >= 0.9).sum(1) - 1
    assert [got[i] for i in range(400)] == want.tolist()
    assert all(got[i] == 0 for i, _ in odd)


def test_vector_links_of_many_blocks_store_each_vector_once(spark, monkeypatch):
    import numpy as np

    def stored():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()))

    pick = np.random.default_rng(5)
    x = pick.normal(size=(3000, 64)).astype("f4")
    x[:600] = x[:6].repeat(100, 0) + pick.normal(size=(600, 64)) * 0.3
    x[600:900] = x[600]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>").checkpoint()
    monkeypatch.setattr(embedding_links, "BLOCK", 150)
    before = stored()
    got = sorted(embedding_links.near_vectors(vectors).collect())
    assert stored() - before < 4 * x.nbytes
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(3000)
    while (group != (least := np.where(near, group, 3000).min(1))).any():
        group = least
    assert [tuple(r) for r in got] == list(zip(range(3000), (near.sum(1) - 1).tolist(), group.tolist()))


def test_pipeline_stages_keep_columns(spark, docs, tmp_path):
    docs.limit(0).select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns, name
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 7, 8, 9, 10]
