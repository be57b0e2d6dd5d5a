"""Near-duplicate groups against brute force; all texts are made up for the test."""

import random

import pytest

from eventide.llm.near_duplicates import near_duplicates


def brute_force(texts, words, percent):
    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (3, 90)])
def test_groups_equal_brute_force(spark, words, percent):
    draw = random.Random(words)
    vocabulary = [a + b for a in "bdfgklmn" for b in ("a", "e", "i", "oo")]
    bases = [[draw.choice(vocabulary) for _ in range(n)] for n in (150, 90, 60, 40, 4)]
    common = [draw.choice(vocabulary) for _ in range(30)]
    texts = {}
    for i in range(160):
        text = list(bases[i % 5]) + (common if i % 3 == 0 else [])
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            text[draw.randrange(len(text))] = draw.choice(vocabulary)
        texts[i * 7 % 163] = " ".join(text)
    texts |= {200: None, 201: "", 202: " \n", 203: "One", 204: "one"}
    rows = [(i, t, "a", 1, "g") for i, t in texts.items()]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, set_key string, n_set int, `group` string"), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts, words, percent)
    assert {(r.set_key, r.n_set, r["group"]) for r in got} == {("a", 1, "g")}
