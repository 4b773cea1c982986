import random
import re

from conftest import ODD_TEXTS

from zonestats.llm.near_duplicates import WIDTH, _distinct_sets, near_duplicate_groups
from zonestats.llm.similar_sets import by_document, shingle_records

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return {i: (len(s), root(i)) for i, s in sets}


def test_matches_brute_force(spark):
    """Made-up texts in families of copies with a few changed words, and chains of small changes."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeA", k=rng.randint(1, 5)))
    texts = [*ODD_TEXTS, "One", "a b", "A B", "a  b"]
    for size in (6, 12, 20, 24, 30, 60, 120, 200):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for _ in range(12):
                texts.append(" ".join(base))
                if rng.random() < 0.8:
                    base = list(base) if rng.random() < 0.5 else base
                    for _ in range(rng.randint(1, max(1, size // 40))):
                        base[rng.randrange(size)] = word()
    rng.shuffle(texts)
    rows = [(k * 7 - 100, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 3, "x") for i, t in rows], "doc_id long, text string, part int, id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    want = brute_force(rows)
    assert got == want
    assert 40 < len({c for _, c in want.values()}) < 200


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (4, "A b c"), (None, "z"), (5, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 1, 4), (4, 1, 4), (None, 1, None), (5, 0, 5)]))


def test_large_families_near_the_threshold(spark):
    """Made-up variants of a few texts, about 80 % like each other: many link with few others, some with none."""
    rng = random.Random(11)
    rows = []
    for family in range(3):
        base = [f"w{family}x{k}" for k in range(100)]
        for _ in range(90):
            text = list(base)
            for k in rng.sample(range(100), rng.choice([1, 2, 2, 3, 3, 4])):
                text[k] = f"new{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(text)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = brute_force(rows)
    assert got == want
    assert 3 < len({c for _, c in want.values()}) < 200


def test_shingles_stay_with_the_records(spark):
    """Made-up copies: finding the first of them moves no shingles, and one record stands for each set."""
    rows = [(k, " ".join(f"w{k % 3}x{j}" for j in range(30 + k % 2))) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = _distinct_sets(shingle_records(docs, by_document, 80, width=WIDTH))
    assert "shingles" not in sets.columns
    assert sorted((r.own.doc_id, r.n) for r in sets.collect()) == [(k, 26 + k % 2) for k in range(6)]
