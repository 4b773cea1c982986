import os
import random

import numpy as np
import pyarrow as pa
from conftest import ODD_TEXTS

from zonestats.llm.decontamination import find_benchmark_items, slices, tiles


def test_tiles_prefer_long_matches():
    a, b = "x a b c d e f y c d e f g h".split(), "a b c d e f g h".split()
    seeds = [(i, j) for i in range(len(a) - 1) for j in range(len(b) - 1) if a[i : i + 2] == b[j : j + 2]]
    assert sorted(tiles(*np.array(seeds).T, 2)) == [(1, 0, 6), (12, 6, 2)]


def test_finds_whole_reordered_and_cut_items(spark):
    """Made-up benchmark items, planted whole, with their halves swapped, and by a third."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    items = [[word() for _ in range(30)] for _ in range(12)]
    filler = lambda: [word() for _ in range(50)]
    texts, want = [], set()
    for k, item in enumerate(items):
        for plant in (item, item[15:] + ["x"] + item[:15], [w.upper() + "," for w in item]):
            want.add((len(texts), k))
            texts.append(" ".join([*filler(), *plant, *filler()]))
        texts += [" ".join([*filler(), *item[:10], *filler()]), " ".join(filler())]
    texts += ODD_TEXTS
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, item_id int")
    rows = [(k, " ".join(item)) for k, item in enumerate(items)] + [(90, None), (91, ""), (92, "one two"), (None, "a b c d e f")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    got = find_benchmark_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert all(r.covered == 1 for r in got)
    assert find_benchmark_items(docs.limit(0), benchmark).count() == find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark, monkeypatch):
    """Made-up items: short ones match as a whole only, unspaced text by its characters, in one pass or many."""
    items = [(1, "Blue whales sing"), (2, "blue whales"), (3, "blue"), (4, "東京は日本の首都です。"), (5, "Blue, whales sing"), (6, "鯨")]
    texts = ["Do blue whales sing? Blue whales sing.", "blue and whales sing", "彼は東京は日本の首都ですと言った", "日本の山", None, "鯨 blue"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = [(0, 1), (0, 2), (0, 5), (2, 4)]
    found = lambda: sorted((r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect())
    assert found() == want
    monkeypatch.setattr("zonestats.llm.decontamination.PASS_BYTES", 30)
    assert found() == want


def test_texts_are_read_in_parts_of_bounded_size():
    texts = ["é" * 30, None, "", "b" * 10, "c" * 200, "d", None]
    parts = list(slices(pa.array(texts), 60))
    assert [low for low, _ in parts] == [0, 1, 5]
    assert [x for _, part in parts for x in part] == texts
    assert list(slices(pa.array([], pa.string()), 60)) == []
