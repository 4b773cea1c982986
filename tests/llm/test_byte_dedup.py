from collections import Counter

import numpy as np

from zonestats.llm import byte_dedup
from zonestats.llm.byte_dedup import remove_repeated_strings
from zonestats.llm.suffix_array import suffix_array


def brute_force(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = {k + d for k in range(len(t) - length + 1) if seen[t[k : k + length]] > 1 for d in range(length)}
        spans = sum(k - 1 not in gone for k in gone)
        out.append((i, len(t), len(gone), spans, bytes(b for k, b in enumerate(t) if k not in gone)))
    return sorted(out)


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(1)
    for size in range(1, 300):
        text = rng.integers(97, 98 + size % 4, size).astype(np.uint8)
        text = np.tile(text[: size // 4 + 1], 5)[:size] if size % 3 else text
        assert suffix_array(text).tolist() == sorted(range(size), key=lambda k: text[k:].tobytes())


def test_matches_brute_force(spark, copied_texts):
    rows = [*enumerate([*copied_texts, "z" * 700, "ab" * 150, copied_texts[25]])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, block int")
    for length in (200, 60):
        want = brute_force(rows, length)
        assert sorted(tuple(map(lambda x: bytes(x) if isinstance(x, bytearray) else x, r)) for r in remove_repeated_strings(docs, length).collect()) == want
        assert sum(r[2] for r in want) > 1000
    assert remove_repeated_strings(docs.limit(0)).count() == 0


def plain(rows):
    return sorted((*r[:4], bytes(r[4])) for r in rows)


def test_frequent_anchors_give_the_same_result(spark, copied_texts):
    rows = [*enumerate([*copied_texts, "z" * 700, "ab" * 150, copied_texts[25]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_force(rows, 60)
    for frequent in (1, 3):
        assert plain(remove_repeated_strings(docs, 60, frequent=frequent).collect()) == want


def test_a_common_line_in_different_surroundings_does_not_fill_one_shard(spark, monkeypatch):
    rng = np.random.default_rng(3)
    made_up = lambda n: rng.integers(97, 123, n).astype(np.uint8).tobytes().decode()
    line, after = made_up(150), made_up(80)
    rows = [(k, f"{made_up(250)}\n{line}\n{after if k % 200 == 0 else ''}{made_up(250)}") for k in range(800)]

    def bounded(text, length, sort=suffix_array):
        assert len(text) < 50_000
        return sort(text, length)

    monkeypatch.setattr(byte_dedup, "suffix_array", bounded)
    found = plain(remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == brute_force(rows, 200)
    assert sum(r[2] > 0 for r in found) == 4
