import re

from zonestats.llm.passage_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    first = {}
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, w in words:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {k + d for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for d in range(window)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def test_matches_brute_force(spark, copied_texts):
    rows = [(i * 3 - 40, t) for i, t in enumerate(copied_texts)]
    rows += rows[10:13]  # repeated rows count as one document
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, block int, keys int")
    for window in (13, 7):
        got = remove_repeated_passages(docs, window)
        assert got.columns == ["doc_id", "n_words", "n_removed", "kept_text"]
        want = brute_force(rows, window)
        assert sorted(map(tuple, got.collect())) == want
        assert sum(r[2] for r in want) > 100


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(20)))
    got = remove_repeated_passages(spark.createDataFrame([(None, text), (5, text)], schema)).collect()
    assert {(r.doc_id, r.n_removed) for r in got} == {(None, 20), (5, 0)}
