import random
import re
from collections import Counter

from zonestats.llm.quality_rules import judge_quality, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {k + d for k, w in enumerate(windows) if seen[w] > 1 for d in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_brute_force(spark, copied_texts):
    texts = [*copied_texts, "a b c d e f g h a b c d e f g h a b c", "# x\n# x\n\n \n|*<>$%& é🙂\n# x", "z " * 50]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, words string")
    got = text_statistics(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r)[1:] == brute_force(texts[r.doc_id]), texts[r.doc_id]


def test_rules_separate_held_out_documents(spark):
    """Made-up clean texts, symbol junk and shouted texts; a third of them has labels."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    rows = []
    for k in range(600):
        words = [word() for _ in range(rng.randint(30, 90))]
        kind = k % 4
        words = [w + "#*" for w in words] if kind == 1 else [w.upper() for w in words] if kind == 2 else words
        rows.append((k, " ".join(words), kind))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (601, "")], "doc_id long, text string")
    labels = [(k, 0 if kind in (1, 2) else 1) for k, _, kind in rows if k % 3 == 0] + [(None, 1), (5, None), (0, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels).select("row.doc_id", "kept").collect()}
    assert kept.pop(None) is False and kept.pop(601) is False
    wrong = [k for k, _, kind in rows if kept[k] != (kind in (0, 3))]
    assert len(wrong) <= 6
    everything = judge_quality(docs, labels.limit(0)).where("NOT base_failed AND NOT kept").count()
    assert everything == 0
    assert judge_quality(docs.limit(0), labels).count() == 0
