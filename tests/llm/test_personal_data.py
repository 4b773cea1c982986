"""All addresses and numbers in these tests are made up."""

import hashlib
import random
import re

import pytest
from conftest import ODD_TEXTS
from pyspark.sql import functions as F

from zonestats.llm.personal_data import KINDS, Trees, boost, calibrate, find_personal_data, learn_selection, personal_data_digests, redacted, running

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, spans string, row int"


def luhn(digits):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    return kind == "email" or (14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15)


def brute_force(text):
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m[0]))


def card(rng):
    digits = "".join(rng.choices("0123456789", k=15))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def tuples(spans):
    return [(s.start, s.kind, s.end) for s in spans]


def test_running_sums_and_maxima(spark):
    rng = random.Random(1)
    rows = [([rng.randint(-9, 9) for _ in range(n)],) for n in (0, 1, 2, 3, 7, 8, 33)]
    df = spark.createDataFrame(rows, "v array<int>").select(
        "v", running(F.col("v"), lambda a, b: a + F.coalesce(b, F.lit(0))).alias("s"), running(F.col("v"), F.greatest).alias("m"))
    for r in df.collect():
        assert r.s == [sum(r.v[: k + 1]) for k in range(len(r.v))]
        assert r.m == [max(r.v[: k + 1]) for k in range(len(r.v))]


def test_strict_spans_match_plain_patterns(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "a@b.c%x@d.e 1.2.3.4.5.6.7.8 é漢😀 +1 (800) 555-0100 x", "a" * 200_000 + "@x.yz", "1" * 3000, "+" + "(" * 50_000, "x@y.z " * 3000]
    for _ in range(300):
        texts.append("".join(rng.choices(["@", ".", " ", "-", "+", "(", ")", "1", "23", "400", "0255", "ab", "é", "_", "%", "\n", card(rng), "a@b.cd", "10.0.0.1"], k=rng.randint(1, 40))))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)
    for r in find_personal_data(docs, Trees()).collect():
        assert tuples(r.strict) == tuples(r.spans) == brute_force(r.row.text), r.row.text


def test_very_long_texts(spark):
    texts = ["1" * 1_000_000, "x@y.z " * 20_000, "1.2.3." * 100_000]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)
    got = find_personal_data(docs, Trees()).select("row.doc_id", F.size("strict"), F.try_element_at("strict", F.lit(-1))["end"]).collect()
    assert sorted(map(tuple, got))[:2] == [(0, 0, None), (1, 20_000, 6 * 20_000 - 1)]


def test_numbers_next_to_each_other_are_added(spark):
    """Learned from numbers that stand alone; wrong checksums stay out."""
    rng = random.Random(3)
    number = lambda: "".join(rng.choices("0123456789", k=16))
    texts = [f"paid by {card(rng)} today" for _ in range(120)] + [f"order {n} sent" for n in (number() for _ in range(150)) if not luhn(n)]
    pair, wrong = f"see {card(rng)} {card(rng)} there", "see 1234567890123456 1234567890123457 there"
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate([*texts, pair, wrong])], SCHEMA)
    model = learn_selection(docs)
    assert set(model.thresholds) == {KINDS.index("card")}
    got = {r.text: r for r in find_personal_data(docs, model).select("row.text", "strict", "spans", redacted(F.col("row.text"), F.col("spans")).alias("out")).collect()}
    assert tuples(got[pair].spans) == [(4, 2, 20), (21, 2, 37)] and got[pair].strict == []
    assert got[pair].out == "see <card> <card> there"
    assert got[wrong].spans == [] and got[wrong].out == wrong
    assert all(got[t].strict == got[t].spans for t in texts)


def test_trees_learn_an_interaction():
    cells = [((k, a, b) + (0,) * 8, 50 * (a != b), 50 * (a == b)) for k in range(2) for a in range(2) for b in range(2)]
    cells = [(x, yes + x[1], no) for x, yes, no in cells]
    model = boost(cells)
    assert all((model.score(x) > 0) == (yes > no) for x, yes, no in cells)
    calibrate(model, cells, 0.9, 10)
    assert set(model.thresholds) == {0, 1}
    assert boost([]).trees == [] and boost([(cells[0][0], 0, 9)]).trees == []


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_empty_tables(spark, rows):
    got = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.spans for r in got] == [[]] * len(rows)


def test_corpus_digests(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = personal_data_digests(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = brute_force(texts[r.doc_id])
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in spans) for k in range(4)]
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))
