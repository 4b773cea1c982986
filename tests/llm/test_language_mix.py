import numpy as np
import pyarrow as pa

from conftest import ODD_TEXTS
from pyspark.sql import functions as F

from zonestats.llm import language_mix
from zonestats.llm.blocks import Texts
from zonestats.llm.corpus import read_corpus_table
from zonestats.llm.language_mix import CELLS, _word_likelihoods, document_languages, identify_languages, learn_language_model


def test_held_out_accuracy(spark, mid_dir):
    truth = read_corpus_table(spark, mid_dir, "documents").select("doc_id", "lang", "text")
    rows = document_languages(spark, mid_dir).join(truth, "doc_id").where("held_out AND length(text) > 40")
    right, n = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_mixtures_and_odd_texts(spark):
    """Two made-up languages with letters of their own."""
    a, b = "kamo tuki rano miku tako ", "zeff wex dreg werd xeff "
    docs = spark.createDataFrame([(a * 9, "aa"), (b * 9, "bb"), (None, "aa"), (a, None), ("", "cc")], "text string, lang string")
    model = learn_language_model(docs)
    assert model[0] == ["aa", "bb"]
    texts = [a * 4, b * 4, a * 8 + b * 4, *ODD_TEXTS, "123 -- 4"]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in identify_languages(rows, model).collect()}
    assert len(got) == len(texts)
    assert (got[0].languages, got[1].languages, got[2].languages) == (["aa"], ["bb"], ["aa", "bb"])
    assert 0.6 < got[2].score < 0.72
    assert [got[k].lang_pred for k in (3, 4, 5, len(texts) - 1)] == ["und"] * 4
    assert identify_languages(rows.limit(0), model).count() == 0
    assert {r.lang_pred for r in identify_languages(rows, learn_language_model(docs.limit(0))).collect()} == {"und"}


def test_a_text_in_five_languages_names_them_all(spark):
    """Made-up languages with letters of their own."""
    words = {"aa": "kamo mako ", "bb": "zeff fezz ", "cc": "wurb burw ", "dd": "linh hinl ", "ee": "pyst tysp "}
    model = learn_language_model(spark.createDataFrame([(w * 9, name) for name, w in words.items()], "text string, lang string"))
    docs = spark.createDataFrame([(1, "".join(w * 10 for w in words.values())), (2, words["cc"] * 10)], "doc_id long, text string")
    mixed, single = sorted(identify_languages(docs, model).collect())
    assert sorted(mixed.languages) == list(words) and 0.15 < mixed.score < 0.25
    assert single.languages == ["cc"]


def test_neighbouring_texts_take_no_part(spark, small_dir):
    """A model of random probabilities shows any byte that a text shares with the next one."""
    rng = np.random.default_rng(1)
    model = ["aa", "bb", "cc"], np.log(rng.random((CELLS, 3))).astype(np.float32)
    texts = [t for r in read_corpus_table(spark, small_dir, "documents").select("text").limit(60).collect() for t in (r.text or "").split(" ")[:4]]
    rows = spark.createDataFrame(list(enumerate([*texts, *ODD_TEXTS])), "doc_id long, text string")
    together = sorted(map(tuple, identify_languages(rows.coalesce(1), model).collect()))
    apart = sorted(map(tuple, identify_languages(rows.repartition(150), model).collect()))
    turned = sorted(map(tuple, identify_languages(rows.orderBy(F.desc("text")).coalesce(1), model).collect()))
    assert together == apart == turned


def brute_force_likelihoods(text, table):
    data = b"\n" + text.lower().encode() + b"\n"
    cell = lambda k: ((data[k - 1] << 16 | data[k] << 8 | data[k + 1]) * 2654435761 & 0xFFFFFFFF) >> 16
    out, k = [], 1
    while k < len(data):
        n = k
        while data[n : n + 1].strip():
            n += 1
        if n > k:
            out.append(sum(table[cell(i)] for i in range(k, n)))
        k = n + 1
    return np.array(out)


def test_word_likelihoods_in_slices(monkeypatch):
    monkeypatch.setattr(language_mix, "SLICE_BYTES", 16)
    table = np.random.default_rng(2).random((CELLS, 3)).astype(np.float32)
    for text in ("a", "one two  three", "x" * 100 + " y " + "z" * 33, "é ß 漢字     end", "several words that fill more than one slice of bytes "):
        texts = Texts(pa.chunked_array([[text]])).split()
        assert np.allclose(_word_likelihoods(texts, table), brute_force_likelihoods(text, table), atol=1e-3)
