from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from zonestats.llm.bpe import decode_texts, read_vocabulary
from zonestats.llm.corpus import read_corpus_table


def test_every_stage_takes_effect(spark, mid_dir):
    docs = read_corpus_table(spark, mid_dir, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, mid_dir), name.replace(" ", "-"))
        counts.append(docs.count())
        assert docs.columns == ([*columns, "row_id"] if name != "token ids" else ["doc_id", "n_tokens", "ids"])
    assert counts[0] > counts[1] > counts[3] > counts[4] == counts[5] > 0.5 * counts[0]
    assert docs.select("doc_id").distinct().count() == counts[5]


def test_rows_without_an_id_or_with_the_same_are_documents_of_their_own(spark, mid_dir):
    good = read_corpus_table(spark, mid_dir, "labels").where("quality = 1").select("doc_id").distinct()
    texts = [r.text for r in read_corpus_table(spark, mid_dir, "documents").join(good, "doc_id").orderBy("doc_id").limit(6).collect()]
    item = read_corpus_table(spark, mid_dir, "benchmark").orderBy("item_id").first().text
    # made-up ids: two rows have none, two share one, one row comes twice, and a benchmark item hides in a row without an id
    rows = [(None, texts[0]), (None, texts[1]), (-5, texts[2]), (-5, texts[3]), (-4, texts[4]), (-4, texts[4]), (None, f"{texts[5]}\n{item}")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, mid_dir), name.replace(" ", "-"))
    found = Counter((r.doc_id, r.text) for r in decode_texts(docs, read_vocabulary()).collect())
    assert found == Counter(rows[:5])


def test_extra_columns_and_empty_tables(spark, mid_dir):
    """Columns with names that the stages could use themselves come through all but the last stage."""
    docs = read_corpus_table(spark, mid_dir, "documents").limit(40)
    extra = {name: F.lit(k) for k, name in enumerate(("left", "digest", "place", "row", "own_id", "kept", "n_words"))}
    for rows in (docs.withColumns(extra), docs.withColumns(extra).limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = corpus_pipeline.stored(stage(spark, rows, mid_dir), name.replace(" ", "-"))
            assert rows.columns == [*docs.columns, *extra, "row_id"]
            assert all(tuple(r) == tuple(range(len(extra))) for r in rows.select(*extra).collect())
    assert corpus_pipeline.STAGES[-1][1](spark, rows, mid_dir).count() == 0
