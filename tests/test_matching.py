import random

from pyspark.sql import functions as F

from zonestats.plans.matching import meeting_words, most_similar_names

SCHEMA = "words array<string>, uuid string"


def test_best_names_equal_brute_force(spark):
    """Made-up names of 1 to 40 words, many of them changed copies of a few."""
    rng = random.Random(5)
    stock = [[f"w{int(rng.paretovariate(0.4)) % 300}" for _ in range(rng.choice([1, 2, 4, 5, 7, 8, 9, 16, 40]))] for _ in range(30)]

    def names(n):
        out = set()
        for _ in range(n):
            name = list(rng.choice(stock))
            for _ in range(rng.randint(0, 1 + len(name) // 3)):
                name[rng.randrange(len(name))] = f"w{rng.randint(1, 300)}"
            out.add(tuple(sorted(set(name[rng.randint(0, len(name) // 3):]))))
        return sorted(out)

    wanted, listed = names(80), [(x, f"u{i:03d}") for i, x in enumerate(names(120))]
    expected = {}
    for w in wanted:
        found = [(-len({*w} & {*x}) / len({*w} | {*x}), u) for x, u in listed]
        found = [f for f in found if f[0] <= -0.5]
        if found:
            expected[w] = (min(found)[1], -min(found)[0])
    got = most_similar_names(spark.createDataFrame([(list(w),) for w in wanted], "words array<string>"), spark.createDataFrame([(list(x), u) for x, u in listed], SCHEMA))
    assert {tuple(r.words): (r.match_uuid, r.similarity) for r in got.collect()} == expected
    assert 20 < len(expected) < len(wanted)


def test_names_do_not_meet_under_words_that_most_have(spark):
    names = spark.createDataFrame([(f"n{i}", [f"brand{i}", f"kind{i}", str(i % 3), "oz"]) for i in range(60)], "id string, words array<string>")
    frequency = names.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("frequency"))
    met = meeting_words(names, names, frequency, 0.5).groupBy("word").count()
    assert met.agg(F.max("count")).first()[0] == 1
