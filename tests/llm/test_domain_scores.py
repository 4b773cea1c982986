import math
import random
from collections import Counter

import numpy as np
import pytest
from conftest import ODD_TEXTS

from zonestats.llm.domain_scores import SHARED_WEIGHT, _packed, _unpacked, score_domain


def test_matches_direct_counts_and_ranks_the_target_lower(spark):
    """Made-up texts over the same words, with other habits of order in the target."""
    rng = random.Random(4)
    rows = []
    for k in range(120):
        step, w = (1 if k % 2 else 7), [rng.randrange(40)]
        while len(w) < 60:
            w.append((w[-1] + step) % 40 if rng.random() < 0.8 else rng.randrange(40))
        rows.append((k, " ".join(f"w{x}" for x in w)))
    rows += [(200 + k, t) for k, t in enumerate(ODD_TEXTS)] + [(None, "w1 w2")]
    target = {k for k in range(120) if k % 2 and k < 80}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, bucket string")
    got = {r.doc_id: r for r in score_domain(docs, spark.createDataFrame([(k,) for k in [*target, 1]] + [(None,)], "doc_id long")).collect()}
    assert len(got) == len(rows)
    split = lambda t: (t or "").lower().translate({11: " ", 12: " "}).split()
    n = sum(len(split(t)) for _, t in rows)
    count = {kind: Counter(x for k, t in rows if kind == "all" or k in target for w in [split(t)] for x in [*w, *zip(w, w[1:])]) for kind in ("all", "target")}
    for k, text in rows:
        w = split(text)
        if len(w) < 2:
            assert got[k].difference is None
            continue
        for kind, value in (("all", got[k].background_loss), ("target", got[k].target_loss)):
            own = kind == "all" or k in target
            loss = [-math.log((count[kind][a, b] - own + SHARED_WEIGHT * count["all"][b] / n) / (count[kind][a] - own + SHARED_WEIGHT)) for a, b in zip(w, w[1:])]
            assert value == pytest.approx(sum(loss) / len(loss), rel=1e-4)
    held = [k for k in range(80, 120)]
    assert max(got[k].difference for k in held if k % 2) < min(got[k].difference for k in held if not k % 2)
    assert score_domain(docs.limit(0), docs.select("doc_id")).count() == 0


def test_totals_beyond_32_bits():
    for counts in ([], [0, 3, 3], [1, 1 << 32, 5_000_000_000_000]):
        assert _unpacked(_packed(np.array(counts, float)), len(counts)).tolist() == counts
