"""Personal data in texts: strict patterns, and boosted trees for what they miss.

Strict patterns find email addresses, IP addresses, card and phone numbers.
They take the longest run that fits and drop it when its digits don't add up,
so a number is missed when it stands next to another one. Looser patterns
propose such spans again, many of them overlapping. Boosted trees score each
proposal by its format and context, having learned from the proposals that the
strict patterns confirm, and a threshold per kind, set on documents held out
from learning, selects the ones to add.

Everything that reads texts is a built-in Spark expression. The driver learns
from counts of equal feature values.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus_table

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the tests on what stands before a match keep the search
# linear; \G lets a match begin where the last one ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Proposals: kind and pattern.
LOOSE = [
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++"),
    ("ip", r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}+(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{14,19}+(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"),
    ("phone", r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])"),
    ("phone", r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
]

#: Words that announce each kind.
CUES = ("mail|contact|write", "ip|host|server|address", "card|visa|pay|credit", "phone|tel|call|fax|mobile")

FEATURES = ("kind", "digits", "marks", "groups", "checksum", "parts", "plus", "length", "cue", "before", "after")

#: Characters kept before and after a proposal.
CONTEXT = 24


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Merge every element of an array with all before it; ``merge`` gets a null where there is none.

    Spans of doubling length are merged, which takes n log n steps.
    """
    steps = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda s: s < F.size(values))
    return F.aggregate(steps, values, lambda done, s: F.transform(done, lambda v, i: merge(v, F.get(done, i - s))))


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as (start, end, value, before, after), counted in code points; null if there are none."""

    def place(found: Column, gaps: Column) -> Column:
        begins = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.coalesce(F.length(F.get(found, i - 1)), F.lit(0)))
        begins = running(begins, lambda a, b: a + F.coalesce(b, F.lit(0)))
        return _let(begins, lambda starts: F.transform(found, lambda m, i: F.struct(
            F.get(starts, i).alias("start"), (F.get(starts, i) + F.length(m)).alias("end"), m.alias("value"),
            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _let(found, lambda found: F.when(F.size(found) > 0, _let(F.split(text, pattern, -1), lambda gaps: place(found, gaps))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def has_checksum(digits: Column) -> Column:
    """The Luhn test: from the right, every second digit counts double, less 9 if that exceeds 9."""
    digit = lambda i: F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
    term = lambda i: F.when(i % 2 == 0, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + term(i)) % 10 == 0


def has_byte_parts(value: Column) -> Column:
    """No number between the dots exceeds 255."""
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$))+$")


VALID = {
    "email": lambda v: F.lit(True),
    "ip": has_byte_parts,
    "card": lambda v: _let(_digits(v), lambda d: (F.length(d) <= 19) & has_checksum(d)),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def _features(kind: int, m: Column) -> Column:
    """Format and context of a proposal as small integers."""
    digits, value = _digits(m["value"]), m["value"]
    side = lambda c: F.when(c == "", 0).when(c.rlike(r"\s"), 1).when(c.rlike("[0-9]"), 2).when(c.rlike(r"\p{L}"), 3).otherwise(4)
    whole = lambda c: c.cast("int")
    return F.struct(*(c.alias(name) for name, c in zip(FEATURES, (
        F.lit(kind),
        F.least(F.length(digits), F.lit(20)),
        F.least(F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")), F.lit(8)),
        F.least(F.regexp_count(value, F.lit("[0-9]+")), F.lit(6)),
        whole(_let(F.right(F.concat(F.lit("0"), digits), F.lit(20)), has_checksum)),
        whole(has_byte_parts(value)),
        whole(value.startswith("+")),
        F.least((F.length(value) / 4).cast("int"), F.lit(12)),
        whole(m["before"].rlike(rf"(?i)\b(?:{CUES[kind]})")),
        side(F.right(m["before"], F.lit(1))),
        side(m["after"]),
    ), strict=True)))


def _fenced(df: DataFrame, *columns: Column) -> DataFrame:
    """The row and new columns; as generated ones they are computed once, however often later steps use them."""
    return df.select("row", F.inline(F.array(F.struct(*columns))))


def spans_and_proposals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each document's strict ``spans`` (start, kind, end) in order, and its ``proposals``.

    The input row comes back as the struct ``row``, so no input column can
    clash. A proposal has its place and features, and says whether it is
    ``confirmed`` (equal to a strict span of its kind) or ``touched`` (shares
    characters with any strict span). Equal proposals count once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    place = lambda m, kind, loose: (m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind"), F.lit(loose).alias("loose"))
    none = F.struct(*(F.lit(0).alias(name) for name in FEATURES))

    def strict_matches(kind: int) -> Column:
        valid = F.filter(matches(text, STRICT[KINDS[kind]]), lambda m: VALID[KINDS[kind]](m["value"]))
        return F.transform(valid, lambda m: F.struct(*place(m, kind, False), none.alias("x")))

    def loose_matches(kind: int, pattern: str) -> Column:
        return F.transform(matches(text, pattern), lambda m: F.struct(*place(m, kind, True), _features(kind, m).alias("x")))

    found = [*map(strict_matches, range(len(KINDS))), *(loose_matches(KINDS.index(kind), pattern) for kind, pattern in LOOSE)]
    found = _fenced(rows, F.sort_array(F.flatten(F.array_compact(F.array(*found)))).alias("found"))

    # in the order of places, strict spans before proposals, neighbours tell what a proposal meets
    strict = lambda value: F.transform("found", lambda s: F.when(~s["loose"], value(s)))
    key = lambda s: F.struct(s["start"], s["end"], s["kind"])
    last, reach = running(strict(key), F.greatest), running(strict(lambda s: s["end"]), F.greatest)
    ahead = F.reverse(running(F.reverse(strict(lambda s: s["start"])), F.least))
    found = _fenced(found, F.col("found"), *(F.when(F.size("found") > 0, c).alias(name) for name, c in (("last", last), ("reach", reach), ("ahead", ahead))))
    no = lambda c: F.coalesce(c, F.lit(False))
    proposals = F.transform("found", lambda s, i: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["x"].alias("x"),
        no(F.get("last", i) == key(s)).alias("confirmed"),
        (no(F.get("reach", i) > s["start"]) | no(F.get("ahead", i) < s["end"])).alias("touched"),
        (s["loose"] & ~no((key(F.get("found", i - 1)) == key(s)) & F.get("found", i - 1)["loose"])).alias("new")))
    spans = F.transform(F.filter("found", lambda s: ~s["loose"]), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return _fenced(found, F.sort_array(spans).alias("spans"), F.filter(proposals, lambda p: p["new"]).alias("proposals"))


@dataclass
class Trees:
    """Boosted trees over FEATURES. A tree is a leaf's value or (feature, cut, tree below the cut, tree from it on)."""

    start: float = 0.0
    trees: list = field(default_factory=list)
    thresholds: dict[int, float] = field(default_factory=dict)

    def score(self, x: tuple) -> float:
        total = self.start
        for tree in self.trees:
            while isinstance(tree, tuple):
                tree = tree[3] if x[tree[0]] >= tree[1] else tree[2]
            total += tree
        return total

    def selected(self, x: Column) -> Column:
        """Whether a proposal reaches the threshold of its kind."""
        def value(tree) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(tree)
            return F.when(x[FEATURES[tree[0]]] >= tree[1], value(tree[3])).otherwise(value(tree[2]))

        total = sum(map(value, self.trees), F.lit(self.start))
        return F.coalesce(*(F.when(x["kind"] == k, total >= t) for k, t in self.thresholds.items()), F.lit(False))


def boost(cells: list[tuple[tuple, int, int]], n_trees: int = 25, depth: int = 4, rate: float = 0.4, least_weight: float = 1.0) -> Trees:
    """Fit trees to (features, positives, negatives) by gradient boosting of the logistic loss."""
    yes, no = sum(c[1] for c in cells), sum(c[2] for c in cells)
    model = Trees(math.log((yes + 1) / (no + 1)))
    scores = [model.start] * len(cells)

    def grow(rows: list[int], g: list[float], h: list[float], left: int):
        total_g, total_h = sum(g[i] for i in rows), sum(h[i] for i in rows)
        gain = lambda a, b: a * a / (b + 1)
        best = (1e-6, None, None)
        for f in range(len(FEATURES)) if left else ():
            sums: dict[int, list[float]] = {}
            for i in rows:
                s = sums.setdefault(cells[i][0][f], [0.0, 0.0])
                s[0] += g[i]
                s[1] += h[i]
            below_g = below_h = 0.0
            values = sorted(sums)
            for value, cut in zip(values, values[1:], strict=False):
                below_g, below_h = below_g + sums[value][0], below_h + sums[value][1]
                if min(below_h, total_h - below_h) >= least_weight:
                    better = gain(below_g, below_h) + gain(total_g - below_g, total_h - below_h) - gain(total_g, total_h)
                    best = max(best, (better, f, cut), key=lambda b: b[0])
        _, f, cut = best
        if f is None:
            return rate * total_g / (total_h + 1)
        split = lambda upper: [i for i in rows if (cells[i][0][f] >= cut) == upper]
        return f, cut, grow(split(False), g, h, left - 1), grow(split(True), g, h, left - 1)

    for _ in range(n_trees if yes and no else 0):
        p = [1 / (1 + math.exp(-s)) for s in scores]
        g = [c[1] - (c[1] + c[2]) * q for c, q in zip(cells, p, strict=True)]
        h = [(c[1] + c[2]) * q * (1 - q) for c, q in zip(cells, p, strict=True)]
        model.trees.append(grow(list(range(len(cells))), g, h, depth))
        scores = [model.score(c[0]) for c in cells]
    return model


def calibrate(model: Trees, cells: list[tuple[tuple, int, int]], precision: float, least: int) -> None:
    """For each kind, set the lowest threshold from which on ``precision`` of the held-out proposals are confirmed.

    A kind without ``least`` confirmed ones above a threshold gets none, so nothing of it is added.
    """
    for kind in range(len(KINDS)):
        by_score: dict[float, list[int]] = {}
        for x, yes, no in cells:
            if x[0] == kind:
                s = by_score.setdefault(model.score(x), [0, 0])
                s[0] += yes
                s[1] += no
        yes = no = 0
        for score in sorted(by_score, reverse=True):
            yes, no = yes + by_score[score][0], no + by_score[score][1]
            if yes >= least and yes >= precision * (yes + no):
                model.thresholds[kind] = score - 1e-9


def learn_selection(docs: DataFrame, text_col: str = "text", sample_docs: int = 50_000, max_cells: int = 5_000, precision: float = 0.9, least: int = 10) -> Trees:
    """Learn which proposals to add, from about ``sample_docs`` documents chosen by a hash of their rows.

    Proposals that a strict span confirms are the positive examples; others
    that meet no strict span are negative ones. A third of the documents sets
    the thresholds. The driver gets the counts of at most ``max_cells``
    different feature values, the most frequent ones.
    """
    n = docs.count()
    text = F.col(text_col).cast("string")
    ids = [F.col(c) for c, kind in docs.dtypes if kind in ("bigint", "int", "string") and c != text_col]
    share = F.pmod(F.xxhash64(text, *ids), F.lit(1 << 20))
    chosen = docs.where(share < (1 << 20) * min(1.0, sample_docs / max(n, 1)))
    rows = spans_and_proposals(chosen.select(text.alias("text"), (F.pmod(share, F.lit(3)) == 0).alias("held_out")))
    cells = rows.select("row.held_out", F.explode("proposals").alias("p")).where("p.confirmed OR NOT p.touched")
    counts = cells.groupBy("p.x").agg(*(F.count_if(F.expr(test)).alias(name) for name, test in (
        ("yes", "NOT held_out AND p.confirmed"), ("no", "NOT held_out AND NOT p.confirmed"),
        ("held_yes", "held_out AND p.confirmed"), ("held_no", "held_out AND NOT p.confirmed"))))
    found = counts.orderBy(F.desc(F.expr("yes + no + held_yes + held_no")), "x").limit(max_cells).collect()
    model = boost([(tuple(r.x), r.yes, r.no) for r in found if r.yes + r.no])
    calibrate(model, [(tuple(r.x), r.held_yes, r.held_no) for r in found if r.held_yes + r.held_no], precision, least)
    return model


def find_personal_data(docs: DataFrame, model: Trees | None = None, text_col: str = "text") -> DataFrame:
    """Personal data of every document: the input as ``row``, ``strict`` and ``spans``.

    Both are arrays of (start, kind, end) in order, in code points; kind is an
    index into KINDS. ``strict`` has what the strict patterns find, ``spans``
    also what the trees add (learned from the same documents unless a
    ``model`` is given). Added spans share no character with strict ones but
    may overlap each other. Null, empty and blank texts have no spans.
    """
    model = model or learn_selection(docs, text_col)
    rows = spans_and_proposals(docs, text_col)
    added = F.filter("proposals", lambda p: ~p["touched"] & model.selected(p["x"]))
    added = F.transform(added, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))
    return rows.select("row", F.col("spans").alias("strict"), F.sort_array(F.concat("spans", added)).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans are replaced together."""
    names = F.array(*map(F.lit, KINDS))

    def pieces(reach: Column) -> Column:
        before = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
        return F.transform(spans, lambda s, i: F.when(s["start"] >= before(i), F.concat(
            F.substring(text, before(i) + 1, s["start"] - before(i)), F.lit("<"), F.get(names, s["kind"]), F.lit(">"))).otherwise(""))

    reach = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) == 0, text).otherwise(_let(reach, lambda r: F.concat(
        F.array_join(pieces(r), ""), F.substring(text, F.element_at(r, -1) + 1, F.length(text)))))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of strict spans by kind, their digest, and all spans of every document of the corpus."""
    found = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")
    counts = (of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS))
    return found.select("row.doc_id", *counts, F.sha2(_listed("strict"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
