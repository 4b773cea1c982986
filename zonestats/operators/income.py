"""Zip-level income from tax-return statistics.

The income file lists, per state, zip and income bracket, the number of
returns (``n1``) and the adjusted gross income (``a00100``, in $1000s). A
zip's income is the return-weighted mean of the bracket incomes over its rows
in the study state. The file is a fixed-size dimension, so these plans are
small; the listed zips are applied with a broadcast semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import ratio
from ..functions.text import zip5

STUDY_STATE = "CA"


def income_rows(income: DataFrame) -> DataFrame:
    """Income rows with the zip code printed as five digits."""
    return income.withColumn("zipcode", zip5("zipcode"))


def qualifying_income(income: DataFrame, zips: DataFrame,
                      state: str = STUDY_STATE) -> DataFrame:
    """Rows of the study state whose zip is listed (each row once)."""
    rows = income_rows(income).where(F.col("state") == F.lit(state))
    return rows.join(zips.select("zipcode"), "zipcode", "left_semi")


def weighted_income(qualifying: DataFrame, value: str = "a00100",
                    weight: str = "n1") -> DataFrame:
    """Per zip: ``n_rows`` usable rows and ``weighted_agi = sum(v*w) / sum(w)``."""
    ok = F.col(value).isNotNull() & F.col(weight).isNotNull()
    return qualifying.groupBy("zipcode").agg(
        F.count(F.when(ok, 1)).alias("n_rows"),
        ratio(
            F.sum(F.when(ok, F.col(value) * F.col(weight))),
            F.sum(F.when(ok, F.col(weight))),
        ).alias("weighted_agi"),
    )


def income_per_return(qualifying: DataFrame) -> DataFrame:
    """Per zip: total returns, total income and income per return."""
    rows = qualifying.where(F.col("n1").isNotNull() & F.col("a00100").isNotNull())
    return rows.groupBy("zipcode").agg(
        F.sum("n1").alias("total_returns"), F.sum("a00100").alias("total_agi")
    ).withColumn("agi_per_return", ratio("total_agi", "total_returns"))


def bracket_shares(qualifying: DataFrame) -> DataFrame:
    """Per zip and bracket: returns and their share of the zip's returns."""
    rows = qualifying.where(F.col("n1").isNotNull())
    per = rows.groupBy("zipcode", "agi_stub").agg(F.sum("n1").alias("returns"))
    tot = rows.groupBy("zipcode").agg(F.sum("n1").alias("_total"))
    return per.join(tot, "zipcode").select(
        "zipcode",
        F.col("agi_stub").cast("int").alias("agi_stub"),
        "returns",
        ratio("returns", "_total").alias("share"),
    )


def income_quality(income: DataFrame, zips: DataFrame,
                   state: str = STUDY_STATE) -> DataFrame:
    """Per listed zip: in-state, out-of-state, suppressed and NULL-income rows."""
    rows = income_rows(income).join(
        zips.select("zipcode"), "zipcode", "left_semi"
    )
    in_state = F.col("state") == F.lit(state)
    per = rows.groupBy("zipcode").agg(
        F.count(F.when(in_state, 1)).alias("n_ca_rows"),
        F.count(F.when(~in_state | F.col("state").isNull(), 1)).alias("n_other_rows"),
        F.count(F.when(in_state & (F.col("n1") == 0), 1)).alias("n_suppressed"),
        F.count(F.when(in_state & F.col("a00100").isNull(), 1)).alias("n_null_agi"),
        F.sum(F.when(in_state, F.col("n1"))).alias("total_returns"),
    )
    out = zips.select("zipcode").join(per, "zipcode", "left")
    return out.select(
        "zipcode",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["n_ca_rows", "n_other_rows", "n_suppressed", "n_null_agi"]],
        "total_returns",
    )
