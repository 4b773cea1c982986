"""Delimited text inputs: headed CSV files, positional income files, value files.

Readers declare their schema; nothing is inferred. Header lines of the
positional income file are removed with a filter on a marker token (every
copy of a header line goes, all other lines stay, repeats included), which
is a narrow operation rather than a set difference with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import parse_decimal, parse_int, split_field, zip5

#: Token found in the header line of the income file.
INCOME_HEADER_TOKEN = "A00100"

#: 0-based field positions of the income file used by the study.
INCOME_FIELDS = {"state": 1, "zipcode": 2, "n_returns": 4, "agi": 11}


def scan_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def header_schema(spark: SparkSession, path: str, sep: str = ",") -> T.StructType:
    """All-text schema named by the header line of a delimited file."""
    first = spark.read.text(path).limit(1).collect()
    names = first[0]["value"].split(sep) if first else []
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Headed CSV with a declared (normally all-text) schema.

    Malformed lines are kept (PERMISSIVE) so that shifted records can be
    detected and set aside by the cleaning step rather than silently dropped.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def without_lines_containing(lines: DataFrame, token: str, col: str = "value") -> DataFrame:
    """Remove every line containing ``token``; all other lines stay."""
    return lines.where(~F.col(col).contains(token) | F.col(col).isNull())


def scan_positional(lines: DataFrame, fields: dict[str, tuple[int, str]], col: str = "value",
                    sep: str = ",") -> DataFrame:
    """Typed columns picked from delimited lines by 0-based field position.

    ``fields`` maps an output name to ``(position, kind)`` with kind ``'text'``,
    ``'int'`` or ``'decimal'``. The split ignores quoting; a missing or
    unparseable field gives NULL.
    """
    readers = {"text": lambda c: c, "int": parse_int, "decimal": parse_decimal}
    return lines.select(*[
        readers[kind](split_field(col, pos, sep)).alias(name) for name, (pos, kind) in fields.items()
    ])


def income_from_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Typed income rows from comma-separated lines, by field position.

    ``state`` is field 1 as text, ``zipcode`` field 2 as an integer printed
    with five digits, ``n_returns`` and ``agi`` fields 4 and 11 as numbers.
    """
    body = without_lines_containing(lines, INCOME_HEADER_TOKEN, col)
    p = INCOME_FIELDS
    typed = scan_positional(body, {
        "state": (p["state"], "text"), "zipcode": (p["zipcode"], "int"),
        "n_returns": (p["n_returns"], "decimal"), "agi": (p["agi"], "decimal"),
    }, col)
    return typed.withColumn("zipcode", zip5("zipcode"))


def read_income_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The headed income text file as the typed income table."""
    return income_from_lines(scan_text(spark, path))


def zone_value_lines(text_files: DataFrame) -> DataFrame:
    """``(line_no, zipcode, value)`` text from whole-file rows of a 2-column CSV."""
    lines = text_files.select(
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("pos", "line")
    )
    fields = F.split(F.col("line"), ",", -1)
    return lines.where(F.col("pos") > 0).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.get(fields, 0).alias("zipcode"),
        F.get(fields, 1).alias("value"),
    )


def read_zone_value_file(spark: SparkSession, path: str) -> DataFrame:
    """A headed ``zipcode,value`` file as ``(line_no, zipcode, value)`` text.

    The file is read whole so that line numbers, which decide which of two
    lines of a zip wins, follow the file. A folder written by Spark must hold
    a single part file (as :func:`zonestats.sources.sinks.write_csv` writes).
    """
    files = spark.read.text(path, wholetext=True)
    return zone_value_lines(files)


def read_observation_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw observation records from headed CSV files, as the declared record schema.

    Every field is read as text with the declared column names (no type
    inference, malformed lines kept); the id and the two times are then
    typed, NULL when they do not parse. Shifted records keep their shifted
    text so that cleaning can set them aside.
    """
    from .schemas import PRICE_OBSERVATIONS

    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True)
                                for f in PRICE_OBSERVATIONS.fields])
    raw = scan_csv(spark, path, text_schema)
    typed = [
        F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType()
        else F.col(f.name)
        for f in PRICE_OBSERVATIONS.fields
    ]
    # Times are written as ISO-8601 text with an offset, which the cast reads.
    return raw.select(*typed)
