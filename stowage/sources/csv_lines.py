"""Ingestion of raw manifest exports stored as one row per CSV text line.

Each export file is a headed CSV. Its lines arrive as rows
``(line_id, source_file, line_no, line)``. Parsing is declarative and stays in
the JVM:

* the header of a file is its first non-empty line (a leading byte-order mark
  and a trailing carriage return are ignored); it gives the field count and
  whether the file carries the label,
* data lines are split with Spark's CSV parser (``from_csv``) under
  double-quote rules against a declared all-text schema, and their field count
  is taken from the commas outside quoted sections,
* each line is validated; invalid lines go to a quarantine table with the
  first failed check as the reason,
* valid rows are typed with the declared schema and reduced to one row per
  passenger (exact repeats count once; otherwise the earliest line wins).

The per-file header table has one row per file and is joined back on the
file name; everything else is row-local or a keyed aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.sources.manifest import COLUMNS, NUMERIC

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
FLAG_COLUMNS = ["CryoSleep", "VIP", "Transported"]
TEXT_SCHEMA = ", ".join(f"`{c}` string" for c in COLUMNS)
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
BOM = "\ufeff"  # byte-order mark that may open a header line


def _clean_line() -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(F.col("line"), "\r$", "")


def _unquoted(text: Column) -> Column:
    """The line without its quoted sections. Only a quote at the start of a field opens one; a doubled quote stays in it."""
    return F.regexp_replace(text, '(^|,)"[^"]*+(?:""[^"]*+)*+"', "$1")


def _field_count(unquoted: Column) -> Column:
    """Fields under double-quote rules: commas outside quoted sections, plus one."""
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")


def _has_stray_quote(unquoted: Column) -> Column:
    """A field that opens with a quote and never closes it."""
    return unquoted.rlike('(?:^|,)"')


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: header line number, expected field count and whether it is labelled."""
    nonempty = lines.select("source_file", "line_no", _clean_line().alias("_text")).where(F.col("_text") != "")
    first = nonempty.groupBy("source_file").agg(
        F.min("line_no").alias("_header_no"),
        F.min_by("_text", F.col("line_no")).alias("_header"),
    )
    header = F.regexp_replace(F.col("_header"), "^" + BOM, "")
    names = F.split(header, ",")
    return first.select(
        "source_file",
        "_header_no",
        F.size(names).alias("_expected"),
        F.array_contains(names, "Transported").alias("labelled"),
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its text fields, its file's header facts and a rejection reason (NULL if valid)."""
    head = headers(lines)
    # Each line is parsed before it meets its file's header, so a filter on the
    # rejection reason (which reads both) stops at the join and reads the parsed
    # fields there, instead of parsing the line again for every field it tests.
    # The quoted sections are stripped once; the field count and the quote check share it.
    text = lines.select("line_id", "source_file", "line_no", _clean_line().alias("_text")).where(F.col("_text") != "")
    parsed = text.select(
        "line_id", "source_file", "line_no",
        F.from_csv(F.col("_text"), TEXT_SCHEMA, CSV_OPTIONS).alias("_f"),
        _unquoted(F.col("_text")).alias("_bare"),
    )
    body = (
        parsed.withColumn("_count", _field_count(F.col("_bare")))
        .join(head, "source_file")
        .where(F.col("line_no") > F.col("_header_no"))
    )
    f = {c: F.nullif(F.col(f"_f.`{c}`"), F.lit("")) for c in COLUMNS}
    checks: list[tuple[Column, Column]] = [
        (_has_stray_quote(F.col("_bare")), F.lit("unbalanced quotes")),
        (F.col("_count") != F.col("_expected"), F.format_string("field count %d, header has %d", "_count", "_expected")),
        (f["PassengerId"].isNull(), F.lit("empty PassengerId")),
    ]
    for c in FLAG_COLUMNS:
        bad = f[c].isNotNull() & ~f[c].isin("True", "False")
        if c == "Transported":
            bad = bad & F.col("labelled")
        checks.append((bad, F.lit(f"{c} is not True/False")))
    for c in NUMERIC:
        checks.append((f[c].isNotNull() & ~f[c].rlike(DECIMAL), F.lit(f"{c} is not a non-negative decimal")))
    reason = None
    for cond, text in checks:
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    typed = {}
    for c in COLUMNS:
        if c in FLAG_COLUMNS:
            typed[c] = F.when(f[c] == "True", True).when(f[c] == "False", False)
        elif c in NUMERIC:
            typed[c] = f[c].try_cast("double")
        else:
            typed[c] = f[c]
    typed["Transported"] = F.when(F.col("labelled"), typed["Transported"])
    return body.select(
        "line_id", "source_file", "line_no", "labelled", reason.alias("reason"),
        *[v.alias(k) for k, v in typed.items()],
    )


def ingest(lines: DataFrame) -> DataFrame:
    """One typed, validated row per distinct passenger, with ``labelled`` from its file's header."""
    return first_valid(parsed_lines(lines))


def reconcile(lines: DataFrame) -> DataFrame:
    """Per file: its empty, rejected and valid lines, and the passengers in the valid ones.

    Besides the header, these account for every line of the file.
    """
    empty = F.count_if(F.coalesce(_clean_line(), F.lit("")) == "")
    files = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), empty.alias("empty"))
    data = parsed_lines(lines).groupBy("source_file").agg(
        F.count_if(F.col("reason").isNotNull()).alias("rejected"), F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("PassengerId"))).alias("passengers"),
    )
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return (
        files.join(headers(lines).select("source_file", "labelled"), "source_file", "left")
        .join(data, "source_file", "left")
        .select("source_file", "labelled", "lines", "empty", *[number(c) for c in ("rejected", "valid", "passengers")])
    )


def first_valid(parsed: DataFrame) -> DataFrame:
    """Of each passenger's valid lines the earliest."""
    valid = parsed.where(F.col("reason").isNull())
    row = F.struct(*[F.col(c) for c in COLUMNS], F.col("labelled"))
    first = valid.groupBy("PassengerId").agg(F.min_by(row, F.col("line_id")).alias("_r"))
    return first.select("_r.*")


def quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected data line (repeats included) with the first failed check."""
    return rejected(parsed_lines(lines))


def rejected(parsed: DataFrame) -> DataFrame:
    """The rejected ones of parsed lines."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "source_file", "line_no", "reason")
