"""Readers for the passenger manifests.

A manifest is read with a declared schema (no inference), so a file with a
wrong column type fails at the scan instead of deep inside a job. Parquet scans
keep projection and filter pushdown: callers select what they need afterwards
and Catalyst prunes the rest. Headed CSV exports are read by ``manifest_csv``
with the same schema, so every job runs unchanged on either format.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.operators.groups import join_few_keys

KEY = "PassengerId"
LABEL = "Transported"
SPEND = ["RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck"]
NUMERIC = ["Age", *SPEND]
FLAGS = ["CryoSleep", "VIP"]

FEATURE_FIELDS = [
    T.StructField("PassengerId", T.StringType()),
    T.StructField("HomePlanet", T.StringType()),
    T.StructField("CryoSleep", T.BooleanType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Destination", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("VIP", T.BooleanType()),
    T.StructField("RoomService", T.DoubleType()),
    T.StructField("FoodCourt", T.DoubleType()),
    T.StructField("ShoppingMall", T.DoubleType()),
    T.StructField("Spa", T.DoubleType()),
    T.StructField("VRDeck", T.DoubleType()),
    T.StructField("Name", T.StringType()),
]
UNLABELLED_SCHEMA = T.StructType(FEATURE_FIELDS)
LABELLED_SCHEMA = T.StructType([*FEATURE_FIELDS, T.StructField("Transported", T.BooleanType())])
COLUMNS = [f.name for f in LABELLED_SCHEMA.fields]

TRAIN = "passengers_train"
TEST = "passengers_test"
CSV_LINES = "passenger_csv_lines"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a named Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def clean_nan(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the given (default: all double) columns."""
    targets = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in targets})


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per passenger, dropping re-sent copies.

    Rows repeated under one PassengerId are exact copies, so removing repeated
    rows leaves exactly one row per key, also when only some columns were
    selected beside it. The shuffle spreads evenly even when one travel group is
    very large. Branches of a plan that read the same columns share one exchange.
    """
    return df.distinct()


def manifest(
    spark: SparkSession,
    data_dir: str,
    name: str = TRAIN,
    columns: Sequence[str] | None = None,
    *,
    labelled: bool | None = None,
    distinct: bool = True,
    nan_as_null: bool = True,
) -> DataFrame:
    """A passenger manifest with its declared schema: the key and ``columns``, or all columns.

    Only these columns are read and shuffled to remove repeated rows.
    ``distinct`` keeps one row per PassengerId (repeated rows are copies), and
    ``nan_as_null`` turns NaN amounts into NULL so that only NULL means missing.
    """
    if labelled is None:
        labelled = name != TEST
    df = read_table(spark, data_dir, name, LABELLED_SCHEMA if labelled else UNLABELLED_SCHEMA)
    if columns is not None:
        df = df.select(*dict.fromkeys([KEY, *columns]))
    if nan_as_null:
        df = clean_nan(df)
    if distinct:
        df = distinct_rows(df)
    return df


def labelled_manifest(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, **kwargs
) -> DataFrame:
    """The labelled manifest, one row per passenger, NaN as NULL."""
    return manifest(spark, data_dir, TRAIN, columns, labelled=True, **kwargs)


def unlabelled_manifest(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, **kwargs
) -> DataFrame:
    """The unlabelled manifest, one row per passenger, NaN as NULL."""
    return manifest(spark, data_dir, TEST, columns, labelled=False, **kwargs)


def manifest_csv(
    spark: SparkSession,
    path: str,
    *,
    labelled: bool = True,
    distinct: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """A manifest from headed CSV files (a file or a folder of them), typed by the declared schema.

    An empty field is missing, ``True``/``False`` read as booleans, and names
    may be double-quoted. Columns are taken by position, so a header that
    begins with a byte-order mark still reads. With ``mode="PERMISSIVE"`` a
    field that does not parse becomes NULL; ``"FAILFAST"`` stops at it
    instead. Raw exports with broken lines go through
    ``stowage.sources.csv_lines``, which keeps the rejected lines.
    """
    df = (
        spark.read.schema(LABELLED_SCHEMA if labelled else UNLABELLED_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", mode)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    df = clean_nan(df, NUMERIC)
    return distinct_rows(df) if distinct else df


def manifest_folder(spark: SparkSession, path: str) -> DataFrame:
    """All headed CSV manifests of a folder and its subfolders as one table, each field assigned by its own file's header.

    Files may differ in the order of their columns and may lack some, which are then
    missing; ``labelled`` tells whether the file has the label. Text comes back as it was
    written, line breaks included. Fields that are empty, NaN or not of their column's type
    are missing; rows without a PassengerId are left out, and repeated rows count once.
    """
    names = [f.name for f in LABELLED_SCHEMA.fields]
    reader = spark.read.option("recursiveFileLookup", True)
    # Only lines that hold the key's name are split, and a column's place is looked up once per file, not per row.
    # A filter on the line wouldn't do: Spark computes what the conditions below share before it checks any of them.
    header = F.when(F.col("value").contains(KEY), F.transform(F.split(F.translate("value", '\ufeff"\r', ""), ","), F.trim))
    lines = reader.text(path).select(F.col("_metadata.file_path").alias("_file"), header.alias("_names"))
    is_header = F.array_contains("_names", KEY) & (F.size(F.array_except("_names", F.array(*map(F.lit, names)))) == 0)
    headers = lines.where(is_header).groupBy("_file").agg(F.min("_names").alias("_names")).select(
        "_file", F.array(*[F.array_position("_names", F.lit(n)).cast("int") - 1 for n in names]).alias("_places"))
    raw = (
        reader.schema(", ".join(f"_{k} string" for k in range(len(names))))
        .option("multiLine", True).option("quote", '"').option("escape", '"').csv(path)
        .select(F.array(*[f"_{k}" for k in range(len(names))]).alias("_fields"), F.col("_metadata.file_path").alias("_file"))
    )
    rows = join_few_keys(raw, headers, "_file", "inner")

    def field(name: str) -> Column:
        return F.nullif(F.get("_fields", F.get("_places", F.lit(names.index(name)))), F.lit(""))

    typed = rows.where(field(KEY) != KEY).select(
        *[field(f.name).try_cast(f.dataType).alias(f.name) for f in LABELLED_SCHEMA.fields],
        (F.get("_places", F.lit(names.index(LABEL))) >= 0).alias("labelled"),
    )
    return distinct_rows(clean_nan(typed, NUMERIC))


def write_manifest_csv(df: DataFrame, path: str) -> None:
    """Write a manifest to a new path as headed CSV, booleans as ``True``/``False``, missing as an empty field."""
    out = df.select(*[
        F.when(F.col(f.name), F.lit("True")).when(~F.col(f.name), F.lit("False")).alias(f.name)
        if isinstance(f.dataType, T.BooleanType) else F.col(f.name)
        for f in df.schema.fields
    ])
    (
        out.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
