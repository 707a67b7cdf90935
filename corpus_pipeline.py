"""From raw documents to packed training sequences, in stages that each can be rerun on their own.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. Its result is written
and read again as the next stage's documents, so a lost machine costs one stage at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm import exact_dedup, language_id, packing, pii, simhash
from stowage.llm.common import documents
from stowage.session import ensure_checkpoint_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; texts without a letter go.

    Languages are learned from the labelled documents. If none has a label, no language
    can be told, and all texts with a letter stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.language_of(docs, model)["lang_pred"] != language_id.UNDETERMINED)


def _keep_one(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` picks from (row_key, text) by their keys, each key once.

    An id may repeat or be missing, so the key is the id with the text's hash; keys sort by
    id, missing ones last. Of rows that differ in other columns only, the one whose other
    columns read first as text stays. Whole rows are shuffled once, and the choice is made
    on keys that tasks derive where they read the texts.
    """
    unnamed = F.when(F.col("doc_id").isNull(), True)  # missing if there is an id, which sorts first
    key = F.struct(unnamed.alias("unnamed"), "doc_id", F.sha2("text", 256).alias("text_sha256"))
    keyed = docs.select(key.alias("row_key"), "text", F.struct("*").alias("row"))
    once = keyed.groupBy("row_key").agg(F.min_by("row", F.col("row").dropFields("text").cast("string")).alias("row"))
    return once.join(choose(keyed.select("row_key", "text")), "row_key", "left_semi").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts keep one row, that with the smallest id; a row without an id stays only if no equal text has one.

    Missing texts are equal to empty ones. All columns are returned as they are; an empty table stays empty.
    """
    return _keep_one(docs, lambda rows: exact_dedup.exact_duplicates(rows, "row_key").where("kept").select("row_key"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates keep one row, chosen as among equal texts."""

    def choose(rows: DataFrame) -> DataFrame:
        return simhash.near_duplicates(rows, id_col="row_key").where("row_key = component_id").select("row_key")

    return _keep_one(docs, choose)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew.

    Missing texts stay missing, repeated rows are treated alike, and all other columns are
    returned as they are. An empty table stays empty.
    """
    rows = docs.select("text", F.struct("*").alias("row"))
    clean = pii.find_personal_data(rows, pii.fit(docs)).select("row", pii.redacted("text").alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return clean.select(*(changed.get(c, F.col("row")[c].alias(c)) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence.

    A missing text is one end token, and repeated rows are packed as often as they occur. An
    empty table gives no pieces.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("PII", without_personal_data),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``; intermediate tables go to the checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
