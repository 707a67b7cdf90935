"""Discovery of fill rules: which attribute values settle another attribute.

Rows are first counted per combination of all attributes. What follows works on
these counts, so its cost grows with the distinct combinations and not with the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONDITION = ["a", "a_value", "b", "b_value"]


def association_rules(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """One row per condition and target attribute: the target's most frequent value and how far it can be trusted.

    ``attributes`` are text columns. A condition is a known value of one of them (``b`` is
    then NULL) or of two. ``known`` counts the rows that meet it and have a target value,
    ``hits`` those with the most frequent one, ``fill`` (ties go to the smallest value);
    ``confidence`` is their ratio and ``base`` the share of ``fill`` in the whole table.
    ``fillable`` counts the rows that meet the condition and lack the target. Conditions
    under which no row has a target value give no row, and neither does an empty table.
    """
    combos = df.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"))
    cell = lambda c: (F.lit(c), F.col(c)) if c else (F.lit(None).cast("string"), F.lit(None).cast("string"))
    pairs = [*[(a, None) for a in attributes], *combinations(attributes, 2)]
    conditions = F.array(*[F.struct(*[v.alias(k) for k, v in zip(CONDITION, cell(a) + cell(b))]) for a, b in pairs])
    targets = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("value")) for t in attributes])
    met = lambda c: c["a_value"].isNotNull() & (c["b"].isNull() | c["b_value"].isNotNull())
    rows = combos.select("n", targets.alias("targets"), F.inline(F.filter(conditions, met)))
    rows = rows.select("n", *CONDITION, F.inline("targets")).where("target != a AND (b IS NULL OR target != b)")
    counts = rows.groupBy(*CONDITION, "target", "value").agg(F.sum("n").alias("n"))
    present = F.col("value").isNotNull()
    first = F.when(present, F.struct((-F.col("n")).alias("less"), "value"))
    rules = counts.groupBy(*CONDITION, "target").agg(
        F.min_by("value", first).alias("fill"), F.sum(F.when(present, F.col("n"))).alias("known"),
        F.max(F.when(present, F.col("n"))).alias("hits"), F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("fillable"),
    ).where("known > 0")
    values = combos.select("n", F.inline(targets)).where("value IS NOT NULL").groupBy("target", F.col("value").alias("fill"))
    values = values.agg(F.sum("n").alias("_n"))
    totals = values.groupBy("target").agg(F.sum("_n").alias("_all"))
    shares = values.join(totals, "target").select("target", "fill", (F.col("_n") / F.col("_all")).alias("base"))
    return rules.join(shares, ["target", "fill"]).select(
        *CONDITION, "target", "fill", "known", "hits", (F.col("hits") / F.col("known")).alias("confidence"), "base", "fillable"
    )
