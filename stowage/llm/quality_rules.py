"""Text quality rules whose verdict also weighs the site that a document comes from.

A document fails on its own if it is very short or repeats itself. Failures are then
counted per host. Hosts with few documents say little about themselves, so each host's
failure rate is drawn towards the rate of all hosts by a beta prior that is fitted to the
spread of the hosts' own rates. Documents of hosts that mostly fail go as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import SPACES, attach, text_of
from stowage.session import cut_lineage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: A host whose failure rate is above this, after shrinking, loses its other documents too.
MAX_HOST_FAILURE = 0.5


def _repeated_words(windows: str, ordered: str) -> Column:
    """Words inside windows that occur twice; ``ordered`` has (hash, place) by hash where any does."""
    same = lambda k, w: F.coalesce(F.get(ordered, k)["hash"] == w["hash"], F.lit(False))
    twice = F.filter(ordered, lambda w, k: same(k - 1, w) | same(k + 1, w))
    places = F.array_sort(F.transform(twice, lambda w: w["place"]))
    start = F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        places, start,
        lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(REPEAT_WINDOW), at - s["last"])).alias("n")),
        lambda s: s["n"],
    )
    return F.when(F.col(ordered).isNull(), F.lit(0).cast("long")).otherwise(covered)


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts per whole text: id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    words = docs.select(
        F.col(id_col), F.col(host_col).cast("string").alias("host"), text_of(text_col).alias("text"),
        F.array_remove(F.split(text_of(text_col), f"[{SPACES}]+"), "").alias("words"),
    )
    window = F.transform(
        "words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, REPEAT_WINDOW)))
    )
    counted = words.select(
        id_col, "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACES}]")).alias("lines"),
        F.slice(window, F.lit(1), F.greatest(F.size("words") - REPEAT_WINDOW + 1, F.lit(0))).alias("windows"),
    )
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    return (
        counted.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered))
        .select(
            id_col, "host", "n_words", "word_chars", "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words("windows", "ordered").alias("n_repeat_words"),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        )
    )


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk towards all hosts: host, host_docs, host_failure.

    The prior's strength comes from the spread of the hosts' rates beyond what chance
    gives. Without any such spread all hosts get the common rate.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("host_docs"), F.count_if("base_failed").alias("failures")
    )
    rate = F.col("failures") / F.col("host_docs")
    prior = hosts.agg(
        (F.sum("failures") / F.sum("host_docs")).alias("mean"), F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("host_docs")).alias("chance"),
    )
    variance = F.col("mean") * (1 - F.col("mean"))
    beyond_chance = F.col("spread") - variance * F.col("chance")
    strength = F.when((beyond_chance > 0) & (variance > 0), F.greatest(variance / beyond_chance - 1, F.lit(0.0)))
    shrunk = (F.col("failures") + F.col("strength") * F.col("mean")) / (F.col("host_docs") + F.col("strength"))
    return hosts.crossJoin(F.broadcast(prior.select("mean", strength.alias("strength")))).select(
        "host", "host_docs", F.coalesce(shrunk, "mean").alias("host_failure")
    )


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """One row per document with its counts, base_failed, host_failure and kept.

    A missing text has no words and fails. A document without a host is judged by its
    text alone, and its host_failure is missing. An empty table gives no rows.
    """
    measured = cut_lineage(measures(docs, id_col, text_col, host_col))
    rates = host_failure_rates(measured.where("host IS NOT NULL"))
    bad_host = F.coalesce(F.col("host_failure") > MAX_HOST_FAILURE, F.lit(False))
    return attach(measured, rates, "host").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~bad_host).alias("kept"), "host_failure",
    )
