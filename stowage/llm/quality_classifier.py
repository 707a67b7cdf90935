"""Quality of documents from their own text, their site and the section of the site.

A classifier trained on labelled documents gives the evidence of each text. The mean
evidence of a host, and of each path on it, then serves as a prior for its documents; a
document's own evidence is left out of its priors, so that it counts once. Sites with few
documents are drawn towards all documents, and paths towards their host. How strongly is
estimated at each level from how much the sites differ beyond chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import attach, count_in_tasks, map_texts, text_of
from stowage.session import cut_lineage

#: Labelled documents that the classifier learns from, at most.
MAX_LABELLED = 20_000
#: Least number of labelled documents that a feature occurs in, as a share of them.
MIN_SHARE = 1e-3
_WORD = re.compile(r"[^\W\d_]+")
_SIGNS = re.compile(r"[^\w\s.,;:'\"()?-]")


def features_of(text: str) -> set[str]:
    """The distinct words of a text, and how large its shares of capitals, signs and repeats are."""
    words = text.split()
    if not words:
        return {"<empty>"}
    n = len(words)
    shares = {
        "capitals": sum(w.isupper() for w in words) / n,
        "signs": min(1.0, len(_SIGNS.findall(text)) / n),
        "repeats": sum(a == b for a, b in zip(words, words[1:])) / n,
        "different": len(set(words)) / n ** 0.9,
    }
    return {f"<{k} {math.ceil(min(v, 1) * 5)}>" for k, v in shares.items()} | set(_WORD.findall(text.lower()))


def _weight(good: int, all_good: int, bad: int, all_bad: int) -> float:
    """Log-odds that a feature adds, less three standard errors, so that chance differences add nothing."""
    odds = math.log((good + 0.5) / (all_good + 1)) - math.log((bad + 0.5) / (all_bad + 1))
    error = math.sqrt(1 / (good + 1) + 1 / (bad + 1))
    return math.copysign(max(0.0, abs(odds) - 3 * error), odds)


class TextClassifier:
    """Log-odds of a good document, as a sum over features, for each kind of bad ones."""

    def __init__(self, docs: dict[str, int], counts: dict[str, dict[str, int]]):
        good = docs.get("good", 0)
        least = MIN_SHARE * sum(docs.values())
        self.kinds = {}
        for kind in (k for k in sorted(docs) if k != "good" and good):
            weights = {
                f: _weight(c.get("good", 0), good, c.get(kind, 0), docs[kind])
                for f, c in counts.items()
                if sum(c.values()) >= least
            }
            self.kinds[kind] = math.log(good / docs[kind]), weights

    def log_odds(self, text: str) -> float:
        """The lowest log-odds of good against any kind of bad; 0 if nothing was learned."""
        found = features_of(text)
        odds = [prior + sum(weights.get(f, 0.0) for f in found) for prior, weights in self.kinds.values()]
        return max(-30.0, min(30.0, *odds, 30.0)) if odds else 0.0


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> TextClassifier:
    """Learn from at most ``MAX_LABELLED`` labelled documents, chosen by a hash of their id.

    ``labels`` has the id, quality (0 is bad) and toxic (1 is bad); rows with a missing
    value are left out.
    """
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").otherwise("good")
    chosen = (
        labels.dropna(subset=[id_col, "quality", "toxic"])
        .orderBy(F.xxhash64(id_col), id_col).limit(MAX_LABELLED).select(id_col, kind.alias("kind"))
    )

    def tally(columns: list[list], counts: Counter) -> None:
        for kind, text in zip(*columns):
            counts[kind, ""] += 1
            for feature in features_of(text):
                counts[kind, feature] += 1

    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    counted = count_in_tasks(rows, [F.col("kind"), text_of(text_col)], tally, "kind string, feature string, n long")
    summed = counted.groupBy("feature").agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(k) for k in ("good", "poor", "toxic"))
    )
    by_feature = {
        r["feature"]: {k: r[k] for k in ("good", "poor", "toxic") if r[k]}
        for r in summed.where(F.col("n") >= MIN_SHARE * chosen.count()).collect()
    }
    return TextClassifier(by_feature.pop("", {}), by_feature)


def _strength(groups: DataFrame, good: str, n: str, above: Column, name: str) -> DataFrame:
    """One row: the documents that the mean of the level above weighs as much as, by the beta distribution's moments.

    It is missing, and stands for any number, if groups differ no more than chance explains.
    """
    off = F.pow(F.col(good) / F.col(n) - above, 2)
    moments = groups.select((above * (1 - above)).alias("varies"), off.alias("off"), (1 / F.col(n)).alias("share")).agg(
        F.avg("varies").alias("varies"), F.avg(F.col("off") - F.col("varies") * F.col("share")).alias("beyond")
    )
    found = F.when(F.col("beyond") > 0, F.greatest(F.col("varies") / F.col("beyond") - 1, F.lit(0.0)))
    return moments.select(found.alias(name))


def with_site_priors(seen: DataFrame) -> DataFrame:
    """Add prior, host_prior and path_prior to documents with host, path and chance, their own probability of being good.

    Each is the expected chance of the site's other documents. Groups are aggregated first
    and joined back in parts, so a host may hold any share of all documents.
    """
    paths = seen.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("chance").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    everywhere = hosts.agg((F.sum("host_good") / F.sum("host_n")).alias("prior"))
    of_hosts = _strength(hosts.crossJoin(F.broadcast(everywhere)), "host_good", "host_n", F.col("prior"), "host_strength")
    sites = paths.join(hosts, "host")
    of_paths = _strength(sites, "good", "n", F.col("host_good") / F.col("host_n"), "path_strength")
    facts = sites.drop("host")
    for one_row in (everywhere, of_hosts, of_paths):
        facts = facts.crossJoin(F.broadcast(one_row))

    def expected(good: str, n: str, strength: str, above: Column) -> Column:
        others = F.col(n) - 1 + F.col(strength)
        return F.coalesce(F.try_divide(F.col(good) - F.col("chance") + F.col(strength) * above, others), above)

    host_prior = expected("host_good", "host_n", "host_strength", F.col("prior"))
    return (
        attach(seen, facts, "path", "inner")
        .withColumn("host_prior", host_prior)
        .withColumn("path_prior", expected("good", "n", "path_strength", F.col("host_prior")))
        .select(*seen.columns, "prior", "host_prior", "path_prior")
    )


def judge_documents(
    docs: DataFrame, classifier: TextClassifier, host_col: str, path_col: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, text_score, host_prior, path_prior, score (each 0 to 1), kept.

    Missing hosts count as one host, and missing paths as one path of it. A missing text
    is empty. A document that is alone on its site gets the prior of all documents. An
    empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def work(columns: list[list]) -> list[list]:
        return [*columns[:3], [shared.value.log_odds(t) for t in columns[3]]]

    kind = docs.schema[id_col].dataType.simpleString()
    host, path = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (host_col, path_col))
    seen = cut_lineage(map_texts(
        docs, [F.col(id_col).alias("id"), host, F.concat_ws("/", host, path), text_of(text_col)], work,
        f"id {kind}, host string, path string, evidence double",
    ))
    odds = lambda p: F.log((F.col(p) + 1e-6) / (1 - F.col(p) + 1e-6))
    score = 1 / (1 + F.exp(-(F.col("evidence") + odds("path_prior") - odds("prior"))))
    return with_site_priors(seen.withColumn("chance", 1 / (1 + F.exp(-F.col("evidence"))))).select(
        F.col("id").alias(id_col), F.col("chance").alias("text_score"), "host_prior", "path_prior",
        score.alias("score"), (score >= 0.5).alias("kept"),
    )
