"""Language identification from words first, and from shorter and shorter letter groups for unseen words.

A known word counts with its log frequency in each language. An unseen word counts with
the mean log frequency of its known letter groups of four, or else of three, two or one.
The model holds only words and groups with a given share of some language's total, with
their counts in all languages, so its size is bounded by the number of languages, not by
the corpus it was counted from. A word that is rarer everywhere counts as unseen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import count_in_tasks, text_of, workers_find_package
from stowage.session import cut_lineage

#: The model keeps what has this share of the words, or of the letter groups of one length, in any language.
MIN_SHARE = 1e-5
LONGEST_GROUP = 4
UNDETERMINED = "und"
#: Words whose letter groups are counted at once.
WORDS_AT_ONCE = 10_000
_WORD = regex.compile(r"\p{L}+")
#: Words whose scores a worker remembers; when full it starts anew.
_REMEMBERED = 400_000


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def groups_of(word: str, length: int) -> list[str]:
    """Letter groups of a word, whose ends count as a letter."""
    padded = f" {word} " if length > 1 else word
    return [padded[i : i + length] for i in range(len(padded) - length + 1)]


class LanguageModel:
    """Log frequencies of known words and letter groups, one column per language."""

    def __init__(self, totals: dict[tuple[str, int], int], counts: list[tuple[str, str, int, int]]):
        """``totals`` by language and kind, ``counts`` as (language, item, kind, n); kind 0 is words, else a group length."""
        self.languages = sorted({lang for lang, _ in totals})
        column = {lang: i for i, lang in enumerate(self.languages)}
        unseen = [
            [np.log(0.5 / (totals.get((lang, kind), 0) + 1)) for lang in self.languages]
            for kind in range(LONGEST_GROUP + 1)
        ]
        self.words: dict[str, int] = {}  # rows of known words in the table of log frequencies
        self.groups: dict[str, int] = {}
        known: list[list[float]] = []
        for lang, item, kind, n in counts:
            row = (self.groups if kind else self.words).setdefault(item, len(known))
            if row == len(known):
                known.append(unseen[kind].copy())
            known[row][column[lang]] = np.log(n / totals[lang, kind])
        self.known = np.array([*known, [0.0] * len(self.languages)])  # the last row stands for nothing known
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((0, len(self.languages)))

    def evidence_of(self, word: str) -> list[int]:
        """The row of a known word, or else those of its longest known letter groups."""
        if (row := self.words.get(word)) is not None:
            return [row]
        for length in range(LONGEST_GROUP, 0, -1):
            found = [row for g in groups_of(word, length) if (row := self.groups.get(g)) is not None]
            if found:
                return found
        return [-1]

    def scores_of(self, words: Iterable[str]) -> np.ndarray:
        """Mean log frequency of each word's evidence, one column per language."""
        rows = [self.evidence_of(w) for w in words]
        sizes = np.array([len(r) for r in rows])
        summed = np.add.reduceat(self.known[list(chain.from_iterable(rows))], np.cumsum(sizes) - sizes)
        return summed / sizes[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its probability for each text."""
        words = [words_of(t) for t in texts]
        new = set().union(*words).difference(self._rows)
        if len(self._rows) + len(new) > _REMEMBERED:
            self._rows, self._scores, new = {}, self._scores[:0], set().union(*words)
        if new:
            start = len(self._rows)
            self._rows.update(zip(new, range(start, start + len(new))))
            if len(self._rows) > len(self._scores):
                self._scores = np.resize(self._scores, (2 * len(self._rows), len(self.languages)))
            self._scores[start : start + len(new)] = self.scores_of(new)
        sizes = [len(w) for w in words]
        rows = np.fromiter(map(self._rows.__getitem__, chain.from_iterable(words)), np.int64, sum(sizes))
        ends = np.cumsum(sizes)
        langs, scores = [], []
        for size, end in zip(sizes, ends):
            if not size or not self.languages:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            evidence = self._scores[rows[end - size : end]].sum(axis=0)
            best = int(evidence.argmax())
            langs.append(self.languages[best])
            scores.append(float(1 / np.exp(evidence - evidence[best]).sum()))
        return langs, scores


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count words and letter groups per language over all labelled texts; rows without text or language add nothing."""

    def tally_words(columns: list[list], counts: Counter) -> None:
        by_lang: dict[str, Counter] = {}
        for lang, text in zip(*columns):
            by_lang.setdefault(lang, Counter()).update(words_of(text))
        for lang, found in by_lang.items():
            for word, n in found.items():
                counts[lang, word] += n

    def tally_groups(columns: list[list], counts: Counter) -> None:
        alike: dict[tuple[str, int], list[str]] = {}
        for lang, word, n in zip(*columns):
            alike.setdefault((lang, n), []).append(word)
        for (lang, n), some in alike.items():
            padded = f" {'  '.join(some)} "  # a group that reaches into the next word has two spaces
            for length in range(1, LONGEST_GROUP + 1):
                found = Counter(map("".join, zip(*(padded[i:] for i in range(length)))))
                for group, times in found.items():
                    if "  " not in group and group != " ":
                        counts[lang, group, length] += n * times

    rows = labelled.where(F.col(lang_col).isNotNull())
    words = count_in_tasks(rows, [F.col(lang_col), text_of(text_col)], tally_words, "lang string, item string, n long")
    words = cut_lineage(words.groupBy("lang", "item").agg(F.sum("n").alias("n")))
    groups = count_in_tasks(
        words, [F.col(c) for c in words.columns], tally_groups, "lang string, item string, kind int, n long", WORDS_AT_ONCE
    ).groupBy("lang", "item", "kind").agg(F.sum("n").alias("n"))
    items = cut_lineage(words.select("lang", "item", F.lit(0).alias("kind"), "n").union(groups))
    totals = items.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    common = items.join(F.broadcast(totals), ["lang", "kind"]).where(F.col("n") >= MIN_SHARE * F.col("total"))
    kept = items.join(common.select("item", "kind").distinct(), ["item", "kind"], "left_semi")
    return LanguageModel(
        {(r["lang"], r["kind"]): r["total"] for r in totals.collect()},
        [tuple(r) for r in kept.select("lang", "item", "kind", "n").collect()],
    )


def language_of(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A column with fields lang_pred and score (0 to 1) for the texts of ``docs``.

    A missing text, or one without a letter, is ``und`` with score 0. So is every text
    if the model has seen no language. Equal scores go to the first language by name.
    """
    workers_find_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for start in range(0, len(texts), 512):
            some = shared.value.predict(texts.slice(start, 512).to_pylist())
            langs += some[0]
            scores += some[1]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(F.col(text_col).cast("string"))
