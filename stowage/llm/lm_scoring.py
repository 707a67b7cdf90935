"""Probability of a text under a subword model that sums over all ways to cut it into pieces.

Pieces come from an existing subword vocabulary; their probabilities are counted on the
training documents. The probability of a word is the sum over all its segmentations, found
by a forward recursion in log space. Words are independent, so each distinct word of the
corpus is scored once. Common words, of which there can only be so many, are then sent
to all tasks; the others meet their documents in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache
from itertools import repeat

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import count_in_tasks, map_texts, text_of
from stowage.session import cut_lineage

PIECE_FILE = "piece_bpe_32k.model"
#: A word with this share of all training tokens is common; there are half a million at most.
COMMON_SHARE = 2e-6
_START = "▁"  # marks the start of a word in the vocabulary


def words_of(text: bytes) -> list[str]:
    """Words between white space, with A-Z in lower case."""
    words = text.lower().split()
    return b" ".join(words).decode("utf-8", "replace").split(" ") if words else []


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


class PieceModel:
    """Log10 probabilities of pieces, of single bytes for characters that no piece has, and of the end of a text."""

    def __init__(self, path: str, counts: dict[int, int], ends: int):
        vocabulary = _vocabulary(path)
        size = vocabulary.get_piece_size()
        total = math.log10(sum(counts.values()) + ends + 0.5 * (size + 1))
        chance = [math.log10(counts.get(i, 0) + 0.5) - total for i in range(size)]
        usable = [i for i in range(size) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i))]
        self.end = math.log10(ends + 0.5) - total
        self.bytes = [chance[i] for i in usable if vocabulary.is_byte(i)]
        self.pieces = {vocabulary.id_to_piece(i): chance[i] for i in usable if not vocabulary.is_byte(i)}
        self.longest = max(map(len, self.pieces))

    def log10_probability(self, word: str) -> float:
        """Log10 of the summed probability of all segmentations of a word."""
        text, find = _START + word, self.pieces.get
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = [
                forward[start] + chance
                for start in range(max(0, end - self.longest), end)
                if (chance := find(text[start:end])) is not None
            ]
            if text[end - 1] not in self.pieces:
                ways.append(forward[-1] + sum(self.bytes[b] for b in text[end - 1].encode("utf-8", "replace")))
            best = max(ways)
            forward.append(best + math.log10(sum(10 ** (way - best) for way in ways)) if len(ways) > 1 else best)
        return forward[-1]


def score_documents(
    docs: DataFrame, is_training: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every whole text: id, n_tokens, n_known, train_tokens, base_score, score.

    ``is_training`` is a boolean column of ``docs``; a null is false. Tokens are the words
    and one end per text. ``base_score`` is the log10 probability under smoothed word
    counts, ``score`` the one under the subword model. A missing text is empty and has
    just its end. Rows equal in id and text give one row; an empty table gives none.
    """
    text = text_of(text_col).cast("binary")
    training = F.coalesce(F.col(is_training), F.lit(False))

    def tally(columns: list[list], counts: Counter) -> None:
        seen: Counter = Counter()
        for learn, text in zip(*columns):
            words = words_of(text)
            seen.update(words if learn else dict.fromkeys(words, 0))
        for word, n in seen.items():
            counts[word,] += n

    vocabulary = count_in_tasks(docs, [training, text], tally, "word string, c long")
    vocabulary = cut_lineage(vocabulary.groupBy("word").agg(F.sum("c").alias("c")))
    ends = docs.where(training).count()
    found = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    n_train, n_different = found[0] + ends, found[1] + (ends > 0)
    log_total = math.log10(n_train + 0.5 * (n_different + 1))

    def tally_pieces(columns: list[list], counts: Counter) -> None:
        for ids, n in zip(_vocabulary(piece_file).encode(columns[0], num_threads=1), columns[1]):
            for i in ids:
                counts[i,] += n

    learned = vocabulary.where("c > 0")
    pieces = count_in_tasks(learned, [F.col("word"), F.col("c")], tally_pieces, "piece int, n long")
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(
        PieceModel(piece_file, {r[0]: r[1] for r in pieces.groupBy("piece").agg(F.sum("n")).collect()}, ends)
    )

    def score_words(columns: list[list]) -> list[list]:
        return [*columns, [model.value.log10_probability(w) for w in columns[0]]]

    def scored(words: DataFrame) -> DataFrame:
        return map_texts(words, [F.col("word"), F.col("c")], score_words, "word string, c long, chance double")

    is_common = F.col("c") > COMMON_SHARE * n_train
    rows = scored(vocabulary.where(is_common)).collect()
    common = spark.sparkContext.broadcast({
        "place": {r["word"]: i for i, r in enumerate(rows)},
        "scores": np.array([(math.log10(r["c"] + 0.5) - log_total, r["chance"]) for r in rows] + [(0.0, 0.0)]),
    })
    end_scores = np.array([math.log10(ends + 0.5) - log_total, model.value.end])

    def split_scores(columns: list[list]) -> list[list]:
        """A row with the sums over a text's common words and its end, and one row for each of its other words."""
        place, scores = common.value["place"], common.value["scores"]
        out: list[tuple] = []
        for doc, key, text in zip(*columns):
            words = words_of(text)
            at = list(map(place.get, words, repeat(-1)))
            base, chance = scores[at].sum(axis=0) + end_scores if words else end_scores
            others = Counter(w for w, i in zip(words, at) if i < 0)
            known = len(words) - others.total() + (ends > 0)
            # No word has a space, so this row finds no partner, and such rows spread over all partitions.
            out.append((doc, key, f" {key}", 1, len(words) + 1, known, float(base), float(chance)))
            out.extend((doc, key, word, n, None, None, None, None) for word, n in others.items())
        return [list(c) for c in zip(*out)] if out else [[]] * 8

    kind = docs.schema[id_col].dataType.simpleString()
    parts = map_texts(
        docs, [F.col(id_col), F.xxhash64(text_col), text], split_scores,
        f"`{id_col}` {kind}, key long, word string, n long, tokens long, known long, base double, piece double",
    )
    others = scored(vocabulary.where(~is_common))
    copies = F.count("tokens")
    return (
        parts.join(others, "word", "left")
        .groupBy(id_col, "key")
        .agg(
            (F.sum("tokens") / copies).cast("long").alias("n_tokens"),
            (F.sum(F.coalesce("known", F.when(F.col("c") > 0, F.col("n")), F.lit(0))) / copies).cast("long").alias("n_known"),
            F.lit(n_train).cast("long").alias("train_tokens"),
            (F.sum(F.coalesce("base", F.col("n") * (F.log10(F.col("c") + 0.5) - log_total))) / copies).alias("base_score"),
            (F.sum(F.coalesce("piece", F.col("n") * F.col("chance"))) / copies).alias("score"),
        )
        .drop("key")
    )
