"""Finding personal data: strict formats, and looser candidates judged by boosted trees.

Strict patterns with a check of the value find the base spans. Two broad patterns then
propose more, which may overlap each other and the base spans: any longer run of digits
and separators with its parts, and anything that could be a written-out address. Trees learn which
candidates are personal data, given the candidate's format and the words around it. Their
examples are the base spans, as they stand and in spellings that the strict formats miss,
such as a phone number without its plus sign. The threshold is the lowest at which nearly
all accepted candidates of documents kept aside are personal data. The trees are turned
into one expression, so documents are scored where they are read.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.common import text_of
from stowage.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]
#: Documents that the trees learn from, at most.
MAX_TRAINING_DOCS = 5_000
TREES = 8
#: Share of accepted candidates outside base spans that must be personal data.
PRECISION = 0.99

#: The base formats. Each group is possessive where the next character cannot belong to it, so no text takes
#: more than linear time; a match starts where its run of characters does, or right after another match.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Broad patterns for further candidates.
NUMBERS = r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,3}+[0-9]){6,}+"
#: Parts of such a run that are proposed as well: between wider gaps, four groups of four, between any signs.
NUMBER_PARTS = [
    r"[+(]?[0-9](?:[\x20().-]?+[0-9]){6,}+", r"(?<![0-9])[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![0-9])", r"[0-9]{7,}+",
]
ADDRESSES = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++"
_CUES = {
    "asks_call": r"(?i)(?:phone|call|tel|mobile|fax)\W*$", "asks_card": r"(?i)(?:card|visa|account)\W*$",
    "asks_mail": r"(?i)(?:mail|contact|write)\W*$", "in_word": r"[\p{L}0-9_]$",
}
#: Other spellings of base spans, each a list of replacements.
_AREA_CODE_FIRST = (r"^\+[0-9]{1,3}[\x20.-]+(?=[(0-9])|^\+", "")
RESPELLED = {
    "phone": [
        [(r"^\+", "")], [_AREA_CODE_FIRST],
        *([_AREA_CODE_FIRST, (r"[^0-9]+", sign), (r"^[^0-9]", "")] for sign in ("-", ".", " ")),
    ],
    "email": [
        [("@", " (at) "), (r"\.(?=[^@()]*$)", " (dot) ")], [("@", "(at)"), (r"\.(?=[^@()]*$)", "(dot)")],
        [("@", " [at] "), (r"\.(?=[^@\[\]]*$)", " [dot] ")], [("@", " @ ")],
    ],
}
#: Characters kept before and after a respelled span.
_AROUND = 20
_OPEN, _CLOSE = "\x01", "\x02"
_SPAN = "struct<start:int,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches in ``text``: (start, end, value), in code points.

    Matches are put between two control characters, which ``text`` must not have, and found by
    splitting there.
    """
    none = F.array().cast(f"array<{_SPAN}>")
    parts = F.split(F.regexp_replace(text, pattern, f"{_OPEN}$0{_CLOSE}"), _OPEN)

    def add(state: Column, part: Column) -> Column:
        value = F.substring_index(part, _CLOSE, 1)
        at, marked = state["at"], part.contains(_CLOSE)
        span = F.struct(at.alias("start"), (at + F.length(value)).alias("end"), value.alias("value"))
        return F.struct(
            (at + F.length(part) - marked.cast("int")).alias("at"),
            F.when(marked, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _numbers(text: Column) -> Column:
    """Runs of digits and separators, and their parts."""

    def with_parts(run: Column) -> Column:
        start = run["start"]
        moved = lambda s: F.struct((start + s["start"]).alias("start"), (start + s["end"]).alias("end"), s["value"].alias("value"))
        return F.concat(F.array(run), *(F.transform(matches(run["value"], part), moved) for part in NUMBER_PARTS))

    return F.array_distinct(F.flatten(F.transform(matches(text, NUMBERS), with_parts)))


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        small = lambda part: F.ltrim(part, F.lit("0")).rlike(r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _strict(text: str, kind: str) -> Column:
    return F.transform(
        F.filter(matches(F.col(text), BASE[kind]), lambda s: _valid(kind, s["value"])),
        lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )


def _features(text: str, span: Column) -> dict[str, Column]:
    value, digits = span["value"], _digits(span["value"])
    start = span["start"]
    before = F.substring(F.col(text), F.greatest(start - 15, F.lit(0)) + 1, F.least(start, F.lit(15)))
    after = F.substring(F.col(text), span["end"] + 1, F.lit(1))
    return {
        "digits": F.length(digits), "signs": F.length(F.regexp_replace(value, "[0-9A-Za-z]", "")),
        "dots": F.length(F.regexp_replace(value, r"[^.]", "")), "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        "at": value.contains("@"), "plus": value.startswith("+"), "bracket": value.contains("("),
        "sums_up": F.call_function("luhn_check", digits), "runs_on": after.rlike(r"[\p{L}_]"),
        **{name: before.rlike(cue) for name, cue in _CUES.items()},
    }


def with_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base``, the strict spans (kind, start, end), and ``candidates`` with their features, to documents."""
    clean = "__clean"
    raw = text_of(text_col)
    has_marks = raw.contains(_OPEN) | raw.contains(_CLOSE)
    out = docs.withColumn(clean, F.when(has_marks, F.translate(raw, _OPEN + _CLOSE, "\x03\x03")).otherwise(raw))
    strict = [_strict(clean, kind) for kind in BASE]
    out = out.withColumn("base", F.concat(*strict))
    out = out.withColumn("__loose", F.concat(_numbers(F.col(clean)), matches(F.col(clean), ADDRESSES)))

    def described(span: Column) -> Column:
        features = _features(clean, span)
        kind = F.when(features["letters"] > 0, "email").when(features["dots"] == 3, "ip")
        kind = kind.when(features["digits"] > 12, "card").otherwise("phone")
        holds = F.exists("base", lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"]))
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"), holds.alias("holds_base"),
            *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in features.items()),
        )

    return out.withColumn("candidates", F.transform("__loose", described)).drop(clean, "__loose")


def _as_expression(node, features: list[Column]) -> Column:
    """A fitted tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(
        features[split.featureIndex()] <= float(split.threshold()), _as_expression(node.leftChild(), features)
    ).otherwise(_as_expression(node.rightChild(), features))


class CandidateJudge:
    """Boosted trees over candidate features and the score from which a candidate is accepted."""

    def __init__(self, names: list[str], model=None, threshold: float = float("inf")):
        self.names, self.model, self.threshold = names, model, threshold

    def score(self, candidate: Column) -> Column:
        features = [candidate[name] for name in self.names]
        trees = zip(self.model._java_obj.trees(), self.model.treeWeights)
        return sum((F.lit(float(w)) * _as_expression(t.rootNode(), features) for t, w in trees), F.lit(0.0))

    def accepts(self, candidate: Column) -> Column:
        return F.lit(False) if self.model is None else self.score(candidate) >= self.threshold


def _respelled(text_col: str) -> Column:
    """Each base span in one of its other spellings: (text, begins, stops), the text being only what is around it."""
    text = F.col(text_col)

    def spelled(value: Column, kind: str) -> Column:
        forms = []
        for steps in RESPELLED[kind]:
            form = value
            for pattern, replacement in steps:
                form = F.regexp_replace(form, pattern, replacement)
            forms.append(form)
        return F.element_at(F.array(*forms), (F.pmod(F.xxhash64(value), F.lit(len(forms))) + 1).cast("int"))

    def placed(span: Column) -> Column:
        start, end = span["start"], span["end"]
        value = F.substring(text, start + 1, end - start)
        value = F.when(span["kind"] == "phone", spelled(value, "phone")).otherwise(spelled(value, "email"))
        before = F.substring(text, F.greatest(start - _AROUND, F.lit(0)) + 1, F.least(start, F.lit(_AROUND)))
        return F.struct(
            F.concat(before, value, F.substring(text, end + 1, F.lit(_AROUND))).alias("text"),
            F.length(before).alias("begins"), (F.length(before) + F.length(value)).alias("stops"),
        )

    return F.transform(F.filter("base", lambda s: s["kind"].isin(*RESPELLED)), placed)


def examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Candidates of which it is known whether they are personal data (``label``), one per row with their features.

    Those that hold a base span are, and so are base spans in other spellings. Other
    candidates are not, but some may be and are left out: numbers after a word that
    announces one, and addresses that spell out their at sign.
    """
    announced = lambda c: c["asks_call"] + c["asks_card"] + c["asks_mail"] > 0
    unclear = lambda c: announced(c) | ((c["letters"] > 0) & (c["at"] == 0))
    known = F.filter("candidates", lambda c: c["holds_base"] | ~unclear(c))
    rows = cut_lineage(with_spans(docs, text_col).select(known.alias("known"), _respelled(text_col).alias("respelled")))
    there = F.filter(
        "candidates", lambda c: ~c["holds_base"] & (c["start"] < F.col("stops")) & (c["end"] > F.col("begins"))
    )
    respelled = with_spans(rows.select(F.inline("respelled"))).select(F.inline(there)).withColumn("label", F.lit(1.0))
    return rows.select(F.inline("known")).withColumn("label", F.col("holds_base").cast("double")).union(respelled)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> CandidateJudge:
    """Learn from half of the documents, at most ``MAX_TRAINING_DOCS``, chosen by a hash of their id.

    All other documents set the threshold, on candidates outside base spans. If all
    candidates are alike, or no threshold is precise enough, no candidate is accepted.
    """
    half = docs.select(id_col).dropna().where(F.pmod(F.hash(id_col), F.lit(2)) == 0).distinct()
    chosen = cut_lineage(half.orderBy(F.xxhash64(id_col), id_col).limit(MAX_TRAINING_DOCS))
    # Stored first: otherwise the search for candidates would be pushed below the join, and run over all documents.
    sample = cut_lineage(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col))
    training = cut_lineage(examples(sample, text_col))
    names = [c for c in training.columns if c not in ("kind", "start", "end", "holds_base", "label")]
    if training.select("label").distinct().count() < 2:
        return CandidateJudge(names)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(training)
    model = GBTRegressor(maxIter=TREES, maxDepth=3, seed=7, maxBins=32).fit(vectors.select("features", "label"))
    judge = CandidateJudge(names, model)
    score = judge.score(F.struct(*names))
    steps = [k / 20 for k in range(4, 20)]
    others = docs.join(F.broadcast(chosen), id_col, "left_anti")
    held = examples(others, text_col).where(~F.col("holds_base")).select(score.alias("score"), "label")
    precision = held.agg(*(F.avg(F.when(F.col("score") >= s, F.col("label"))).alias(f"p{k}") for k, s in enumerate(steps))).first()
    judge.threshold = next((s for s, p in zip(steps, precision) if p is not None and p >= PRECISION), float("inf"))
    return judge


def find_personal_data(docs: DataFrame, judge: CandidateJudge, text_col: str = "text") -> DataFrame:
    """Add ``base`` and ``spans``, arrays of (kind, start, end) by kind and start, to all rows and columns of ``docs``.

    ``spans`` are the base spans and the accepted candidates that touch none of them.
    Positions count code points and ends are exclusive. A missing text is empty and has
    no spans. Columns of ``docs`` with one of these two names are replaced, all others are
    returned as they are. An empty table gives no rows.
    """
    place = {k: i for i, k in enumerate(KINDS)}
    added = F.transform(
        F.filter("candidates", lambda c: ~c["holds_base"] & judge.accepts(c)),
        lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")),
    )
    order = F.create_map(*(F.lit(x) for pair in place.items() for x in pair))
    by_kind = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(order[s["kind"]].alias("k"), s["start"], s["end"], s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    found = with_spans(docs.select(text_col, F.struct("*").alias("row")), text_col)
    return found.select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in ("base", "spans")),
        "base", by_kind(F.array_distinct(F.concat("base", added))).alias("spans"),
    )


def redacted(text_col: str, spans: str = "spans") -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first one's kind stands."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.col(text_col)

    def add(state: Column, s: Column) -> Column:
        at = state["at"]
        part = F.concat(F.substring(text, at + 1, s["start"] - at), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(at, s["end"]).alias("at"),
            F.when(s["start"] >= at, F.concat(state["parts"], F.array(part))).otherwise(state["parts"]).alias("parts"),
        )

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    whole = F.aggregate(
        by_start, start, add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)
