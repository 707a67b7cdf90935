"""Corpus operators against brute force, exact round trips and held-out documents, on rows that the tests make up."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

from stowage.llm import (
    byte_bpe, exact_dedup, language_id, lm_scoring, packing, pii, quality_classifier, quality_rules, sharding, simhash,
)
from stowage.llm.common import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, kept string, n long, part int"
RANKS = lambda: tokenizer_file(byte_bpe.RANK_FILE)


def _texts() -> list[str | None]:
    """Invented words; copies, near copies, odd white space, nulls, empty and very long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", ",", "."]) for _ in range(n))
    long = prose(150)
    texts = [None, None, "", " ", "\n\t", "a  b", "a b", "a\nb", " a b", "A b c", "1 2 3", "x" * 40_000, "日本語 テスト é\x01\x02"]
    texts += [prose(rng.randint(1, 60)) for _ in range(40)]
    texts += [long, long, long + " " + words[0], long.replace(" ", "\n"), prose(6) * 8, prose(9000), "line\nline\n\nline\nother"]
    return texts


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    made = [(i, t, ["en", None, "de"][i % 3], [None, "s", "s", "t"][i % 4], "clash", 1, 2) for i, t in rows]
    return spark.createDataFrame(made, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, rows, nothing):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = collections.defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    want = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_chunks_join_to_the_text_and_shared_passages_share_chunks():
    text = random.Random(1).randbytes(200_000)
    cut = exact_dedup.chunks(text)
    assert b"".join(cut) == text and max(map(len, cut)) <= exact_dedup.MAX_CHUNK
    assert len(set(cut) & set(exact_dedup.chunks(b"something else first" + text))) > 0.9 * len(cut)


def test_shards_are_even_gapless_and_repeatable(docs, rows, nothing):
    found = sharding.shard_documents(docs, shards=4).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {r.doc_id: r.text_crc32 for r in found} == {i: zlib.crc32((t or "").encode()) for i, t in rows}
    assert {tuple(r) for r in sharding.shard_documents(docs.repartition(2), shards=4).collect()} == {tuple(r) for r in found}
    assert sharding.shard_documents(nothing).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1000, 4099])
def test_permutation_covers_every_place_once(spark, n):
    places = spark.range(n).select(sharding.permuted(F.col("id"), n, 7).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(n))


def test_encoding_equals_the_public_libraries(docs, rows, nothing):
    import tiktoken
    from tokenizers import Tokenizer

    bpe = byte_bpe.ByteBpe(RANKS())
    fast = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    slow = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    slow.encode_special_tokens = True
    odd = [t or "" for _, t in rows] + ["don't  we'll ", "a_b (c), 3.5!", "<|endoftext|>", "aaaa " * 9, "x\0y", "  z"]
    for text, ids in zip(odd, bpe.encode(odd)):
        want = fast.encode_ordinary(text)
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == want
        assert slow.encode(text, add_special_tokens=False).ids == want
    got = {r.doc_id: r.decoded_sha256 for r in byte_bpe.round_trip_digests(docs).collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in rows}
    assert byte_bpe.round_trip_digests(nothing).count() == 0


def test_packing_is_gapless_and_tight(docs, rows, nothing):
    placed = packing.pack_documents(docs, capacity=64).collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for parts in [*map(sorted, sequences.values()), *map(sorted, pieces.values())]:
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
    assert all(sum(n for _, n in s) <= 64 for s in sequences.values())
    assert set(pieces) == {i for i, _ in rows}
    assert len(sequences) <= 1.05 * sum(r.length for r in placed) / 64 + 1
    assert packing.pack_documents(nothing).count() == 0


def test_plan_places_each_piece_once():
    rng = random.Random(3)
    for _ in range(50):
        counts = collections.Counter(rng.randint(1, 32) for _ in range(rng.randint(1, 400)))
        filled, placed = collections.Counter(), collections.Counter()
        for length, first, n, each, sequence, offset in packing.plan(counts, 32):
            assert first == placed[length]
            placed[length] += n
            for k in range(n):
                at = offset + k % each * length
                for token in range(at, at + length):
                    filled[sequence + k // each, token] += 1
        assert placed == counts and set(filled.values()) == {1} and max(t for _, t in filled) < 32


def test_near_duplicates(spark, docs, rows, nothing):
    prints = {}
    for i, t in rows:
        words = (t or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == _components(prints)
    assert simhash.near_duplicates(nothing).count() == 0


def _components(prints):
    """Smallest reachable id by comparing all pairs."""
    root = dict(zip(prints, prints))
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a], changed = root[b], True
    return root


def test_links_reach_exactly_two_bits(spark):
    rng = random.Random(9)
    prints = {}
    for _ in range(12):  # chains of fingerprints that drift by one to three bits
        bits = rng.getrandbits(64)
        for _ in range(12):
            prints[len(prints)] = bits
            bits ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
    signed = [(i, b - (1 << 64) if b >> 63 else b) for i, b in prints.items()]
    links = simhash.links_within_two_bits(spark.createDataFrame(signed, "node long, fingerprint long"))
    found = {r.node: r.smallest for r in simhash.smallest_reachable(links).collect()}
    assert {i: found.get(i, i) for i in prints} == _components(prints)


def test_language(spark, docs, nothing):
    rng = random.Random(2)
    parts = {"aa": ["ka", "ri", "no"], "bb": ["sch", "ung", "er"]}  # syllables of two invented languages
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20))
    made = [(i, text(lang), lang) for i in range(200) for lang in parts]
    model = language_id.fit(spark.createDataFrame([*made, (1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string"))
    held = spark.createDataFrame([(i, text(lang), lang) for i in range(50) for lang in parts], "doc_id long, text string, lang string")
    assert held.where(language_id.language_of(held, model)["lang_pred"] != F.col("lang")).count() == 0
    odd = {r.doc_id: r.p for r in docs.select("doc_id", language_id.language_of(docs, model).alias("p")).collect()}
    assert all(odd[i].lang_pred == "und" for i in (0, 2, 3, 4, 10)) and all(0 <= p.score <= 1 for p in odd.values())
    untrained = language_id.fit(nothing)
    assert {r[0] for r in docs.select(language_id.language_of(docs, untrained)["lang_pred"]).collect()} == {"und"}


def test_word_common_in_one_language_keeps_its_counts_in_all(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MIN_SHARE", 0.01)
    made = [("ka ri ka ri", "aa"), ("ka " + "ung " * 199 + "er " * 200, "bb")]
    model = language_id.fit(spark.createDataFrame(made, "text string, lang string"))
    assert model.known[model.words["ka"]].tolist() == pytest.approx([math.log(2 / 4), math.log(1 / 400)])


def test_scores(docs, rows, nothing):
    path = tokenizer_file(lm_scoring.PIECE_FILE)
    tokens = {i: [w.decode() for w in (t or "").encode().lower().split()] + [None] for i, t in rows}
    counts = collections.Counter(w for i in tokens if i % 5 for w in tokens[i])
    total = counts.total() + 0.5 * (len(counts) + 1)
    scored = lm_scoring.score_documents(docs.withColumn("learn", F.col("doc_id") % 5 != 0), "learn", path).collect()
    assert len(scored) == len(rows)
    for r in scored:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), counts.total())
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / total) for w in own)) and r.score < 0
    assert lm_scoring.score_documents(nothing.withColumn("learn", F.lit(True)), "learn", path).count() == 0


def test_word_probability_sums_all_segmentations():
    model = lm_scoring.PieceModel(tokenizer_file(lm_scoring.PIECE_FILE), {300: 5, 400: 2}, 3)

    def ways(text):
        if not text:
            return 1.0
        return sum(10 ** model.pieces[text[:k]] * ways(text[k:]) for k in range(1, len(text) + 1) if text[:k] in model.pieces)

    assert model.log10_probability("thenation") == pytest.approx(math.log10(ways("▁thenation")))


def test_quality_rules(docs, rows, nothing):
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    for i, t in rows:
        words, lines = _words(t), [x for x in (t or "").split("\n") if _words(x)]
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert tuple(got[i])[1:7] == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(covered), failed
        )
        assert not (failed and got[i].kept)
    assert quality_rules.judge_documents(nothing).count() == 0


def test_sites_that_mostly_fail_lose_their_documents(spark):
    good, bad = " ".join(f"w{k}" for k in range(30)), "short"
    made = [(i, good if i % 10 < 9 else bad, f"host{i % 7}") for i in range(700)]
    made += [(1000 + i, good if i % 10 == 0 else bad, "spam") for i in range(100)] + [(2000, bad, "small"), (2001, good, "small")]
    got = {r.doc_id: r.kept for r in quality_rules.judge_documents(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()}
    assert not any(got[1000 + i] for i in range(100)) and got[2001] and all(got[i] for i in range(700) if i % 10 < 9)


def test_quality_classifier_on_held_out_documents(spark, docs, nothing):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    all_docs, labels = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_classifier.fit(all_docs, labels.where("doc_id % 2 = 0"))
    judged = quality_classifier.judge_documents(all_docs, model, "source", "lang")
    share = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")))
    kept = {(r[0], r[1]): r[2] for r in share.collect()}
    assert kept[1, 0] > 0.97 and kept[1, 1] < 0.1 and kept[0, 0] < 0.15
    assert quality_classifier.judge_documents(docs, model, "source", "lang").count() == docs.count()
    untrained = quality_classifier.fit(nothing, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert quality_classifier.judge_documents(nothing, untrained, "source", "lang").count() == 0


def test_site_priors_leave_out_the_document_and_follow_the_spread(spark):
    """Against a plain restatement of the beta distribution's moments."""
    rng = random.Random(3)
    made = [(k, f"h{k % 7}", f"h{k % 7}/{k % 3}", min(0.99, max(0.01, rng.gauss(0.05 + 0.15 * (k % 7), 0.05)))) for k in range(200)]
    made.append((500, "alone", "alone/0", 0.3))

    def groups(at):
        found = collections.defaultdict(list)
        for row in made:
            found[row[at]].append(row[3])
        return found

    def strength(found, above):
        mean = lambda v: sum(v) / len(v)
        varies = {g: above(g) * (1 - above(g)) for g in found}
        beyond = mean([(mean(v) - above(g)) ** 2 - varies[g] / len(v) for g, v in found.items()])
        return max(mean([*varies.values()]) / beyond - 1, 0) if beyond > 0 else None

    hosts, paths = groups(1), groups(2)
    prior = sum(r[3] for r in made) / len(made)
    of_host = lambda path: sum(hosts[path.split("/")[0]]) / len(hosts[path.split("/")[0]])
    strengths = strength(hosts, lambda _: prior), strength(paths, of_host)
    expected = lambda v, own, s, above: above if s is None or len(v) - 1 + s == 0 else (sum(v) - own + s * above) / (len(v) - 1 + s)
    table = spark.createDataFrame(made, "id long, host string, path string, chance double")
    got = {r.id: r for r in quality_classifier.with_site_priors(table).collect()}
    assert len(got) == len(made) and strengths[0] is not None
    for i, host, path, own in made:
        host_prior = expected(hosts[host], own, strengths[0], prior)
        assert got[i].host_prior == pytest.approx(host_prior)
        assert got[i].path_prior == pytest.approx(expected(paths[path], own, strengths[1], host_prior))


def test_personal_data(spark, docs, nothing):
    """The addresses and numbers are made up for this test."""
    found = {
        "mail bo.x@mail1.example.com now": "mail [EMAIL] now",
        "é 10.0.0.255 or 10.0.0.256": "é [IP] or 10.0.0.256",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112": "card [CARD], not 4111 1111 1111 1112",
        "call +1 (988) 555-2485 today": "call [PHONE] today", "nothing \x01 here": "nothing \x01 here", "a@b a@b.c@d.e": "a@b [EMAIL]@d.e",
    }
    table = spark.createDataFrame(list(enumerate([*found, None])), "doc_id long, text string")
    got = pii.find_personal_data(table, pii.CandidateJudge([])).select("doc_id", pii.redacted("text").alias("text")).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate([*found.values(), None]))
    judge = pii.fit(docs)
    assert pii.find_personal_data(docs, judge).select("doc_id", "spans").distinct().count() == docs.count()
    assert pii.find_personal_data(nothing, pii.fit(nothing)).count() == 0


def test_words_before_a_number_are_seen_anywhere_in_a_text(spark):
    """The numbers are made up for this test."""
    texts = ["call 555-123-4567", "a longer text first, then call 555-123-4567", "a longer text first, then x555-123-4567"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.with_spans(table).select("doc_id", F.inline("candidates")).collect()
    assert {r.doc_id: (r.asks_call, r.in_word) for r in found} == {0: (1, 0), 1: (1, 0), 2: (0, 1)}


def test_candidates_cover_whole_runs_and_their_parts(spark):
    """The addresses and numbers are made up for this test."""
    card, number, long_name = "4111 1111 1111 1111", "5555 0000 1234 9876", "x" * 90
    texts = [f"{card} {number}", f"id 1234567-89  5551234567", f"{long_name} (at) {'a.' * 12}com", "1" * 5000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = collections.defaultdict(set)
    for r in pii.with_spans(table).select("doc_id", F.inline("candidates")).collect():
        found[r.doc_id].add(texts[r.doc_id][r.start : r.end])
    assert found == {
        0: {texts[0], card, number}, 1: {texts[1][3:], "1234567-89", "5551234567", "1234567"}, 2: {texts[2]}, 3: {texts[3]}
    }


def test_personal_data_in_other_spellings(spark):
    """The names, addresses and numbers are made up for this test."""
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("123456789", k=n))
    made = []
    for _ in range(400):
        made.append(f"Some words, then call +1 ({digits(3)}) 555-{digits(4)} or write to b{digits(2)}@mail{digits(1)}.example.com today")
        made.append(f"The order {digits(16)} of 20{digits(2)}-0{digits(1)}-1{digits(1)} has the key a{digits(9)}f and came at last")
    judge = pii.fit(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    found = {
        "If in doubt please call 555-123-4567 now": "If in doubt please call [PHONE] now",
        "Or send it to name (at) site (dot) com now": "Or send it to [EMAIL] now",
        "The order 1234567812345678 of 2024-05-17 is here": "The order 1234567812345678 of 2024-05-17 is here",
    }
    table = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    got = pii.find_personal_data(table, judge).select("doc_id", pii.redacted("text").alias("text")).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(found.values()))


def test_all_documents_outside_the_sample_set_the_threshold(spark, monkeypatch):
    """The addresses and numbers are made up for this test."""
    rng = random.Random(6)
    digits = lambda n: "".join(rng.choices("123456789", k=n))
    made = [(i, f"then +1 ({digits(3)}) 555-{digits(4)} and the order {digits(16)} too") for i in range(300)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    monkeypatch.setattr(pii, "MAX_TRAINING_DOCS", 60)
    seen = []
    examples = pii.examples
    monkeypatch.setattr(pii, "examples", lambda docs, *a: seen.append({r[0] for r in docs.select("doc_id").collect()}) or examples(docs, *a))
    assert pii.fit(table).threshold < 1
    learned, held = seen
    assert len(learned) == 60 and held == set(range(300)) - learned


@pytest.mark.parametrize("stage", ["without_copies", "without_near_copies"])
def test_dedup_with_repeated_and_missing_ids(spark, stage):
    import corpus_pipeline

    rng = random.Random(8)
    a, b, c, d, e = (" ".join("".join(rng.choices("abdeilmnorstu", k=5)) for _ in range(40)) for _ in range(5))
    made = [(1, a, "s"), (1, a, "s"), (1, a, "t"), (1, a.replace(" ", "  "), "s")]  # one text, sent four times
    made += [(2, a, "s"), (2, b, "s")]  # an id with a copy and a text of its own
    made += [(None, c, "s"), (None, c, "s"), (None, c.replace(" ", "\n"), "s"), (None, d, "s"), (3, d, "s"), (None, None, "s"), (4, e, "s")]
    table = spark.createDataFrame(made, "doc_id long, text string, source string").repartition(4)
    got = getattr(corpus_pipeline, stage)(spark, table, "").collect()
    plain = lambda text: " ".join((text or "").split())
    want = [(1, a), (2, b), (None, c), (3, d), (None, ""), (4, e)]
    assert collections.Counter((r.doc_id, plain(r.text)) for r in got) == collections.Counter(want)


def test_texts_without_any_language_label_stay(spark):
    import corpus_pipeline

    made = [(1, "some words", None), (2, "日本語", None), (3, "1 2 3", None), (4, None, None)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, table, "").collect()} == {1, 2}


def test_pipeline_stages_return_documents(spark, docs):
    import corpus_pipeline

    plain = docs.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))
    table = plain
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = spark.createDataFrame(stage(spark, table, "").collect(), plain.schema)
        assert table.columns == plain.columns
    left = {r.doc_id for r in table.collect()}
    assert 0 not in left and 53 in left and 54 not in left and 56 not in left and len(left) > 40


def test_pipeline_stages_return_any_extra_columns_unchanged(spark):
    """The addresses are made up for this test."""
    import corpus_pipeline

    rng = random.Random(12)
    prose = lambda: " ".join("".join(rng.choices("abdeilmnorstu", k=5)) for _ in range(40))
    extra = ["base", "spans", "candidates", "row_key", "row", "facts"]
    made = [(i, f"{prose()} b{i}@mail.example.com", "en", "s", 1, *[f"{c} {i}" for c in extra[:-1]], {"k": i}) for i in range(12)]
    made.append((90, made[3][1], *made[4][2:]))
    schema = "doc_id long, text string, lang string, source string, n_chars long, base string, spans string, candidates string, row_key string, row string, facts map<string,int>"
    table = spark.createDataFrame(made, schema).repartition(3)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = spark.createDataFrame(stage(spark, table, "").collect(), schema)
    left = {r.doc_id: r for r in table.collect()}
    assert sorted(left) == list(range(12))
    for i, r in left.items():
        assert r.text.endswith("[EMAIL]") and r.n_chars == len(r.text)
        assert [r[c] for c in extra] == [*[f"{c} {i}" for c in extra[:-1]], {"k": i}]
    assert corpus_pipeline.packed(spark, table, "").select("doc_id").distinct().count() == 12


def test_pipeline_stages_on_an_empty_table(spark):
    import corpus_pipeline

    table = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, table, "")
        assert result.columns == table.columns and result.count() == 0
    assert corpus_pipeline.packed(spark, table, "").count() == 0
