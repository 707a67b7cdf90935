"""Raw CSV line ingestion against a line-by-line parse with Python's csv module."""

from __future__ import annotations

import csv
import os
import re
import tempfile

import duckdb
import pytest

from stowage.plans.ingest import ingest_passenger_files, quarantine_bad_lines
from stowage.sources.csv_lines import ingest, quarantine
from stowage.sources.manifest import table_path
from stowage.sources.sinks import write_ingested

NUMBER = re.compile(r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
FLAGS = {"CryoSleep", "VIP", "Transported"}
NUMS = {"Age", "RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck"}


def brute_force(data_dir):
    rows = duckdb.connect().execute(
        f"SELECT line_id, source_file, line_no, line FROM read_parquet('{table_path(data_dir, 'passenger_csv_lines')}')"
        " ORDER BY source_file, line_no"
    ).fetchall()
    files = {}
    for r in rows:
        files.setdefault(r[1], []).append(r)
    good, bad = {}, {}
    for name, lines in files.items():
        header = None
        for line_id, _, line_no, text in lines:
            text = text[:-1] if text.endswith("\r") else text
            if text == "":
                continue
            if header is None:
                header = text.lstrip("﻿").split(",")
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                bad[line_id] = "count"
                continue
            rec = dict(zip(header, fields))
            if not rec["PassengerId"]:
                bad[line_id] = "key"
                continue
            if any(rec[c] not in ("", "True", "False") for c in FLAGS if c in rec):
                bad[line_id] = "flag"
                continue
            if any(rec[c] and not NUMBER.match(rec[c]) for c in NUMS):
                bad[line_id] = "number"
                continue
            typed = {}
            for c, v in rec.items():
                if v == "":
                    typed[c] = None
                elif c in FLAGS:
                    typed[c] = v == "True"
                elif c in NUMS:
                    typed[c] = float(v)
                else:
                    typed[c] = v
            typed["labelled"] = "Transported" in header
            good.setdefault(rec["PassengerId"], (line_id, typed))
            if line_id < good[rec["PassengerId"]][0]:
                good[rec["PassengerId"]] = (line_id, typed)
    return {k: v[1] for k, v in good.items()}, bad


@pytest.fixture(scope="module")
def expected(sf001):
    return brute_force(sf001)


def test_ingested_rows_match_line_by_line_parse(spark, sf001, expected):
    good, _ = expected
    got = {r["PassengerId"]: r.asDict() for r in ingest_passenger_files(spark, sf001).collect()}
    assert set(got) == set(good)
    for key, rec in good.items():
        for c, v in rec.items():
            assert got[key][c] == v, (key, c, got[key][c], v)
        if not rec["labelled"]:
            assert got[key]["Transported"] is None


def test_quarantine_matches_line_by_line_parse(spark, sf001, expected):
    _, bad = expected
    got = {r.line_id: r.reason for r in quarantine_bad_lines(spark, sf001).collect()}
    assert set(got) == set(bad)
    assert all(got.values())


def test_odd_lines_parse_the_same(spark, odd_dir):
    good, bad = brute_force(odd_dir)
    assert {r.PassengerId for r in ingest_passenger_files(spark, odd_dir).collect()} == set(good)
    assert {r.line_id for r in quarantine_bad_lines(spark, odd_dir).collect()} == set(bad)


def test_rerun_writes_no_duplicates(spark, sf001):
    from stowage.plans.ingest import _lines

    out = tempfile.mkdtemp(prefix="stowage-ingest-")
    lines = _lines(spark, sf001)
    first = write_ingested(lines, out)
    counts = {k: spark.read.parquet(p).count() for k, p in first.items()}
    second = write_ingested(lines, out)
    assert {k: spark.read.parquet(p).count() for k, p in second.items()} == counts
    assert os.path.isdir(second["labelled"])


HEADER = "PassengerId,HomePlanet,CryoSleep,Cabin,Destination,Age,VIP,RoomService,FoodCourt,ShoppingMall,Spa,VRDeck,Name"


@pytest.mark.parametrize("labelled", [True, False])
def test_quotes_open_a_section_only_at_the_start_of_a_field(spark, labelled):
    """The lines are made up for this test."""
    names = {
        "0001_01": '"' + "x, " * 33_334 + '"', "0002_01": 'A "B, C" D', "0003_01": 'Al 6" Bo', "0004_01": '"Bo, ""Al"""',
        "0005_01": '"never closed',
    }
    end = ",True" if labelled else ""
    lines = [HEADER + (",Transported" if labelled else "")]
    lines += [f"{key},Earth,False,F/1/S,TRAPPIST-1e,30.0,False,0.0,0.0,0.0,0.0,0.0,{name}{end}" for key, name in names.items()]
    table = spark.createDataFrame(
        [(i, "made.csv", i, line) for i, line in enumerate(lines, 1)], "line_id long, source_file string, line_no long, line string"
    )
    got = {r.PassengerId: r.Name for r in ingest(table).collect()}
    assert got == {"0001_01": "x, " * 33_334, "0003_01": 'Al 6" Bo', "0004_01": 'Bo, "Al"'}
    assert {r.line_id for r in quarantine(table).collect()} == {3, 6}
