"""Headed CSV manifests: exact round trips through fresh folders, and hand-written files."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from stowage.sources import manifest
from stowage.sources.manifest import (
    LABELLED_SCHEMA,
    labelled_manifest,
    manifest_csv,
    manifest_folder,
    unlabelled_manifest,
    write_manifest_csv,
)
from stowage.sources.sinks import write_predictions_csv


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("labelled", [True, False])
def test_round_trip_keeps_every_value(spark, odd_dir, labelled):
    src = labelled_manifest(spark, odd_dir) if labelled else unlabelled_manifest(spark, odd_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "manifest")
    write_manifest_csv(src, out)
    back = manifest_csv(spark, out, labelled=labelled)
    assert back.columns == src.columns
    assert _rows(back) == _rows(src)


def test_hand_written_file(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Invented passengers, made up for this test: a byte-order mark before the
    # header, a quoted name with a comma, empty fields, a NaN amount and a
    # repeated row.
    text = (
        "\ufeffPassengerId,HomePlanet,CryoSleep,Cabin,Destination,Age,VIP,RoomService,FoodCourt,"
        "ShoppingMall,Spa,VRDeck,Name,Transported\n"
        "0001_01,Europa,False,B/0/P,TRAPPIST-1e,39.0,False,0.0,0.0,0.0,0.0,0.0,Ada Bell,False\n"
        '0002_01,,True,,55 Cancri e,,,,NaN,0.0,0.0,0.0,"Bell, Ada",True\n'
        '0002_01,,True,,55 Cancri e,,,,NaN,0.0,0.0,0.0,"Bell, Ada",True\n'
        "0003_02,Mars,,F/7/S,,4.0,False,1.5,,,,,,False\n"
    )
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    got = _rows(manifest_csv(spark, folder))
    assert got == sorted([
        ("0001_01", "Europa", False, "B/0/P", "TRAPPIST-1e", 39.0, False, 0.0, 0.0, 0.0, 0.0, 0.0, "Ada Bell", False),
        ("0002_01", None, True, None, "55 Cancri e", None, None, None, None, 0.0, 0.0, 0.0, "Bell, Ada", True),
        ("0003_02", "Mars", None, "F/7/S", None, 4.0, False, 1.5, None, None, None, None, None, False),
    ], key=repr)
    assert manifest_csv(spark, folder, distinct=False).count() == 4


def test_predictions_file_reads_back(spark, odd_dir):
    from pyspark.sql import functions as F

    preds = unlabelled_manifest(spark, odd_dir).select(
        "PassengerId", (F.coalesce(F.col("Age"), F.lit(0.0)) > 30).alias("Transported")
    )
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "predictions")
    write_predictions_csv(preds, out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["PassengerId", "Transported"]
    assert {r[1] for r in back.collect()} <= {"True", "False"}
    expected = preds.select("PassengerId", F.when(F.col("Transported"), "True").otherwise("False"))
    assert _rows(back) == _rows(expected)


def test_folder_of_files_with_columns_in_any_order(spark, tmp_path):
    """The passengers are made up for this test."""
    full = [f.name for f in LABELLED_SCHEMA.fields]
    names = [' Ann "Bo" Lee ', "Ünal, Aşk", "back\\slash\\", "line\nbreak", None, "PassengerId", '"', "a;b\tc"]
    made = []
    for i in range(40):
        row = dict.fromkeys(full)
        row |= {"PassengerId": f"{i // 3:04}_{i % 3:02}", "Name": names[i % 8], "VIP": [True, False, None][i % 3], "Spa": [0.5, None][i % 2]}
        made.append(row | {"Transported": i % 2 == 0 if i % 4 else None, "Age": float(i)})
    orders = [full, full[::-1], full[5:-1] + full[:5], [c for c in full if c not in ("Transported", "HomePlanet")]]
    want = set()
    for k, order in enumerate(orders):
        (tmp_path / f"sub{k % 2}").mkdir(exist_ok=True)
        with open(tmp_path / f"sub{k % 2}" / f"{k}.csv", "w", newline="", encoding="utf-8-sig" if k == 1 else "utf-8") as out:
            writer = csv.writer(out, lineterminator="\n")
            writer.writerow(order)
            for row in made[k::4] + made[k : k + 1]:
                writer.writerow(["" if row[c] is None else row[c] for c in order])
                want.add((*[row[c] if c in order else None for c in full], "Transported" in order))
    got = manifest_folder(spark, str(tmp_path)).collect()
    assert len(got) == len(want) == 40 and {tuple(r) for r in got} == want


def test_column_places_are_looked_up_once_per_file(spark, tmp_path):
    """The passenger is made up for this test."""
    (tmp_path / "one.csv").write_text("Name,PassengerId,Age\nAnn,0001_01,7\n")
    rows = manifest_folder(spark, str(tmp_path))
    assert [(r.PassengerId, r.Name, r.Age, r.labelled) for r in rows.collect()] == [("0001_01", "Ann", 7.0, False)]
    assert "array_position" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_only_lines_with_the_key_name_are_split(spark, tmp_path, monkeypatch):
    """The passenger is made up for this test."""
    (tmp_path / "one.csv").write_text("\nPassengerId,Name\n0001_01,PassengerId\n,\n")
    found, join = [], manifest.join_few_keys
    monkeypatch.setattr(manifest, "join_few_keys", lambda rows, headers, *args: found.append(headers) or join(rows, headers, *args))
    assert [(r.PassengerId, r.Name) for r in manifest_folder(spark, str(tmp_path)).collect()] == [("0001_01", "PassengerId")]
    plan = found[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == plan.count("THEN transform(split(") > 0
