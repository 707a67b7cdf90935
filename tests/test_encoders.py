"""Vocabularies, nominal feature slots and model input spreading, on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from stowage.operators.models import assemble, boosting, categorical_slots, training_input


def test_nominal_slots_survive_the_cut_and_the_fit_uses_them(spark):
    rows = [(i, float(i % 7), i % 3, int(i % 3 == 1 or i % 7 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, x double, kind int, y int").withColumn("y", F.col("y") == 1)
    vec = assemble(df, ["x", "kind"], "y", keep=["id"], categorical={"kind": 3})
    assert categorical_slots(vec.schema["features"]) == {1: 3}
    data = training_input(vec)
    assert categorical_slots(data.schema["features"]) == {1: 3}
    assert data.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert data.count() == 300
    model = boosting(max_iter=5, max_depth=2, min_instances=1).fit(data)
    assert model.transform(data).where(F.col("prediction") == F.col("label")).count() == 300
