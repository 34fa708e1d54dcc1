"""Passenger SVM and specimen perceptron jobs: the laws their tables satisfy."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tablemill.plans import passengers, specimens
from tablemill.sources.tables import read_table
from tests.conftest import data_dir

SF = data_dir("sf0.01")


def test_passenger_svm(spark, scratch_dir):
    job = passengers.run_survival_svm(spark, read_table(spark, SF, "passengers"), scratch_dir)
    s = job.summary.first()
    assert s.accuracy > s.majority_share
    assert math.isclose(s.accuracy + s.test_error, 1.0, abs_tol=1e-12)
    assert s.n_train + s.n_test + s.n_skipped == s.n_rows
    w = dict(job.weights.collect())
    assert sorted(w) == sorted(["pclass", "age", "fare", "sex_index", "intercept"])
    test = job.features.table.where("not in_train").select(
        "passenger_id", vector_to_array("features").alias("x"))
    preds = {r.passenger_id: r for r in job.predictions.collect()}
    rows = test.collect()
    assert {r.passenger_id for r in rows} == set(preds)
    for r in rows:
        score = w["intercept"] + sum(w[t] * v for t, v in zip(passengers.FEATURES, r.x))
        p = preds[r.passenger_id]
        assert math.isclose(score, p.raw_score, rel_tol=1e-9, abs_tol=1e-9)
        assert p.prediction == (1.0 if p.raw_score > 0 else 0.0)
    right = sum(p.prediction == p.survived for p in preds.values())
    assert math.isclose(right / len(preds), s.accuracy, rel_tol=1e-12)


def test_sex_index_agrees_with_feature_table(spark):
    index = {r.sex: r.sex_index for r in passengers.passenger_sex_index(spark, SF).collect()}
    raw = read_table(spark, SF, "passengers").dropDuplicates(["passenger_id"]) \
        .select("passenger_id", F.lower(F.trim("sex")).alias("sex")).collect()
    sex_of = {r.passenger_id: r.sex for r in raw}
    for r in passengers.passenger_feature_table(spark, SF).collect():
        assert r.sex_index == index[sex_of[r.passenger_id]]
        assert r.features == [float(r.pclass), r.age, r.fare, r.sex_index]


def test_species_chain(spark, scratch_dir):
    job = specimens.run_species_model(spark, read_table(spark, SF, "specimens"), scratch_dir)
    s = job.summary.first()
    assert s.accuracy_pct > s.majority_pct
    assert len(job.chain.stages) == 5
    dictionary = [r.species for r in
                  specimens.species_label_index(spark, SF).orderBy("label_index").collect()]
    assert job.dictionary == dictionary
    preds = job.predictions.collect()
    assert len(preds) == s.n_test
    right = 0
    for r in preds:
        assert r.predicted_species == dictionary[int(r.prediction)]
        right += r.predicted_species == r.species
    assert math.isclose(100.0 * right / len(preds), s.accuracy_pct, rel_tol=1e-12)
