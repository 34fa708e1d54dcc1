"""Jobs that start from text files, on made-up files, and the forest search."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tablemill.operators.learners import random_forest
from tablemill.plans.forest_search import run_forest_search
from tablemill.plans.price_files import analyse_price_files
from tablemill.plans.vector_files import score_files, train_and_score, train_on_files
from tablemill.plans.vectors import BINARY, binary_forest_holdout, prepare_examples
from tests.conftest import data_dir


def write(folder: str, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
    return folder


def test_price_files_of_an_empty_folder(spark, scratch_dir):
    row = analyse_price_files(spark, write(f"{scratch_dir}/in", {"a.csv": []}), f"{scratch_dir}/out").headline.first()
    assert (row.n_bars, row.n_quarantined, row.mean_open, row.corr_high_volume) == (0, 0, None, None)


def test_vector_files_with_unseen_labels_values_and_features(spark, scratch_dir):
    rng = random.Random(2)
    lines = []
    for _ in range(300):   # slot 2 is categorical; slot 1 decides the label
        label = rng.randrange(2)
        lines.append(f"{label} 1:{100 * label + rng.randrange(1, 60)} 2:{rng.randrange(1, 4)}")
    training = write(f"{scratch_dir}/training", {"any name": ["# comment", *lines, "1 0:4", "x 1:4"]})
    scoring = write(f"{scratch_dir}/scoring", {
        "new": ["1 1:150 2:99", "0.0 1:5 2:1 9:7", "7 1:150 2:2", "", "0 5:1", "1 2:3 1:3"]})
    chain = train_on_files(spark, training, f"{scratch_dir}/fitted", random_forest(feature_subset="all"))
    quarantined = spark.read.parquet(f"{scratch_dir}/fitted/quarantine").collect()
    assert {(row.line, row.reason) for row in quarantined} == {("1 0:4", "index_zero"), ("x 1:4", "bad_label")}
    scored = score_files(spark, scoring, chain, f"{scratch_dir}/scored")
    assert sorted((row.label, row.predicted_label) for row in scored.collect()) == [(0, 0), (0, 0), (1, 1), (7, 1)]


def test_vector_files_without_lines(spark, scratch_dir):
    empty, some = (write(f"{scratch_dir}/{name}", {"f": lines}) for name, lines in {"empty": [], "some": ["1 1:2"]}.items())
    assert train_and_score(spark, empty, empty, f"{scratch_dir}/a").isEmpty()
    with pytest.raises(ValueError, match="no valid line"):
        train_and_score(spark, empty, some, f"{scratch_dir}/b")


def test_forest_search(spark, scratch_dir):
    examples = prepare_examples(spark, data_dir("sf0.01"), BINARY, f"{scratch_dir}/examples")
    found = run_forest_search(spark, examples, scratch_dir, depths=(1, 5), sizes=(10,)).collect()
    assert [(row.max_depth, row.num_trees) for row in found] == [(1, 10), (5, 10)]
    chosen = next(row for row in found if row.chosen)
    assert chosen.cv_accuracy == max(row.cv_accuracy for row in found)
    assert [row.test_accuracy is None for row in found] == [not row.chosen for row in found]
    # The chosen forest has the settings of the plain holdout job, so it is the same forest.
    holdout = binary_forest_holdout(spark, data_dir("sf0.01")).first()
    assert chosen.max_depth == 5 and chosen.test_accuracy == pytest.approx(holdout.accuracy)
    assert min(chosen.test_accuracy, chosen.cv_accuracy) > holdout.majority_share
