"""Run one job from the command line and write its result as Parquet.

    python -m tablemill.cli JOB DATA_DIR OUTPUT [--master local[8]]

``DATA_DIR`` holds the raw tables as ``<table>.parquet``; the result is
written to ``OUTPUT``, which must not exist yet.  Side tables and models go
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from tablemill.plans import csv_prices, passengers, prices, specimens, vectors
from tablemill.session import build_session

#: Batch jobs by name.
JOBS = {
    "price_report": prices.price_report,
    "quote_latest_merge": prices.quote_latest_merge,
    "quote_quality_check": prices.quote_quality_check,
    "current_bar_restatements": prices.current_bar_restatements,
    "quote_delivery_lag": prices.quote_delivery_lag,
    "raw_table_profile": prices.raw_table_profile,
    "quote_describe": prices.quote_describe,
    "monthly_mean_close": prices.monthly_mean_close,
    "monthly_mean_close_by_symbol": prices.monthly_mean_close_by_symbol,
    "yearly_max_high_by_symbol": prices.yearly_max_high_by_symbol,
    "daily_max_high": prices.daily_max_high,
    "hv_ratio": prices.hv_ratio,
    "quote_csv_ingest": csv_prices.quote_csv_ingest,
    "quote_line_quarantine": csv_prices.quote_line_quarantine,
    "vector_line_quarantine": vectors.vector_line_quarantine,
    "csv_price_report": csv_prices.csv_price_report,
    "csv_monthly_mean_close": csv_prices.csv_monthly_mean_close,
    "vector_line_ingest": vectors.vector_line_ingest,
    "vector_label_index": vectors.vector_label_index,
    "vector_category_slots": vectors.vector_category_slots,
    "binary_tree_holdout": vectors.binary_tree_holdout,
    "binary_forest_holdout": vectors.binary_forest_holdout,
    "binary_boosted_3_holdout": vectors.binary_boosted_3_holdout,
    "binary_boosted_10_holdout": vectors.binary_boosted_10_holdout,
    "multiclass_perceptron_holdout": vectors.multiclass_perceptron_holdout,
    "binary_naive_bayes_holdout": vectors.binary_naive_bayes_holdout,
    "binary_svm_weights": vectors.binary_svm_weights,
    "learner_comparison": vectors.learner_comparison,
    "site_submission_quality": specimens.site_submission_quality,
    "specimen_species_perceptron": specimens.specimen_species_perceptron,
    "specimen_predictions": specimens.specimen_predictions,
    "passenger_survival_svm": passengers.passenger_survival_svm,
    "passenger_predictions": passengers.passenger_predictions,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tablemill-{args.job}", master=args.master)
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
