"""Streaming jobs on small hand-made arrivals: restarts neither lose nor double rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tablemill.operators.merge import CURRENT_COLUMNS, CurrentBarsTable, merge_quotes
from tablemill.sources.tables import DAILY_QUOTES_SCHEMA, TEXT_LINES_SCHEMA
from tablemill.streaming.quotes import read_monthly, start_monthly_mean_close, start_quote_upsert
from tablemill.streaming.vectors import read_stream_examples, start_vector_ingest


def _quotes(spark, rows):
    return spark.createDataFrame(rows, DAILY_QUOTES_SCHEMA)


def _t(day, hour=22):
    return dt.datetime(2016, 1, day, hour, 0, 0)


# Made-up deliveries: a repeat, a restatement loaded later, a late bar for an
# earlier month, a lower-case symbol with a space, and an older restatement
# that arrives after the newer one.
BATCH_1 = [
    ("ABCDE", dt.date(2016, 1, 4), 10.0, 11.0, 9.0, 10.5, 10.5, 100, _t(4)),
    ("ABCDE", dt.date(2016, 1, 4), 10.0, 11.0, 9.0, 10.5, 10.5, 100, _t(4)),
    ("ABCDE", dt.date(2016, 1, 5), 10.5, 12.0, 10.0, 11.0, 11.0, 200, _t(5)),
]
BATCH_2 = [
    ("ABCDE", dt.date(2016, 1, 5), 10.5, 12.0, 10.0, 11.5, 11.5, 250, _t(9)),
    ("abcde ", dt.date(2015, 12, 31), 9.0, 9.5, 8.5, 9.25, 9.25, 50, _t(10)),
]
BATCH_3 = [
    ("ABCDE", dt.date(2016, 1, 5), 10.5, 12.0, 10.0, 10.75, 10.75, 220, _t(7)),
]


def _land(spark, rows, landing):
    _quotes(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def test_quote_upsert_stream_with_restart(spark, scratch_dir):
    landing, table, ck = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ck"))
    _land(spark, BATCH_1, landing)
    start_quote_upsert(spark, landing, table, ck).awaitTermination()
    _land(spark, BATCH_2, landing)
    _land(spark, BATCH_3, landing)
    start_quote_upsert(spark, landing, table, ck, max_files_per_trigger=1).awaitTermination()
    start_quote_upsert(spark, landing, table, ck).awaitTermination()
    got = {(r.symbol, r.trade_date): r for r in
           CurrentBarsTable(spark, table).current().select(*CURRENT_COLUMNS).collect()}
    assert set(got) == {("ABCDE", dt.date(2016, 1, 4)), ("ABCDE", dt.date(2016, 1, 5)),
                        ("ABCDE", dt.date(2015, 12, 31))}
    assert got[("ABCDE", dt.date(2016, 1, 4))].versions == 1
    newest = got[("ABCDE", dt.date(2016, 1, 5))]
    assert (newest.close, newest.volume, newest.versions) == (11.5, 250, 3)
    batch = merge_quotes(spark, _quotes(spark, BATCH_1 + BATCH_2 + BATCH_3),
                         os.path.join(scratch_dir, "batch")).collect()
    assert sorted(map(tuple, batch)) == sorted(tuple(r) for r in got.values())


@pytest.mark.parametrize("step", ["_append_deliveries", "_replace_current"])
@pytest.mark.parametrize("when", ["before", "after"])
def test_merge_stopped_at_any_step_and_repeated(spark, scratch_dir, monkeypatch, step, when):
    table = CurrentBarsTable(spark, os.path.join(scratch_dir, "table"))
    table.merge(_quotes(spark, BATCH_1))
    write = getattr(CurrentBarsTable, step)

    def stopped(self, *args):
        if when == "after":
            write(self, *args)
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(CurrentBarsTable, step, stopped)
        with pytest.raises(InterruptedError):
            table.merge(_quotes(spark, BATCH_2 + BATCH_3))
    if step == "_replace_current" and when == "before":
        # The replaced month may be gone already when the job stops.
        shutil.rmtree(os.path.join(table.current_path, "trade_month=2016-01-01"))
    table.merge(_quotes(spark, BATCH_2 + BATCH_3))
    whole = merge_quotes(spark, _quotes(spark, BATCH_1 + BATCH_2 + BATCH_3),
                         os.path.join(scratch_dir, "whole"))
    got = table.current().select(*CURRENT_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))


def test_monthly_stream_replaces_restated_values(spark, scratch_dir):
    landing, table, ck = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ck"))
    _land(spark, BATCH_1, landing)
    start_monthly_mean_close(spark, landing, table, ck).awaitTermination()
    _land(spark, BATCH_2 + BATCH_3, landing)
    start_monthly_mean_close(spark, landing, table, ck).awaitTermination()
    got = {(r.symbol, r.year, r.month): (r.mean_close, r.n_bars)
           for r in read_monthly(spark, table).collect()}
    assert got == {("ABCDE", 2016, 1): ((10.5 + 11.5) / 2, 2), ("ABCDE", 2015, 12): (9.25, 1)}


def test_vector_stream_each_file_once(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    files = [
        [("binary-000-0001.libsvm", 1, "# header"), ("binary-000-0001.libsvm", 2, "1 1:5 3:2"),
         ("binary-000-0001.libsvm", 3, "0 2:0 0:1")],
        [("multiclass-000-0001.txt", 1, "2 1:0.5 4:-1"), ("multiclass-000-0001.txt", 2, "")],
    ]
    spark.createDataFrame(files[0], TEXT_LINES_SCHEMA).coalesce(1).write.parquet(landing)
    start_vector_ingest(spark, landing, out, ck).awaitTermination()
    spark.createDataFrame(files[1], TEXT_LINES_SCHEMA).coalesce(1).write.mode("append") \
        .parquet(landing)
    start_vector_ingest(spark, landing, out, ck).awaitTermination()
    start_vector_ingest(spark, landing, out, ck).awaitTermination()
    rows = read_stream_examples(spark, out).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no, r.indices, r.values) for r in rows] == [
        ("binary-000-0001.libsvm", 2, [0, 2], [5.0, 2.0]),
        ("multiclass-000-0001.txt", 1, [0, 3], [0.5, -1.0]),
    ]
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r.line_no, r.reason) for r in quarantine] == [(3, "index_zero")]
    assert read_stream_examples(spark, out).where(F.col("label") == 2.0).count() == 1


def test_specimen_scoring_stream_matches_batch(spark, scratch_dir):
    from tablemill.plans.specimens import MEASUREMENTS, run_species_model
    from tablemill.sources.tables import read_table
    from tablemill.streaming.specimens import read_scored, scoring_chain, start_specimen_scoring
    from tests.conftest import data_dir

    specimens = read_table(spark, data_dir("sf0.01"), "specimens")
    model = run_species_model(spark, specimens, os.path.join(scratch_dir, "model"))
    cut = specimens.select(F.percentile_approx(F.unix_micros("recorded_at"), 0.5)).first()[0]
    first = specimens.where(F.unix_micros("recorded_at") < cut)
    rest = specimens.where(F.unix_micros("recorded_at") >= cut)
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    first.coalesce(1).write.parquet(landing)
    start_specimen_scoring(spark, landing, model.chain_path, out, ck).awaitTermination()
    rest.coalesce(1).write.mode("append").parquet(landing)
    first.coalesce(1).write.mode("append").parquet(landing)   # the same uploads again
    start_specimen_scoring(spark, landing, model.chain_path, out, ck).awaitTermination()
    scored = {r.specimen_id: r.predicted_species for r in read_scored(spark, out).collect()}
    complete = specimens.dropDuplicates(["specimen_id"])
    for c in MEASUREMENTS:
        complete = complete.where(F.col(c).isNotNull())
    batch = scoring_chain(model.chain_path).transform(complete).select(
        "specimen_id", "predicted_species").collect()
    assert len(scored) == len(batch) == read_scored(spark, out).count()
    assert all(scored[r.specimen_id] == r.predicted_species for r in batch)
