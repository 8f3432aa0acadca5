"""Stops, reruns, failed writes, time zones and missing data: what jobs leave behind and return."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from raresignal.operators import descent
from raresignal.operators.newton import newton_fit
from raresignal.plans import common, evaluation, fitting, reports, sweeps, training
from raresignal.session import scoped_conf
from raresignal.sources.models import read_model_text, valid_models
from raresignal.sources.versioned import read_current, replace_current


@pytest.fixture
def folder(data_root) -> str:
    return f"{data_root}/sf0.001"


def test_stopped_sweep_goes_on_where_it_was(spark, folder, tmp_path, monkeypatch):
    data = descent.training_table(common.usable(spark, folder))
    monkeypatch.setattr(descent, "SAVE_PASSES", 2)
    sweep = lambda out: sweeps.cross_validate(spark, data, (0.0, 1.0), (0, 1, 2), str(tmp_path / out), max_iter=6, eps=0.0)
    whole, fits = sweep("whole")
    whole = {(r.lam, r.fold): r.auc for r in whole.collect()}

    save, saves = fitting._save_fits, []

    def save_and_stop(*args):
        save(*args)
        saves.append(args)
        if len(saves) == 2:
            raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(fitting, "_save_fits", save_and_stop)
        sweep("stopped")
    passes, one_pass = [], descent.loss_and_gradient
    monkeypatch.setattr(descent, "loss_and_gradient", lambda *a, **k: passes.append(1) or one_pass(*a, **k))
    again, later = sweep("stopped")
    assert len(passes) == 2  # of six
    assert {(r.lam, r.fold): r.auc for r in again.collect()} == pytest.approx(whole)
    for a, b in zip(fits, later, strict=True):
        assert np.allclose(a.beta, b.beta, rtol=1e-9) and [t[0] for t in b.trace] == [1, 2, 3, 4, 5, 6]
    cells, new = sweep("stopped")
    assert not new and len(passes) == 2 and cells.where("source = 'log'").count() == 6


def test_resumed_run_logs_each_cell_once(spark, folder, tmp_path, monkeypatch):
    settings = sweeps._settings
    monkeypatch.setattr(sweeps, "_settings", lambda cfg: settings(cfg) | {"max_iter": 1})
    first, second = (sweeps.resume_lambda_sweep(spark, folder, out_dir=str(tmp_path)).collect() for _ in range(2))
    fitted = {(r.lam, r.fold) for r in first if r.source == "fit"}
    assert fitted and all(r.source == "log" for r in second)
    assert {(r.lam, r.fold): r.auc for r in first} == {(r.lam, r.fold): r.auc for r in second}
    log = Counter((r.lam, r.fold) for r in spark.read.parquet(f"{tmp_path}/sweep_log").collect())
    assert log == dict.fromkeys(fitted, 1)


def test_ranked_scores_stay_in_order_over_many_partitions(spark, folder):
    many = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    with scoped_conf(spark, many):
        rows = evaluation.rank_scores(spark, folder).collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.margin, r.txn_id) for r in rows] == sorted((r.margin, r.txn_id) for r in rows)


def test_distinct_cards_are_exact_for_small_hours(spark, tmp_path):
    """Made-up hours of 90 cards each, every card twice."""
    rows = spark.range(300 * 180).select(
        (F.col("id") % 27_000).alias("card_id"), F.timestamp_seconds(F.floor(F.col("id") % 27_000 / 90) * 3600).alias("event_ts")
    )
    rows.write.parquet(f"{tmp_path}/card_txns.parquet")
    got = reports.approx_distinct_cards_hourly(spark, str(tmp_path)).collect()
    assert len(got) == 300 and all((r.n_rows, r.cards) == (180, 90) for r in got)


def test_late_arrivals_do_not_depend_on_the_time_zone(spark, folder):
    found = []
    for zone in ("UTC", "America/New_York"):
        with scoped_conf(spark, {"spark.sql.session.timeZone": zone}):
            found.append(reports.late_arrival_report(spark, folder).agg(F.sum("n_after_window"), F.sum("n_late")).first())
    assert found[0] == found[1]


def test_quarantine_holds_whole_transactions(spark, folder, tmp_path):
    failed = reports.validate_txns(spark, folder, out_dir=str(tmp_path)).collect()
    raw = common.txns(spark, folder)
    stored = spark.read.parquet(f"{tmp_path}/quarantine")
    assert set(raw.columns) < set(stored.columns) and stored.count() == len(failed) > 0
    assert stored.select(*raw.columns).exceptAll(raw).count() == 0


def test_later_export_is_merged_into_the_stored_table(spark, folder, tmp_path):
    raw, out = common.txns(spark, folder), str(tmp_path / "clean")
    for name, part in (("a", raw.where("txn_id % 3 > 0")), ("b", raw.where("txn_id % 3 < 2"))):
        part.write.parquet(f"{tmp_path}/{name}/card_txns.parquet")
        merged = reports.upsert_clean_txns(spark, f"{tmp_path}/{name}", out_dir=out)
    assert merged.count() == raw.select("txn_id").distinct().count()


def test_failed_write_leaves_the_stored_table(spark, tmp_path):
    path = str(tmp_path)
    assert read_current(spark, path) is None
    replace_current(spark.range(3), path)
    with pytest.raises(Exception, match="broken"):
        replace_current(spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")), path)
    assert read_current(spark, path).count() == 3
    replace_current(read_current(spark, path).where("id > 0"), path)
    assert read_current(spark, path).count() == 2


def test_days_without_training_rows_are_reported(spark, folder, tmp_path, monkeypatch):
    """The export with a made-up first day on which only unusable rows arrive."""
    raw = common.txns(spark, folder)
    first = raw.agg(F.min("ingest_ts")).first()[0]
    early = raw.limit(3).withColumn("ingest_ts", F.lit(first - timedelta(days=2)).cast(raw.schema["ingest_ts"].dataType)).withColumn("class", F.lit(None).cast(raw.schema["class"].dataType))
    raw.unionByName(early.withColumn("txn_id", -F.col("txn_id") - 1)).write.parquet(f"{tmp_path}/card_txns.parquet")
    fit = training.fit_cells
    monkeypatch.setattr(training, "fit_cells", lambda *a, **k: fit(*a, **k, max_iter=1))
    got = training.daily_retrain_as_labels_arrive(spark, str(tmp_path)).orderBy("day").collect()
    assert (got[0].day, got[0].n_train, got[0].test_auc) == ((first - timedelta(days=2)).date(), 0, None)
    assert got[-1].n_train > 0 and len(got) == raw.select(F.to_date("ingest_ts")).distinct().count() + 1


def test_newton_fit_stopped_early_is_no_minimum(spark, folder):
    data = descent.training_table(common.usable(spark, folder))
    with pytest.raises(FloatingPointError, match="not at the minimum"):
        newton_fit(spark, data, [(0, 1.0, (0, 1, 2, 3))], max_iter=1)


def test_exported_models_are_read_back(spark, folder, tmp_path):
    evaluation.export_model_text(spark, folder, out_dir=str(tmp_path))
    got = {r.model_id: r.beta for r in read_model_text(spark, f"{tmp_path}/text").collect()}
    assert got == {r.model_id: r.beta for r in valid_models(common.models(spark, folder)).collect()}
