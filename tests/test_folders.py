"""Runs over folders of text files that the tests write, against NumPy versions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from raresignal.operators.descent import training_table
from raresignal.plans import common, folders
from raresignal.plans.sweeps import cross_validate
from raresignal.sources.versioned import read_current
from tests.brute import roc_auc
from tests.test_validation import fit, inputs, usable


def test_stratified_folds_feed_a_complete_run(spark, data_root, tmp_path):
    tables, lams = str(data_root / "sf0.001"), (0.0, 2.0, 30.0)
    x, y = inputs(t := usable(tables))
    dealt = {r["txn_id"]: r for r in folders.stratified_folds(spark, tables, out_dir=f"{tmp_path}/csv").collect()}
    assert set(dealt) == set(t["txn_id"])
    fold = np.array([dealt[i]["new_fold"] for i in t["txn_id"]])
    for label in (-1, 1):
        sizes = np.bincount(fold[y == label], minlength=5)
        assert sizes.max() - sizes.min() <= 1
    for i, r in enumerate(t["txn_id"]):
        line = np.array(dealt[r]["line"].split(","), float)
        assert np.array_equal(line[:28], x[i, :28]) and line[28] == t["amount"][i] and line[29] == (y[i] == 1)
    again = spark.read.parquet(f"{tables}/card_txns.parquet").repartition(7, "card_id")
    again.write.parquet(f"{tmp_path}/again/card_txns.parquet")
    assert {r["txn_id"]: r for r in folders.stratified_folds(spark, f"{tmp_path}/again").collect()} == dealt

    (tmp_path / "csv/fold1/more.csv").write_text("V1,V2,Class\n\n1,2,3\n")  # made-up lines to be rejected, and a blank one
    got = folders.tune_refit_test(spark, f"{tmp_path}/csv", lams, out_dir=f"{tmp_path}/out").first()
    x[:, 28] = t["amount"]  # fold files hold the amount as it is
    auc = {}
    for lam in lams:
        cells = [roc_auc(x[fold == f] @ fit(x[(fold < 4) & (fold != f)], y[(fold < 4) & (fold != f)], lam), y[fold == f]) for f in range(4)]
        auc[lam] = None if None in cells else float(np.mean(cells))
    lam = min((-round(a, 12), lam) for lam, a in auc.items() if a is not None)[1]
    beta = fit(x[fold < 4], y[fold < 4], lam)
    assert (got["lam"], got["n_train"], got["n_test"]) == (lam, (fold < 4).sum(), (fold == 4).sum())
    assert got["cv_auc"] == pytest.approx(auc[lam], abs=1e-9)
    assert got["test_auc"] == pytest.approx(roc_auc(x[fold == 4] @ beta, y[fold == 4]), abs=1e-9)
    with pytest.raises(ValueError, match="other settings"):
        cross_validate(spark, training_table(common.usable(spark, tables)), lams, (0, 1, 2, 3), f"{tmp_path}/out")
    (line,) = spark.read.text(f"{tmp_path}/out/coefficients").collect()
    assert np.allclose(np.array(line["value"].split(","), float), beta, rtol=1e-8, atol=1e-14)
    assert spark.read.parquet(f"{tmp_path}/out/mean_auc").count() == 3
    assert Counter(r["reason"] for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()) == {"header": 1, "field_count": 1}


def test_models_read_from_text_files(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.001")
    beta = np.random.default_rng(0).normal(size=29)
    text = ",".join(map(repr, beta.tolist()))
    # Made-up files, most of them damaged.
    files = {
        "1.txt": text, "model_id=2/part-0001.txt": f"  {text}\n\n", "3.txt": "   ", "4.txt": "\n", "5.txt": text + ",1", "6.txt": text.replace(",", ",,", 1),
        "7.csv": "NaN," * 28 + "1", "8.txt": "1e999," * 28 + "1", "9": "0," * 28 + "1d", "10.txt": b"\xff\xfe,\x00", "notes.txt": text,
    }
    for name, content in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    got = {r["model_id"]: r for r in folders.import_text_models(spark, f"{tmp_path}/in", tables, out_dir=f"{tmp_path}/out").collect()}
    assert {k: r["n_values"] for k, r in got.items()} == {1: 29, 2: 29, 3: 0, 4: 0, 5: 30, 6: 30, 7: 29, 8: 29, 9: 29, 10: 2, None: 29}
    assert {k for k, r in got.items() if r["accepted"]} == {1, 2}
    x, y = inputs(t := usable(tables))
    test = t["fold"].to_numpy() == 4
    for k, r in got.items():
        assert (r["beta"], r["auc"]) == ((beta.tolist(), pytest.approx(roc_auc(x[test] @ beta, y[test]), abs=1e-12)) if k in (1, 2) else (None, None))
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 9
    folders.import_text_models(spark, f"{tmp_path}/in/model_id=2", tables, out_dir=f"{tmp_path}/out")
    assert sorted(r["model_id"] for r in read_current(spark, f"{tmp_path}/out/store").collect()) == [1, 2]
