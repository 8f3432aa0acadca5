"""Model text export and registration: exact round trips."""

from __future__ import annotations

import struct

from raresignal.plans import common, evaluation
from raresignal.sources.versioned import read_current


def _bits(v: float) -> bytes:
    return struct.pack("<d", v)


def test_text_lines_parse_back_bit_for_bit(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    lines = {r["model_id"]: r for r in evaluation.export_model_text(spark, folder, out_dir=str(tmp_path / "text")).collect()}
    models = {r["model_id"]: r["beta"] for r in common.models(spark, folder).collect()}
    assert lines
    for mid, r in lines.items():
        parsed = [float(p) for p in r["line"].split(",")]
        assert r["n_values"] == 29 == len(parsed)
        assert [_bits(v) for v in parsed] == [_bits(v) for v in models[mid]]
        assert " " not in r["line"] and "[" not in r["line"]


def test_negative_zero_survives_export(spark, tmp_path):
    src = tmp_path / "tables"
    rows = [(1, 0.5, None, [-0.0] + [1e-300] * 27 + [-2.5], "import", None)]
    df = spark.createDataFrame(rows, "model_id long, lam double, held_out int, beta array<double>, origin string, created_at timestamp")
    df.write.parquet(str(src / "models.parquet"))
    (r,) = evaluation.export_model_text(spark, str(src), out_dir=str(tmp_path / "out")).collect()
    parsed = [float(p) for p in r["line"].split(",")]
    assert _bits(parsed[0]) == _bits(-0.0)
    assert parsed[1:] == [1e-300] * 27 + [-2.5]


def test_registration_is_idempotent(spark, data_root, tmp_path):
    folder = str(data_root / "odd")
    out = str(tmp_path / "store")
    first = evaluation.register_models(spark, folder, out_dir=out).collect()
    stored1 = sorted((r["model_id"], tuple(r["beta"])) for r in read_current(spark, f"{out}/store").collect())
    evaluation.register_models(spark, folder, out_dir=out).collect()
    stored2 = sorted((r["model_id"], tuple(r["beta"])) for r in read_current(spark, f"{out}/store").collect())
    assert stored1 == stored2
    accepted = {r["model_id"] for r in first if r["accepted"]}
    assert {m for m, _ in stored1} == accepted
