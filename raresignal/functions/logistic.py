"""Logistic-model expressions, all built from native Spark SQL so they stay in generated code.

Feature vectors live in separate double columns ``x1 .. xd`` and coefficients in ``b1 .. bd``.
The margin is an unrolled sum ``x1*b1 + ... + xd*bd``, which whole-stage code generation
compiles into one tight loop body (a higher-order ``aggregate(zip_with(...))`` would not be
compiled).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_cols(d: int, prefix: str = "x") -> list[str]:
    return [f"{prefix}{i}" for i in range(1, d + 1)]


def coef_cols(d: int, prefix: str = "b") -> list[str]:
    return [f"{prefix}{i}" for i in range(1, d + 1)]


def pack_array(cols: list[str]) -> Column:
    """Pack double columns into one ``array<double>``, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def unpack_array(arr: str | Column, d: int, prefix: str) -> list[Column]:
    """Columns ``prefix1 .. prefixd`` taken from the first ``d`` elements of an array."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return [a.getItem(i).cast("double").alias(f"{prefix}{i + 1}") for i in range(d)]


def margin_sql(d: int, x_prefix: str = "x", b_prefix: str = "b") -> str:
    """SQL text of z = x1*b1 + ... + xd*bd, summed left to right."""
    return " + ".join(f"{x_prefix}{i} * {b_prefix}{i}" for i in range(1, d + 1))


def margin_expr(d: int, x_prefix: str = "x", b_prefix: str = "b") -> Column:
    """z = sum_i x_i * b_i, summed left to right.

    Built from one SQL string, so a wide model costs one expression parse rather than
    one client call per term.
    """
    return F.expr(margin_sql(d, x_prefix, b_prefix))


def double_literal(v: float) -> str:
    """SQL literal that parses back to exactly ``v`` (shortest round-trip digits)."""
    v = float(v)
    if v != v or v in (float("inf"), float("-inf")):
        raise ValueError(f"non-finite coefficient {v}")
    return f"{v!r}D"


def local_table(spark, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small inline table (a VALUES relation planned on the driver, no Spark job to
    build or broadcast it).  Ints stay ints, floats become exact double literals."""
    if not rows:
        raise ValueError("local_table needs at least one row")

    def lit(v):
        if v is None:
            return "NULL"
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, int):
            return f"{v}L"
        return double_literal(v)

    body = ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)
    return spark.sql(f"SELECT * FROM VALUES {body} AS t({', '.join(names)})")


def encode_label(raw: Column) -> Column:
    """Signed label: -1 when the raw label is below 1, else +1 (0.5 -> -1, 2 -> +1)."""
    return F.when(raw < F.lit(1.0), F.lit(-1)).otherwise(F.lit(1)).cast("int")


def sigmoid(z: Column) -> Column:
    """Probability 1 / (1 + e^-z)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def stable_log_loss(z: Column, y: Column) -> Column:
    """ln(1 + e^(-y z)) without overflow: max(-yz, 0) + ln(1 + e^(-|yz|)).

    It stays finite for every finite margin: about -yz when that is large, and about
    e^(-yz) (via log1p) when it is very negative.
    """
    yz = y.cast("double") * z
    return F.greatest(-yz, F.lit(0.0)) + F.log1p(F.exp(-F.abs(yz)))


def gradient_weight(z: Column, y: Column) -> Column:
    """r = -y / (1 + e^(y z)); the row's gradient contribution is r * x.

    e^(yz) overflowing to infinity gives r = 0, the exact limit, so r stays finite.
    """
    yd = y.cast("double")
    return -yd / (F.lit(1.0) + F.exp(yd * z))


# The same two formulas as SQL text over columns named z and y.
LOSS_SQL = "greatest(-(y * {z}), 0D) + log1p(exp(-abs(y * {z})))"
WEIGHT_SQL = "-y / (1D + exp(y * {z}))"


def outcome_tag(score: Column, y: Column, tau: float) -> Column:
    """TP / FP / TN / FN, predicting positive only when score > tau strictly."""
    pos = score > F.lit(float(tau))
    return (
        F.when(pos & (y == 1), "TP")
        .when(pos, "FP")
        .when(y == 1, "FN")
        .otherwise("TN")
    )


def coef_frame(spark, rows: list[tuple], d: int, key: str = "_mid", vectors: tuple[str, ...] = ("b",)) -> DataFrame:
    """Inline table of (key, fold, <v>1..<v>d for each prefix in ``vectors``) from
    ``rows`` of (key, fold, vector, ...).

    The rows travel as one JSON string literal that a one-row relation expands, so building
    the table costs a single expression however many models it holds (a VALUES list of the
    same size would be parsed literal by literal).  Doubles are written with round-trip
    digits, so the coefficients arrive bit for bit.
    """
    import json

    payload = json.dumps(
        [{"k": int(r[0]), "f": int(r[1]), **{v: [float(x) for x in r[2 + i]] for i, v in enumerate(vectors)}} for r in rows]
    )
    schema = "array<struct<k:bigint,f:int," + ",".join(f"{v}:array<double>" for v in vectors) + ">>"
    t = spark.sql("SELECT 1 AS one").select(F.inline(F.from_json(F.lit(payload), schema)))
    cols = [F.col("k").alias(key), F.col("f").alias("fold")]
    for v in vectors:
        cols += [F.col(v)[i].alias(f"{v}{i + 1}") for i in range(d)]
    return t.select(*cols)


def margin_with(beta, d: int, x_prefix: str = "x") -> Column:
    """z = sum_i x_i * beta_i for one known coefficient vector, folded in as exact literals."""
    return F.expr(" + ".join(f"{x_prefix}{i + 1} * {double_literal(beta[i])}" for i in range(d)))
