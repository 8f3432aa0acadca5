"""Jobs over the transaction export: quality gates, the training table, folds and reports.

Repeated deliveries are exact copies, so every job counts a transaction once.  Where a
report aggregates, it first reduces each txn_id to one row: ``dropDuplicates`` keeps the
first copy with a map-side partial step, so the shuffle carries at most one row per
txn_id and task.  Aggregates over skewed keys (the hot card, a busy hour) are two-phase
sums and counts, which Spark combines inside each task before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raresignal.config import DEV_FOLDS, FEATURE_NAMES, N_FEATURES
from raresignal.functions.logistic import feature_cols, pack_array
from raresignal.operators.folds import assign_folds as hashed_folds
from raresignal.operators.folds import split_roles
from raresignal.plans import common
from raresignal.session import job_dir
from raresignal.sources.transactions import failure_reason, once_per_txn
from raresignal.sources.versioned import read_current, replace_current


def _once(spark: SparkSession, data_dir: str) -> DataFrame:
    return once_per_txn(common.txns(spark, data_dir))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def validate_txns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every transaction that fails a check, with the first failed check and its copies.

    Passing transactions are written once each to a clean table, failing ones to a
    quarantine table, whole, with the reason and the number of copies.  Copies of a transaction
    are alike, so they pass or fail together and only failing rows are grouped and counted.
    """
    out = job_dir(spark, out_dir, "validate")
    raw = common.txns(spark, data_dir)
    failing = raw.withColumn("reason", failure_reason()).where(F.col("reason").isNotNull())
    kept = [F.first(c).alias(c) for c in failing.columns if c != "txn_id"]
    bad = failing.groupBy("txn_id").agg(F.count(F.lit(1)).alias("copies"), *kept)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    clean = once_per_txn(raw.where(failure_reason().isNull()))
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine").select("txn_id", "reason", F.col("copies").cast("long"))


def build_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean labelled feature table (txn_id, fold, features, y), written partitioned by
    fold.  A rerun overwrites the table rather than appending."""
    out = job_dir(spark, out_dir, "training-table")
    rows = common.usable(spark, data_dir)
    table = rows.select("txn_id", F.col("fold").cast("int"), pack_array(feature_cols(N_FEATURES)).alias("features"), "y")
    table.write.mode("overwrite").partitionBy("fold").parquet(f"{out}/training")
    return spark.read.parquet(f"{out}/training").select("txn_id", F.col("fold").cast("int"), "features", "y")


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: str = "raresignal-folds") -> DataFrame:
    """A stable fold in 0..k-1 for every distinct txn_id, hashed from (seed, txn_id)."""
    return hashed_folds(common.txns(spark, data_dir), "txn_id", k, seed)


def split_fold(spark: SparkSession, data_dir: str, held_out: int = 2) -> DataFrame:
    """Development rows marked 'train' or 'validate' for held-out fold ``held_out``."""
    return split_roles(common.usable(spark, data_dir), held_out).select(
        "txn_id", F.col("fold").cast("int"), "role"
    )


def fold_sizes(spark: SparkSession, data_dir: str, dev_folds: tuple[int, ...] = DEV_FOLDS) -> DataFrame:
    """Rows, positives and negatives per fold, and the training size with the fold held out."""
    per = common.usable(spark, data_dir).groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_rows"), _count_if(F.col("y") == 1).alias("n_pos"), _count_if(F.col("y") != 1).alias("n_neg")
    )
    is_dev = F.col("fold").isin(*dev_folds)
    dev_total = F.sum(F.when(is_dev, F.col("n_rows")).otherwise(0)).over(Window.partitionBy())
    return per.select(
        F.col("fold").cast("int"),
        "n_rows",
        "n_pos",
        "n_neg",
        F.when(is_dev, dev_total - F.col("n_rows")).cast("long").alias("n_train"),
        F.col("n_rows").alias("n_val"),
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud, normal, unlabelled and other label counts over distinct transactions."""
    c = F.col("class")
    agg = _once(spark, data_dir).agg(
        _count_if(c == 1).alias("n_pos"),
        _count_if(c == 0).alias("n_neg"),
        _count_if(c.isNull()).alias("n_unlabelled"),
        _count_if(c.isNotNull() & ~c.isin(0, 1)).alias("n_other"),
        F.count(F.lit(1)).alias("n_total"),
    )
    den = F.col("n_pos") + F.col("n_neg")
    return agg.withColumn("pos_rate", F.when(den > 0, F.col("n_pos") / den))


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample stddev, min, max and sum of squares of each model input over usable rows.

    One aggregate computes all 29 x 6 statistics in a single pass; the one-row result is
    then turned into one row per input.
    """
    xs = feature_cols(N_FEATURES)
    aggs = []
    for x in xs:
        aggs += [
            F.avg(x).alias(f"{x}_mean"),
            F.stddev_samp(x).alias(f"{x}_sd"),
            F.min(x).alias(f"{x}_min"),
            F.max(x).alias(f"{x}_max"),
            F.sum(F.col(x) * F.col(x)).alias(f"{x}_ss"),
        ]
    wide = common.usable(spark, data_dir).agg(F.count(F.lit(1)).alias("n"), *aggs)
    structs = [
        F.struct(
            F.lit(i).alias("pos"),
            F.lit(FEATURE_NAMES[i - 1]).alias("name"),
            F.col(f"{x}_mean").alias("mean"),
            F.col(f"{x}_sd").alias("stddev"),
            F.col(f"{x}_min").alias("min"),
            F.col(f"{x}_max").alias("max"),
            F.col(f"{x}_ss").alias("sum_sq"),
            F.col("n").alias("n"),
        )
        for i, x in enumerate(xs, 1)
    ]
    return wide.select(F.inline(F.array(*structs)))


def hourly_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, labels, fraud and money per event hour."""
    t = _once(spark, data_dir)
    c = F.col("class")
    amt_ok = _finite(F.col("amount"))
    g = t.groupBy(F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_txns"),
        _count_if(c.isNotNull()).alias("n_labelled"),
        _count_if(c == 1).alias("n_fraud"),
        F.sum(F.when(amt_ok, F.col("amount"))).alias("amount_total"),
        F.sum(F.when(amt_ok & (c == 1), F.col("amount"))).alias("fraud_amount"),
    )
    return g.select(
        "hour",
        "n_txns",
        "n_labelled",
        "n_fraud",
        F.when(F.col("n_labelled") > 0, F.col("n_fraud") / F.col("n_labelled")).alias("fraud_rate"),
        "amount_total",
        "fraud_amount",
    )


def top_cards_by_fraud(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` cards with the most fraud transactions (ties to smaller card_id)."""
    t = _once(spark, data_dir)
    fraud = F.col("class") == 1
    per_card = t.groupBy("card_id").agg(
        _count_if(fraud).alias("n_fraud"),
        F.count(F.lit(1)).alias("n_txns"),
        F.sum(F.when(fraud & _finite(F.col("amount")), F.col("amount"))).alias("fraud_amount"),
    ).where(F.col("n_fraud") > 0)
    w = Window.orderBy(F.col("n_fraud").desc(), F.col("card_id"))
    # One row per card with fraud is small; the limit keeps the final window to k rows.
    top = per_card.orderBy(F.col("n_fraud").desc(), F.col("card_id")).limit(k)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "card_id", "n_fraud", "n_txns", F.coalesce("fraud_amount", F.lit(0.0)).alias("fraud_amount")
    )


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def amount_quantiles_by_class(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate amount quantiles per class (rank error about 1 / ``accuracy``) with exact
    counts, from one mergeable-sketch aggregate."""
    t = _once(spark, data_dir).where(F.col("class").isin(0, 1) & _finite(F.col("amount")))
    g = t.groupBy(F.col("class").cast("int").alias("class")).agg(
        F.percentile_approx("amount", list(QUANTILES), accuracy).alias("vals"), F.count(F.lit(1)).alias("n")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return g.select("class", F.inline(F.arrays_zip(qs.alias("q"), F.col("vals").alias("value"))), "n").select(
        "class", F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value"), "n"
    )


def approx_distinct_cards_hourly(spark: SparkSession, data_dir: str, log_entries: int = 16) -> DataFrame:
    """Rows and approximately distinct cards per event hour.

    The sketch keeps up to 2**log_entries hashes an hour: exact below that many cards, and
    beyond it within a standard deviation of 2**(-log_entries / 2), 0.4% by default."""
    t = common.txns(spark, data_dir)
    return t.groupBy(F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.theta_sketch_estimate(F.theta_sketch_agg("card_id", log_entries)).alias("cards")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: transactions, late ones (over an hour), largest delay, and those
    ingested after the table's latest event time."""
    t = _once(spark, data_dir)
    # Repeats cannot change a maximum, and a one-row table keeps it clear of time zones.
    latest = common.txns(spark, data_dir).agg(F.max("event_ts").alias("latest"))
    delay = F.expr("timestampdiff(MICROSECOND, event_ts, ingest_ts)") / F.lit(1e6)
    after = F.col("ingest_ts") > F.col("latest")
    return t.crossJoin(F.broadcast(latest)).groupBy(F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_txns"),
        _count_if(delay > 3600).alias("n_late"),
        F.max(delay).alias("max_delay_s"),
        _count_if(after).alias("n_after_window"),
    )


BANDS = (("zero", 0.0, 0.0), ("0-1", 0.0, 1.0), ("1-10", 1.0, 10.0), ("10-100", 10.0, 100.0), ("100-1000", 100.0, 1000.0))


def amount_band(amount: Column) -> Column:
    """'invalid', 'zero', '0-1', '1-10', '10-100', '100-1000' or '1000+'; upper ends inclusive."""
    bad = ~_finite(amount) | (amount < 0)
    expr = F.when(bad, "invalid").when(amount == 0, "zero")
    for name, lo, hi in BANDS[1:]:
        expr = expr.when(amount <= hi, name)
    return expr.otherwise("1000+")


def amount_band_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled transactions, fraud and fraud rate per amount band."""
    t = _once(spark, data_dir).where(F.col("class").isin(0, 1))
    g = t.groupBy(amount_band(F.col("amount")).alias("band")).agg(
        F.count(F.lit(1)).alias("n"), _count_if(F.col("class") == 1).alias("n_fraud")
    )
    return g.withColumn("fraud_rate", F.col("n_fraud") / F.col("n"))


CLEAN_COLUMNS = ("txn_id", "card_id", "amount", "class", "fold", "event_ts", "ingest_ts")


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``current`` by txn_id: a row replaces the stored one only when
    its ingest_ts is later; equal ingest_ts keeps the stored row.  Merging the same batch
    again, or batches in another order, gives the same table."""
    batch = batch.withColumn("_src", F.lit(1))
    both = batch if current is None else current.withColumn("_src", F.lit(0)).unionByName(batch)
    w = Window.partitionBy("txn_id").orderBy(F.col("ingest_ts").desc(), F.col("_src"))
    return both.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_src")


def upsert_clean_txns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the export into a clean table keyed by txn_id, one batch per ingest day.

    Each day's batch is deduplicated inside itself, then merged into the table stored under
    ``out_dir``, if there is one.  A stop leaves the last complete merge in force.
    """
    out = job_dir(spark, out_dir, "clean-txns")
    raw = common.txns(spark, data_dir)
    days = [r["d"] for r in raw.select(F.to_date("ingest_ts").alias("d")).distinct().orderBy("d").collect()]
    current = read_current(spark, out)
    for day in days:
        current = replace_current(merge_latest(current, raw.where(F.to_date("ingest_ts") == F.lit(day))), out)
    if current is None:
        return raw.select(*CLEAN_COLUMNS).where(F.lit(False))
    return current.select(*CLEAN_COLUMNS)
