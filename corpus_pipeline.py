"""Prepare a training corpus: drop toxic, unreadable, repeated and leaked documents, then mix the rest.

STAGES holds (name, function) pairs. A function takes (spark, docs, folder of the tables) and
returns the documents that it keeps, with all their columns; the last returns the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.llm.decontaminate import find_passages
from raresignal.llm.language import UNKNOWN, fit_language_model, identify_language
from raresignal.llm.mixture import mix_sources
from raresignal.llm.similar import similar_groups
from raresignal.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from raresignal.session import materialize

LEAST_KNOWN_SHARE = 0.5  # of a document's letters, in words that fit any known language
COPY_WIDTH = 5  # words of a shingle, by which near copies are told
COPY_SIMILARITY = 80  # percent of the shingles of both


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_toxicity(docs, fit_toxicity(docs, labels), with_row=True).where(F.col("score") < THRESHOLD).select("row.*")


def drop_unreadable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters, at least half of them in words of known languages, be it one or several.

    All documents stay if none names its language, as there is then nothing to know one by.
    """
    model = fit_language_model(docs)
    if model.languages == [UNKNOWN]:
        return docs
    found = identify_language(docs, model, with_row=True, with_known=True)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("known") >= LEAST_KNOWN_SHARE)).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest doc_id.

    Rows that repeat a doc_id and its text count once. Rows without doc_id stay.
    """
    groups = similar_groups(docs, width=COPY_WIDTH, percent=COPY_SIMILARITY, count_links=False)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    text = F.xxhash64("text").alias("text")
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id", text).count().where(F.col("count") > 1).select("doc_id").distinct()
    single = docs.join(copies.unionAll(repeated), "doc_id", "left_anti").select(docs.columns)
    rows = docs.join(repeated, "doc_id", "left_semi").join(copies, "doc_id", "left_anti").select("doc_id", text, F.struct(docs.columns).alias("row"))
    return single.unionAll(rows.dropDuplicates(["doc_id", "text"]).select("row.*"))


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_passages(docs, benchmark, with_row=True).where("n_hit = 0").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the training mixture, and how many words it takes of each, repeats counted."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near copies", drop_copies),
    ("benchmark passages", drop_leaked),
    ("source mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has written."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), cache=False)
    return docs
