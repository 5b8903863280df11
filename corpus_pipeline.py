"""Preparation of a text corpus for training, stage by stage.

Each stage takes the documents that the one before kept and returns documents.
The last adds how often to use each. Every stage is written and
read again, so a failed run can go on from the last stage that was complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm import decontaminate, mixing, pseudonyms, similarity, toxicity
from stancelens.llm.common import read_table, saved
from stancelens.session import workspace


def packed(docs: DataFrame) -> DataFrame:
    """``doc`` with all columns of a document beside its ``doc_id`` and ``text``.

    Documents can have any further columns, whatever a stage calls its own.
    """
    return docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``packed`` with ``row_key``, stored with the rows, as ids may repeat or be missing."""
    rows = saved(packed(docs).select("doc", F.monotonically_increasing_id().alias("row_key")))
    return rows.select("*", "doc.doc_id", "doc.text")  # stored once, in doc


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity.fit_on_folder(spark, sf_dir, docs.select("doc_id", "text"))
    judged = toxicity.score(packed(docs), model, keep=["doc"])
    return judged.where("predicted = 0").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    Near copies have at least 80 % of their runs of five words in common.
    Documents without words are in no group, and all of them stay. One without
    an id stays only if no other of its group has one.
    """
    rows = with_row_keys(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    groups = similarity.similar_groups(rows.select(place.alias("place"), "text"), "place", n=5, percent=80)
    copies = saved(groups.where("place.row_key != component_id.row_key").select("place.row_key"))
    return rows.join(copies, "row_key", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    rows = with_row_keys(docs)
    found = decontaminate.contamination(rows, read_table(spark, sf_dir, "benchmark"), "row_key")
    bad = saved(found.where("contaminated").select("row_key"))
    return rows.join(bad, "row_key", "left_anti").select("doc.*")


def replace_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal values and n_chars to match."""
    done = pseudonyms.pseudonymise(packed(docs), pseudonyms.session_key(spark))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))
    return done.select(*(new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))


def weigh(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with how often to use each for the target shares by quality.

    ``n_tokens``, ``domains`` and ``rate`` take the place of columns so named.
    """
    mixed = mixing.mix(packed(docs), mixing.quality_labels(spark, sf_dir), mixing.QUALITY_TARGETS, keep=["doc"])
    new = ["n_tokens", "domains", "rate"]
    return mixed.select(*(F.col("doc").getField(c).alias(c) for c in docs.columns if c not in new), *new)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal),
    ("mixing", weigh),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = read_table(spark, sf_dir, "documents"), workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
