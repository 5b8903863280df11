"""Stance toward targets of a user's own, from annotations to daily shares.

Targets are data: names, each with the annotation column that holds its labels.
Inside the job they are numbered (``t0``, ``t1`` and so on), so a name can be any
text, and renaming a target leaves every saved model and table as it is.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens import schemas
from stancelens.functions import columns as C
from stancelens.functions import text
from stancelens.operators import classify, features
from stancelens.operators.partitioning import right_size
from stancelens.plans.pipeline import score_comments
from stancelens.sources.stages import StageStore


class TargetStudy:
    """Classifiers, decisions and shares for any number of targets.

    ``kept`` are comments as the ingest leaves them. ``annotations`` has
    ``Input_id`` and, for each target, a column of labels read as 1 (positive),
    -1 (negative) or neither. ``targets`` maps names to these columns.
    """

    def __init__(self, spark: SparkSession, stage_root: str, kept: DataFrame, annotations: DataFrame, targets: Mapping[str, str]):
        self.spark, self.store = spark, StageStore(spark, stage_root)
        self.kept, self.annotations, self.targets = kept, annotations, dict(targets)
        self.tags = [(schemas.Tag(f"t{i}", positive), column) for i, column in enumerate(self.targets.values()) for positive in (True, False)]

    def _tokenised(self) -> DataFrame:
        labels = [C.binary_label(F.col(column), tag.label_value).alias(tag.name) for tag, column in self.tags]
        known = self.annotations.select(F.col("Input_id").alias("_id"), *labels)
        rows = self.kept.select("id", "body").join(known, F.col("id") == F.col("_id")).drop("_id")
        return text.feature_terms(rows, body_col="body", out="text", keep=["id", *(tag.name for tag, _ in self.tags)])

    def vocabulary(self) -> CountVectorizerModel:
        tokenised = self.store.get_or_compute("tokenised", self._tokenised)
        return self.store.get_or_fit_model("vocabulary", lambda: features.fit_vocabulary(tokenised), CountVectorizerModel.load)

    def classifiers(self) -> dict[str, LogisticRegressionModel]:
        """A saved classifier for each target and polarity."""
        counted = self.vocabulary().transform(self.store.load("tokenised"))
        training = right_size(self.store.get_or_compute("training", lambda: counted.drop("text"))).cache()

        def fitted(tag: schemas.Tag) -> LogisticRegressionModel:
            return self.store.get_or_fit_model(f"classifier_{tag.name}", lambda: classify.fit_classifier(training, tag), LogisticRegressionModel.load)

        try:
            with ThreadPoolExecutor(max_workers=6) as pool:
                return dict(zip((tag.name for tag, _ in self.tags), pool.map(fitted, (tag for tag, _ in self.tags)), strict=True))
        finally:
            training.unpersist()

    def scored(self) -> DataFrame:
        """The stored table of decisions: ``t0P_pred``, ``t0N_pred`` and so on."""
        return self.store.get_or_compute("scored", lambda: score_comments(self.kept, self.vocabulary(), self.classifiers()))

    def daily_shares(self) -> DataFrame:
        """``date, target, sentiment_p, sentiment_n, n_comments`` per UTC day."""
        if not self.targets:
            return self.spark.createDataFrame([], "date date, target string, sentiment_p double, sentiment_n double, n_comments bigint")
        shares = [F.avg(tag.pred_column).alias(tag.name) for tag, _ in self.tags]
        days = self.scored().groupBy(C.utc_day(F.col("created_utc")).alias("date")).agg(F.count(F.lit(1)).alias("n_comments"), *shares)
        rows = F.array(*(F.struct(F.lit(name).alias("target"), F.col(f"t{i}P").alias("sentiment_p"), F.col(f"t{i}N").alias("sentiment_n")) for i, name in enumerate(self.targets)))
        return days.select("date", F.inline(rows), "n_comments").select("date", "target", "sentiment_p", "sentiment_n", "n_comments")
