"""The restartable training-and-scoring job.

Stages, in order, each saved under one stage folder:

``kept`` (filtered comments), ``submissions``, ``labels`` (annotations as
text), ``labelled`` (annotations joined to kept comments), ``tokenised``
(feature terms), ``vocabulary`` (term-count model), ``vectorised`` (terms
plus counts), ``training`` (counts plus six 0/1 labels), one
``classifier_<tag>`` per tag, and ``scored`` (kept comments with six 0/1
decisions, no text). A run stopped anywhere and started again reuses every
saved stage and computes only the missing ones; ``load_only`` returns the
saved scored table and fails if there is none.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens import schemas
from stancelens.operators import classify, features, prepare
from stancelens.operators.partitioning import right_size, spread
from stancelens.sources import tables
from stancelens.sources.stages import StageStore


#: Names the text that a stored decision was made on.
BODY_KEY = "body_key"


@dataclass
class Inputs:
    """Locations of the three raw inputs; formats follow the extensions."""

    comments: str
    submissions: str
    annotations: str
    comments_format: str | None = None
    submissions_format: str | None = None
    annotations_format: str | None = None

    @classmethod
    def from_folder(cls, root: str) -> "Inputs":
        """The ``comments``, ``submissions`` and ``annotations`` tables of a folder."""
        return cls(
            tables.table_path(root, "comments"),
            tables.table_path(root, "submissions"),
            tables.table_path(root, "annotations"),
        )


@dataclass
class Settings:
    tags: tuple[str, ...] = schemas.TAG_NAMES
    min_docs: int = features.MIN_DOCS
    max_terms: int = features.MAX_TERMS
    reg_param: float = classify.REG_PARAM
    max_iter: int = classify.MAX_ITER
    markers: tuple[str, ...] = (prepare.SARCASM_MARKER, prepare.QUOTE_MARKER)
    extra: dict = field(default_factory=dict)


class StancePipeline:
    """Raw inputs to the stored scored table, one saved stage at a time."""

    def __init__(self, spark: SparkSession, stage_root: str, inputs: Inputs, settings: Settings | None = None):
        self.spark = spark
        self.inputs = inputs
        self.settings = settings or Settings()
        self.store = StageStore(spark, stage_root)

    # -- ingest ------------------------------------------------------------------
    def kept(self, force: bool = False) -> DataFrame:
        def compute():
            raw = tables.read_raw_comments(self.spark, self.inputs.comments, self.inputs.comments_format)
            return spread(prepare.keep_comments(raw, self.settings.markers))

        return self.store.get_or_compute("kept", compute, force=force)

    def submissions(self, force: bool = False) -> DataFrame:
        return self.store.get_or_compute(
            "submissions",
            lambda: tables.read_submissions(self.spark, self.inputs.submissions, self.inputs.submissions_format),
            force=force,
        )

    def labels(self, force: bool = False) -> DataFrame:
        return self.store.get_or_compute(
            "labels",
            lambda: tables.read_annotations(self.spark, self.inputs.annotations, self.inputs.annotations_format),
            force=force,
        )

    # -- training data -------------------------------------------------------------
    def labelled(self) -> DataFrame:
        return self.store.get_or_compute("labelled", lambda: prepare.label_comments(self.kept(), self.labels()))

    def tokenised(self) -> DataFrame:
        return self.store.get_or_compute("tokenised", lambda: prepare.tokenise_labelled(self.labelled()))

    def vocabulary(self) -> CountVectorizerModel:
        s = self.settings
        return self.store.get_or_fit_model(
            "vocabulary",
            lambda: features.fit_vocabulary(self.tokenised(), "text", s.min_docs, s.max_terms),
            CountVectorizerModel.load,
        )

    def vectorised(self) -> DataFrame:
        return self.store.get_or_compute("vectorised", lambda: self.vocabulary().transform(self.tokenised()))

    def training(self) -> DataFrame:
        def compute():
            v = prepare.with_binary_labels(self.vectorised())
            return v.select("id", features.FEATURES_COL, *schemas.TAG_NAMES)

        return right_size(self.store.get_or_compute("training", compute))

    # -- models --------------------------------------------------------------------
    def classifier(self, tag_name: str, training: DataFrame | None = None) -> LogisticRegressionModel:
        t = schemas.tag(tag_name)
        s = self.settings
        return self.store.get_or_fit_model(
            f"classifier_{t.name}",
            lambda: classify.fit_classifier(self.training() if training is None else training, t, s.reg_param, s.max_iter),
            LogisticRegressionModel.load,
        )

    def classifiers(self, cached: DataFrame | None = None) -> dict[str, LogisticRegressionModel]:
        """All classifiers; missing ones learn from ``cached`` training rows, if given."""
        missing = [t for t in self.settings.tags if not self.store.committed(f"classifier_{t}", "data/_SUCCESS")]
        training = self.training().cache() if missing and cached is None else cached
        try:
            # Independent fits over one cached table run as concurrent jobs.
            fits = classify.fits_at_once(training) if missing else 1
            with ThreadPoolExecutor(max_workers=max(1, min(len(missing), 6, fits))) as pool:
                list(pool.map(lambda t: self.classifier(t, training), missing))
            return {t: self.classifier(t) for t in self.settings.tags}
        finally:
            if missing and cached is None:
                training.unpersist()

    # -- scoring -------------------------------------------------------------------
    def score(self, kept: DataFrame) -> DataFrame:
        """Kept comments (any subset) -> scored rows, without storing them."""
        return score_comments(kept, self.vocabulary(), self.classifiers())

    def scored_with_keys(self, load_only: bool = False, force: bool = False) -> DataFrame:
        """The stored scored table with ``body_key``, a hash of the text scored."""
        keyed = lambda: self.score(self.kept().withColumn(BODY_KEY, F.xxhash64("body")))
        return self.store.get_or_compute("scored", keyed, load_only=load_only, force=force)

    def scored(self, load_only: bool = False, force: bool = False) -> DataFrame:
        return self.scored_with_keys(load_only, force).drop(BODY_KEY)

    def run(self, load_only: bool = False) -> DataFrame:
        """Every stage in order; returns the stored scored table."""
        if not load_only:
            self.submissions()
        return self.scored(load_only=load_only)


def score_comments(
    kept: DataFrame, vocabulary: CountVectorizerModel, models: dict[str, LogisticRegressionModel]
) -> DataFrame:
    """Kept comments -> their columns without body plus ``<tag>_pred`` per model.

    All decisions come from one pass over the terms of each body; nothing is
    shuffled.
    """
    return classify.decide(kept, vocabulary, {schemas.any_tag(t).pred_column: m for t, m in models.items()})
