"""The scored corpus kept up to date with later observations of its comments.

The table has one row per comment: its newest values, and the decisions of the
saved classifiers on its current text if the comment is one to keep. The text
itself isn't stored, only a key of it: a revision that changes a text brings the
new one. Revisions rewrite only the buckets in which they change something, and
only comments with a new text are scored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens import schemas
from stancelens.operators import prepare
from stancelens.plans.pipeline import BODY_KEY, score_comments
from stancelens.session import run_id
from stancelens.sources.buckets import BUCKET, BucketedTable


class ScoredCorpus:
    """Merged comments with their decisions, under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        vocabulary: CountVectorizerModel,
        models: dict[str, LogisticRegressionModel],
        markers: tuple[str, ...] = (prepare.SARCASM_MARKER, prepare.QUOTE_MARKER),
        buckets: int = 64,
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self.vocabulary, self.models, self.markers = vocabulary, models, markers
        self.decisions = [f"{t}_pred" for t in models]
        self.table = BucketedTable(spark, f"{self.root}/comments", "id", buckets)

    def _kept(self) -> Column:
        kept = F.col("body").isNotNull()
        for marker in self.markers:
            kept = kept & ~F.col("body").contains(marker)
        return F.coalesce(kept, F.lit(False))

    def _decided(self, rows: DataFrame) -> DataFrame:
        """Score the rows with a new text in ``body``, unless it is the one last scored.

        Rows without a text keep their decisions. Where a new text isn't one to
        keep, the decisions are removed.
        """
        key = F.when(self._kept(), F.xxhash64("body"))
        known = F.col(BODY_KEY).eqNullSafe(key) & F.col(self.decisions[0]).isNotNull()
        columns = [c for c in rows.columns if c != "body"]
        new = rows.where(self._kept() & ~known).drop(*self.decisions).withColumn(BODY_KEY, key)
        scored = score_comments(new, self.vocabulary, self.models)
        rest = rows.where(~self._kept() | known)
        gone = {c: F.when(F.col("body").isNull() | self._kept(), F.col(c)) for c in [*self.decisions, BODY_KEY]}
        return rest.withColumns(gone).select(*columns).union(scored.select(*columns))

    def _update(self, rows: DataFrame) -> list[int]:
        """Put changed rows, with any new text in ``body``, in the place of the stored ones."""
        path = f"{self.root}/changes/{run_id()}"
        rows.write.parquet(path)
        rows = self.spark.read.schema(rows.schema).parquet(path)
        decided = self._decided(rows)
        touched = [r[0] for r in rows.select(self.table.bucket_of("id")).distinct().collect()]
        if touched:
            self.table.upsert(decided, touched)
        return touched

    def start(self, comments: DataFrame, scored: DataFrame) -> None:
        """Build the table, unless it is there, from crawled comments.

        ``scored`` has decisions already made, with ``id`` and the key of the
        text; only other texts are scored.
        """
        comments = comments.select(*schemas.KEPT_COLUMNS, "retrieved_on").withColumn("_key", F.when(self._kept(), F.xxhash64("body")))
        if not self.table.exists():
            self.table.replace(self._newest(comments, scored))
        # The texts are only fetched for rows that lack decisions, mostly none.
        path = f"{self.root}/lacking/{run_id()}"
        self.table.read().where(F.col(BODY_KEY).isNotNull() & F.col(self.decisions[0]).isNull()).write.parquet(path)
        lacking = self.spark.read.schema(self.table.read().schema).parquet(path)
        texts = comments.select(F.col("id").alias("_id"), "_key", "body")
        same = (F.col("id") == F.col("_id")) & (F.col("_key") == F.col(BODY_KEY))
        self._update(lacking.join(texts, same).drop("_id", "_key").dropDuplicates(["id"]))

    def _newest(self, comments: DataFrame, scored: DataFrame) -> DataFrame:
        """The newest version of each comment, with the decisions made on its text.

        Comments and decisions are brought together by bucket, in one shuffle and
        without the texts.
        """
        crawled = prepare.strip_id_prefixes(comments.withColumnRenamed("_key", BODY_KEY).drop("body")).withColumn("_made", F.lit(False))
        made = scored.select("id", BODY_KEY, *self.decisions).withColumn("_made", F.lit(True))
        rows = self.table.dealt(crawled.unionByName(made, allowMissingColumns=True))
        own = Window.partitionBy(BUCKET, "id")
        newest = own.orderBy("_made", F.col("retrieved_on").desc())
        rows = rows.withColumns({"_rank": F.row_number().over(newest), "_key": F.first(BODY_KEY).over(newest)})
        same = F.col(BODY_KEY) == F.col("_key")
        rows = rows.withColumns({c: F.max(F.when(same, F.col(c))).over(own) for c in self.decisions})
        rows = rows.where((F.col("_rank") == 1) & ~F.col("_made")).drop("_rank", "_key", "_made")
        return rows.withColumns({"body_at": F.col("retrieved_on"), "author_at": F.col("retrieved_on")})

    def refresh(self, revisions: DataFrame) -> list[int]:
        """Apply revisions in any order; returns the buckets that were rewritten.

        Those of unknown comments are set aside under ``quarantine``. Applying
        the same revisions again rewrites nothing.
        """
        stored = self.table.read()
        prepare.unknown_revisions(stored, revisions).write.parquet(f"{self.root}/quarantine/{run_id()}")
        times = ("retrieved_on", "body_at", "author_at")
        # A text is only there after the merge if a revision brings a newer one.
        revised = stored.join(revisions.select("id").distinct(), "id", "left_semi").withColumns({"body": F.lit(None).cast("string"), **{f"_{c}": F.col(c) for c in times}})
        merged, _ = prepare.merge_revisions(revised, revisions)
        newer = reduce(Column.__or__, (~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in times))
        return self._update(merged.where(newer).drop(*(f"_{c}" for c in times)))

    def scored(self) -> DataFrame:
        """The scored table: comments to keep, with their decisions."""
        kept = [c for c in schemas.KEPT_COLUMNS if c != "body"]
        return self.table.read().where(F.col(self.decisions[0]).isNotNull()).select(*kept, *self.decisions)
