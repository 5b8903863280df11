"""Ingest filters, id clean-up, labels and the labelled-comment join.

Kept comments are those whose body is non-NULL and contains neither the
sarcasm marker ``/s`` nor the escaped quote marker ``&gt`` (case-sensitive
substrings anywhere). Their ``link_id`` and ``parent_id`` lose the
three-character type prefix. Everything here is a narrow projection or
filter, so it pipelines into the scan; ``contains`` filters reach the
Parquet reader as pushed ``StringContains`` predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancelens import schemas
from stancelens.functions import columns as C
from stancelens.functions import text

SARCASM_MARKER = "/s"
QUOTE_MARKER = "&gt"


def drop_marked(df: DataFrame, marker: str, body_col: str = "body") -> DataFrame:
    """Keep rows whose body is non-NULL and lacks ``marker`` (case-sensitive)."""
    body = F.col(body_col)
    return df.where(body.isNotNull() & ~body.contains(marker))


def drop_sarcasm(df: DataFrame, marker: str = SARCASM_MARKER) -> DataFrame:
    return drop_marked(df, marker)


def drop_quotes(df: DataFrame, marker: str = QUOTE_MARKER) -> DataFrame:
    return drop_marked(df, marker)


def strip_id_prefixes(df: DataFrame, id_cols: tuple[str, ...] = ("link_id", "parent_id")) -> DataFrame:
    """Replace each id column by its value without the type prefix."""
    return df.withColumns({c: C.strip_prefix(F.col(c)) for c in id_cols})


def keep_comments(
    raw: DataFrame,
    markers: tuple[str, ...] = (SARCASM_MARKER, QUOTE_MARKER),
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Raw comments -> the kept-comments table (eight columns, ids stripped).

    ``extra`` columns (such as ``retrieved_on``) are carried after the eight.
    """
    df = raw.select(*schemas.KEPT_COLUMNS, *extra)
    for m in markers:
        df = drop_marked(df, m)
    return strip_id_prefixes(df)


def binary_labels(annotations: DataFrame, id_col: str = "Input_id") -> DataFrame:
    """Three ternary labels -> six 0/1 ints (``demP`` ... ``djtN``), one row per row."""
    return annotations.select(F.col(id_col), *_binary_label_columns())


def _binary_label_columns():
    return [
        C.binary_label(F.col(schemas.LABEL_COLUMNS[t.target]), t.label_value).alias(t.name)
        for t in schemas.TAGS
    ]


def with_binary_labels(df: DataFrame) -> DataFrame:
    """Append the six 0/1 tag labels computed from the label columns."""
    return df.select("*", *_binary_label_columns())


def label_comments(kept: DataFrame, annotations: DataFrame) -> DataFrame:
    """Attach annotations to kept comments by exact id (inner join).

    Two annotations of one comment give two rows and a repeated comment row
    multiplies too; annotations of missing or dropped comments give none.
    Annotations are hand-made, so that side is broadcast after a size check.
    """
    ann = annotations.select(
        F.col("Input_id").alias("_ann_id"), "labeldem", "labelgop", "labeldjt"
    )
    joined = kept.select("id", "body").join(ann, F.col("id") == F.col("_ann_id"))
    return joined.select("id", "body", "labeldem", "labelgop", "labeldjt")


def tokenise_labelled(labelled: DataFrame) -> DataFrame:
    """Replace each labelled row's body by its feature terms (column ``text``)."""
    return text.feature_terms(
        labelled, body_col="body", out="text", keep=["id", "labeldem", "labelgop", "labeldjt"]
    )


def latest_version(df: DataFrame, key: str = "id", version: str = "retrieved_on") -> DataFrame:
    """One row per key: the row with the greatest version.

    Rows equal in key and version are copies of each other, so whichever of
    them is kept is the same row. One shuffle on the key and one sort.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def validate_annotations(annotations: DataFrame, comments: DataFrame) -> DataFrame:
    """Tag each annotation with a quarantine reason, or NULL when it is usable.

    ``unknown_comment`` when no comment has its id, else ``bad_label`` when a
    label, trimmed, is not one of 1, 0, -1, 1.0, 0.0, -1.0, +1 (a missing
    label is bad too), else NULL. Only the comment ids that occur among the
    annotations are looked up, so the comments side is filtered before any
    shuffle.
    """
    wanted = annotations.select(F.col("Input_id").alias("id")).distinct()
    known = (
        comments.select("id").join(wanted, "id", "left_semi")
        .distinct()
        .select(F.col("id").alias("_known_id"))
    )
    labelled = annotations.join(known, F.col("Input_id") == F.col("_known_id"), "left")
    all_valid = F.lit(True)
    for c in schemas.LABEL_COLUMNS.values():
        all_valid = all_valid & C.is_valid_label(F.col(c))
    reason = (
        F.when(F.col("_known_id").isNull(), F.lit("unknown_comment"))
        .when(~all_valid, F.lit("bad_label"))
        .otherwise(F.lit(None).cast("string"))
    )
    return labelled.select("Input_id", "labeldem", "labelgop", "labeldjt", reason.alias("reason"))


def annotation_conflicts(annotations: DataFrame) -> DataFrame:
    """Comments annotated at least twice with disagreeing labels for a target.

    Labels are mapped to 1, -1 or 0 (anything non-numeric is 0). Output:
    ``Input_id, n_annotations, targets`` (sorted disagreeing targets).
    """
    mapped = annotations.select(
        "Input_id", *[C.ternary_label(F.col(c)).alias(t) for t, c in schemas.LABEL_COLUMNS.items()]
    )
    aggs = [F.count(F.lit(1)).alias("n_annotations")]
    for t in schemas.TARGETS:
        aggs.append((F.min(t) != F.max(t)).alias(f"_{t}_differs"))
    grouped = mapped.groupBy("Input_id").agg(*aggs)
    targets = F.array_compact(
        F.array(*[F.when(F.col(f"_{t}_differs"), F.lit(t)) for t in sorted(schemas.TARGETS)])
    )
    return (
        grouped.select("Input_id", "n_annotations", targets.alias("targets"))
        .where((F.col("n_annotations") >= 2) & (F.size("targets") > 0))
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    """Labelled rows and positives per tag: ``tag, n_rows, n_positive``."""
    with_labels = with_binary_labels(labelled)
    sums = with_labels.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(t).cast("long").alias(t) for t in schemas.TAG_NAMES],
    )
    return sums.select(
        "n_rows",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("tag"), F.coalesce(F.col(t), F.lit(0)).cast("long").alias("n_positive")) for t in schemas.TAG_NAMES])
        ).alias("_t"),
    ).select("_t.tag", "n_rows", "_t.n_positive")


def merge_revisions(base: DataFrame, revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a revision feed into a table with one row per comment id.

    A revision newer than the row's ``retrieved_on`` sets ``score`` and
    ``retrieved_on`` and, where non-NULL, ``body`` and ``author``; stale
    revisions are ignored. Applying revisions in time order therefore equals
    taking, per id, the newest revision's score and time if it is newer than
    the row, and the newest non-NULL body (author) if that revision is newer
    than the row. The result does not depend on arrival order, and merging
    the same feed twice changes nothing.

    Returns ``(merged, quarantine)``; the quarantine holds the revisions
    whose comment id is not in ``base``. The revision feed is aggregated per
    id first, so the base table is joined once.

    A base with the columns ``body_at`` and ``author_at`` (when body and author
    were last set) keeps them up to date. Feeds merged one after the other then
    give the same table in any order, as a body is compared with its own time
    and not with that of a later change of score.
    """
    ro = F.col("retrieved_on")
    upd = revisions.groupBy(F.col("id").alias("_rid")).agg(
        F.max(ro).alias("_ro"),
        F.max_by("score", ro).alias("_score"),
        F.max_by("body", F.when(F.col("body").isNotNull(), ro)).alias("_body"),
        F.max(F.when(F.col("body").isNotNull(), ro)).alias("_body_ro"),
        F.max_by("author", F.when(F.col("author").isNotNull(), ro)).alias("_author"),
        F.max(F.when(F.col("author").isNotNull(), ro)).alias("_author_ro"),
    )
    joined = base.join(upd, F.col("id") == F.col("_rid"), "left")
    base_ro = F.col("retrieved_on")

    def newer(value: str, at: str, than: Column | None = None) -> Column:
        return F.when(F.col(at) > (base_ro if than is None else than), F.col(value))

    body_at, author_at = (F.col(c) if c in base.columns else base_ro for c in ("body_at", "author_at"))

    replaced = {
        "score": F.coalesce(newer("_score", "_ro"), F.col("score")),
        "retrieved_on": F.coalesce(newer("_ro", "_ro"), base_ro),
        "body": F.coalesce(newer("_body", "_body_ro", body_at), F.col("body")),
        "author": F.coalesce(newer("_author", "_author_ro", author_at), F.col("author")),
        "body_at": F.greatest(body_at, "_body_ro"),
        "author_at": F.greatest(author_at, "_author_ro"),
    }
    merged = joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in base.columns])
    return merged, unknown_revisions(base, revisions)


def unknown_revisions(comments: DataFrame, revisions: DataFrame) -> DataFrame:
    """The revisions whose comment id is not among the comments."""
    rev_ids = revisions.select("id").distinct()
    known = comments.select("id").join(rev_ids, "id", "left_semi").distinct()
    return revisions.join(known, "id", "left_anti")
