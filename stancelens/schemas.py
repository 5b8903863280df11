"""Declared schemas, stance tags and thresholds.

Every input is read with an explicit schema so that no inference pass runs
over the raw files and a malformed file fails loudly instead of silently
changing column types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw comment columns the pipeline uses; extra fields in the files are ignored.
RAW_COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
    ]
)

# The full crawl record of a comment, including crawl bookkeeping.
CRAWLED_COMMENT_SCHEMA = T.StructType(
    RAW_COMMENT_SCHEMA.fields
    + [
        T.StructField("forum", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("controversiality", T.IntegerType()),
        T.StructField("gilded", T.IntegerType()),
        T.StructField("distinguished", T.StringType()),
    ]
)

MEDIA_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("over_18", T.BooleanType()),
        T.StructField("link_flair_text", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("media", MEDIA_SCHEMA),
    ]
)

# Annotations arrive as CSV with a header; every value is kept as text.
ANNOTATION_SCHEMA = T.StructType(
    [
        T.StructField("Input_id", T.StringType()),
        T.StructField("labeldem", T.StringType()),
        T.StructField("labelgop", T.StringType()),
        T.StructField("labeldjt", T.StringType()),
    ]
)

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("edited", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
    ]
)

REGION_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("census_region", T.StringType()),
        T.StructField("is_state", T.BooleanType()),
    ]
)

# Columns of the kept-comments stage table, in order.
KEPT_COLUMNS = [f.name for f in RAW_COMMENT_SCHEMA.fields]

# Stance targets and the label column that holds each target's annotation.
TARGETS = ("dem", "gop", "djt")
LABEL_COLUMNS = {"dem": "labeldem", "gop": "labelgop", "djt": "labeldjt"}


@dataclass(frozen=True)
class Tag:
    """A stance target with a polarity, e.g. ``demP`` (positive toward dem)."""

    target: str
    positive: bool

    @property
    def name(self) -> str:
        return f"{self.target}{'P' if self.positive else 'N'}"

    @property
    def label_value(self) -> float:
        """Annotation value that makes this tag's binary label 1."""
        return 1.0 if self.positive else -1.0

    @property
    def threshold(self) -> float:
        """Probability a prediction must strictly exceed to count as 1."""
        return POSITIVE_THRESHOLD if self.positive else NEGATIVE_THRESHOLD

    @property
    def pred_column(self) -> str:
        return f"{self.name}_pred"


# Decision thresholds: positive tags fire above 0.2, negative tags above 0.25.
POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = 0.25

TAGS = tuple(Tag(t, p) for t in TARGETS for p in (True, False))
TAG_NAMES = tuple(t.name for t in TAGS)


def tag(name: str) -> Tag:
    """Look up a tag by name, e.g. ``tag("gopN")``."""
    for t in TAGS:
        if t.name == name:
            return t
    raise ValueError(f"unknown tag {name!r}; expected one of {TAG_NAMES}")


def any_tag(name: str) -> Tag:
    """The tag of a name whose target need not be one of TARGETS."""
    return Tag(name[:-1], name.endswith("P"))


def tags_of(target: str) -> tuple[Tag, Tag]:
    """The (positive, negative) tags of a target."""
    if target not in TARGETS:
        raise ValueError(f"unknown target {target!r}; expected one of {TARGETS}")
    return Tag(target, True), Tag(target, False)


SCORED_COLUMNS = [c for c in KEPT_COLUMNS if c != "body"] + [t.pred_column for t in TAGS]
