"""Stance reports over the scored-comments table.

The scored table has one row per kept comment (ids without prefix) and a
0/1 ``<tag>_pred`` column per tag; a *share* is the mean of a tag's
decisions over a group, repeated rows counted. Reports on a ``target`` also take
any two tags by name, such as ``("demN", "gopN")``. Every report is a
partial-then-final hash aggregation, so a thread or day holding a large
fraction of all rows is pre-aggregated on each map task before the
shuffle. Per-thread results are aggregated before any join with
submissions, and the only broadcasts are of size-checked region lists and
top-k lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancelens import schemas
from stancelens.functions import columns as C
from stancelens.operators.prepare import latest_version


def _pred(tag: schemas.Tag | str) -> Column:
    name = tag if isinstance(tag, str) else tag.name
    return F.col(f"{name}_pred")


def _pair(target: str | tuple[str, str]) -> tuple[str, str]:
    """The two tags a report shows: those of a target, or any two by name."""
    return (f"{target}P", f"{target}N") if isinstance(target, str) else target


def _target_means(target: str | tuple[str, str], pos_name: str, neg_name: str) -> list[Column]:
    p, n = _pair(target)
    return [F.avg(_pred(p)).alias(pos_name), F.avg(_pred(n)).alias(neg_name)]


# -- regions -------------------------------------------------------------------

def state_filter(scored: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows whose flair equals a state name exactly (case and spaces matter)."""
    states = regions.where(F.col("is_state")).select(F.col("name").alias("_state")).distinct()
    return scored.join(states, F.col("author_flair_text") == F.col("_state"), "left_semi")


# -- per-target reports ----------------------------------------------------------

def daily_sentiment(scored: DataFrame, target: str | tuple[str, str] = "dem", zone: str = "UTC") -> DataFrame:
    """``date, sentiment_p, sentiment_n`` per day of ``zone`` with rows, ordered by date."""
    return (
        scored.groupBy(C.local_day(F.col("created_utc"), zone).alias("date"))
        .agg(*_target_means(target, "sentiment_p", "sentiment_n"))
        .orderBy("date")
    )


def state_sentiment(scored: DataFrame, regions: DataFrame, tag: str = "demP") -> DataFrame:
    """``state, sentiment``: the tag's share among authors flaired with each state."""
    return (
        state_filter(scored, regions)
        .groupBy(F.col("author_flair_text").alias("state"))
        .agg(F.avg(_pred(tag)).alias("sentiment"))
    )


def state_sentiment_gap(scored: DataFrame, regions: DataFrame, target: str | tuple[str, str] = "dem") -> DataFrame:
    """``state, sentiment = |mean(P) - mean(N)|`` per state (gap of means)."""
    p, n = _pair(target)
    return (
        state_filter(scored, regions)
        .groupBy(F.col("author_flair_text").alias("state"))
        .agg(F.abs(F.avg(_pred(p)) - F.avg(_pred(n))).alias("sentiment"))
    )


def state_daily_sentiment(scored: DataFrame, regions: DataFrame, target: str | tuple[str, str] = "dem") -> DataFrame:
    """``state, day, sentiment_p, sentiment_n, n_comments`` per state and UTC day."""
    return (
        state_filter(scored, regions)
        .groupBy(F.col("author_flair_text").alias("state"), C.utc_day(F.col("created_utc")).alias("day"))
        .agg(*_target_means(target, "sentiment_p", "sentiment_n"), F.count(F.lit(1)).alias("n_comments"))
    )


def census_region_sentiment(scored: DataFrame, regions: DataFrame, target: str | tuple[str, str] = "dem") -> DataFrame:
    """``census_region, sentiment_p, sentiment_n, n_comments`` over state-flaired rows."""
    states = regions.where(F.col("is_state")).select(
        F.col("name").alias("_state"), "census_region"
    ).dropDuplicates(["_state"])
    joined = scored.join(states, F.col("author_flair_text") == F.col("_state"))
    return joined.groupBy("census_region").agg(
        *_target_means(target, "sentiment_p", "sentiment_n"), F.count(F.lit(1)).alias("n_comments")
    )


def sentiment_by_comment_score(scored: DataFrame, target: str | tuple[str, str] = "dem") -> DataFrame:
    """``score, avg_pos, avg_neg`` per distinct non-NULL comment score (no bucketing)."""
    return (
        scored.where(F.col("score").isNotNull())
        .groupBy("score")
        .agg(*_target_means(target, "avg_pos", "avg_neg"))
    )


def score_bucket(score: Column, width: int) -> Column:
    """``floor(score / width) * width``: -1 falls in -width, width - 1 in 0."""
    return (F.floor(score / F.lit(width)) * F.lit(width)).cast("long")


def sentiment_by_score_bucket(scored: DataFrame, target: str | tuple[str, str] = "dem", width: int = 100) -> DataFrame:
    """``bucket, avg_pos, avg_neg`` per score bucket of the given width."""
    return (
        scored.where(F.col("score").isNotNull())
        .groupBy(score_bucket(F.col("score"), width).alias("bucket"))
        .agg(*_target_means(target, "avg_pos", "avg_neg"))
    )


def thread_sentiment(scored: DataFrame, target: str | tuple[str, str] = "dem") -> DataFrame:
    """``link_id, avg_pos, avg_neg, n_comments`` per thread (NULL is a group too)."""
    return scored.groupBy("link_id").agg(
        *_target_means(target, "avg_pos", "avg_neg"), F.count(F.lit(1)).alias("n_comments")
    )


def author_stance_profile(scored: DataFrame) -> DataFrame:
    """Comment count and ``<tag>_share`` of every tag per author.

    Authors are compared as exact text. ``[deleted]`` stands for many lost
    accounts and is left out, as are rows without an author.
    """
    known = scored.where(F.col("author") != "[deleted]")
    shares = [F.avg(_pred(t)).alias(f"{t}_share") for t in schemas.TAG_NAMES]
    return known.groupBy("author").agg(F.count(F.lit(1)).alias("n_comments"), *shares)


def thread_polarisation(scored: DataFrame) -> DataFrame:
    """Share of a thread's comments that like one target and dislike another.

    One row per thread and ordered pair of different targets: ``link_id, liked,
    disliked, n_comments, share``. All pairs come from one aggregation.
    """
    targets = list(dict.fromkeys(t[:-1] for t in schemas.TAG_NAMES))
    pairs = [(a, b) for a in targets for b in targets if a != b]
    both = [F.avg(F.when((_pred(f"{a}P") == 1) & (_pred(f"{b}N") == 1), 1.0).otherwise(0.0)).alias(f"{a}_{b}") for a, b in pairs]
    per_thread = scored.groupBy("link_id").agg(F.count(F.lit(1)).alias("n_comments"), *both)
    rows = [F.struct(F.lit(a).alias("liked"), F.lit(b).alias("disliked"), F.col(f"{a}_{b}").alias("share")) for a, b in pairs]
    return per_thread.select("link_id", "n_comments", F.explode(F.array(*rows)).alias("r")).select("link_id", "r.liked", "r.disliked", "n_comments", "r.share")


def _with_submission_score(per_thread: DataFrame, submissions: DataFrame) -> DataFrame:
    subs = submissions.select(F.col("id").alias("_sub_id"), F.col("score").alias("score"))
    return per_thread.join(subs, F.col("link_id") == F.col("_sub_id"))


def sentiment_by_submission_score(scored: DataFrame, submissions: DataFrame, target: str | tuple[str, str] = "dem") -> DataFrame:
    """``link_id, score, avg_pos, avg_neg``: thread shares beside the submission score.

    One row per thread and matching submission row: unmatched threads and
    submissions give nothing; repeated submission rows multiply.
    """
    per_thread = scored.groupBy("link_id").agg(*_target_means(target, "avg_pos", "avg_neg"))
    return _with_submission_score(per_thread, submissions).select("link_id", "score", "avg_pos", "avg_neg")


def combined_sentiment(scored: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per thread, mean of djtP + gopP and of djtN + gopN (in [0, 2]) with the
    submission score, joined as in :func:`sentiment_by_submission_score`."""
    per_thread = scored.groupBy("link_id").agg(
        F.avg(_pred("djtP") + _pred("gopP")).alias("avg_pos"),
        F.avg(_pred("djtN") + _pred("gopN")).alias("avg_neg"),
    )
    return _with_submission_score(per_thread, submissions).select("link_id", "score", "avg_pos", "avg_neg")


# -- threads and top-k -----------------------------------------------------------

def active_threads(scored: DataFrame, more_than: int = 1) -> DataFrame:
    """``link_id, n_comments`` of threads with strictly more than ``more_than`` rows."""
    return (
        scored.where(F.col("link_id").isNotNull())
        .groupBy("link_id")
        .agg(F.count(F.lit(1)).alias("n_comments"))
        .where(F.col("n_comments") > more_than)
    )


def top_threads(scored: DataFrame, tag: str = "demP", more_than: int = 1, k: int = 10) -> DataFrame:
    """``rank, link_id, n_comments, average``: the k threads with the highest
    share among those with more than ``more_than`` rows; ties by link_id."""
    threads = (
        scored.where(F.col("link_id").isNotNull())
        .groupBy("link_id")
        .agg(F.count(F.lit(1)).alias("n_comments"), F.avg(_pred(tag)).alias("average"))
        .where(F.col("n_comments") > more_than)
    )
    top = threads.orderBy(F.col("average").desc(), F.col("link_id")).limit(k)
    w = Window.orderBy(F.col("average").desc(), F.col("link_id"))
    # ``top`` has at most k rows, so this global window is over k rows only.
    return top.select(F.row_number().over(w).alias("rank"), "link_id", "n_comments", "average")


def top_stories(scored: DataFrame, submissions: DataFrame, tag: str = "demP", more_than: int = 1, k: int = 10) -> DataFrame:
    """``link_id, title, average`` of the top-k threads, matched to submissions
    after the cut: a thread without a submission uses a slot and gives no
    row; several submission rows give one row each. Ordered by average
    descending, then link_id. The k-row list is the broadcast side."""
    top = top_threads(scored, tag, more_than, k).select("link_id", "average")
    subs = submissions.select(F.col("id").alias("_sub_id"), "title")
    return (
        subs.join(F.broadcast(top), F.col("_sub_id") == F.col("link_id"))
        .select("link_id", "title", "average")
        .orderBy(F.col("average").desc(), "link_id")
    )


# -- all tags in one pass ----------------------------------------------------------

def _all_tag_shares(scored: DataFrame, keys: list[Column]) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_comments"),
        *[F.avg(_pred(t)).alias(t.name) for t in schemas.TAGS],
    )


def _long_form(wide: DataFrame, key_cols: list[str], extra: list[str] | None = None) -> DataFrame:
    ids = key_cols + ["n_comments"] + (extra or [])
    return wide.unpivot(ids, list(schemas.TAG_NAMES), "tag", "share")


def all_tags_daily_sentiment(scored: DataFrame) -> DataFrame:
    """``day, tag, share, n_comments`` for all six tags from one aggregation."""
    wide = _all_tag_shares(scored, [C.utc_day(F.col("created_utc")).alias("day")])
    return _long_form(wide, ["day"]).select("day", "tag", "share", "n_comments")


def all_tags_state_sentiment(scored: DataFrame, regions: DataFrame) -> DataFrame:
    """``state, tag, share, n_comments`` for all six tags from one aggregation."""
    wide = _all_tag_shares(state_filter(scored, regions), [F.col("author_flair_text").alias("state")])
    return _long_form(wide, ["state"]).select("state", "tag", "share", "n_comments")


def all_tags_thread_sentiment(scored: DataFrame, submissions: DataFrame) -> DataFrame:
    """``link_id, tag, share, n_comments, title, sub_score`` for all six tags.

    Submissions are reduced to their latest crawl per id and left-joined,
    so threads without a submission keep NULL title and score.
    """
    wide = _all_tag_shares(scored.where(F.col("link_id").isNotNull()), [F.col("link_id")])
    subs = latest_version(submissions.select("id", "title", "score", "retrieved_on")).select(
        F.col("id").alias("_sub_id"), "title", F.col("score").alias("sub_score")
    )
    joined = wide.join(subs, F.col("link_id") == F.col("_sub_id"), "left")
    return _long_form(joined, ["link_id"], ["title", "sub_score"]).select(
        "link_id", "tag", "share", "n_comments", "title", "sub_score"
    )


def all_shares() -> list[Column]:
    """Aggregates of a group: ``n_comments``, the share of every tag, and the
    combined ``djtP+gopP`` / ``djtN+gopN`` means."""
    return [
        F.count(F.lit(1)).alias("n_comments"),
        *[F.avg(_pred(t)).alias(t.name) for t in schemas.TAGS],
        F.avg(_pred("djtP") + _pred("gopP")).alias("combined_pos"),
        F.avg(_pred("djtN") + _pred("gopN")).alias("combined_neg"),
    ]


def thread_shares(scored: DataFrame) -> DataFrame:
    """One row per non-NULL thread: ``link_id`` and :func:`all_shares`."""
    return scored.where(F.col("link_id").isNotNull()).groupBy("link_id").agg(*all_shares())


def top_k_per_tag(threads: DataFrame, bounds: tuple[int, ...] = (1, 10), k: int = 10) -> DataFrame:
    """``tag, more_than, link_id, average``: the k best threads of every tag
    and bound from a :func:`thread_shares` table, ties by link_id.

    The per-group top-k is a ``row_number`` filter, which Spark plans as a
    partial group limit before the shuffle, so only k rows per group and
    task move.
    """
    long = threads.unpivot(["link_id", "n_comments"], list(schemas.TAG_NAMES), "tag", "average")
    bound = F.explode(F.array(*[F.lit(b).cast("int") for b in bounds]))
    per_bound = long.select("*", bound.alias("more_than")).where(F.col("n_comments") > F.col("more_than"))
    w = Window.partitionBy("tag", "more_than").orderBy(F.col("average").desc(), F.col("link_id"))
    return (
        per_bound.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select("tag", "more_than", "link_id", "average")
    )


def top_stories_all_tags(
    scored: DataFrame, submissions: DataFrame, bounds: tuple[int, ...] = (1, 10), k: int = 10
) -> DataFrame:
    """``tag, more_than, link_id, title, average`` for every tag and bound.

    One aggregation per thread feeds all tags and bounds; titles are matched
    after the cut, with the (k rows per group) top list as broadcast side.
    """
    top = top_k_per_tag(thread_shares(scored), bounds, k)
    subs = submissions.select(F.col("id").alias("_sub_id"), "title")
    return subs.join(F.broadcast(top), F.col("_sub_id") == F.col("link_id")).select(
        "tag", "more_than", "link_id", "title", "average"
    )
