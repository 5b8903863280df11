"""Reply trees: depth of each comment and the size of the subtree below it.

A comment whose ``parent_id`` starts with ``t3_`` replies to the thread
itself (depth 1); otherwise its parent is the comment whose id is
``parent_id`` without the three-character prefix.

Both operators use pointer doubling, so a chain of length L is resolved in
about log2(L) rounds of one join each, and nothing ever lists the pairs of
a node and all its ancestors. Each round's table is checkpointed to the
session's shared checkpoint folder, which keeps the plan short and lets a
lost executor recompute only the current round. Only comments still open go
through a round; what is settled is written once.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancelens.session import ensure_checkpoint_dir

THREAD_PREFIX = "t3_"


def _max_rounds(n_nodes: int) -> int:
    return max(1, math.ceil(math.log2(max(n_nodes, 2)))) + 2


def reply_depth(comments: DataFrame) -> DataFrame:
    """``id, link_id, depth`` for one row per comment id.

    Depth is NULL when an ancestor is missing or the parent links loop.
    Each round, every unresolved comment jumps its pointer to its target's
    pointer and adds the target's distance, or resolves from a resolved
    target; a distance above the number of comments means a loop.
    """
    spark = comments.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = comments.select("id", "link_id", "parent_id")
    n = nodes.count()
    top = F.col("parent_id").startswith(THREAD_PREFIX)
    start = nodes.select(
        "id",
        "link_id",
        F.when(top, None).otherwise(F.expr("substring(parent_id, 4)")).alias("ptr"),
        F.lit(1).cast("long").alias("dist"),
        F.when(top, F.lit(1)).cast("long").alias("depth"),
        (top | F.col("parent_id").isNull()).alias("done"),
    ).checkpoint()
    rounds = [start]  # of each but the last, the rows that are done count
    for _ in range(_max_rounds(n)):
        active = rounds[-1].where(~F.col("done"))
        if active.isEmpty():
            break
        # Only the comments that unresolved ones point at are looked up; in
        # later rounds that set is small.
        targets = (
            active.select(F.col("ptr").alias("t_id")).where(F.col("t_id").isNotNull()).distinct().checkpoint()
        )
        look = _settled(rounds).select(
            F.col("id").alias("t_id"),
            F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"),
            F.col("depth").alias("t_depth"),
            F.col("done").alias("t_done"),
        ).join(targets, "t_id", "left_semi")
        j = active.join(look, _spread("ptr") == F.col("t_id"), "left")
        missing = F.col("t_id").isNull()
        jumped = F.col("dist") + F.col("t_dist")
        stepped = j.select(
            "id",
            "link_id",
            F.when(missing | F.col("t_done"), None).otherwise(F.col("t_ptr")).alias("ptr"),
            F.when(missing | F.col("t_done"), F.col("dist")).otherwise(jumped).alias("dist"),
            F.when(~missing & F.col("t_done"), F.col("dist") + F.col("t_depth")).cast("long").alias("depth"),
            (missing | F.col("t_done") | (jumped > n)).alias("done"),
        )
        rounds.append(stepped.checkpoint())
    # Anything still unresolved after the round bound sits on a loop.
    return _settled(rounds).select("id", "link_id", F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"))


def _settled(rounds: list[DataFrame]) -> DataFrame:
    """All comments: those done in earlier rounds, and the whole last one."""
    return reduce(DataFrame.union, [*(r.where("done") for r in rounds[:-1]), rounds[-1]])


def _spread(pointer: str) -> Column:
    """A join key that matches nothing where the pointer is NULL.

    It is a different one for each comment (ids have no dash), so the many
    top-level comments don't meet in one task.
    """
    return F.coalesce(F.col(pointer), F.concat(F.lit("-"), F.col("id")))


def reply_subtree_size(comments: DataFrame) -> DataFrame:
    """``id, n_replies, n_descendants`` for one row per comment id.

    With A_k the 2^k-th ancestor and T_k(y) the number of descendants of y
    at most 2^k levels below, T_{k+1}(y) = T_k(y) + sum of T_k(z) over z
    with A_k(z) = y, and A_{k+1}(z) = A_k(A_k(z)). Rounds stop when no
    comment has a 2^k-th ancestor. A parent missing from the table ends the
    chain, so its children root their own subtrees.
    """
    spark = comments.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = comments.select("id", "parent_id")
    n = nodes.count()
    ids = nodes.select(F.col("id").alias("_pid"))
    parent = nodes.select("id", F.when(~F.col("parent_id").startswith(THREAD_PREFIX), F.expr("substring(parent_id, 4)")).alias("p"))
    # Keep a pointer only when the parent comment exists.
    first = parent.join(ids, _spread("p") == F.col("_pid"), "left").select(
        "id", F.when(F.col("_pid").isNotNull(), F.col("p")).alias("anc")
    )
    children = first.where(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("id")).agg(
        F.count(F.lit(1)).alias("n_replies")
    )
    # T_0(y) = number of direct children.
    state = (
        first.join(children, "id", "left")
        .select("id", "anc", F.coalesce(F.col("n_replies"), F.lit(0)).cast("long").alias("t"))
        .checkpoint()
    )
    # Counts of comments without a further ancestor are written as they come
    # and added up at the end; only the others go through the next round.
    rounds = [state]
    for _ in range(_max_rounds(n)):
        active = rounds[-1].where(F.col("anc").isNotNull())
        if active.isEmpty():
            break
        pushed = active.groupBy(F.col("anc").alias("id")).agg(F.sum("t").alias("t"))
        look = active.select(F.col("id").alias("_aid"), F.col("anc").alias("_anc2"))
        jumped = active.join(look, F.col("anc") == F.col("_aid"), "left").select("id", F.col("_anc2").alias("anc"), "t")
        both = jumped.unionByName(pushed.withColumn("anc", F.lit(None).cast("string")))
        rounds.append(both.groupBy("id").agg(F.max("anc").alias("anc"), F.sum("t").alias("t")).checkpoint())
    settled = [r.where(F.col("anc").isNull()) for r in rounds[:-1]]
    state = reduce(DataFrame.union, [*settled, rounds[-1]]).groupBy("id").agg(F.max("anc").alias("anc"), F.sum("t").alias("t"))
    if not state.where(F.col("anc").isNotNull()).isEmpty():
        state = _fix_parent_loops(state, first, n)
    return state.join(children, "id", "left").select(
        "id",
        F.coalesce(F.col("n_replies"), F.lit(0)).cast("long").alias("n_replies"),
        F.col("t").alias("n_descendants"),
    )


def _fix_parent_loops(state: DataFrame, first: DataFrame, n: int) -> DataFrame:
    """Correct the counts of comments on a loop of parent links.

    Comments still holding an ancestor after the doubling rounds belong to a
    component whose parent links end in a loop. Every comment of such a
    component lies below every comment on its loop, so a loop comment has
    (component size - 1) descendants; the counts of the other comments are
    already exact, as no loop comment lies below them. One more doubling
    pass over those components finds, for each comment, a comment on its
    loop and the loop's smallest id, which names the component.
    """
    looped = state.where(F.col("anc").isNotNull()).select("id")
    ptr = (
        first.join(looped, "id", "left_semi")
        .select("id", F.col("anc").alias("jump"), F.least(F.col("id"), F.col("anc")).alias("mn"))
        .checkpoint()
    )
    for _ in range(_max_rounds(n)):
        look = ptr.select(F.col("id").alias("_j"), F.col("jump").alias("_jj"), F.col("mn").alias("_mn"))
        ptr = (
            ptr.join(look, F.col("jump") == F.col("_j"))
            .select("id", F.col("_jj").alias("jump"), F.least(F.col("mn"), F.col("_mn")).alias("mn"))
            .checkpoint()
        )
    # After the rounds, every pointer sits on its component's loop, and a
    # loop comment's running minimum covers the whole loop.
    on_loop = ptr.select(F.col("jump").alias("id")).distinct()
    loop_min = ptr.join(on_loop, "id", "left_semi").select(F.col("id").alias("_l"), F.col("mn").alias("loop"))
    component = ptr.join(loop_min, F.col("jump") == F.col("_l")).select("id", "loop")
    sizes = component.groupBy("loop").agg(F.count(F.lit(1)).alias("_size"))
    loop_counts = (
        component.join(on_loop, "id", "left_semi")
        .join(sizes, "loop")
        .select("id", (F.col("_size") - 1).alias("_fixed"))
    )
    return (
        state.join(loop_counts, "id", "left")
        .select("id", F.lit(None).cast("string").alias("anc"), F.coalesce(F.col("_fixed"), F.col("t")).alias("t"))
    )
