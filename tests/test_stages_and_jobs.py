"""Stage storage, the restartable pipeline, incremental scoring and reply trees."""

import os

import pytest
from pyspark.sql import functions as F

from stancelens import schemas
from stancelens.operators import prepare, replies
from stancelens.plans.pipeline import Inputs, StancePipeline
from stancelens.sources.stages import StageMissingError, StageStore, StageUnreadableError


def test_stage_written_once_then_read(spark, scratch_dir):
    store = StageStore(spark, scratch_dir)
    calls = []

    def compute():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "v int")

    assert store.get_or_compute("s", compute).first().v == 1
    assert store.get_or_compute("s", compute).first().v == 1
    assert store.get_or_compute("s", compute, force=True).first().v == 2
    assert store.get_or_compute("s", compute).first().v == 2
    with pytest.raises(StageMissingError):
        store.get_or_compute("other", compute, load_only=True)


def test_unreadable_stage_raises(spark, scratch_dir):
    store = StageStore(spark, scratch_dir)
    store.save("t", spark.createDataFrame([(1,)], "v int"))
    attempt = store.committed("t")
    for name in os.listdir(attempt[len("file:"):] if attempt.startswith("file:") else attempt):
        if name.endswith(".parquet"):
            with open(os.path.join(attempt.replace("file:", ""), name), "wb") as f:
                f.write(b"not parquet")  # deliberately corrupted for the test
    with pytest.raises(StageUnreadableError):
        store.load("t")


@pytest.fixture(scope="module")
def pipeline_root(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("pipeline"))
    StancePipeline(spark, root, Inputs.from_folder(small_dir)).run()
    return root


def test_pipeline_output_shape(spark, small_dir, pipeline_root):
    scored = StancePipeline(spark, pipeline_root, Inputs.from_folder(small_dir)).run(load_only=True)
    assert scored.columns == schemas.SCORED_COLUMNS
    kept = prepare.keep_comments(spark.read.parquet(small_dir + "/comments.parquet"))
    assert scored.count() == kept.count()
    preds = scored.select(F.explode(F.array(*[F.col(c) for c in scored.columns if c.endswith("_pred")])).alias("p"))
    assert {r.p for r in preds.distinct().collect()} <= {0.0, 1.0}


def test_restart_reuses_saved_stages(spark, small_dir, pipeline_root, tmp_path):
    # A second run over a copy of the stages that lacks "scored" recomputes
    # only that stage and gives the same table.
    import shutil

    root = str(tmp_path / "copy")
    shutil.copytree(pipeline_root, root, ignore=shutil.ignore_patterns("scored"))
    before = StageStore(spark, root).committed("training")
    again = StancePipeline(spark, root, Inputs.from_folder("/nonexistent")).run()
    assert StageStore(spark, root).committed("training") == before
    clean = StancePipeline(spark, pipeline_root, Inputs.from_folder(small_dir)).run(load_only=True)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))


def test_scoring_plan_has_no_shuffle_or_python(spark, small_dir, pipeline_root):
    p = StancePipeline(spark, pipeline_root, Inputs.from_folder(small_dir))
    plan = p.score(p.kept())._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan


def _tree(spark, rows):
    return spark.createDataFrame(rows, "id string, link_id string, parent_id string")


def test_reply_depth_with_missing_and_loop(spark):
    rows = [
        ("a", "t3_x", "t3_x"), ("b", "t3_x", "t1_a"), ("c", "t3_x", "t1_b"),
        ("d", "t3_x", "t1_gone"), ("e", "t3_x", "t1_d"),
        ("f", "t3_x", "t1_g"), ("g", "t3_x", "t1_f"),
    ]
    got = {r.id: r.depth for r in replies.reply_depth(_tree(spark, rows)).collect()}
    assert got == {"a": 1, "b": 2, "c": 3, "d": None, "e": None, "f": None, "g": None}


def test_subtree_sizes_match_brute_force(spark):
    import random

    rnd = random.Random(5)
    rows = [("n0", "t3_x", "t3_x")]
    for i in range(1, 60):
        parent = f"t1_n{rnd.randrange(i)}" if rnd.random() > 0.1 else "t3_x"
        rows.append((f"n{i}", "t3_x", parent))
    rows.append(("orphan", "t3_x", "t1_missing"))
    rows.append(("child", "t3_x", "t1_orphan"))
    parent = {r[0]: r[2][3:] for r in rows if r[2].startswith("t1_")}
    ids = {r[0] for r in rows}
    desc = {i: 0 for i in ids}
    kids = {i: 0 for i in ids}
    for node in ids:
        p = parent.get(node)
        if p in ids:
            kids[p] += 1
        while p in ids:
            desc[p] += 1
            p = parent.get(p)
    got = {r.id: (r.n_replies, r.n_descendants) for r in replies.reply_subtree_size(_tree(spark, rows).select("id", "parent_id")).collect()}
    assert got == {i: (kids[i], desc[i]) for i in ids}


def test_subtree_sizes_with_a_parent_loop(spark):
    # a <- b <- c <- a forms a loop; d hangs below b, e below d; f is separate.
    rows = [
        ("a", "t3_x", "t1_c"), ("b", "t3_x", "t1_a"), ("c", "t3_x", "t1_b"),
        ("d", "t3_x", "t1_b"), ("e", "t3_x", "t1_d"), ("f", "t3_x", "t3_x"), ("g", "t3_x", "t1_f"),
    ]
    got = {r.id: (r.n_replies, r.n_descendants) for r in replies.reply_subtree_size(_tree(spark, rows).select("id", "parent_id")).collect()}
    assert got == {
        "a": (1, 4), "b": (2, 4), "c": (1, 4),
        "d": (1, 1), "e": (0, 0), "f": (1, 1), "g": (0, 0),
    }
