"""One entry function per named query.

Each function takes a Spark session and a folder of input tables
(``comments.parquet``, ``submissions.parquet``, ``annotations.parquet``,
``comment_revisions.parquet``, ``us_states.parquet``), runs the query over
the whole tables and returns a DataFrame. Jobs that store stages, models or
reports write into a fresh folder under the session's checkpoint folder
(see :mod:`stancelens.session`). Where a DuckDB statement over the same
tables states the result exactly, it sits beside the function as a
``*_SQL`` constant and the tests compare the two.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens import schemas, session
from stancelens.functions import text
from stancelens.operators import activity, classify, features, prepare
from stancelens.operators.partitioning import spread
from stancelens.plans import pipeline as P
from stancelens.sources.stages import StageStore
from stancelens.sources.tables import Tables

# -- shared SQL fragments (DuckDB) ---------------------------------------------------

# Kept comments: non-NULL body without '/s' or '&gt', id prefixes stripped.
KEPT_COMMENTS_SQL = """
SELECT id, body, author, author_flair_text, created_utc, score,
       substring(link_id, 4, 10) AS link_id, substring(parent_id, 4, 10) AS parent_id
FROM comments
WHERE body IS NOT NULL AND NOT contains(body, '/s') AND NOT contains(body, '&gt')
"""

# A text label read as a number (NULL unless it is a plain decimal number).
_LABEL_NUMBER_SQL = (
    "TRY_CAST(NULLIF(regexp_extract({c}, '^\\s*([+-]?(?:\\d+(?:\\.\\d*)?|\\.\\d+)(?:[eE][+-]?\\d+)?)\\s*$', 1), '') AS DOUBLE)"
)


def _label_number_sql(c: str) -> str:
    return _LABEL_NUMBER_SQL.format(c=c)


def _binary_labels_sql(prefix: str = "") -> str:
    parts = []
    for t in schemas.TAGS:
        col = prefix + schemas.LABEL_COLUMNS[t.target]
        parts.append(f"CAST(CASE WHEN {_label_number_sql(col)} = {t.label_value} THEN 1 ELSE 0 END AS INTEGER) AS {t.name}")
    return ",\n       ".join(parts)


def _utc_day_sql(c: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({c} / 86400) AS INTEGER))"


def _tables(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(spark, sf_dir)


def _kept(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare.keep_comments(_tables(spark, sf_dir).raw_comments())


def _pipeline(spark: SparkSession, sf_dir: str, name: str) -> P.StancePipeline:
    return P.StancePipeline(spark, session.workspace(spark, "queries", name), P.Inputs.from_folder(sf_dir))


# -- ids, days and ingest filters --------------------------------------------------

def comment_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every comment row with the UTC calendar day of its posting time."""
    return activity.comment_day(_tables(spark, sf_dir).comments())


COMMENT_DAY_SQL = f"SELECT id, created_utc, {_utc_day_sql('created_utc')} AS day FROM comments"


def strip_id_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every comment row's link and parent ids without their type prefix."""
    c = _tables(spark, sf_dir).raw_comments()
    return prepare.strip_id_prefixes(c.select("id", "link_id", "parent_id"))


STRIP_ID_PREFIX_SQL = "SELECT id, substring(link_id, 4, 10) AS link_id, substring(parent_id, 4, 10) AS parent_id FROM comments"


def drop_sarcasm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Comments whose body does not carry the sarcasm marker ``/s``."""
    return prepare.drop_sarcasm(_tables(spark, sf_dir).raw_comments().select("id", "body"))


DROP_SARCASM_SQL = "SELECT id, body FROM comments WHERE body IS NOT NULL AND NOT contains(body, '/s')"


def drop_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Comments whose body does not quote another (no ``&gt`` marker)."""
    return prepare.drop_quotes(_tables(spark, sf_dir).raw_comments().select("id", "body"))


DROP_QUOTES_SQL = "SELECT id, body FROM comments WHERE body IS NOT NULL AND NOT contains(body, '&gt')"


def ingest_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kept comments, stored as the ``kept`` stage and read back from it."""
    return _pipeline(spark, sf_dir, "ingest_comments").kept()


INGEST_COMMENTS_SQL = KEPT_COMMENTS_SQL


def ingest_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Submissions with all fields, stored unchanged as the ``submissions`` stage."""
    return _pipeline(spark, sf_dir, "ingest_submissions").submissions()


INGEST_SUBMISSIONS_SQL = (
    "SELECT id, title, score, author, created_utc, url, domain, selftext, over_18, "
    "link_flair_text, retrieved_on, media FROM submissions"
)


def ingest_annotations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Annotations as text, stored unchanged as the ``labels`` stage."""
    return _pipeline(spark, sf_dir, "ingest_annotations").labels()


INGEST_ANNOTATIONS_SQL = "SELECT Input_id, labeldem, labelgop, labeldjt FROM annotations"


def stage_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The kept-comments stage computed once, then served from storage."""
    store = StageStore(spark, session.workspace(spark, "queries", "stage_resume"))

    def compute() -> DataFrame:
        return prepare.keep_comments(_tables(spark, sf_dir).raw_comments())

    store.get_or_compute("kept", compute)
    return store.get_or_compute("kept", compute)


STAGE_RESUME_SQL = KEPT_COMMENTS_SQL


def parquet_stage_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kept comments written to a fresh Parquet folder and read back."""
    path = session.workspace(spark, "queries", "parquet_stage_roundtrip")
    _kept(spark, sf_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


PARQUET_STAGE_ROUNDTRIP_SQL = KEPT_COMMENTS_SQL


# -- text ------------------------------------------------------------------------

def _bodies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every comment row's id and body, spread for CPU-heavy text work."""
    return spread(_tables(spark, sf_dir).raw_comments().select("id", "body"))


def text_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each body with every whitespace character turned into a space."""
    return _bodies(spark, sf_dir).select("id", text.whitespace_to_space(F.col("body")).alias("text"))


def text_unwrap_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each body with Markdown links replaced by their labels."""
    return _bodies(spark, sf_dir).select("id", text.unwrap_links(F.col("body")).alias("text"))


def text_strip_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each body after whitespace, link and bare-address clean-up."""
    return _bodies(spark, sf_dir).select("id", text.strip_urls(F.col("body")).alias("text"))


def text_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each body's lower-case tokens: words and edge punctuation marks."""
    return _bodies(spark, sf_dir).select("id", text.tokens(F.col("body")).alias("tokens"))


def _sanitized(spark: SparkSession, sf_dir: str) -> DataFrame:
    return text.sanitize(_bodies(spark, sf_dir), keep=["id"])


def text_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each body's clean text: tokens joined by single spaces."""
    return _sanitized(spark, sf_dir).select("id", "clean")


def text_unigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each body's unigrams: tokens other than marks, space-joined."""
    return _sanitized(spark, sf_dir).select("id", "unigrams")


def text_bigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each body's bigrams (never across a mark), space-joined."""
    return _sanitized(spark, sf_dir).select("id", "bigrams")


def text_trigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each body's trigrams (never across a mark), space-joined."""
    return _sanitized(spark, sf_dir).select("id", "trigrams")


def text_sanitize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean text and the three n-gram strings of each body in one pass."""
    return _sanitized(spark, sf_dir)


def text_feature_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each body's feature terms: unigrams, bigrams, trigrams in order."""
    return text.feature_terms(_bodies(spark, sf_dir), keep=["id"], out="terms")


def sanitize_file(spark: SparkSession, in_path: str, out_path: str, fmt: str | None = None) -> DataFrame:
    """Normalise every body of a raw comments file (JSON lines, Parquet or
    CSV; no filter) into ``id, clean, unigrams, bigrams, trigrams``, write
    them to ``out_path`` as Parquet and return a read of that folder."""
    from stancelens.sources import tables

    bodies = spread(tables.read_raw_comments(spark, in_path, fmt).select("id", "body"))
    # The three n-gram strings repeat the text, which this codec makes use of.
    text.sanitize(bodies, keep=["id"]).write.mode("errorifexists").option("compression", "zstd").parquet(out_path)
    return spark.read.parquet(out_path)


def sanitize_comments_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The comments table normalised by :func:`sanitize_file` into a fresh folder."""
    out = session.workspace(spark, "queries", "sanitize_comments_file")
    return sanitize_file(spark, _tables(spark, sf_dir).path("comments"), out)


# -- labels and training data ----------------------------------------------------------

def binary_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Six 0/1 stance labels for each annotation row."""
    return prepare.binary_labels(_tables(spark, sf_dir).annotations())


BINARY_LABELS_SQL = f"SELECT Input_id,\n       {_binary_labels_sql()}\nFROM annotations"


def label_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Annotations joined to kept comments, stored as the ``labelled`` stage."""
    return _pipeline(spark, sf_dir, "label_comments").labelled()


LABEL_COMMENTS_SQL = f"""
SELECT k.id, k.body, a.labeldem, a.labelgop, a.labeldjt
FROM ({KEPT_COMMENTS_SQL}) k JOIN annotations a ON k.id = a.Input_id
"""


def class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled rows and positives per tag."""
    return prepare.class_balance(_pipeline(spark, sf_dir, "class_balance").labelled())


CLASS_BALANCE_SQL = "WITH l AS (SELECT " + _binary_labels_sql() + f" FROM ({LABEL_COMMENTS_SQL}) x)\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tag, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COALESCE(SUM({t}), 0) AS BIGINT) AS n_positive FROM l"
    for t in schemas.TAG_NAMES
)


def annotation_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Comments annotated more than once with disagreeing labels."""
    return prepare.annotation_conflicts(_tables(spark, sf_dir).annotations())


def _ternary_sql(c: str) -> str:
    n = _label_number_sql(c)
    return f"CASE WHEN {n} = 1 THEN 1 WHEN {n} = -1 THEN -1 ELSE 0 END"


ANNOTATION_CONFLICTS_SQL = f"""
WITH m AS (
  SELECT Input_id, {_ternary_sql('labeldem')} AS dem, {_ternary_sql('labelgop')} AS gop, {_ternary_sql('labeldjt')} AS djt
  FROM annotations),
g AS (
  SELECT Input_id, CAST(COUNT(*) AS BIGINT) AS n_annotations,
         MIN(dem) <> MAX(dem) AS d, MIN(gop) <> MAX(gop) AS g, MIN(djt) <> MAX(djt) AS j
  FROM m GROUP BY Input_id)
SELECT Input_id, n_annotations,
       list_concat(CASE WHEN d THEN ['dem'] ELSE [] END, CASE WHEN j THEN ['djt'] ELSE [] END,
                   CASE WHEN g THEN ['gop'] ELSE [] END) AS targets
FROM g WHERE n_annotations >= 2 AND (d OR g OR j)
"""


def validate_annotations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each annotation with its quarantine reason; rows with a reason are
    written to a quarantine table beside a count per reason."""
    t = _tables(spark, sf_dir)
    checked = prepare.validate_annotations(t.annotations(), t.comments())
    store = StageStore(spark, session.workspace(spark, "queries", "validate_annotations"))
    saved = store.save("checked", checked)
    store.save("quarantine", saved.where(F.col("reason").isNotNull()))
    store.save("reason_counts", saved.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")))
    return saved


def _valid_label_sql(c: str) -> str:
    return f"COALESCE(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') IN ('1', '0', '-1', '1.0', '0.0', '-1.0', '+1'), FALSE)"


VALIDATE_ANNOTATIONS_SQL = f"""
SELECT a.Input_id, a.labeldem, a.labelgop, a.labeldjt,
       CASE WHEN NOT EXISTS (SELECT 1 FROM comments c WHERE c.id = a.Input_id) THEN 'unknown_comment'
            WHEN NOT ({_valid_label_sql('a.labeldem')} AND {_valid_label_sql('a.labelgop')} AND {_valid_label_sql('a.labeldjt')}) THEN 'bad_label'
       END AS reason
FROM annotations a
"""


def tokenise_labelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled comments with the body replaced by feature terms (stored stage)."""
    return _pipeline(spark, sf_dir, "tokenise_labelled").tokenised()


def vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shared vocabulary with document and total counts; the fitted
    term-count model is saved as the ``vocabulary`` stage."""
    p = _pipeline(spark, sf_dir, "vocabulary")
    p.vocabulary()
    s = p.settings
    return features.vocabulary_table(p.tokenised(), "text", s.min_docs, s.max_terms)


def vocabulary_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Terms of the vocabulary model after a save and a load."""
    p = _pipeline(spark, sf_dir, "vocabulary_roundtrip")
    fitted = features.fit_vocabulary(p.tokenised())
    path = session.workspace(spark, "queries", "vocabulary_roundtrip", "model")
    fitted.save(path)
    from pyspark.ml.feature import CountVectorizerModel

    loaded = CountVectorizerModel.load(path)
    return spark.createDataFrame([(t,) for t in loaded.vocabulary], "term string")


def term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term in each tokenised labelled row."""
    p = _pipeline(spark, sf_dir, "term_counts")
    tok = p.tokenised()
    return features.term_counts(tok, features.vocabulary_table(tok))


def build_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training rows: six 0/1 labels and the number of vocabulary terms.

    The vectorised and training tables are stored as stages and the
    vocabulary model is saved on the way.
    """
    p = _pipeline(spark, sf_dir, "build_training_set")
    counts = F.unwrap_udt(features.FEATURES_COL)["values"]
    n_terms = F.aggregate(counts, F.lit(0.0), lambda total, n: total + n).cast("long")
    return p.training().select("id", *schemas.TAG_NAMES, n_terms.alias("n_terms"))


# -- models and scoring ----------------------------------------------------------------

def train_classifier(spark: SparkSession, sf_dir: str, tag: str = "demP") -> DataFrame:
    """Fit one tag's classifier (saved as a stage) and report its fit on the
    training rows: rows, positives, predicted positives and training AUC."""
    p = _pipeline(spark, sf_dir, "train_classifier")
    t = schemas.tag(tag)
    training = p.training()
    model = p.classifier(t.name)
    scored = classify.probability_of(training, model, t, "_p").withColumn("_d", classify.decision(F.col("_p"), t))
    n_pos, n_neg, auc = classify.area_under_roc(scored, "_p", t.name)
    n_pred = scored.where(F.col("_d") == 1.0).count()
    return spark.createDataFrame(
        [(t.name, n_pos + n_neg, n_pos, n_pred, auc)],
        "tag string, n_rows bigint, n_positive bigint, n_predicted_positive bigint, train_auc double",
    )


def train_tag_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Six tag classifiers with 5-fold cross-validated AUC.

    The grid has one point, so the refit on all rows equals the saved stage
    classifier; the folds only measure it. A tag whose folds include a
    single-class fold reports NULL.
    """
    p = _pipeline(spark, sf_dir, "train_tag_classifiers")
    training = classify.with_folds(p.training()).cache()  # for all fits
    try:
        p.classifiers(training)
        counts = training.agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(t).alias(t) for t in schemas.TAG_NAMES]
        ).first()
        fits = classify.fits_at_once(training)
        with ThreadPoolExecutor(max_workers=min(len(schemas.TAGS), max(1, fits // 4))) as pool:
            per_tag = list(pool.map(lambda t: classify.fold_metrics(training, t, parallelism=min(4, fits)), schemas.TAGS))
        rows = []
        for t, metrics in zip(schemas.TAGS, per_tag):
            aucs = [m["auc"] for m in metrics]
            auc = None if any(a is None for a in aucs) else sum(aucs) / len(aucs)
            rows.append((t.name, int(counts.n), int(counts[t.name] or 0), auc))
    finally:
        training.unpersist()
    return spark.createDataFrame(rows, "tag string, n_rows bigint, n_positive bigint, auc double")


def cross_validate(spark: SparkSession, sf_dir: str, tag: str = "demP", reg_params: tuple[float, ...] = (1.0,)) -> DataFrame:
    """Per fold AUC of one tag's classifier over a regularisation grid; the
    best value is refitted on all rows and saved."""
    p = _pipeline(spark, sf_dir, "cross_validate")
    t = schemas.tag(tag)
    metrics, best = classify.cross_validate(p.training(), t, reg_params)
    best.save(session.workspace(spark, "queries", "cross_validate", f"classifier_{t.name}"))
    return classify.metrics_frame(spark, metrics)


def threshold_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision and recall of each tag's classifier at many thresholds, judged
    on comments that it wasn't trained on."""
    folded = classify.with_folds(_pipeline(spark, sf_dir, "threshold_tuning").training()).cache()
    store = StageStore(spark, session.workspace(spark, "queries", "threshold_tuning", "judged"))
    try:
        judged = store.save("judged", classify.held_out_probabilities(folded, schemas.TAGS))
    finally:
        folded.unpersist()
    return classify.threshold_table(judged, schemas.TAGS)


def classifier_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decisions of the six freshly fitted classifiers beside those of the
    same classifiers after a save and a load, for every kept comment."""
    from pyspark.ml.classification import LogisticRegressionModel

    p = _pipeline(spark, sf_dir, "classifier_roundtrip")
    training = p.training().cache()
    try:
        fitted = {t.name: classify.fit_classifier(training, t) for t in schemas.TAGS}
    finally:
        training.unpersist()
    loaded = {}
    for name, model in fitted.items():
        path = session.workspace(spark, "queries", "classifier_roundtrip", f"classifier_{name}")
        model.save(path)
        loaded[name] = LogisticRegressionModel.load(path)
    return _roundtrip_rows(p, p.vocabulary(), fitted, loaded)


def _roundtrip_rows(p: P.StancePipeline, vocab, fitted, loaded) -> DataFrame:
    """Both model sets applied in one pass: terms and counts are built once."""
    models = {f"_{t}_fitted": m for t, m in fitted.items()} | {f"{t}_pred": m for t, m in loaded.items()}
    both = classify.decide(p.kept().select("id", "body"), vocab, models)
    pairs = text.explode_array(
        F.array(
            *[
                F.struct(F.lit(t).alias("tag"), F.col(f"_{t}_fitted").alias("pred_fitted"), F.col(f"{t}_pred").alias("pred_loaded"))
                for t in fitted
            ]
        )
    )
    return both.select("id", pairs.alias("_r")).select("id", "_r.tag", "_r.pred_fitted", "_r.pred_loaded")


def predict_tag(spark: SparkSession, sf_dir: str, tag: str = "demP") -> DataFrame:
    """Every kept comment's decision for one tag from its saved classifier."""
    p = _pipeline(spark, sf_dir, "predict_tag")
    scored = P.score_comments(p.kept().select("id", "body"), p.vocabulary(), {tag: p.classifier(tag)})
    return scored.select("id", f"{tag}_pred")


def score_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every kept comment scored by the six classifiers, stored as ``scored``."""
    return _pipeline(spark, sf_dir, "score_corpus").scored()


def end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw inputs to the stored scored table, one saved stage at a time."""
    return _pipeline(spark, sf_dir, "end_to_end").run()


def resume_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A run stopped after the training stages, restarted: the second run
    reuses every saved stage, computes the rest and returns the stored
    scored table."""
    root = session.workspace(spark, "queries", "resume_scoring")
    first = P.StancePipeline(spark, root, P.Inputs.from_folder(sf_dir))
    first.training()
    second = P.StancePipeline(spark, root, P.Inputs.from_folder(sf_dir))
    second.run()
    return P.StancePipeline(spark, root, P.Inputs.from_folder(sf_dir)).run(load_only=True)


def refresh_scored_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored scored corpus after all comment revisions. Comments whose text
    is unchanged keep their stored decisions."""
    from stancelens.plans.refresh import ScoredCorpus

    t, p = _tables(spark, sf_dir), _pipeline(spark, sf_dir, "refresh_scored_corpus")
    scored = p.scored_with_keys()
    corpus = ScoredCorpus(spark, p.store.root + "/corpus", p.vocabulary(), p.classifiers(), p.settings.markers)
    corpus.start(t.comments(), scored)
    corpus.refresh(t.revisions())
    return corpus.scored()


# -- crawl versions and revisions ------------------------------------------------------

def dedupe_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest crawled version of each comment id, all columns."""
    return prepare.latest_version(_tables(spark, sf_dir).comments())


DEDUPE_COMMENTS_SQL = """
SELECT id, body, author, author_flair_text, created_utc, score, link_id, parent_id, forum,
       retrieved_on, controversiality, gilded, distinguished
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM comments)
WHERE rn = 1
"""


def dedupe_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest crawled version of each thread submission."""
    subs = _tables(spark, sf_dir).submissions().select("id", "title", "score", "created_utc", "retrieved_on")
    return prepare.latest_version(subs)


DEDUPE_SUBMISSIONS_SQL = """
SELECT id, title, score, created_utc, retrieved_on
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM submissions)
WHERE rn = 1
"""


MERGED_COLUMNS = ["id", "body", "author", "score", "retrieved_on", "created_utc", "link_id"]


def merge_comment_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The deduplicated comments with the revision feed upserted; the merged
    table and the quarantine of revisions for unknown comments are stored."""
    t = _tables(spark, sf_dir)
    base = prepare.latest_version(t.comments()).select(*MERGED_COLUMNS)
    store = StageStore(spark, session.workspace(spark, "queries", "merge_comment_revisions"))
    merged = store.save("merged", prepare.merge_revisions(base, t.revisions())[0])
    # The merged table has the same ids, so comments are deduplicated only once.
    store.save("quarantine", prepare.unknown_revisions(merged, t.revisions()))
    return merged


MERGE_COMMENT_REVISIONS_SQL = """
WITH base AS (
  SELECT id, body, author, score, retrieved_on, created_utc, link_id
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM comments)
  WHERE rn = 1),
fresh AS (
  SELECT r.* FROM comment_revisions r JOIN base b ON r.id = b.id WHERE r.retrieved_on > b.retrieved_on),
last_any AS (
  SELECT id, score, retrieved_on FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM fresh) WHERE rn = 1),
last_body AS (
  SELECT id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM fresh WHERE body IS NOT NULL) WHERE rn = 1),
last_author AS (
  SELECT id, author FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM fresh WHERE author IS NOT NULL) WHERE rn = 1)
SELECT b.id, COALESCE(lb.body, b.body) AS body, COALESCE(la.author, b.author) AS author,
       COALESCE(l.score, b.score) AS score, COALESCE(l.retrieved_on, b.retrieved_on) AS retrieved_on,
       b.created_utc, b.link_id
FROM base b
LEFT JOIN last_any l ON l.id = b.id
LEFT JOIN last_body lb ON lb.id = b.id
LEFT JOIN last_author la ON la.id = b.id
"""


# -- activity and approximate summaries -------------------------------------------------

def thread_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per thread (raw link id): comments, distinct authors, first and last time."""
    return activity.thread_activity(prepare.latest_version(_tables(spark, sf_dir).comments()))


THREAD_ACTIVITY_SQL = """
SELECT link_id, CAST(COUNT(*) AS BIGINT) AS n_comments,
       CAST(COUNT(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS BIGINT) AS n_authors,
       MIN(created_utc) AS first_utc, MAX(created_utc) AS last_utc
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM comments)
WHERE rn = 1 GROUP BY link_id
"""


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per posting day: rows, rows crawled over 30 days late, largest delay."""
    return activity.late_arrivals(_tables(spark, sf_dir).comments())


LATE_ARRIVALS_SQL = f"""
SELECT {_utc_day_sql('created_utc')} AS day, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(CASE WHEN retrieved_on - created_utc > 2592000 THEN 1 END) AS BIGINT) AS n_late,
       MAX(retrieved_on - created_utc) AS max_lateness
FROM comments GROUP BY 1
"""


def orphan_threads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Threads named by kept comments without any submission row; their
    count is stored as a validation figure."""
    t = _tables(spark, sf_dir)
    orphans = activity.orphan_threads(_kept(spark, sf_dir), t.submissions())
    store = StageStore(spark, session.workspace(spark, "queries", "orphan_threads"))
    saved = store.save("orphans", orphans)
    store.save("orphan_count", saved.agg(F.count(F.lit(1)).alias("n_orphan_threads")))
    return saved


ORPHAN_THREADS_SQL = f"""
SELECT k.link_id, CAST(COUNT(*) AS BIGINT) AS n_comments
FROM ({KEPT_COMMENTS_SQL}) k
WHERE k.link_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM submissions s WHERE s.id = k.link_id)
GROUP BY k.link_id
"""


def approx_distinct_authors_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct non-deleted authors per UTC day."""
    return activity.approx_distinct_authors_per_day(_tables(spark, sf_dir).comments())


def approx_score_quantiles_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of comment scores per UTC day."""
    return activity.approx_score_quantiles_by_day(_tables(spark, sf_dir).comments())


def approx_top_terms(spark: SparkSession, sf_dir: str, k: int = 100) -> DataFrame:
    """The 100 most frequent non-empty unigrams across kept comments."""
    return features.top_unigrams(spread(_kept(spark, sf_dir)), k)


def corpus_document_frequency(spark: SparkSession, sf_dir: str, min_docs: int = features.MIN_DOCS) -> DataFrame:
    """Document and total frequency of feature terms over all kept comments."""
    return features.corpus_document_frequency(spread(_kept(spark, sf_dir)), min_docs)


# -- SQL over registered stage tables -------------------------------------------------------

THREAD_SIZES_WITH_TITLES_SQL = """
SELECT t.link_id, s.title, s.score AS sub_score, t.n_comments
FROM (SELECT link_id, COUNT(*) AS n_comments
      FROM kept_comments WHERE link_id IS NOT NULL GROUP BY link_id) t
JOIN (SELECT id, title, score FROM submissions) s ON s.id = t.link_id
"""


def run_sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name, run ``sql``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def sql_over_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Thread sizes with submission titles, as report SQL with subqueries in
    FROM over the kept-comments and submissions stage tables."""
    p = _pipeline(spark, sf_dir, "sql_over_views")
    return run_sql_over_views(
        spark, {"kept_comments": p.kept(), "submissions": p.submissions()}, THREAD_SIZES_WITH_TITLES_SQL
    )


SQL_OVER_VIEWS_SQL = THREAD_SIZES_WITH_TITLES_SQL.replace("kept_comments", f"({KEPT_COMMENTS_SQL})")


# -- reports over the model-scored table ---------------------------------------------------

def model_daily_sentiment(spark: SparkSession, sf_dir: str, target: str = "dem") -> DataFrame:
    """Daily positive and negative shares toward a target, from the corpus
    scored by the fitted classifiers (the whole job: ingest, train, score,
    report)."""
    from stancelens.operators import reports

    return reports.daily_sentiment(_pipeline(spark, sf_dir, "model_daily_sentiment").run(), target)


# -- reply trees -------------------------------------------------------------------------

def reply_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Depth of every (deduplicated) comment in its thread's reply tree."""
    from stancelens.operators import replies

    return replies.reply_depth(prepare.latest_version(_tables(spark, sf_dir).comments()))


REPLY_DEPTH_SQL = """
WITH RECURSIVE c AS (
  SELECT id, link_id, parent_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM comments) WHERE rn = 1),
d(id, depth) AS (
  SELECT id, 1 FROM c WHERE parent_id LIKE 't3_%'
  UNION ALL
  SELECT c.id, d.depth + 1 FROM c JOIN d ON substring(c.parent_id, 4) = d.id
  WHERE c.parent_id NOT LIKE 't3_%' AND d.depth < 100000)
SELECT c.id, c.link_id, CAST(d.depth AS INTEGER) AS depth FROM c LEFT JOIN d ON c.id = d.id
"""


def reply_subtree_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Direct replies and all replies below every (deduplicated) comment."""
    from stancelens.operators import replies

    return replies.reply_subtree_size(prepare.latest_version(_tables(spark, sf_dir).comments()))


REPLY_SUBTREE_SIZE_SQL = """
WITH RECURSIVE c AS (
  SELECT id, CASE WHEN parent_id LIKE 't3_%' THEN NULL ELSE substring(parent_id, 4) END AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn FROM comments) WHERE rn = 1),
e AS (SELECT c.id, c.p FROM c JOIN c q ON q.id = c.p),
up(id, anc, hops) AS (
  SELECT id, p, 1 FROM e
  UNION ALL
  SELECT up.id, e.p, up.hops + 1 FROM up JOIN e ON e.id = up.anc WHERE up.hops < 100000)
SELECT c.id,
       CAST((SELECT COUNT(*) FROM e WHERE e.p = c.id) AS BIGINT) AS n_replies,
       CAST((SELECT COUNT(*) FROM up WHERE up.anc = c.id) AS BIGINT) AS n_descendants
FROM c
"""


# -- streaming -----------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = session.workspace(spark, "queries", name)
    return root + "/table", root + "/checkpoint"


def streaming_ingest_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Comments ingested as a stream into the kept-comments table. The stream
    is started twice on one checkpoint: the restart finds nothing new and
    adds no rows."""
    from stancelens.streaming import jobs, sources

    table, ckpt = _stream_dirs(spark, "streaming_ingest_comments")
    for _ in range(2):
        jobs.ingest_comments(sources.comment_stream(spark, sf_dir, "comments.parquet"), table, ckpt)
    return spark.read.parquet(table)


STREAMING_INGEST_COMMENTS_SQL = KEPT_COMMENTS_SQL


def streaming_thread_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running comment counts and latest posting time per raw thread id."""
    from stancelens.streaming import jobs, sources
    from stancelens.streaming.sinks import Snapshots

    root, ckpt = _stream_dirs(spark, "streaming_thread_counts")
    for _ in range(2):
        jobs.running_aggregate(jobs.thread_counts(sources.comment_stream(spark, sf_dir, "comments.parquet")), root, ckpt)
    return Snapshots(spark, root).latest()


STREAMING_THREAD_COUNTS_SQL = (
    "SELECT link_id, CAST(COUNT(*) AS BIGINT) AS n_rows, MAX(created_utc) AS last_created_utc FROM comments GROUP BY link_id"
)


def streaming_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Comments scored as a stream with the saved vocabulary and classifiers
    of a full training run, appended to the scored table."""
    from stancelens.streaming import jobs, sources

    p = _pipeline(spark, sf_dir, "streaming_scoring")
    vocab, models = p.vocabulary(), p.classifiers()
    table, ckpt = _stream_dirs(spark, "streaming_scoring")
    for _ in range(2):
        jobs.score_stream(sources.comment_stream(spark, sf_dir, "comments.parquet"), vocab, models, table, ckpt)
    return spark.read.parquet(table)


def streaming_merge_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The revision feed applied as micro-batches onto the deduplicated
    comments; returns the newest stored version of the table."""
    from stancelens.streaming import jobs, sources
    from stancelens.streaming.sinks import Snapshots

    t = _tables(spark, sf_dir)
    root, ckpt = _stream_dirs(spark, "streaming_merge_revisions")
    base = StageStore(spark, root).save("base", prepare.latest_version(t.comments()).select(*MERGED_COLUMNS))
    for _ in range(2):
        jobs.merge_revisions_stream(sources.revision_stream(spark, sf_dir, "comment_revisions.parquet"), base, root, ckpt)
    latest = Snapshots(spark, root + "/table").latest()
    return base if latest is None else latest.select(*MERGED_COLUMNS)


STREAMING_MERGE_REVISIONS_SQL = MERGE_COMMENT_REVISIONS_SQL


def model_report_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stance report over the corpus scored by the fitted classifiers,
    written as one CSV folder per report and subject and read back."""
    from stancelens.plans import report_suite as RS

    t = _tables(spark, sf_dir)
    scored = _pipeline(spark, sf_dir, "model_report_suite").run()
    path = session.workspace(spark, "queries", "model_report_suite", "reports")
    RS.write_report_suite(RS.report_suite(scored, t.submissions(), t.regions()), path)
    return RS.read_report_suite(spark, path)


# -- raw input formats ---------------------------------------------------------------------

def ingest_comments_file(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Kept comments from a raw comments file (JSON lines by default)."""
    from stancelens.sources import tables

    return prepare.keep_comments(tables.read_raw_comments(spark, path, fmt or "json"))


def ingest_submissions_file(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Submissions from a raw submissions file (JSON lines by default)."""
    from stancelens.sources import tables

    return tables.read_submissions(spark, path, fmt or "json")


def ingest_submission_dumps(spark: SparkSession, path: str) -> DataFrame:
    """The stage table of submission dumps whose fields changed, with every field."""
    from stancelens.sources import tables

    store = StageStore(spark, session.workspace(spark, "queries", "submission_dumps"))
    return store.save("submissions", tables.read_evolving_submissions(spark, path))


def ingest_annotations_file(spark: SparkSession, path: str, fmt: str | None = None, null_value: str | None = None) -> DataFrame:
    """Annotations from a CSV file with a header, every value as written."""
    from stancelens.sources import tables

    return tables.read_annotations(spark, path, fmt or "csv", null_value)


# -- SQL statements of the text steps (DuckDB regular expressions) -----------------------

_WS_SQL = "[\\t\\n\\x0B\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_PREPARED_SQL = (
    "regexp_replace(regexp_replace(' ' || body || ' ', '" + _WS_SQL + "', ' ', 'g'), "
    "'\\[([^\\]]*)\\]\\([^)]*\\)', '\\1', 'g')"
)
_NORMALISED_SQL = "lower(regexp_replace(" + _PREPARED_SQL + ", 'http[^ ]+\\.[^ ]+ ', ' ', 'g'))"
_TOKENS_SQL = "regexp_extract_all(" + _NORMALISED_SQL + ", '" + text.TOKEN_PATTERN.replace("'", "''") + "')"

TEXT_WHITESPACE_SQL = "SELECT id, regexp_replace(body, '" + _WS_SQL + "', ' ', 'g') AS text FROM comments"
TEXT_UNWRAP_LINKS_SQL = "SELECT id, regexp_replace(body, '\\[([^\\]]*)\\]\\([^)]*\\)', '\\1', 'g') AS text FROM comments"
TEXT_STRIP_URLS_SQL = (
    "SELECT id, trim(regexp_replace(" + _PREPARED_SQL + ", 'http[^ ]+\\.[^ ]+ ', ' ', 'g'), ' ') AS text FROM comments"
)
TEXT_TOKENS_SQL = "SELECT id, " + _TOKENS_SQL + " AS tokens FROM comments"
TEXT_CLEAN_SQL = "SELECT id, array_to_string(" + _TOKENS_SQL + ", ' ') AS clean FROM comments"

_MARKS_SQL = "('.', ',', '?', '!', ':', ';')"
_TOKENS_CTE = "WITH t AS (SELECT id, body, " + _TOKENS_SQL + " AS tk FROM comments)\n"
_UNI_SQL = "list_filter({tk}, lambda x: x NOT IN " + _MARKS_SQL + ")"
_BI_SQL = (
    "list_filter(list_transform(range(1, len({tk})), lambda i: CASE WHEN {tk}[i] NOT IN " + _MARKS_SQL
    + " AND {tk}[i + 1] NOT IN " + _MARKS_SQL + " THEN {tk}[i] || '_' || {tk}[i + 1] END), lambda g: g IS NOT NULL)"
)
_TRI_SQL = (
    "list_filter(list_transform(range(1, len({tk}) - 1), lambda i: CASE WHEN {tk}[i] NOT IN " + _MARKS_SQL
    + " AND {tk}[i + 1] NOT IN " + _MARKS_SQL + " AND {tk}[i + 2] NOT IN " + _MARKS_SQL
    + " THEN {tk}[i] || '_' || {tk}[i + 1] || '_' || {tk}[i + 2] END), lambda g: g IS NOT NULL)"
)


def _grams_sql(kind: str, tk: str = "tk") -> str:
    return {"uni": _UNI_SQL, "bi": _BI_SQL, "tri": _TRI_SQL}[kind].format(tk=tk)


TEXT_UNIGRAMS_SQL = _TOKENS_CTE + "SELECT id, array_to_string(" + _grams_sql("uni") + ", ' ') AS unigrams FROM t"
TEXT_BIGRAMS_SQL = _TOKENS_CTE + "SELECT id, array_to_string(" + _grams_sql("bi") + ", ' ') AS bigrams FROM t"
TEXT_TRIGRAMS_SQL = _TOKENS_CTE + "SELECT id, array_to_string(" + _grams_sql("tri") + ", ' ') AS trigrams FROM t"
TEXT_SANITIZE_SQL = (
    _TOKENS_CTE
    + "SELECT id, array_to_string(tk, ' ') AS clean, array_to_string(" + _grams_sql("uni") + ", ' ') AS unigrams, "
    + "array_to_string(" + _grams_sql("bi") + ", ' ') AS bigrams, array_to_string(" + _grams_sql("tri") + ", ' ') AS trigrams FROM t"
)
SANITIZE_COMMENTS_FILE_SQL = TEXT_SANITIZE_SQL


def _or_empty_sql(g: str) -> str:
    return f"CASE WHEN len({g}) = 0 THEN [''] ELSE {g} END"


TEXT_FEATURE_TERMS_SQL = (
    "WITH t AS (SELECT id, COALESCE(" + _TOKENS_SQL + ", []) AS tk FROM comments)\n"
    + "SELECT id, list_concat(list_concat(" + _or_empty_sql(_grams_sql("uni")) + ", " + _or_empty_sql(_grams_sql("bi"))
    + "), " + _or_empty_sql(_grams_sql("tri")) + ") AS terms FROM t"
)


def _feature_terms_sql(source: str, keep: str) -> str:
    """SELECT keep..., terms FROM source, with terms built as text_feature_terms."""
    tokens = _TOKENS_SQL
    return (
        f"(WITH t AS (SELECT {keep}, COALESCE({tokens}, []) AS tk FROM ({source}) src)\n"
        f"SELECT {keep}, list_concat(list_concat({_or_empty_sql(_grams_sql('uni'))}, {_or_empty_sql(_grams_sql('bi'))}), "
        f"{_or_empty_sql(_grams_sql('tri'))}) AS terms FROM t)"
    )


_TOKENISED_SQL = _feature_terms_sql(LABEL_COMMENTS_SQL, "id, labeldem, labelgop, labeldjt")

TOKENISE_LABELLED_SQL = f"SELECT id, labeldem, labelgop, labeldjt, terms AS text FROM {_TOKENISED_SQL} x"

_TERM_ROWS_SQL = "(SELECT rid, unnest(terms) AS term FROM (SELECT row_number() OVER () AS rid, terms FROM {src} y) z)"

VOCABULARY_SQL = (
    "SELECT term, CAST(COUNT(DISTINCT rid) AS BIGINT) AS doc_count, CAST(COUNT(*) AS BIGINT) AS total_count "
    f"FROM {_TERM_ROWS_SQL.format(src=_TOKENISED_SQL)} w GROUP BY term HAVING COUNT(DISTINCT rid) >= 5"
)

TERM_COUNTS_SQL = f"""
WITH v AS ({VOCABULARY_SQL}),
r AS (SELECT row_number() OVER () AS rid, id, terms FROM {_TOKENISED_SQL} y),
e AS (SELECT rid, id, unnest(terms) AS term FROM r)
SELECT id, e.term, CAST(COUNT(*) AS BIGINT) AS n FROM e JOIN v ON v.term = e.term GROUP BY rid, id, e.term
"""

_KEPT_BODIES_SQL = f"SELECT body FROM ({KEPT_COMMENTS_SQL}) k"

CORPUS_DOCUMENT_FREQUENCY_SQL = (
    "SELECT term, CAST(COUNT(DISTINCT rid) AS BIGINT) AS doc_count, CAST(COUNT(*) AS BIGINT) AS total_count "
    f"FROM {_TERM_ROWS_SQL.format(src=_feature_terms_sql(_KEPT_BODIES_SQL, 'body'))} w GROUP BY term HAVING COUNT(DISTINCT rid) >= 5"
)

APPROX_TOP_TERMS_SQL = f"""
WITH t AS (SELECT {_TOKENS_SQL} AS tk FROM ({KEPT_COMMENTS_SQL}) src),
u AS (SELECT unnest({_grams_sql('uni')}) AS term FROM t)
SELECT term, CAST(COUNT(*) AS BIGINT) AS est_count FROM u WHERE term <> '' GROUP BY term
ORDER BY est_count DESC, term LIMIT 100
"""

VOCABULARY_ROUNDTRIP_SQL = f"SELECT term FROM ({VOCABULARY_SQL}) v"

BUILD_TRAINING_SET_SQL = f"""
WITH v AS ({VOCABULARY_SQL}),
r AS (SELECT row_number() OVER () AS rid, id, labeldem, labelgop, labeldjt, terms FROM {_TOKENISED_SQL} y),
e AS (SELECT rid, unnest(terms) AS term FROM r),
c AS (SELECT rid, COUNT(*) AS n FROM e JOIN v ON v.term = e.term GROUP BY rid)
SELECT r.id, {_binary_labels_sql('r.')}, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_terms
FROM r LEFT JOIN c ON c.rid = r.rid
"""
