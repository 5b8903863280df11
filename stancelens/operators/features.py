"""Feature terms, term statistics and the shared vocabulary.

Per-row term frequencies are computed inside each row (sort the term array,
then count runs), so corpus-wide statistics need one explode and one
aggregation keyed by term, with map-side partial aggregation absorbing very
common terms. The vocabulary is capped at ``max_terms`` (262,144 by
default), which is also the bound on what is collected to the driver to
build the ``CountVectorizerModel``.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions import text

MIN_DOCS = 5
MAX_TERMS = 262_144
FEATURES_COL = "features"


def _run_starts(sorted_terms: Column) -> Column:
    """0-based positions where a new run of equal terms starts."""
    n = F.size(sorted_terms)
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.filter(idx, lambda i: (i == 0) | (F.get(sorted_terms, i) != F.get(sorted_terms, i - 1)))


def _run_lengths(sorted_terms: Column, starts: Column) -> Column:
    """array<struct<term, n>>: each distinct term of a sorted array and its count."""
    following = F.concat(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), F.array(F.size(sorted_terms)))
    ends = F.slice(following, 1, F.size(starts))
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(F.get(sorted_terms, a).alias("term"), (b - a).cast("long").alias("n")),
    )


def with_term_frequencies(df: DataFrame, terms_col: str, out: str = "tf") -> DataFrame:
    """Append ``out``: each distinct term of the row's term array with its count.

    The sorted array is projected first; the run-length step reads it by
    index from inside lambdas, so it must be a column, not an expression.
    Explode the result with :func:`text.explode_array`.
    """
    sorted_col, starts_col = f"_{out}_sorted", f"_{out}_starts"
    return (
        df.withColumn(sorted_col, F.sort_array(F.col(terms_col)))
        .withColumn(starts_col, _run_starts(F.col(sorted_col)))
        .withColumn(out, _run_lengths(F.col(sorted_col), F.col(starts_col)))
        .drop(sorted_col, starts_col)
    )


def term_statistics(df: DataFrame, terms_col: str) -> DataFrame:
    """``term, doc_count, total_count`` over all rows (repeated rows count again)."""
    tf = with_term_frequencies(df.select(terms_col), terms_col).select(text.explode_array(F.col("tf")).alias("t"))
    return tf.where(F.col("t").isNotNull()).groupBy(F.col("t.term").alias("term")).agg(
        F.count(F.lit(1)).alias("doc_count"), F.sum("t.n").alias("total_count")
    )


def vocabulary_table(
    tokenised: DataFrame, terms_col: str = "text", min_docs: int = MIN_DOCS, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Terms in at least ``min_docs`` rows; at most ``max_terms`` by total count.

    Ties at the cut are broken by the term itself so reruns agree.
    """
    stats = term_statistics(tokenised, terms_col).where(F.col("doc_count") >= min_docs)
    return stats.orderBy(F.col("total_count").desc(), F.col("term")).limit(max_terms)


def vocabulary_model(vocab: DataFrame, input_col: str = "text", output_col: str = FEATURES_COL) -> CountVectorizerModel:
    """A term-count model over the (bounded) vocabulary table.

    Terms are sorted so feature indices do not depend on partitioning.
    """
    terms = sorted(r.term for r in vocab.select("term").collect())
    if not terms:
        raise ValueError("the vocabulary is empty: no term occurs in enough labelled rows")
    return _count_model(vocab.sparkSession, terms).setInputCol(input_col).setOutputCol(output_col)


def _count_model(spark: SparkSession, terms: list[str]) -> CountVectorizerModel:
    """The model that ``CountVectorizerModel.from_vocabulary`` makes.

    That hands the terms to the JVM one by one, which takes longer than the rest of
    the fit with many terms. Here they go as one text, a term a line.
    """
    if any("\n" in t for t in terms):  # never so for feature terms, which have no whitespace
        return CountVectorizerModel.from_vocabulary(terms, inputCol="text")
    jvm = spark.sparkContext._jvm
    lines = jvm.java.util.regex.Pattern.compile("\n").split("\n".join(terms), -1)
    return CountVectorizerModel(jvm.org.apache.spark.ml.feature.CountVectorizerModel(lines))


def fit_vocabulary(
    tokenised: DataFrame, terms_col: str = "text", min_docs: int = MIN_DOCS, max_terms: int = MAX_TERMS
) -> CountVectorizerModel:
    return vocabulary_model(vocabulary_table(tokenised, terms_col, min_docs, max_terms), terms_col)


def vocabulary_terms(model: CountVectorizerModel) -> list[str]:
    return list(model.vocabulary)


def term_counts(tokenised: DataFrame, vocab: DataFrame, terms_col: str = "text", id_col: str = "id") -> DataFrame:
    """``id, term, n`` for each row and each vocabulary term present in it."""
    tf = (
        with_term_frequencies(tokenised.select(id_col, terms_col), terms_col)
        .select(id_col, text.explode_array(F.col("tf")).alias("t"))
        .where(F.col("t").isNotNull())
        .select(id_col, F.col("t.term").alias("term"), F.col("t.n").alias("n"))
    )
    return tf.join(vocab.select("term"), "term", "left_semi").select(id_col, "term", "n")


def corpus_document_frequency(kept: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Document and total frequency of each feature term over kept comments."""
    return text.term_totals(kept.select("body")).where(F.col("doc_count") >= min_docs)


def top_unigrams(kept: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty unigrams with their counts.

    Counts are exact (one aggregation with map-side combining); the top-k
    cut is a distributed ``TakeOrderedAndProject``.
    """
    toks = text.with_tokens(kept.select("body"), "body").select(
        text.explode_array(text.unigram_array(F.col(text.TOKENS_COL))).alias("term")
    )
    counts = toks.where(F.col("term").isNotNull() & (F.col("term") != "")).groupBy("term").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("term")).limit(k)
