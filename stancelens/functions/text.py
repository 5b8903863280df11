"""The comment text normaliser as native Spark column expressions.

A body is normalised in these steps, all JVM-side:

1. pad with one space at each end, then turn every whitespace character into
   a plain space;
2. replace each Markdown link ``[label](target)`` by its label, in one pass;
3. delete each bare web address: a span from a lower-case ``http`` to the
   next space that holds a dot with at least one character on each side;
4. lower-case, then split into tokens. In each space-separated chunk the
   *word* runs from its first to its last word character and stays whole;
   outside it, each punctuation mark becomes a one-character token and each
   symbol is dropped. One ``regexp_extract_all`` does this split.

Clean text is the tokens joined by single spaces. N-grams are runs of n
adjacent tokens, none a mark, joined by ``_``: marks are boundaries, while
dropped symbols and deleted addresses are not.

Builders named ``*_of_tokens`` take an already projected token array. To
keep the regular expressions from running once per array element, project
the tokens into their own column first (``with_tokens``) and build the
n-grams from that column; the DataFrame helpers below do this.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancelens.functions import grams

# Punctuation marks: each becomes a token of its own at a word edge.
MARKS = (".", ",", "?", "!", ":", ";")

# Symbols: dropped at word edges, kept inside words.
SYMBOLS = ("*", "(", ")", "{", "}", "[", "]", "<", ">", "/", "+", "=", "_", "~", "`", "'", '"', "@", "#", "$", "%", "^", "&")

# Whitespace characters turned into a plain space: the ASCII controls
# U+0009-U+000D and U+001C-U+001F, U+0085, no-break space, and the
# Unicode space separators U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000 (with the plain space, which can stay as it is, the
# characters Python's str.isspace() accepts). The rarer ones are only looked at
# for characters beyond Latin-1.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\xA0"
    r"[[^\x00-\xFF]&&[\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]]]"
)

# The plain space and the ASCII characters of WHITESPACE_CLASS.
ASCII_SPACES = " \t\n\x0b\f\r\x1c\x1d\x1e\x1f"

# A Markdown link with its label in group 1, or a bracket that starts none in
# group 2. Taking the latter as a match keeps the search linear.
LINK_PATTERN = r"\[([^\]]*+)\]\([^)]*+\)|(\[[^\]]*+)"

# A bare web address up to and including the space that ends it, or in group 1
# a chunk that starts like one, which stays.
URL_PATTERN = r"http[^ ]+\.[^ ]+ |(http[^ ]*+) "

# One word character: anything but a space, a mark or a symbol. Each is listed by
# itself, which Java looks up in one table; with ranges it tests one after another
# and takes seven times as long for a text.
WORD_CHAR = "[^ " + "".join("\\" + c for c in MARKS + SYMBOLS if c != "_") + "_]"

# A token: a word (first to last word character of a chunk) or one mark.
TOKEN_PATTERN = WORD_CHAR + r"(?:[^ ]*" + WORD_CHAR + r")?|[.,?!:;]"


def _is_mark(x: Column) -> Column:
    # All marks come before "@", and most words after it: one comparison is enough for these.
    return (x < "@") & x.isin(*MARKS)


def whitespace_to_space(text: Column) -> Column:
    """Each whitespace character becomes one space; length is preserved."""
    return F.regexp_replace(text, WHITESPACE_CLASS, " ")


def unwrap_links(text: Column) -> Column:
    """``[label](target)`` becomes ``label``, scanning left to right once."""
    return F.regexp_replace(text, LINK_PATTERN, "$1$2")


def delete_urls(padded: Column) -> Column:
    """Replace each bare address (and the space ending it) by one space.

    Expects text padded with a trailing space, as :func:`normalised_text`
    builds it, so an address at the very end is found as well.
    """
    return F.regexp_replace(padded, URL_PATTERN, "$1 ")


def prepared_text(body: Column) -> Column:
    """Steps 1 and 2: padded, single-kind whitespace, links unwrapped."""
    return unwrap_links(whitespace_to_space(F.concat(F.lit(" "), body, F.lit(" "))))


def strip_urls(body: Column) -> Column:
    """Steps 1 to 3, with the padding spaces trimmed off again."""
    return F.trim(delete_urls(prepared_text(body)))


def normalised_text(body: Column) -> Column:
    """Steps 1 to 3 followed by lower-casing: the input of tokenising.

    Only a text with an opening bracket can hold a link, and only one with that
    or ``http`` an address, so most texts skip these steps.
    """
    spaced = whitespace_to_space(F.concat(F.lit(" "), body, F.lit(" ")))
    cleared = F.when(body.contains("["), delete_urls(unwrap_links(spaced))).when(body.contains("http"), delete_urls(spaced)).otherwise(spaced)
    return F.lower(cleared)


def tokens(body: Column) -> Column:
    """Lower-case tokens: whole words and edge marks; NULL stays NULL."""
    return F.regexp_extract_all(normalised_text(body), F.lit(TOKEN_PATTERN), 0)


def clean_of_tokens(toks: Column) -> Column:
    return F.array_join(toks, " ")


def word_slots(toks: Column) -> Column:
    """The tokens with NULL in the place of each mark."""
    return F.transform(toks, lambda x: F.when(~_is_mark(x), x))


def _followed(grams: Column, words: Column, n: int) -> Column:
    """Each gram joined by ``_`` to the slot ``n`` places on; NULL across a mark."""
    return F.zip_with(grams, F.slice(words, n + 1, F.size(words)), lambda g, w: F.concat(g, F.lit("_"), w))


def unigram_array(toks: Column) -> Column:
    return F.filter(toks, lambda x: ~_is_mark(x))


def bigram_array(toks: Column) -> Column:
    """Adjacent pairs joined by ``_``, none spanning a mark."""
    words = word_slots(toks)
    return F.array_compact(_followed(words, words, 1))


def trigram_array(toks: Column) -> Column:
    """Adjacent triples joined by ``_``, none spanning a mark."""
    words = word_slots(toks)
    return F.array_compact(_followed(_followed(words, words, 1), words, 2))


def _or_empty_term(grams: Column) -> Column:
    """An order with no grams contributes one empty-string term."""
    return F.when(F.size(grams) == 0, F.array(F.lit(""))).otherwise(grams)


def feature_terms_of_tokens(toks: Column) -> Column:
    """Unigrams, then bigrams, then trigrams; duplicates and order kept.

    A NULL token array (NULL body) counts as empty text: three empty terms.
    """
    t = F.coalesce(toks, F.array().cast("array<string>"))
    return F.concat(
        _or_empty_term(unigram_array(t)),
        _or_empty_term(bigram_array(t)),
        _or_empty_term(trigram_array(t)),
    )


# -- DataFrame helpers: tokens are projected once, n-grams built from them ----

TOKENS_COL = "tokens"


def with_tokens(df: DataFrame, body_col: str = "body", out: str = TOKENS_COL) -> DataFrame:
    """Add the token array of ``body_col`` as its own column."""
    return df.withColumn(out, tokens(F.col(body_col)))


def _with_slots(df: DataFrame, body_col: str) -> DataFrame:
    """Add the tokens, and the slots of words (``_words``), pairs (``_pairs``) and triples (``_triples``).

    Each is projected in its own step, so that it is computed once per row.
    """
    words, pairs = F.col("_words"), F.col("_pairs")
    found = with_tokens(df, body_col).withColumn("_words", word_slots(F.col(TOKENS_COL)))
    return found.withColumn("_pairs", _followed(words, words, 1)).withColumn("_triples", _followed(pairs, words, 2))


def sanitize(df: DataFrame, body_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Clean text and the unigram, bigram and trigram strings of each row.

    Returns ``keep`` columns (default: every column but the body) plus
    ``clean, unigrams, bigrams, trigrams``. A NULL body gives four NULLs.
    """
    keep = [c for c in df.columns if c != body_col] if keep is None else keep
    return _with_slots(df, body_col).select(
        *keep,
        clean_of_tokens(F.col(TOKENS_COL)).alias("clean"),
        # array_join leaves out the empty slots.
        F.array_join("_words", " ").alias("unigrams"),
        F.array_join("_pairs", " ").alias("bigrams"),
        F.array_join("_triples", " ").alias("trigrams"),
    )


def feature_terms(df: DataFrame, body_col: str = "body", out: str = "terms", keep: list[str] | None = None) -> DataFrame:
    """Replace the body by its feature-term array (see feature_terms_of_tokens).

    Tokens, then the three gram arrays, are projected in their own steps so
    each is computed once per row.
    """
    keep = [c for c in df.columns if c != body_col] if keep is None else keep
    found = lambda slots: F.coalesce(F.array_compact(slots), F.array().cast("array<string>"))
    grams = _with_slots(df, body_col).select(
        *keep, found("_words").alias("_uni"), found("_pairs").alias("_bi"), found("_triples").alias("_tri")
    )
    terms = F.concat(
        _or_empty_term(F.col("_uni")), _or_empty_term(F.col("_bi")), _or_empty_term(F.col("_tri"))
    )
    return grams.select(*keep, terms.alias(out))


def _text_for_grams(body: Column) -> Column:
    """The normalised text, in which ASCII whitespace may stand for a space.

    With :data:`ASCII_SPACES` as spaces, an ASCII text without links and addresses
    has the same tokens before its whitespace is replaced. Most texts are such.
    """
    plain = (F.octet_length(body) == F.char_length(body)) & ~body.contains("[") & ~body.contains("http")
    return F.when(plain, F.lower(body)).otherwise(normalised_text(body))


def term_scores(df: DataFrame, terms: list[str], weights: dict[str, np.ndarray], body_col: str = "body") -> DataFrame:
    """Replace the body by columns with the summed weights of its feature terms.

    ``weights`` has an array for each new column, with a weight for each of
    ``terms``. A term counts as often as it occurs; others count nothing.
    """
    keep = [c for c in df.columns if c != body_col]
    normal = df.select(*keep, _text_for_grams(F.col(body_col)).alias("_normalised"))
    return grams.term_scores(normal, "_normalised", grams.byte_kinds(MARKS, SYMBOLS, ASCII_SPACES), terms, weights)


def term_totals(df: DataFrame, body_col: str = "body", sums: tuple[str, ...] = ()) -> DataFrame:
    """``term, doc_count, total_count`` of all feature terms, and sums of columns.

    ``doc_count`` rows have the term, and ``sums`` are added up over these. Totals
    are made within each task first. The terms then meet in more partitions, the
    larger the table is, so that the memory of a task doesn't grow with it.
    """
    found = grams.term_totals(df.select(*sums, _text_for_grams(F.col(body_col)).alias(TOKENS_COL)), TOKENS_COL, grams.byte_kinds(MARKS, SYMBOLS, ASCII_SPACES), list(sums))
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = 16 * df.rdd.getNumPartitions()
    dealt = found.repartition(wanted, "term") if wanted > least else found.repartition("term")
    return dealt.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("doc_count", "total_count", *sums)))


def explode_array(col: Column) -> Column:
    """``explode_outer`` of an array column; pair it with a NOT NULL filter.

    Plain ``explode`` makes Spark infer a ``size(array) > 0`` filter and push
    it below the projections, where the array's whole defining expression
    would be evaluated again (inside lambdas, once per element). The outer
    variant infers nothing.
    """
    return F.explode_outer(col)
