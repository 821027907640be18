"""Jobs over the labelled corpus (``training_posts``) and the rated corpus
(``rated_posts``): profiling, cleaning, tokens, labels and vocabularies.

They are the DataFrame forms of the classifier's preparation steps, each
usable on its own for inspection and each a stage of the model jobs in
``tidings.plans.sentiment`` and ``tidings.plans.rated``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.dates import parse_pdt_date
from tidings.functions.stopwords import stop_words_sql_list
from tidings.functions.text import normalize_text, tokenize
from tidings.operators import features as feat
from tidings.operators.profile import drop_incomplete_rows, missing_value_profile
from tidings.sources.tables import read_table

CORPUS_COLUMNS = ["id", "dontknow", "str_target", "text"]


def complete_corpus(df: DataFrame) -> DataFrame:
    """The labelled corpus without rows that have a missing value in any column."""
    return drop_incomplete_rows(df.select(*CORPUS_COLUMNS))


def normalized_corpus(df: DataFrame) -> DataFrame:
    """Complete rows with their text normalised (lower-case, ``a-z0-9``, single spaces)."""
    return complete_corpus(df).withColumn("text", normalize_text("text"))


def corpus_words(df: DataFrame) -> DataFrame:
    """``id, text, tokens, words``: normalised text, its tokens and the tokens
    without stop words, for every complete corpus row."""
    norm = normalized_corpus(df)
    return norm.select(
        "id", "str_target", "text", tokenize("text").alias("tokens")
    ).withColumn("words", feat.remove_stop_words("tokens"))


def rated_words(df: DataFrame) -> DataFrame:
    """Every rated-corpus row (nothing dropped) with normalised tokens minus stop words."""
    return df.select(
        "id", "target", "date", "text", feat.remove_stop_words(tokenize(normalize_text("text"))).alias("words")
    )


# --- jobs


def training_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the labelled corpus, before cleaning."""
    return missing_value_profile(read_table(spark, data_dir, "training_posts"))


def rated_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the rated corpus."""
    return missing_value_profile(read_table(spark, data_dir, "rated_posts"))


def contacts_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in floating-point columns) per column of the marketing table."""
    return missing_value_profile(read_table(spark, data_dir, "bank_contacts"))


def complete_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled-corpus rows with no missing value in any column."""
    return complete_corpus(read_table(spark, data_dir, "training_posts"))


def normalized_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete labelled-corpus rows with normalised text."""
    return normalized_corpus(read_table(spark, data_dir, "training_posts"))


def corpus_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index of every corpus label: by falling count, ties by label."""
    return feat.label_index(complete_training_rows(spark, data_dir), "str_target")


def tokenized_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, text, tokens`` of the normalised corpus."""
    return corpus_words(read_table(spark, data_dir, "training_posts")).select("id", "text", "tokens")


def corpus_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, words``: corpus tokens without English stop words."""
    return corpus_words(read_table(spark, data_dir, "training_posts")).select("id", "words")


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment model's vocabulary: ``term, count, term_index``."""
    words = corpus_words(read_table(spark, data_dir, "training_posts"))
    return feat.fit_vocabulary(words, "words")


def corpus_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw term counts of every corpus row over the model vocabulary."""
    words = corpus_words(read_table(spark, data_dir, "training_posts"))
    vocab = feat.fit_vocabulary(words, "words")
    return feat.term_counts(words, ["id"], "words", vocab)


def rated_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term of the rated corpus, ranked."""
    return feat.fit_vocabulary(rated_words(read_table(spark, data_dir, "rated_posts")), "words", vocab_size=None)


def rated_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, date_text, date``: rated-corpus date strings as calendar dates."""
    rated = read_table(spark, data_dir, "rated_posts")
    return rated.select("id", F.col("date").alias("date_text"), parse_pdt_date("date").alias("date"))


# Equivalent SQL (DuckDB) for the jobs above.

def _profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_float in columns:
        cond = f'"{name}" IS NULL' + (f" OR lower(CAST(\"{name}\" AS VARCHAR)) IN ('nan', '-nan')" if is_float else "")
        parts.append(f"SELECT '{name}' AS \"column\", CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS missing FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_TRAINING_SQL = _profile_sql("training_posts", [(c, False) for c in CORPUS_COLUMNS])
NULL_PROFILE_RATED_SQL = _profile_sql(
    "rated_posts", [(c, False) for c in ["target", "id", "date", "flag", "user", "text"]]
)

DROP_INCOMPLETE_ROWS_SQL = """
SELECT id, dontknow, str_target, text FROM training_posts
WHERE id IS NOT NULL AND dontknow IS NOT NULL AND str_target IS NOT NULL AND text IS NOT NULL
"""

_NORM = "regexp_replace(regexp_replace(lower(text), '[^a-z0-9]', ' ', 'g'), '[ \\t\\n\\x0B\\f\\r]{2,}', ' ', 'g')"

NORMALIZE_TRAINING_CORPUS_SQL = f"""
SELECT id, dontknow, str_target, {_NORM} AS text FROM ({DROP_INCOMPLETE_ROWS_SQL})
"""

LABEL_INDEX_SQL = f"""
SELECT label, count, CAST(row_number() OVER (ORDER BY count DESC, label) - 1 AS DOUBLE) AS label_index
FROM (SELECT str_target AS label, CAST(count(*) AS BIGINT) AS count FROM ({DROP_INCOMPLETE_ROWS_SQL}) GROUP BY 1)
"""

# After normalising, whitespace is single spaces only: splitting at ' ' and
# dropping trailing empty pieces is Spark ML's tokenizer.
_TOKENS = (
    "CASE WHEN text <> '' AND rtrim(text) = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(text), ' ') END"
)

TOKENIZE_NORMALIZED_SQL = f"""
SELECT id, text, {_TOKENS} AS tokens FROM ({NORMALIZE_TRAINING_CORPUS_SQL})
"""

_STOPS = stop_words_sql_list()

REMOVE_STOP_WORDS_SQL = f"""
SELECT id, list_filter(tokens, lambda t: NOT list_contains({_STOPS}, lower(t))) AS words
FROM ({TOKENIZE_NORMALIZED_SQL})
"""

FIT_VOCABULARY_SQL = f"""
SELECT term, count, CAST(row_number() OVER (ORDER BY count DESC, term) - 1 AS INTEGER) AS term_index
FROM (SELECT term, CAST(count(*) AS BIGINT) AS count
      FROM (SELECT unnest(words) AS term FROM ({REMOVE_STOP_WORDS_SQL})) GROUP BY term)
QUALIFY term_index < 262144
"""

TERM_COUNTS_PER_POST_SQL = f"""
WITH rows AS (SELECT row_number() OVER () AS rid, id, words FROM ({REMOVE_STOP_WORDS_SQL})),
     occ AS (SELECT rid, id, unnest(words) AS term FROM rows),
     vocab AS ({FIT_VOCABULARY_SQL})
SELECT occ.id, occ.term, vocab.term_index, CAST(count(*) AS INTEGER) AS count
FROM occ JOIN vocab USING (term)
GROUP BY occ.rid, occ.id, occ.term, vocab.term_index
"""

_RATED_WORDS = f"""
SELECT list_filter({_TOKENS.replace("text", "ntext")}, lambda t: NOT list_contains({_STOPS}, lower(t))) AS words
FROM (SELECT {_NORM} AS ntext FROM rated_posts)
"""

# The words of each post's latest delivery, taken as those of the corpus.
POST_WORDS_SQL = f"""
SELECT id, created_at, list_filter({_TOKENS}, lambda t: NOT list_contains({_STOPS}, lower(t))) AS words
FROM (SELECT id, created_at, {_NORM} AS text FROM (
    SELECT id, created_at, coalesce(extended_tweet.full_text, text) AS text FROM posts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1))
"""

RATED_MODEL_VOCABULARY_SQL = f"""
SELECT term, count, CAST(row_number() OVER (ORDER BY count DESC, term) - 1 AS INTEGER) AS term_index
FROM (SELECT term, CAST(count(*) AS BIGINT) AS count
      FROM (SELECT unnest(words) AS term FROM ({_RATED_WORDS})) GROUP BY term)
QUALIFY term_index < 262144
"""

PARSE_RATED_DATES_SQL = """
SELECT id, date AS date_text,
       CASE WHEN regexp_full_match(date, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} PDT [0-9]{4}')
            THEN CAST(try_strptime(substr(date, 5), '%b %d %H:%M:%S PDT %Y') AS DATE) END AS date
FROM rated_posts
"""

# The marketing table has only numeric columns, so every column may be tested
# for NaN.  NaN is recognised by its text: DuckDB folds isnan() to false from
# Parquet min/max statistics, which leave NaN out.
NULL_PROFILE_CONTACTS_SQL = """
UNPIVOT (SELECT CAST(sum(CASE WHEN COLUMNS(*) IS NULL OR lower(CAST(COLUMNS(*) AS VARCHAR)) IN ('nan', '-nan')
                              THEN 1 ELSE 0 END) AS BIGINT)
         FROM bank_contacts)
ON COLUMNS(*) INTO NAME "column" VALUE missing
"""
