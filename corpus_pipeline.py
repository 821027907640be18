"""From raw documents to packed token sequences.

Five stages work on a ``documents`` table (doc_id, text, lang, source, n_chars),
each on what the stage before it kept: quality rules and a quality classifier
reject documents, near-duplicates are reduced to one document per group, secrets
are replaced in the text, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.batches import stored
from tidings.llm.jobs import tokenizer_file
from tidings.llm.near_duplicates import near_duplicates
from tidings.llm.packing import pack_documents
from tidings.llm.quality_model import fit_quality, score_quality
from tidings.llm.quality_rules import judge_quality
from tidings.llm.secrets import scan_secrets
from tidings.sources.tables import read_table


def _apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` under plain column names, and these by their own names, so that no column
    clashes with those that an operator adds."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _back(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*[F.col(plain).alias(c) for c, plain in names.items()])


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers of their group.  Null and
    empty texts have too few words and go; repeated rows are judged alike."""
    return judge_quality(docs).where("kept").select("row.*")


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier calls good.

    It learns from the labelled rows of the whole table, since the stage before
    has removed most of the bad ones here.  Null texts are scored like empty ones, and
    repeated rows alike.
    """
    model = fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    rows, names = _apart(docs)
    return _back(score_quality(rows, model, keep=rows.columns, text=names["text"]).where("score >= 0.5"), names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, by shingles of five words; those
    without words stay, and of repeated rows one does."""
    rows, names = _apart(docs)
    grouped = near_duplicates(rows, keep=rows.columns, id_col=names["doc_id"], text=names["text"], words=5)
    return _back(grouped.where("first_of_group"), names)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows, with secrets in the text replaced by a mark and ``n_chars`` counted
    again.  Null texts stay null, with a null count."""
    rows, names = _apart(docs)
    text = names["text"]
    others = [c for c in rows.columns if c != text]
    clean = scan_secrets(rows.withColumn("was_null", F.col(text).isNull()), keep=[*others, "was_null"], text=text)
    clean = clean.withColumn(text, F.when(~F.col("was_null"), F.col("redacted")))
    if "n_chars" in names:
        clean = clean.withColumn(names["n_chars"], F.char_length(text).cast("long"))
    return _back(clean, names)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2,048 ids; none crosses a document.  A null or empty
    text is one end mark, and each of repeated rows is packed."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("quality_classifier", pass_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
