"""Complete jobs over a folder of tables: each takes ``(spark, data_dir)``, reads
``<data_dir>/<table>.parquet`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.batches import stored
from tidings.llm.byte_pairs import encode_texts
from tidings.llm.hard_negatives import mine_hard_negatives
from tidings.llm.near_duplicates import near_duplicates
from tidings.llm.neighbours import nearest_neighbours
from tidings.llm.packing import pack_documents
from tidings.llm.phrases import mine_phrases
from tidings.llm.quality_model import fit_quality, score_quality
from tidings.llm.quality_rules import STATISTICS, judge_quality
from tidings.llm.secrets import scan_secrets
from tidings.llm.simhash import fingerprint_groups
from tidings.llm.toxicity import fit_toxicity, score_toxicity
from tidings.llm.warc import assemble_captures, read_records, write_captures
from tidings.session import new_run_dir
from tidings.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    decoded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer, decoded="decoded")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _fold(parts: int) -> Column:
    """The document's fold: the checksum of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(5) != 0)
    return _scored(score_toxicity(docs, fit_toxicity(docs, labels)), _fold(5) == 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; fold 1 of 3 is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(3) != 1)
    return _scored(score_quality(docs, fit_quality(docs, labels)), _fold(3) == 1)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each known pattern and the spans of all findings, per document."""
    found = scan_secrets(read_table(spark, data_dir, "documents")).select("doc_id", "secrets")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex", "named")]
    return found.select(
        "doc_id", *counts[:3], F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"), listed("secrets").alias("spans"), counts[3]
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed documents, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules, per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select("row.doc_id", *STATISTICS, "base_failed", "kept", "distance")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each capture."""
    path = new_run_dir(spark, "archive")
    write_captures(read_table(spark, data_dir, "pages"), path)
    records = read_records(spark, path).drop("payload")
    captures = assemble_captures(records).select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), "response.record_id", "response.record_type", "response.refers_to",
        "response.payload_bytes", "response.payload_digest",
    )
    captures = stored(captures, "captures")
    first = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_id"), F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d")
    )
    return captures.join(first, "refers_to", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "b").alias("payload_bytes"),
        F.coalesce("payload_digest", "d").alias("payload_digest"),
        "record_type",
        F.col("first_id").alias("refers_to"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it stands for it."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    found = nearest_neighbours(read_table(spark, data_dir, "embeddings"), "id % 20 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group."""
    groups = fingerprint_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, scored on whole numbers; a seventh
    of the labels is moved on by one, so that close vectors of other labels exist."""
    rows = read_table(spark, data_dir, "embeddings").where("label is not null and embedding is not null")
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = rows.where(finite).select("vec_id", moved.alias("label"), F.transform(x, lambda c: F.floor(c * 256)).alias("vector"))
    return mine_hard_negatives(whole, "id % 100 = 0")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
