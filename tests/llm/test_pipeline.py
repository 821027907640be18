"""The stages of the corpus pipeline and the registered corpus jobs on small made-up rows."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tidings.llm import jobs
from tidings.llm.byte_pairs import encode_texts
from tidings.llm.jobs import tokenizer_file
from tidings.llm.secrets import ACCESS, ASSIGN, HEX
from tidings.llm.warc import assemble_captures, read_records, write_captures
from tidings.session import new_run_dir

# Names that operators use for columns of their own.
CLASHING = ["redacted", "secrets", "was_null", "first_of_group", "component", "component_id", "n_shingles", "score", "row", "kept", "c0"]
SECRET = "password = 'Zk2LmP0xTv7RbN4sWd'"  # made up


@pytest.fixture(scope="module")
def folder(spark, sf001):
    """Documents with clashing column names, nulls and repeated rows, and the labels."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(400)
    texts = [None, "", " ", SECRET + " word" * 60, SECRET + " word" * 60]
    odd = spark.createDataFrame([(10_000 + min(i, 3), t, None, "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.unionByName(odd.select(*[F.col(c).cast(docs.schema[c].dataType) for c in docs.columns]))
    path = new_run_dir(spark, "pipeline-test")
    docs.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING]).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_rows_of_their_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        rows = out.collect()
        assert rows and all(r[c] == f"own {c}" for r in rows for c in CLASHING), name
        if name == "secret_scans":
            assert len(rows) == docs.count()
            assert all((r.text is None) == (r.doc_id == 10_000) and "Zk2LmP0xTv7" not in (r.text or "") for r in rows)
            assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    assert pipeline.pack_sequences(spark, docs, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name


def test_whole_pipeline_runs(spark, folder):
    packed = pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 200 < len(kept) < 401 and 10_000 not in kept


def test_secret_job_reports_base_spans_as_brute_force_finds_them(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in jobs.document_secrets(spark, sf001).collect():
        text = texts[r.doc_id]
        spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[3] == k for s in spans) for k in ("assign", "access", "hex"))


def test_packing_job_reports_ids_of_the_library(spark, sf0001):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    pieces = defaultdict(list)
    for r in jobs.packed_sequences(spark, sf0001).collect():
        pieces[r.doc_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc, rows in pieces.items():
        ids = np.array([*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 1], "<u4")
        assert sum(r.length for r in rows) == len(ids) == rows[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in rows)


def test_token_job_reports_digests_of_the_library(spark, sf0001):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in jobs.tokenized_documents(spark, sf0001).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(decoded))


def test_archive_job_reports_every_page(spark, sf0001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    first: dict[bytes, int] = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    rows = jobs.archived_pages(spark, sf0001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        html = pages[r.page_id]
        source = first[html] if len(html) >= 100 and first[html] != r.page_id else None
        want = (len(html), hashlib.sha256(html).hexdigest(), "response" if source is None else "revisit", source)
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == want


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(docs, tokenizer_file("byte_bpe_50k.json"), decoded="decoded").count() == 0
    path = new_run_dir(spark, "no-pages")
    write_captures(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert assemble_captures(read_records(spark, path)).count() == 0
