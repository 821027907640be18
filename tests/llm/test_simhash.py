"""SimHash groups against brute force, on small made-up rows."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tidings.llm import jobs
from tidings.llm.components import connected_components
from tidings.llm.simhash import fingerprint, fingerprint_groups, fingerprint_links, segment_counts


def brute_components(values: list[int]) -> dict[int, int]:
    parent = {v: v for v in values}

    def root(v: int) -> int:
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {v: root(v) for v in values}


def test_links_connect_what_brute_force_connects(spark):
    rng = np.random.default_rng(3)
    flip = lambda v, n: int(np.bitwise_xor.reduce(np.concatenate([[np.uint64(v)], np.uint64(1) << rng.choice(64, n, replace=False).astype(np.uint64)])))
    # A crowd around one value, sparse pairs at two and three bits, and the ends of the range.
    crowd = [flip(0x123456789ABCDEF, n) for n in (0, 1, 2, 3) for _ in range(150)]
    singles = [int(v) for v in rng.integers(0, 2**64, 100, dtype=np.uint64)]
    near = [flip(v, 2 + i % 2) for i, v in enumerate(singles)]
    values = sorted({v - 2**64 if v >> 63 else v for v in [*crowd, *singles, *near, 0, 1 << 63, 2**64 - 1, 2**64 - 4]})
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "v long"))
    found = {v: v for v in values} | {r.node: r.component for r in connected_components(links).collect()}
    assert found == brute_components(values)


def test_segment_counts_give_a_lower_bound_of_differing_bits(spark):
    rng = np.random.default_rng(4)
    pairs = [(int(a), int(b)) for a, b in rng.integers(-(2**63), 2**63, (200, 2))]
    rows = spark.createDataFrame(pairs, "a long, b long").select("a", "b", segment_counts(F.col("a")).alias("x"), segment_counts(F.col("b")).alias("y"))
    for r in rows.collect():
        counts = [[((v >> 2 * i) & 3).bit_count() for i in range(32)] for v in (r.a, r.b)]
        assert ((r.x ^ r.y) & (2**64 - 1)).bit_count() == sum(abs(p - q) for p, q in zip(*counts, strict=True))


def test_fingerprint_follows_its_definition():
    text = "The RIVER\tran é past\n the river ran past the mill é"
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), seed=42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) & (2**64 - 1) == want
    assert fingerprint("one two") & (2**64 - 1) == xxhash.xxh64_intdigest(b"one two", seed=42)
    assert fingerprint("") == fingerprint(" \n") == 0


def test_groups_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(5, None, "x"), (3, "", None), (9, "a b c d", "y"), (7, "A b\nc D", "z"), (7, "A b\nc D", "z"), (None, "a b c d", "n"), (8, long, "l"), (2, long, "l"), (None, "alone here", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string")
    found = sorted(((r.doc_id, r.component_id, r.value) for r in fingerprint_groups(docs, ["doc_id", "value"]).collect()), key=str)
    assert found == sorted([(5, 3, "x"), (3, 3, None), (9, 7, "y"), (7, 7, "z"), (7, 7, "z"), (None, 7, "n"), (8, 2, "l"), (2, 2, "l"), (None, None, "n")], key=str)
    assert fingerprint_groups(docs.limit(0)).count() == 0


def test_registered_job_reports_hexadecimal_fingerprints(spark, sf0001):
    rows = jobs.fingerprinted_documents(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        assert r.fingerprint == f"{fingerprint(texts[r.doc_id] or '') & (2**64 - 1):016x}"
