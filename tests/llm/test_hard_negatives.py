"""Hard negatives against brute force, on small made-up rows."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tidings.llm import hard_negatives as hn
from tidings.llm import jobs


def brute_force(rows: list[tuple[int, int, list[int]]], every: int) -> list[tuple]:
    out = []
    for anchor, label, v in rows:
        if anchor % every:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != anchor and len(w) == len(v))
        for s, positive, _ in [t for t in scored if t[2] == label][:5]:
            fitting = [t for t in scored if t[2] != label and 80 * -s <= 100 * -t[0] <= 100 * -s][:5]
            out += [(anchor, positive, k, i, -s, -t) for k, (t, i, _) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 7])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 40)) * 100
    vectors = np.floor(centres[rng.integers(0, 12, 400)] + rng.normal(size=(400, 40)) * 40).astype(int)
    vectors[50:80] = vectors[0]  # copies, so scores tie
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, 1, [3, 4]), (1001, 1, [3, 5]), (1002, 2, [4, 4]), (1003, 0, [0] * 40)]
    odd = [(None, 1, [1] * 40), (2000, None, [1] * 40), (2010, 1, None), (2020, 1, []), (2030, 1, [None] * 40), rows[0]]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, label long, vector array<long>").repartition(5)
    found = hn.mine_hard_negatives(df, "id % 10 = 0").collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10)
    assert hn.mine_hard_negatives(df.limit(0), "id % 10 = 0").count() == 0


def test_bounds_hold_and_drop_far_pairs():
    rng = np.random.default_rng(9)
    x = (rng.normal(size=(300, 64)) * 50 + np.repeat(rng.normal(size=(300, 8)) * 80, 8, axis=1)).astype(np.int64)
    means, deviations = hn.segment_summaries(x)
    block = hn.Block(np.arange(300), np.zeros(300), x, means, deviations, np.arange(300), None, None)
    scores = x @ x.T
    need, cap = np.quantile(scores, 0.95, axis=1), np.quantile(scores, 0.99, axis=1)
    left = hn.possible(block, means, deviations, need, cap)
    assert left[(scores >= need[:, None]) & (scores <= cap[:, None])].all()
    assert left.mean() < 0.5


def test_registered_job_equals_brute_force(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    rows = [(r.vec_id, (r.label + (r.vec_id % 7 == 0)) % 10, np.floor(256 * np.array(r.embedding, np.float64)).astype(int).tolist()) for r in table]
    assert sorted(map(tuple, jobs.hard_negatives(spark, sf0001).collect())) == brute_force(rows, 100)


def test_rows_are_read_in_a_fresh_interpreter():
    # A new Python worker gets its rows as a stream and has loaded nothing else of pyarrow.
    rows = {"id": [1, 2], "label": [0, 1], "v": [[3, 4], [5]], "means": [bytes(4)] * 2, "deviations": [bytes(4)] * 2}
    batch, sink = pa.RecordBatch.from_pydict(rows), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    code = """
import sys
import pyarrow as pa
from tidings.llm.hard_negatives import _arrays
print(_arrays(pa.ipc.open_stream(sys.stdin.buffer).read_next_batch(), 2)[2].tolist())
"""
    done = subprocess.run([sys.executable, "-c", code], cwd=Path(__file__).parents[2], input=sink.getvalue().to_pybytes(), capture_output=True)
    assert done.stdout.decode().strip() == "[[3, 4]]", done.stderr.decode()
