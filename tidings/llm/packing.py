"""Token sequences of equal length that never cross a document.

Each document's ids are cut into pieces whose lengths are the powers of two of
its length: as many full sequences as fit, then one piece per binary digit of
the rest.  Every piece is a sequence without padding, and pieces of one length
form a bucket from which equal-length batches can be drawn.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.batches import map_texts
from tidings.llm.byte_pairs import encoder_for


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n``, longest first, none above ``longest``
    (itself a power of two)."""
    full, rest = divmod(n, longest)
    return [longest] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(
    docs: DataFrame, tokenizer: str, keep: Sequence[str] = ("doc_id",), text: str = "text", end_id: int = 1, longest: int = 2048
) -> DataFrame:
    """One row per sequence: ``keep`` columns, ``start`` (ids of the document
    before it), ``length`` (its bucket), ``tokens`` (little-endian 32-bit ids),
    ``doc_tokens`` and a unique ``sequence_id``.

    ``tokenizer`` is the content of a BPE tokenizer file.
    Every document ends with ``end_id``, so an empty or null text is one
    sequence of one id.  Repeated rows are packed as often as they occur.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def make():
        encoder = encoder_for(tokenizer)
        end = np.array([end_id], "<u4").tobytes()

        def pack(texts: list[str]) -> list[list]:
            counts, starts, sizes, tokens, totals = [], [], [], [], []
            all_ids, ends = encoder.encode(texts)
            for first, last in zip(ends.tolist(), ends[1:].tolist(), strict=False):
                ids = all_ids[first:last].astype("<u4").tobytes() + end
                lengths = piece_lengths(len(ids) // 4, longest)
                counts.append(len(lengths))
                at = 0
                for n in lengths:
                    starts.append(at)
                    sizes.append(n)
                    tokens.append(ids[4 * at : 4 * (at + n)])
                    totals.append(len(ids) // 4)
                    at += n
            return [counts, starts, sizes, tokens, totals]

        return pack

    fields = "start long, length long, tokens binary, doc_tokens long"
    packed = map_texts(docs, text, keep, fields, make, lengths=True, block_chars=10_000_000)
    return packed.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences into one folder per length."""
    packed.write.partitionBy("length").parquet(path)
