"""Near-duplicate documents by SimHash fingerprints over word shingles.

Two documents are linked when their 64-bit fingerprints differ in at most two
bits.  A fingerprint is cut into segments of two bits, and the number of set bits
of each segment makes a point on a grid of 32 dimensions.  The Manhattan distance
of two points is never more than the number of differing bits, so only points
within distance two can be linked.  Such points differ in two coordinates at most:
of six groups of coordinates, at least four are the same.  The join therefore
meets fingerprints in cells, one for each choice of four groups, drops pairs by
their Manhattan distance and compares the bits of the rest.

Cells that many fingerprints share are not expanded into pairs.  Two fingerprints
differ in at most two bits exactly when some value is within one bit of both, so
those of crowded cells are listed under the 65 values around each and linked to
the smallest one there.  This loses no connection, and its work grows with the
fingerprints alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidings.llm.batches import map_texts, stored
from tidings.llm.components import connected_components
from tidings.llm.skew import look_up

DISTANCE = 2
SEED = 42
# Fingerprints of a cell that are compared pair by pair; larger cells meet by value.
CROWDED = 64
# The lower bit of each segment.
_LOW = 0x5555555555555555
# Segments by group; two groups may differ, the others make a cell.
_GROUPS = [range(i, 32, 6) for i in range(6)]


def fingerprint(text: str, words: int = 3) -> int:
    """SimHash of a whole text, as a signed 64-bit number: a bit is set when over
    half the shingles, repeats included, have it set in their hash.

    A-Z become lower case and words are runs of anything but ASCII white space.  A
    text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    span = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(span)), strict=False))
    count = len(found) - span + 1
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def segment_counts(value: Column) -> Column:
    """The set bits of each two-bit segment, as that many ones: 00, 01 or 11.  So the
    differing bits of two results add up to their Manhattan distance."""
    upper = F.shiftrightunsigned(value, 1)
    both = value.bitwiseAND(upper).bitwiseAND(F.lit(_LOW))
    return value.bitwiseOR(upper).bitwiseAND(F.lit(_LOW)).bitwiseOR(F.shiftleft(both, 1))


def _cells(counts: Column) -> Column:
    """One cell for each choice of coordinate groups that stay the same."""
    mask = lambda groups: sum(3 << 2 * segment for g in groups for segment in _GROUPS[g])
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    kept = combinations(range(len(_GROUPS)), len(_GROUPS) - DISTANCE)
    return F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(signed(mask(groups))))) for i, groups in enumerate(kept)])


def fingerprint_links(values: DataFrame) -> DataFrame:
    """``a, b``: links that connect all fingerprints within two bits of each other.

    ``values`` has one column of distinct 64-bit numbers.
    """
    points = values.toDF("value").withColumn("counts", segment_counts(F.col("value")))
    placed = stored(points.select("value", "counts", F.explode(_cells(F.col("counts"))).alias("cell")), "cells")
    sizes = placed.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1")
    placed = stored(placed.join(sizes, "cell"), "shared-cells")

    few = placed.where(F.col("members") <= CROWDED)
    left, right = (few.select("cell", F.col("value").alias(end), F.col("counts").alias(f"counts_{end}")) for end in "ab")
    pairs = left.join(right, "cell").where("a < b")
    pairs = pairs.where(F.bit_count(F.col("counts_a").bitwiseXOR(F.col("counts_b"))) <= DISTANCE)
    pairs = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE).select("a", "b")

    around = F.array(F.col("value"), *[F.col("value").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)])
    many = placed.where(F.col("members") > CROWDED).select("value").distinct()
    # At most 65 fingerprints are within one bit of a value.
    met = many.select("value", F.explode(around).alias("between")).groupBy("between").agg(F.collect_list("value").alias("values"))
    stars = met.where("size(values) > 1").select(F.array_min("values").alias("a"), F.explode("values").alias("b")).where("a != b")
    return pairs.union(stars).distinct()


def fingerprint_groups(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), id_col: str = "doc_id", text: str = "text", words: int = 3
) -> DataFrame:
    """``keep`` columns of every row with its ``fingerprint`` (a 64-bit number) and
    ``component_id``, the smallest ``id_col`` that links lead to.

    Null and empty texts have fingerprint 0 and are linked like any other; repeated
    rows stay and share a group.  Null ids are passed over unless a group has no other.
    """
    columns = list(dict.fromkeys([*keep, id_col]))
    own = {c: f"k{i}" for i, c in enumerate(columns)}
    rows = docs.select(*[F.col(c).alias(k) for c, k in own.items()], F.col(text).alias("t"))
    make = lambda: lambda texts: [[fingerprint(t, words) for t in texts]]
    rows = stored(map_texts(rows, "t", list(own.values()), "value long", make), "fingerprints")

    least = stored(rows.groupBy("value").agg(F.min(own[id_col]).alias("least")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(least.select("value"))).toDF("value", "component")
    placed = least.join(linked, "value", "left").withColumn("component", F.coalesce("component", "value"))
    placed = stored(placed, "grouped")
    first = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(first, "component").select("value", "component_id")
    return look_up(rows, named, "value").select(*[F.col(own[c]).alias(c) for c in keep], F.col("value").alias("fingerprint"), "component_id")
