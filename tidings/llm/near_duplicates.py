"""Near-duplicate documents by SetSketch registers over word shingles.

A document's set holds its distinct word shingles.  Each register keeps the
truncated, exponentially spaced minimum of one hash over the set, so sketches
merge by their maximum and equal registers are likelier the more two sets share.
Bands of registers find candidates; a joint likelihood estimate from two
sketches drops the clearly different ones; the full sets decide.

Documents with equal sets share one node.  Large buckets are never expanded into
all pairs: members are first compared with their bucket's densest member, then
with a few more; nodes that are still outside the main component after that are
compared with all the others in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.batches import map_texts, stored
from tidings.llm.components import connected_components

BANDS, ROWS = 24, 4
# Documents and summed shingles of a block.
BLOCK, BLOCK_SHINGLES = 256, 250_000
_REGISTERS = BANDS * ROWS
_BASE, _RATE = 1.001, 20.0

_rng = np.random.default_rng(11)
_BYTES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_FACTORS = _rng.integers(0, 2**64, _REGISTERS, dtype=np.uint64) | np.uint64(1)
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


class Shingler:
    """Hashed shingle sets; keeps tables of powers as long as the longest text so far."""

    def __init__(self, words: int) -> None:
        self.words = words
        self._grow(1 << 14)

    def _grow(self, size: int) -> None:
        with np.errstate(over="ignore"):
            self.powers, self.inverses = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, p, np.uint64)]), dtype=np.uint64) for p in (_PRIME, _INVERSE)
            )

    def __call__(self, text: str) -> np.ndarray:
        """Sorted distinct 64-bit hashes of the shingles of a whole text.

        A-Z become lower case and words are runs of anything but ASCII white
        space; a text of fewer words than a shingle has its word sequence as one.
        """
        words = text.encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        letters = np.frombuffer(b" ".join(words), np.uint8)
        if len(letters) >= len(self.powers):
            self._grow(2 * len(letters))
        spaces = np.flatnonzero(letters == 32)
        starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(letters)]])
        span = min(self.words, len(words)) - 1
        starts, ends = starts[: len(starts) - span], ends[span:]
        # A polynomial hash of each stretch of letters, from running sums.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[letters] * self.powers[: len(letters)], dtype=np.uint64)])
        h = (sums[ends] - sums[starts]) * self.inverses[starts]
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = np.sort((h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB))
        return h[np.concatenate([[True], h[1:] != h[:-1]])]


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a hashed set."""
    least = np.full(_REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, np.multiply.outer(_FACTORS, shingles[start : start + 4096]).min(1))
    exponential = -np.log1p(-np.minimum(least.astype(np.float64) / 2.0**64, 1 - 1e-16)) / _RATE
    return np.clip(1 - np.log(np.maximum(exponential, 1e-27)) / np.log(_BASE), 0, 65535).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of pairs of sketches (one pair a row), given
    the sizes of their sets, from how many registers are larger, smaller and equal."""
    larger, smaller = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (_BASE - 1) / _BASE) / np.log(_BASE)
    over, under = chance(u - v * grid), chance(v - u * grid)
    # u and v are shares of the summed sizes; the grid runs up to the largest possible similarity.
    floor = lambda p: np.log(np.maximum(p, 1e-12))
    likelihood = larger * floor(over) + smaller * floor(under) + (a.shape[1] - larger - smaller) * floor(1 - over - under)
    return grid[np.arange(len(a)), likelihood.argmax(1)]


def _sketch(words: int):
    def make():
        shingler = Shingler(words)

        def sketch(texts: list[str]) -> list[list]:
            sets = [shingler(t) for t in texts]
            return [
                [len(s) for s in sets],
                [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                [registers(s).tobytes() if len(s) else None for s in sets],
            ]

        return sketch

    return make


def _compare(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets are similar enough."""
    side = lambda df, end: df.select(*[F.col(c).alias(end if c == "node" else f"{c}_{end}") for c in df.columns])
    # Five standard deviations of the estimate below the limit.
    limit = percent / 100
    least = limit - 5 * (limit * (1 - limit) / _REGISTERS) ** 0.5

    def likely(batches):
        for batch in batches:
            column = {n: batch.column(n) for n in batch.schema.names}
            matrix = [np.frombuffer(b"".join(column[f"registers_{e}"].to_pylist()), np.uint16).reshape(-1, _REGISTERS) for e in "ab"]
            sizes = [column[f"size_{e}"].to_numpy().astype(float) for e in "ab"]
            near = np.flatnonzero(estimated_similarity(*matrix, *sizes) >= least)
            yield batch.select(["a", "b"]).take(near)

    estimated = pairs.join(side(sketches, "a"), "a").join(side(sketches, "b"), "b").mapInArrow(likely, "a long, b long")
    candidates = stored(estimated, "candidates")

    def verified(batches):
        shingler = Shingler(words)
        last, sets = None, None
        for batch in batches:
            keep = []
            for i, (left, right) in enumerate(zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True)):
                if right is not last and right != last:
                    last, sets = right, shingler(right)
                other = shingler(left)
                union = np.sort(np.concatenate([other, sets]))
                shared = int((union[1:] == union[:-1]).sum())
                if 100 * shared >= percent * (len(union) - shared):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(np.array(keep, np.int64))

    both = candidates.join(_merge(side(texts, "a")), "a").join(_merge(side(texts, "b")), "b")
    return stored(both.mapInArrow(verified, "a long, b long"), "verified-links")


def _merge(df: DataFrame) -> DataFrame:
    """Texts and node lists grow with the corpus, so they are never broadcast."""
    return df.hint("merge")


def block_pairs(met: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes that each ``home`` component meets, and those outside of it, dealt
    into pairs of blocks (``block, other``); ``part`` is the group to load at once.

    A large pair has a part of its own, so no part grows with a component or with
    what surrounds it; components of one pair share parts.
    """
    blocks = lambda n, shingles: F.ceil(F.greatest(n / BLOCK, shingles / BLOCK_SHINGLES, F.lit(1.0)))
    outer = F.when(F.col("component") != F.col("home"), F.col("size"))
    sizes = met.groupBy("home").agg(
        F.count("*").alias("n"),
        F.sum("size").alias("shingles"),
        blocks(F.count("*"), F.sum("size")).alias("blocks"),
        blocks(F.count(outer), F.coalesce(F.sum(outer), F.lit(0))).alias("others"),
    )
    sizes = stored(sizes, "block-counts")
    single = F.col("blocks") * F.col("others") == 1
    n, shingles = sizes.where(single).agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("shingles"), F.lit(0))).first()
    shared = 1 + max(n // BLOCK, shingles // BLOCK_SHINGLES)
    part = F.when(single, F.pmod(F.xxhash64("home"), F.lit(shared))).otherwise(F.xxhash64("home", "block", "other")).alias("part")

    met = met.join(sizes.select("home", "blocks", "others"), "home")
    dealt = lambda count: F.pmod(F.xxhash64("node"), count)
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    members = met.withColumn("block", dealt("blocks")).withColumn("other", each("others"))
    outside = met.where("component != home").withColumn("other", dealt("others")).withColumn("block", each("blocks"))
    columns = ["home", "block", "other", "node", "component", "size", "text"]
    # Renamed columns are new ones, so the two sides can be grouped together.
    return members.select(part, *columns), outside.select(part, *[F.col(c).alias(c) for c in columns])


def _compare_in_blocks(placed: DataFrame, open_: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All links that are left between components that meet in a bucket.

    The nodes met by a bucket's main component are dealt into blocks, and so are
    those of them outside that component; for each pair of blocks, one look-up a
    node finds its exact overlap with all nodes of the other block.
    """
    met = placed.join(open_.select("bucket", "home"), "bucket").select("home", "node", "component").distinct()
    met = met.join(_merge(sketches.select("node", "size")), "node").join(_merge(texts), "node")
    members, outside = block_pairs(stored(met, "met-texts"))

    def compare(inside: pa.Table, outer: pa.Table) -> pa.Table:
        shingler = Shingler(words)
        links = []
        keys = [list(zip(*(t[c].to_pylist() for c in ("home", "block", "other")), strict=True)) for t in (inside, outer)]
        places: dict[tuple[int, int, int], tuple[list[int], list[int]]] = {}
        for side, listed in enumerate(keys):
            for i, key in enumerate(listed):
                places.setdefault(key, ([], []))[side].append(i)
        for at, queries in places.values():
            if not at or not queries:
                continue
            sets = [shingler(inside["text"][i].as_py()) for i in at]
            known, codes = np.unique(np.concatenate(sets), return_inverse=True)
            sizes = np.array([len(x) for x in sets])
            holds = np.zeros((len(known), len(at)), np.uint8)
            holds[codes, np.repeat(np.arange(len(at)), sizes)] = 1
            nodes, components = (inside[c].take(at).to_numpy() for c in ("node", "component"))
            for i in queries:
                own = shingler(outer["text"][i].as_py())
                where = np.minimum(np.searchsorted(known, own), len(known) - 1)
                shared = holds[where[known[where] == own]].sum(0, dtype=np.int64)
                near = 100 * shared >= percent * (sizes + len(own) - shared)
                near &= components != outer["component"][i].as_py()
                # One link to each other component is enough.
                first = np.unique(components[near], return_index=True)[1]
                links += [(outer["node"][i].as_py(), n) for n in nodes[near][first].tolist()]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return stored(members.groupBy("part").cogroup(outside.groupBy("part")).applyInArrow(compare, "a long, b long"), "verified-links")


def near_duplicates(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), id_col: str = "doc_id", text: str = "text", words: int = 4, percent: int = 80
) -> DataFrame:
    """``keep`` columns of every document with ``n_shingles``, ``component`` (one
    number per group of linked documents), ``component_id`` (its smallest
    ``id_col``) and ``first_of_group``, true for one document of each group.

    Documents are linked when 100 times the shared shingles are at least
    ``percent`` times the shingles of both.  A text without words has an empty
    set, no links and a null ``component``; so does a null text.  Repeated rows
    are one group, and null ids come last in it.
    """
    columns = list(dict.fromkeys([*keep, id_col, text]))
    own = {c: f"k{i}" for i, c in enumerate(columns)}
    rows = docs.select(*[F.col(c).alias(k) for c, k in own.items()])
    rows = map_texts(rows, own[text], list(own.values()), "size long, set_id binary, registers binary", _sketch(words))
    # Written once, so the row numbers stay as they are.
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "sketches")

    # One node per distinct set, numbered by its first row.
    nodes = rows.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("row", "size", "registers")).alias("first"))
    nodes = stored(nodes.select("set_id", F.col("first.row").alias("node"), "first.size", "first.registers"), "nodes")
    sketches = nodes.select("node", "size", "registers")

    width = 2 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("registers", 1 + k * width, width)) for k in range(BANDS)])
    banded = nodes.select("node", F.explode(bands).alias("bucket"))
    # Written before it is joined, so that Spark can split the members of a hot bucket.
    shared = stored(banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "bucket-sizes")
    members = stored(banded.join(shared, "bucket"), "buckets")
    density = stored(members.groupBy("node").agg(F.sum("members").alias("density")), "density")
    members = stored(members.join(density, "node"), "buckets")
    texts = rows.select(F.col("row").alias("node"), F.col(own[text]).alias("text"))
    texts = stored(_merge(texts).join(_merge(density.select("node")), "node", "left_semi"), "candidate-texts")

    component = nodes.select("node", F.col("node").alias("component")).limit(0)
    for step in ("densest", "some", "rest"):
        placed = members.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
        placed = stored(placed, "placed")
        # Buckets within one component are settled.
        first = placed.groupBy("bucket").agg(
            F.max(F.struct("density", (-F.col("node")).alias("other"), "component")).alias("top"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        open_ = first.where("low != high").select("bucket", (-F.col("top.other")).alias("leader"), F.col("top.component").alias("home"))
        open_ = stored(open_, "open-buckets")
        if open_.isEmpty():
            break
        if step == "rest":
            links = _compare_in_blocks(placed, open_, sketches, texts, words, percent)
            component = stored(connected_components(component.union(links)), "components")
            break
        if step == "densest":
            leaders = open_.select("bucket", "leader", F.col("home").alias("own"), "home")
        else:
            # About four members of a bucket, whatever its size; the last step is exact.
            leaders = placed.join(open_, "bucket").where(F.pmod(F.xxhash64("node", "bucket"), F.col("members")) < 4)
            leaders = leaders.select("bucket", F.col("node").alias("leader"), F.col("component").alias("own"), "home")
        # Only nodes outside a bucket's main component ask; its many members need not.
        pairs = placed.join(stored(leaders, "leaders"), "bucket").where("component != own and component != home")
        pairs = pairs.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
        links = _compare(stored(pairs, "pairs"), sketches, texts, words, percent)
        component = stored(connected_components(component.union(links)), "components")

    placed = rows.select("row", F.col(own[id_col]).alias("id"), "set_id").join(nodes.select("set_id", "node"), "set_id")
    placed = placed.join(component, "node", "left").select("row", "id", F.coalesce("component", "node").alias("component"))
    placed = stored(placed, "grouped")
    # The same for a hot component.
    first = stored(placed.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")), "first-rows")
    placed = placed.join(first, "component").select("row", "component", F.col("first.id").alias("component_id"), F.col("first.row").alias("first_row"))
    return rows.join(placed, "row", "left").select(
        *[F.col(own[c]).alias(c) for c in keep],
        F.col("size").alias("n_shingles"),
        "component",
        F.coalesce("component_id", own[id_col]).alias("component_id"),
        F.coalesce(F.col("first_row") == F.col("row"), F.lit(True)).alias("first_of_group"),
    )
