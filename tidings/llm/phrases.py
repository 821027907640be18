"""Phrases of two to four words that occur together more often than by chance.

Everything is counted per language, over whole texts and within pieces between
punctuation marks.  A phrase can only be frequent if its parts are, so candidates
are found level by level: pairs of frequent words, then longer phrases all of whose
pairs are frequent.  What is frequent is known to tasks from a bit filter of fixed
size, which may let a rare phrase pass but never stops a frequent one.

The candidates go into double-array tries of bounded size, dealt out by their first two
words.  One more pass over the texts finds the longest phrase that may be frequent at
each place.  These are summed and sent to the trie of their first two words, where all
advance at once and count for every phrase that they pass.  However many tries there
are, the texts are read equally often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidings.llm.batches import fold_texts, stored
from tidings.llm.tries import PhraseTrie

LONGEST = 4
# Phrases of one trie, on average.
TRIE_PHRASES = 50_000
# Bits of a filter: 8 MB.
FILTER_BITS = 1 << 26
# Places in texts that a task gathers before it sums them up, and sums it passes on at once.
_PLACES, _SUMS = 2_000_000, 200_000

_UNKNOWN = "und"
_BREAK = b"\xff"  # never part of UTF-8
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", _BREAK * 10 + b" ")
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_CODES = [f"w{i}" for i in range(1, LONGEST + 1)]
_COUNTED = ", ".join(f"{c} long" for c in _CODES) + ", n long"


def split_words(texts: list[str]) -> list[bytes]:
    """Words of all texts, A-Z in lower case, with a break between pieces and texts."""
    text = b"\n".join([*(t.encode("utf-8", "surrogatepass") for t in texts), b""])
    return text.lower().translate(_MARKS).replace(_BREAK, b" \xff ").split()


def _mixed(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A code for each pair of codes."""
    h = a * _K1 + b
    h = (h ^ (h >> np.uint64(29))) * _K2
    return h ^ (h >> np.uint64(32))


def _coded(words: list[bytes], lang: str) -> np.ndarray:
    """64-bit codes of words of one language; zero for a break."""
    plain = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    codes = _mixed(plain, np.uint64(xxh64_intdigest(lang)))
    codes[plain == xxh64_intdigest(_BREAK)] = 0
    return codes


def _by_language(block: list[list]) -> Iterator[tuple[str, list[str]]]:
    texts: dict[str, list[str]] = {}
    for text, lang in zip(*block, strict=True):
        texts.setdefault(_UNKNOWN if lang is None else lang, []).append(text)
    yield from texts.items()


def _count_words(blocks: Iterator[list[list]]) -> Iterator[list]:
    for block in blocks:
        for lang, texts in _by_language(block):
            words = split_words(texts)
            codes, first, counts = np.unique(_coded(words, lang), return_index=True, return_counts=True)
            real = codes != 0
            named = [words[i].decode("utf-8", "replace") for i in first[real]]
            yield [[lang] * len(named), named, codes[real].view(np.int64), counts[real]]


def _filter(codes: DataFrame) -> np.ndarray:
    """Bits of all codes (one column), combined where they lie and never larger than the filter."""
    code = F.col(codes.columns[0])
    slot = F.shiftrightunsigned(code, 6).bitwiseAND(F.lit(FILTER_BITS // 64 - 1)).cast("int")
    bit = F.expr(f"shiftleft(1L, cast({codes.columns[0]} & 63 as int))")
    found = codes.select(slot.alias("slot"), bit.alias("bit")).groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[np.asarray(found["slot"])] = np.asarray(found["bits"])
    return bits.view(np.uint64)


def _passes(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slots = (codes >> np.uint64(6)) & np.uint64(len(bits) - 1)
    return (bits[slots] >> (codes & np.uint64(63))) & np.uint64(1) != 0


def _pairs(codes: np.ndarray) -> np.ndarray:
    return _mixed(codes[:-1], codes[1:])


def _places(codes: np.ndarray, words: np.ndarray, pairs: np.ndarray | None) -> list[tuple[int, np.ndarray]]:
    """Lengths and places of the phrases that may be frequent."""
    common = _passes(words, codes) & (codes != 0)
    common = common[:-1] & common[1:]
    if pairs is None:
        return [(2, np.flatnonzero(common))]
    common[common] = _passes(pairs, _pairs(codes)[common])
    three = common[:-1] & common[1:]
    return [(3, np.flatnonzero(three)), (4, np.flatnonzero(three[:-1] & three[1:]))]


def _summed(gathered: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Distinct columns of word codes and how often each occurs; empties the list."""
    phrases = np.concatenate(gathered, axis=1)
    gathered.clear()
    key = phrases[0]
    for row in phrases[1:]:
        key = _mixed(key, row)
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    for start in range(0, len(first), _SUMS):
        part = phrases[:, first[start : start + _SUMS]].view(np.int64)
        yield [*part, *[np.zeros_like(part[0])] * (LONGEST - len(part)), counts[start : start + _SUMS]]


def _candidates(docs: DataFrame, words: np.ndarray, pairs: np.ndarray | None, least: int) -> DataFrame:
    """Phrases whose parts may all be frequent and that are so themselves."""
    filters = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def find(blocks: Iterator[list[list]]) -> Iterator[list]:
        gathered, size = [], 0
        for block in blocks:
            for lang, texts in _by_language(block):
                codes = _coded(split_words(texts), lang)
                for length, places in _places(codes, *filters.value):
                    phrases = np.zeros((2 if pairs is None else LONGEST, len(places)), np.uint64)
                    for i in range(length):
                        phrases[i] = codes[places + i]
                    gathered.append(phrases)
                    size += len(places)
            if size > _PLACES:
                yield from _summed(gathered)
                size = 0
        if size:
            yield from _summed(gathered)

    found = fold_texts(docs, ["text", "lang"], _COUNTED, find)
    return stored(found.groupBy(*_CODES).agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(*_CODES), "candidates")


def _phrase_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One code for each phrase, mixed from those of its words."""
    for batch in batches:
        key, *others = (np.asarray(batch[c]).view(np.uint64) for c in _CODES)
        for word in others:
            key = np.where(word != 0, _mixed(key, word), key)
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))], names=["code"])


def _longest(docs: DataFrame, pairs: np.ndarray, longer: np.ndarray) -> DataFrame:
    """The longest phrase that may be frequent at each place, with the number of such places.

    A frequent phrase starts with frequent ones only, so it is the longest one of its
    places or the start of that.
    """
    filters = docs.sparkSession.sparkContext.broadcast((pairs, longer))

    def find(blocks: Iterator[list[list]]) -> Iterator[list]:
        pairs, longer = filters.value
        gathered, size = [], 0
        for block in blocks:
            for lang, texts in _by_language(block):
                # Breaks at the end, so that every place has as many words after it.
                codes = np.append(_coded(split_words(texts), lang), np.zeros(LONGEST, np.uint64))
                places = np.flatnonzero((codes[:-1] != 0) & (codes[1:] != 0))
                key = _mixed(codes[places], codes[places + 1])
                common = _passes(pairs, key)
                places, key = places[common], key[common]
                phrases = np.zeros((LONGEST, len(places)), np.uint64)
                phrases[0], phrases[1] = codes[places], codes[places + 1]
                going = np.arange(len(places))
                for i in range(2, LONGEST):
                    word = codes[places[going] + i]
                    key = _mixed(key, word)
                    common = (word != 0) & _passes(longer, key)
                    going, key = going[common], key[common]
                    phrases[i, going] = word[common]
                gathered.append(phrases)
                size += len(places)
            if size > _PLACES:
                yield from _summed(gathered)
                size = 0
        if size:
            yield from _summed(gathered)

    return fold_texts(docs, ["text", "lang"], _COUNTED, find).groupBy(*_CODES).agg(F.sum("n").alias("n"))


def _count_in_trie(rows: pa.Table) -> pa.Table:
    """Counts of the candidates (rows without ``n``) from the phrases found in texts."""
    codes = np.stack([np.asarray(rows[c]).view(np.uint64) for c in _CODES], 1)
    found = np.asarray(rows["n"].is_valid())
    if found.all():
        return rows.select([*_CODES, "n"]).slice(0, 0)
    trie = PhraseTrie(codes[~found])
    # A break after each phrase.
    words = np.pad(codes[found], ((0, 0), (0, 1)))
    counts = trie.count(words.ravel(), np.arange(len(words)) * words.shape[1], np.asarray(rows["n"].drop_null()))
    return pa.table([*trie.phrases.view(np.int64).T, counts], names=[*_CODES, "n"])


def _trie_counts(docs: DataFrame, candidates: DataFrame, pairs: np.ndarray) -> DataFrame:
    """Exact counts of all candidates."""
    longer = _filter(candidates.where("w3 != 0").mapInArrow(_phrase_codes, "code long"))
    tries = max(1, -(-candidates.count() // TRIE_PHRASES))
    rows = candidates.withColumn("n", F.lit(None).cast("long")).union(_longest(docs, pairs, longer))
    rows = rows.withColumn("trie", F.pmod(F.xxhash64(*_CODES[:2]), F.lit(tries)))
    return rows.groupBy("trie").applyInArrow(_count_in_trie, _COUNTED)


def scored_phrases(counts: DataFrame, factor: int) -> DataFrame:
    """``codes, a, l, r, score`` for the phrases of ``counts`` (``codes``, ``n``; single
    words included): the cut into two parts that scores lowest, then the earliest."""
    # Cut k asks for the counts of its first part (k) and of the rest (-k), all in one join.
    cuts = range(1, LONGEST)
    part = lambda k, start, size: F.when(F.size("codes") > k, F.struct(F.slice("codes", start, size).alias("part"), F.lit(k if start == 1 else -k).alias("cut")))
    parts = F.array(*[p for k in cuts for p in (part(k, 1, k), part(k, k + 1, LONGEST))])
    asked = counts.where("size(codes) > 1").select("codes", F.col("n").alias("a"), F.explode(parts).alias("p")).where("p is not null")
    asked = asked.select("codes", "a", "p.part", "p.cut", F.xxhash64("p.part").alias("key"))
    # The hash goes first, so that sorting seldom compares whole phrases.
    known = counts.select(F.xxhash64("codes").alias("key"), F.col("codes").alias("part"), "n")
    answers = [F.max(F.when(F.col("cut") == s * k, F.col("n"))).alias(f"{name}{k}") for k in cuts for s, name in ((1, "l"), (-1, "r"))]
    answered = asked.join(known, ["key", "part"]).groupBy("codes", "a").agg(*answers)
    # Whole decimals: the products may pass 64 bits.
    score = f"(cast({factor} as decimal(10, 0)) * cast(a as decimal(19, 0))) div (cast(l{{0}} as decimal(19, 0)) + cast(r{{0}} as decimal(19, 0)))"
    scores = [F.struct(F.expr(score.format(k)).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in cuts]
    lowest = F.least(*[F.when(s["score"].isNotNull(), s) for s in scores])
    scored = answered.select("codes", "a", lowest.alias("cut")).where("cut is not null")
    return scored.select("codes", "a", "cut.l", "cut.r", "cut.score")


def _within_longer(phrases: DataFrame) -> DataFrame:
    """``codes, longer``: the largest count of a longer phrase around each phrase."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(codes) - 1), n -> transform(sequence(1, size(codes) - n + 1), i -> slice(codes, i, n))))"
    )
    around = phrases.where("size(codes) > 2").select(F.explode(inner).alias("codes"), F.col("n").alias("longer"))
    return around.groupBy("codes").agg(F.max("longer").alias("longer"))


def mine_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000, factor: int = 2_000_000, percent: int = 80
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``a`` counts the phrase (at least ``least``), ``l`` and ``r`` the parts of its
    weakest cut, ``n`` all words of the language; ``score`` is ``factor * a / (l + r)``,
    rounded down.  A phrase inside a longer one that has at least ``percent`` of its
    count is dropped.  Equal scores order by falling ``a``, then by phrase.

    Null and empty texts have no words, a null language is ``und``, repeated rows
    count each time.
    """
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    found = fold_texts(docs, ["text", "lang"], "lang string, word string, code long, n long", _count_words)
    words = stored(found.groupBy("lang", "word", "code").agg(F.sum("n").alias("n")), "words")
    frequent = words.where(F.col("n") >= least)

    known = _filter(frequent.select("code"))
    pairs = _candidates(docs, known, None, least)
    common = _filter(pairs.mapInArrow(_phrase_codes, "code long"))
    candidates = pairs.union(_candidates(docs, known, common, least))
    phrases = _trie_counts(docs, candidates, common).select(F.filter(F.array(*_CODES), lambda c: c != 0).alias("codes"), "n")
    phrases = stored(phrases, "phrases")

    scored = scored_phrases(phrases.union(frequent.select(F.array("code"), "n")), factor)
    scored = scored.join(_within_longer(phrases), "codes", "left")
    scored = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")

    first = frequent.select(F.col("code").alias("first"), "lang")
    scored = stored(scored.withColumn("first", F.get("codes", 0)).join(first, "first").drop("first"), "scored-phrases")

    # Only phrases that may rank are spelled out: all down to the last place, equal ones included.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    last = scored.select("lang", "score", "a", F.row_number().over(order).alias("rank")).where(F.col("rank") <= top)
    last = last.groupBy("lang").agg(F.min(F.struct("score", "a")).alias("last"))
    scored = scored.join(last, "lang").where(F.struct("score", "a") >= F.col("last")).drop("last")
    spelled = scored.select("codes", F.posexplode("codes").alias("i", "code")).join(frequent.select("code", "word"), "code")
    spelled = spelled.groupBy("codes").agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("words"))
    spelled = spelled.select("codes", F.array_join("words.word", " ").alias("phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.join(spelled, "codes").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
