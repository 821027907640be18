"""BPE encoding and decoding with a pair occurrence index.

A batch of texts is cut into chunks, white space with the letters after it, and
each distinct chunk into words.  All words that a worker has not met are encoded
together: an index maps each mergeable pair to all its positions in those words,
ranks are applied in ascending order, and every merge updates the lists of the
pairs around it.  Vocabulary, merges,
normalisation and word pattern come from a tokenizer file.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.batches import map_texts

# The word pattern that byte-level tokenizer files leave to the library.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WHITE_SPACE = "\t-\r \u0085   -     　"
CACHED_WORDS = 200_000
_SPECIAL = " \n"  # no word begins so and goes on with letters


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: visible Latin-1
    characters stand for themselves, the rest for letters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def chunked(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct chunks, the number of each chunk in order, and chunks per text."""
    column = pa.array(texts, pa.large_string())
    # A private character that no text holds marks the cuts.
    mark = next(c for c in map(chr, range(0xE000, 0xF8FF)) if not pc.any(pc.match_substring(column, c)).as_py())
    cut = pc.replace_substring(column, " ", f"{mark} ")
    # Where more white space stands before a space, the run stays whole.
    runs = pc.match_substring_regex(column, f"[{WHITE_SPACE}] ")
    if pc.any(runs).as_py():
        cut = pc.replace_with_mask(cut, runs, pc.replace_substring_regex(column.filter(runs), f"([{WHITE_SPACE}]+)", f"{mark}\\1"))
    parts = pc.split_pattern(cut, mark)
    encoded = pc.dictionary_encode(parts.flatten())
    return encoded.dictionary, encoded.indices.to_numpy(), pc.list_value_length(parts).to_numpy()


def _expand(values: np.ndarray, counts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run of ``values`` that each code stands for, in order, and its length;
    ``counts`` are the lengths of the runs."""
    runs = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)])), pa.array(values))
    return runs.take(pa.array(codes)).flatten().to_numpy(), counts[codes]


class PairEncoder:
    """Encodes and decodes by one tokenizer file (its content, as JSON)."""

    def __init__(self, tokenizer: str) -> None:
        data = json.loads(tokenizer)
        model, vocabulary = data["model"], data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.marked = {_SPECIAL + t: i for t, i in self.special.items()}
        steps = data["normalizer"] or {"normalizers": []}
        self.normal = [s["type"] for s in steps.get("normalizers", [steps])]
        if unknown := set(self.normal) - {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"normalisation steps not supported: {sorted(unknown)}")
        splits = [s["pattern"]["Regex"] for s in data["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split"]
        self.words = regex.compile(splits[0] if splits else BYTE_LEVEL_WORDS)

        letters, suffix = byte_letters(), model["end_of_word_suffix"] or ""
        self.byte_ids = np.array([vocabulary[c] for c in letters], np.int64)
        self.last_ids = np.array([vocabulary[c + suffix] for c in letters], np.int64)
        # Pairs are keyed by both ids in one number.
        self.shift = int(max(vocabulary.values())).bit_length()
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made: dict[str, int] = {}
        for rank, (left, right) in enumerate(merges):
            if max(made.get(left, -1), made.get(right, -1)) >= rank:
                raise ValueError("a merge comes before the merges that make its parts")
            made.setdefault(left + right, rank)
        self.left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        self.right = np.array([vocabulary[b] for _, b in merges], np.int64)
        self.merged = [vocabulary[a + b] for a, b in merges]
        keys = self.left << self.shift | self.right
        self.keys, self.key_ranks = np.unique(keys, return_index=True)

        byte_of = {c: b for b, c in enumerate(letters)}
        spelled = {i: bytes(byte_of[c] for c in t.removesuffix(suffix)) + b" " * t.endswith(suffix or "\n") for t, i in vocabulary.items() if i not in self.special.values()}
        spelled |= {i: t.encode() for t, i in self.special.items()}
        self.pieces = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.forget()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids, -1 where they do not merge."""
        keys = left << self.shift | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ranks[at], -1)

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, encoded together, and their number per word."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        last = ends - 1
        ids = self.byte_ids[data]
        ids[last] = self.last_ids[data[last]]
        # Neighbours by position; one place behind the end stands for none.
        none = len(ids)
        after, before = np.arange(1, none + 2), np.arange(-1, none)
        after[last], before[ends] = none, none
        before[0] = none
        ids = np.append(ids, -1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            """List positions under the rank of the pair that starts there."""
            ranks = self._rank(ids[at], ids[after[at]])
            real = ranks >= 0
            at, ranks = at[real], ranks[real]
            order = ranks.argsort(kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                if start < stop:
                    rank = int(ranks[start])
                    if rank in index:
                        index[rank].append(at[start:stop])
                    else:
                        index[rank] = [at[start:stop]]
                        heappush(active, rank)

        add(np.flatnonzero(after[:none] < none))
        heapify(active)
        while active:
            rank = heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right = self.left[rank], self.right[rank]
            # Earlier merges may have taken a part of a listed pair.
            at = at[(ids[at] == left) & (ids[after[at]] == right)]
            if left == right and len(at) > 1:  # runs of one token merge from the left
                taken, free = -1, []
                for p in np.sort(at).tolist():
                    if p != taken:
                        free.append(p)
                        taken = int(after[p])
                at = np.array(free)
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            ids[at], ids[gone] = self.merged[rank], -1
            after[at] = beyond
            before[beyond] = at
            ahead = before[at]
            add(np.concatenate([at[beyond < none], ahead[ahead < none]]))
        live = ids[:none] >= 0
        totals = np.concatenate([[0], np.cumsum(live)])[ends]
        return ids[:none][live].astype(np.int32), np.diff(totals, prepend=0)

    def _normal(self, text: str) -> str:
        """The steps of the tokenizer file; chunks need no change of white space."""
        if "NFC" in self.normal and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if "Lowercase" in self.normal:
            # Letter by letter: a final sigma is no special case.
            text = text.lower() if "Σ" not in text else "".join(c.lower() for c in text)
        return text

    def _split(self, chunk: str) -> list[str]:
        """Words of a chunk, strings of special tokens included as they are."""
        if not self.specials.search(chunk):
            return self.words.findall(self._normal(chunk))
        found, start = [], 0
        for match in self.specials.finditer(chunk):
            found += [*self.words.findall(self._normal(chunk[start : match.start()])), _SPECIAL + match[0]]
            start = match.end()
        return found + self.words.findall(self._normal(chunk[start:]))

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Where the store keeps the ids of distinct words, after adding unseen ones."""
        if len(self.known) + len(words) > CACHED_WORDS:
            self.forget()
        unseen = [w for w in words if w not in self.known]
        special = [w for w in unseen if w in self.marked]
        plain = [w for w in unseen if w not in self.marked] if special else unseen
        if unseen:
            ids, counts = self.encode_words([w.encode("utf-8", "surrogatepass") for w in plain])
            ids = np.concatenate([self.ids, ids, np.array([self.marked[w] for w in special], np.int32)])
            added = np.cumsum(np.concatenate([counts, np.ones(len(special), np.int64)])) + self.ends[-1]
            self.known.update(zip(plain + special, range(len(self.known), len(self.known) + len(unseen)), strict=True))
            self.ids, self.ends = ids, np.concatenate([self.ends, added])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def forget(self) -> None:
        """Empty the store of encoded words."""
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's begin (and
        the last one's end).  Strings of special tokens become their ids."""
        chunks, codes, per_text = chunked(texts)
        split = [self._split(c) for c in chunks.to_pylist()]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        encoded = pa.array(list(chain.from_iterable(split)), pa.large_string()).dictionary_encode()
        numbers = self._numbers(encoded.dictionary.to_pylist())[encoded.indices.to_numpy()]
        # Words per chunk, then ids per word, are put in place of the codes.
        numbers, per_chunk = _expand(numbers, counts, codes)
        ids, per_word = _expand(self.ids, np.diff(self.ends), numbers)
        at = lambda counts: np.concatenate([[0], np.cumsum(counts)])
        return ids, at(per_word)[at(per_chunk)[at(per_text)]]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of token ids, special tokens included."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(1)
def encoder_for(tokenizer: str) -> PairEncoder:
    """One encoder per Python worker, so later tasks find known words."""
    return PairEncoder(tokenizer)


def encode_texts(
    docs: DataFrame, tokenizer: str, keep: Sequence[str] = ("doc_id",), text: str = "text", decoded: str | None = None
) -> DataFrame:
    """``keep`` columns and the ``token_ids`` of every whole text; with ``decoded``, also
    a column of that name with the text that the ids stand for.

    ``tokenizer`` is the content of a BPE tokenizer file.  No special tokens are
    added; a null text reads as an empty one and has no tokens.
    """

    def make():
        encoder = encoder_for(tokenizer)

        def encode(texts: list[str]) -> list[pa.Array]:
            ids, ends = encoder.encode(texts)
            columns: list = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))]
            if decoded:
                columns.append([encoder.decode(ids[a:b].tolist()) for a, b in pairwise(ends)])
            return columns

        return encode

    fields = f"token_ids array<int>, `{decoded}` string" if decoded else "token_ids array<int>"
    return map_texts(docs, text, keep, fields, make, block_chars=3_000_000)


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids as column ``name``; null ids
    have a null text."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_for(tokenizer)
        for batch in batches:
            yield batch.map(lambda i: None if i is None else encoder.decode(i.tolist()))

    return encoded.withColumn(name, F.pandas_udf(decode, "string")(ids))
