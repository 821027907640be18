"""Phrases and tries against brute force, on small made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidings.llm import jobs, phrases
from tidings.llm.tries import PhraseTrie


def brute_force(rows: list[tuple], least: int = 30, top: int = 2000) -> list[tuple]:
    """All counts and rules, one text after another."""
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                count[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        kept = []
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        around = defaultdict(int)
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i : i + n]] = max(around[p[i : i + n]], a)
        for p, a in frequent.items():
            if 100 * around[p] < 80 * a:
                score, _, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("trie_phrases", [500_000, 40])
def test_equals_brute_force_on_odd_rows(spark, monkeypatch, trie_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    monkeypatch.setattr(phrases, "_PLACES", 5_000)
    rng = np.random.default_rng(2)
    words = np.array("The river ran past Old mills été \x1cx of a New York state line the the".split(" "))
    ends = np.array([" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "])
    text = lambda n: "".join(w + e for w, e in zip(rng.choice(words, n), rng.choice(ends, n), strict=True))
    rows = [(text(int(n)), lang) for n, lang in zip(rng.integers(0, 120, 150), rng.choice(["en", "fr", None, "und"], 150), strict=True)]
    rows += [("new york state " * 5_000, "en"), (None, "en"), ("", None), (" \n", "de"), rows[0], rows[0], ("Ärger Ärger " * 40, "de")]
    df = spark.createDataFrame([(*r, "w1", 3) for r in rows], "text string, lang string, word string, n long").repartition(4)
    assert found(phrases.mine_phrases(df)) == brute_force(rows)
    assert found(phrases.mine_phrases(df, top=3)) == brute_force(rows, top=3)
    assert phrases.mine_phrases(df.limit(0)).count() == 0


def test_registered_job_equals_brute_force(spark, sf001):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").collect()]
    assert found(jobs.collocations(spark, sf001)) == brute_force(rows)


def test_trie_counts_overlapping_phrases():
    rng = np.random.default_rng(5)
    codes = rng.integers(1, 2**63, 700).astype(np.uint64)
    text = codes[np.minimum(rng.geometric(0.02, 60_000) - 1, 699)]
    text[rng.integers(0, 60_000, 3_000)] = 0
    counts = Counter(tuple(text[i : i + n].tolist()) for n in (2, 3, 4) for i in range(len(text) - n + 1))
    listed = [p for p in counts if 0 not in p][::3] + [(5, 6), (int(codes[0]), 7, 8)]
    trie = PhraseTrie(np.array([[*p, 0, 0][:4] for p in listed], np.uint64))
    assert trie.count(text).tolist() == [counts[p] for p in listed]


def test_more_tries_read_the_texts_no_more_often(spark, monkeypatch):
    readings = []
    fold = phrases.fold_texts
    monkeypatch.setattr(phrases, "fold_texts", lambda *a: readings.append(1) or fold(*a))
    words = [f"w{i}" for i in range(60)]
    rows = [(" ".join(words) + ".", "en")] * 30 + [(" ".join(words[::-1]), None)] * 31
    df = spark.createDataFrame(rows, "text string, lang string")
    seen = []
    for trie_phrases in (1_000, 20):
        monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
        readings.clear()
        assert found(phrases.mine_phrases(df)) == brute_force(rows)
        seen.append(len(readings))
    assert seen[0] == seen[1]


def test_trie_counts_only_phrases_at_given_places():
    trie = PhraseTrie(np.array([[1, 2, 0, 0], [1, 2, 3, 0], [2, 3, 0, 0]], np.uint64))
    assert trie.count(np.array([1, 2, 3, 0, 1, 2, 4, 0], np.uint64), np.array([0, 4]), np.array([5, 7])).tolist() == [12, 5, 0]


def test_phrases_are_scored_once(spark):
    df = spark.createDataFrame([("new york state line", "en")] * 30, "text string, lang string")
    mined = phrases.mine_phrases(df)
    # The ranking reads stored scores and not the counts, from which it would score again.
    assert not any("/phrases-" in f for f in mined.inputFiles())
    assert found(mined) == brute_force([("new york state line", "en")] * 30)
