import re
from collections import Counter

import numpy as np

from txnguard.llm import spelling

ALPHABET = "abcé"


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts, least_letters=7, least_count=2, ratio=10):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items())


def _found(spark, texts, **settings):
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    rows = spelling.spelling_variants(docs, **settings).select("word", "n", "n_near", "form", "form_n", "root").collect()
    return sorted(tuple(r) for r in rows)


def test_search_in_small_parts_finds_all_candidates(monkeypatch):
    levels = np.random.default_rng(6).integers(0, 3, (150, 6))
    levels = levels[np.lexsort(levels.T[::-1])]
    monkeypatch.setattr(spelling, "SEARCH_STEPS", 40)
    found = {(a, b) for own, other in spelling._candidates(levels, np.arange(150)) for a, b in zip(own.tolist(), other.tolist(), strict=True)}
    gaps = levels[None, :, 1:] - levels[:, None, 1:]
    near = (np.maximum(gaps, 0).sum(axis=2) <= 1) & (np.maximum(-gaps, 0).sum(axis=2) <= 1) & (levels[:, None, 0] == levels[None, :, 0])
    assert found == set(zip(*(ends.tolist() for ends in np.nonzero(near)), strict=True))


def test_variants_equal_comparing_all_pairs(spark):
    """Words over few letters, so that many are one edit apart."""
    import random

    draw = random.Random(5)
    words = ["".join(draw.choice(ALPHABET) for _ in range(draw.randint(6, 10))) for _ in range(700)]
    # made up: misspellings of frequent words, and misspellings of these
    words += ["sentences"] * 450 + ["sentenes"] * 41 + ["sntenes"] * 4 + ["sentencez"] * 3 + ["zentencez"] * 2
    words += [draw.choice(words[:700]) for _ in range(3000)] + [w.upper() for w in words[:50]]
    texts = [None, "", "...", *(" ".join(words[i : i + 40]) + "Ж" for i in range(0, len(words), 40))]
    found = _found(spark, texts)
    assert found == _expected(texts)
    assert ("sntenes", 4, 1, "sentenes", 41, "sentences") in found


def test_neighbours_at_the_ends_of_words(spark):
    words = ["aaaaaaaa", "aaaaaaa", "aaaaaaaaa", "baaaaaaa", "aaaaaaab", "abcdefgh", "xabcdefgh", "abcdefghx", "abcdxefgh", "bcdefgh"]
    texts = [" ".join(words)] * 2
    assert _found(spark, texts) == _expected(texts)


def test_very_long_words_and_settings(spark):
    long = "ab" * 30_000
    texts = [f"{long} {long}c {long} {long}c cat cats cat", "cats cats cot"]
    assert _found(spark, texts, least_letters=3, least_count=1, form_ratio=2) == _expected(texts, 3, 1, 2)


def test_no_words(spark):
    assert _found(spark, [None, "", "a b c"]) == []
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
