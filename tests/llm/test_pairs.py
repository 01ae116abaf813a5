"""Near duplicates and decontamination against brute-force versions."""

import random
import re

import pytest

import corpus_pipeline
from txnguard.llm.components import connected_components
from txnguard.llm.decontamination import find_contamination
from txnguard.llm.near_duplicates import key_count, near_duplicates

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, id string, node string, shingles string"


def _corpus():
    """Invented texts: copies with more and more words changed, repeats, short and empty texts."""
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ß"]
    texts = []
    for _ in range(12):
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice((30, 120, 400)))]
        for changes in (0, 0, 1, 2, 3, 5, 9):
            own = list(base)
            for _ in range(changes):
                own[rnd.randrange(len(own))] = rnd.choice(vocabulary)
            texts.append(" ".join(own))
    texts += [None, "", " \n", "one two", "ONE\ttwo", "one two three", "a b c d e", "x " * 20_000]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def _components(rows, percent=85):
    sets = {}
    for i, text in rows:
        w = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and root[a] < root[b] and (
                        100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])):
                    root[b], changed = root[a], True
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rows = _corpus()
    found = near_duplicates(spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_the_corpus_loses_copies_from_a_similarity_of_80_percent(spark):
    # 100 shingles each, of which 90 are common: a similarity of 90 / 110
    text = [f"w{i}" for i in range(104)]
    rows = [*_corpus(), (1000, " ".join(text)), (1001, " ".join(text[:94] + [f"v{i}" for i in range(10)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, similarity_percent=80).collect()}
    assert found == _components(rows, 80) != _components(rows)
    left = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert 1000 in left and 1001 not in left


def test_the_corpus_keeps_one_row_of_each_group(spark):
    copied, other, nameless = ("a b c d e f g", "h i j k l m n", "o p q r s t u")
    rows = [(1, copied), (1, copied), (2, copied), (2, other), (None, nameless), (None, nameless), (3, nameless), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left) == [(1, copied), (2, other), (3, nameless), (4, None)]


def test_pairs_at_the_limit_are_missed_equally_rarely():
    for percent in (80, 85, 90):
        assert (1 - (percent / 100) ** 4) ** key_count(percent) <= 7.5e-6
    assert key_count(85) == 16


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "a b c d e f g"
    rows = near_duplicates(spark.createDataFrame(
        [(2, text), (2, text), (1, text), (None, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (1, 1, True), (2, 1, False), (2, 1, False)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 99)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def _hits(text, items):
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    own, hit, names = words(text), set(), set()
    for name, item in items:
        w = words(item)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for at in range(len(own) - n + 1):
                if own[at : at + n] == w[k : k + n]:
                    hit.update(range(at, at + n))
                    names.add("" if name is None else str(name))
    return len(own), len(hit), sorted(names)


def test_contamination_equals_brute_force(spark):
    rnd = random.Random(8)
    passage = [f"p{i}" for i in range(40)]
    items = [(1, " ".join(passage)), (2, "the cat, SAT"), (3, None), (4, "..."), (None, " ".join(passage[5:25])), (10, "zzz")]
    docs = [(0, None), (1, ""), (2, "The cat sat; the cat sat"), (3, " ".join(passage).upper()),
            (4, " ".join(passage[:12])), (5, "zzz"), (5, "zzz")]
    docs += [(6 + k, " ".join(rnd.choice("abc") for _ in range(rnd.randrange(300))) + " " + "-".join(
        passage[k : k + 15])) for k in range(10)]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(docs)
    expected = {i: _hits(t, items) for i, t in docs}
    for r in found:
        n, hit, names = expected[r.doc_id]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (n, hit, names, hit > 0 and 20 * hit >= n)


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_contamination_of_empty_tables(spark, docs, items):
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [r.contaminated for r in found] == [False] * len(docs)
