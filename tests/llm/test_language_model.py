"""The word contexts of the language model against plain counting, and their use."""

import math
import random
from collections import Counter, defaultdict

from txnguard.llm import suffix_tree


def _sentences(seed, n):
    """Made-up sentences in which the words before a word tell much about it."""
    draw = random.Random(seed)
    follows = {"the": ["cat", "dog", "old"], "old": ["cat", "dog"], "cat": ["sat", "ran"], "dog": ["ran", "barked"],
               "sat": ["on"], "on": ["the"], "ran": ["to"], "to": ["the"], "barked": ["at"], "at": ["the"]}
    texts = []
    for i in range(n):
        words = ["the"]
        while len(words) < 30:
            # what follows "the" also depends on the word before it
            options = follows[words[-1]]
            words.append(options[0] if words[-2:-1] == ["on"] else draw.choice(options))
        texts.append(" ".join(words) + f" rare{i}")
    return texts


def _expected(train, text, model):
    """log10 probability by contexts that are counted and tested in plain Python."""
    least = suffix_tree.LEAST_COUNT
    streams = [[*t.split(), None] for t in train]
    counts = Counter(w for s in streams for w in s)
    once, total = sum(n == 1 for w, n in counts.items() if w), sum(counts.values())

    def spelled(word):
        import pyarrow as pa
        return float(model.tree.score(pa.array([word.encode()]))[0]) if word else 0.0

    single = {w: (n + (once + 1) * spelled(w)) / (total + once + 1) for w, n in counts.items()}
    table = defaultdict(Counter)
    for s in streams:
        for i, word in enumerate(s):
            table[(s[i - 1] if i else None,)][word] += 1
            if i:
                table[(s[i - 2] if i > 1 else None, s[i - 1])][word] += 1
    states = {}

    def probability(history, word):
        p = single.get(word, (once + 1) * spelled(word or "") / (total + once + 1))
        for depth in (1, 2):
            own = states.get(history[-depth:]) if len(history) >= depth else None
            if own:
                p = own[0].get(word, 0) + own[1] * p
        return p

    for depth in (1, 2):
        new = {}
        for context, after in table.items():
            n = sum(after.values())
            after = {w: c for w, c in after.items() if c >= least}
            if len(context) != depth or n < least or not after or depth == 2 and context[1:] not in states:
                continue
            lower = {w: probability(context[1:], w) for w in after}
            rest, left = n - sum(after.values()), 1 - sum(lower.values())
            ratio = 2 * sum(c * math.log(c / n / lower[w]) for w, c in after.items())
            ratio += 2 * rest * math.log(rest / n / left) if rest > 0 and left > 0 else 0
            if ratio > len(after) + 5 * math.sqrt(2 * len(after)) + suffix_tree.DIVERGENCE:
                shares = {w: (c - 0.5) / n for w, c in after.items()}
                new[context] = shares, 1 - sum(shares.values())
        states.update(new)
    score, history = 0.0, (None,)
    for word in [*text.split(), None]:
        score += math.log10(probability(history, word))
        history = (*history[-1:], word)
    return score, states


def test_scores_equal_plain_counting_and_depend_on_order(spark):
    train, held = _sentences(1, 260), _sentences(2, 10)
    shuffled = [" ".join(random.Random(3).sample(t.split(), len(t.split()))) for t in held]
    docs = spark.createDataFrame(list(enumerate([*held, *shuffled, "", "unknwon wrods"])), "doc_id long, text string")
    model, vocabulary = suffix_tree.fit_language_model(spark.createDataFrame([(t,) for t in train], "text string"))
    scores = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, model, vocabulary).collect()}
    for row in docs.collect():
        expected, states = _expected(train, row.text, model)
        assert math.isclose(scores[row.doc_id], expected, rel_tol=1e-6)
    assert len(model.contexts.states) == len(states) and {len(c) for c in states} == {1, 2}
    assert all(scores[i] > scores[i + 10] + 5 for i in range(10))


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    model, vocabulary = suffix_tree.fit_language_model(docs.limit(0))
    found = {r.doc_id: r for r in suffix_tree.score_texts(docs, model, vocabulary).collect()}
    assert found[1].n_tokens == 3 and found[None].n_tokens == 1 and found[1].n_known == 0 and found[1].score < found[None].score
    assert suffix_tree.score_texts(docs.limit(0), model, vocabulary).count() == 0
