"""Chat round trips, personal data, shards, mixes and the text models."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from txnguard.llm import chat, languages, mixing, perplexity, pii, quality, sharding, suffix_tree

TEXT = "doc_id long, text string"


def test_chat_round_trip_of_control_strings(spark):
    # made up for the test: turns full of the template's own control strings
    turns = [(1, 0, "user", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "</turn>\n### user: x\\"),
             (1, 2, "assistant", "</tu"), (2, 0, "a:b\\", None), (2, None, None, "\\\\</turn>"), (None, 0, "assistant", "é😀")]
    rows = chat.read_back(chat.format_conversations(
        spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, loss string")))
    found = {r.conv_id: r for r in rows.collect()}
    for conv in (1, 2, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        learned = "".join(t[3] for t in own if t[2] == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (
            len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_strict_formats_equal_plain_patterns():
    # made up for the test: addresses and numbers that belong to nobody
    texts = ["a@b.c_d@e.f x@y a@b@c.d", "1.2.3.4.5.6.7.8 and 300.1.1.1 or 1.2.3.0255", "4111 1111-1111 1111, 4111111111111112",
             "+1 (212) 555-0100 +12 +((1", "@ . + 7", ""]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+"}
    for text in texts:
        expected = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")) or (
                        kind == "phone" and 10 <= len(digits) <= 15) or (
                        kind == "card" and 14 <= len(digits) <= 19 and pii.passes_luhn(digits)):
                    expected.append((kind, m.start(), m.end()))
        assert sorted(pii.strict_spans(text)) == sorted(expected)
    assert pii.passes_luhn("4111111111111111") and not pii.passes_luhn("4111111111111112")


def test_personal_data_is_found_and_redacted(spark):
    # made up for the test
    docs = spark.createDataFrame([(1, "write to a.b@mail.example now"), (2, None), (3, "nothing here")], TEXT)
    found = {r.doc_id: r for r in pii.find_pii(docs, pii.fit_pii_model(docs), with_redacted=True).collect()}
    assert found[1].redacted == "write to [EMAIL] now" and not found[2].spans and found[3].redacted == "nothing here"


def test_personal_data_in_other_formats_is_found(spark):
    # made up for the test: addresses, numbers and keys that belong to nobody
    key = lambda i: hashlib.md5(str(i).encode()).hexdigest()
    rows = [(i, text) for i in range(200) for text in (
        f"write to user{i}@host{i}.com today", f"or call +1 (212) 555-{1000 + i} with", f"use token={key(i)} today")]
    rows += [(900 + i, f"write to user{i} (at) host{i} (dot) com today") for i in range(100, 120)]
    rows += [(2000 + i, f"or call (212) 555-{3000 + i} with") for i in range(20)]
    rows += [(3000 + i, f"use {key(-i - 1)} today") for i in range(20)]
    docs = spark.createDataFrame(rows, TEXT)
    found = pii.find_pii(docs.where("doc_id >= 1000"), pii.fit_pii_model(docs)).collect()
    for first, kind in ((1000, "email"), (2000, "phone"), (3000, "secret")):
        own = [r for r in found if first <= r.doc_id < first + 20]
        assert sum(any(s.kind == kind for s in r.spans) for r in own) >= 18, kind


def test_rare_secrets_are_found_among_many_numbers(spark):
    # made up for the test
    rows = [(i, f"row 12 {i % 900 + 100} 4{i % 89 + 10} 77 end") for i in range(4000)]
    rows += [(9000 + i, f"use token={hashlib.md5(str(i).encode()).hexdigest()} today") for i in range(12)]
    docs = spark.createDataFrame(rows, TEXT)
    found = pii.find_pii(docs.where("doc_id >= 9000"), pii.fit_pii_model(docs, sample_rows=200)).collect()
    assert all(any(s.kind == "secret" for s in r.spans) for r in found)


def test_shards_move_only_into_the_new_one(spark):
    docs = spark.createDataFrame([(i, "é" * (i % 3)) for i in range(3000)] + [(None, None)], TEXT)
    rows = sharding.assign_shards(docs, weights=(1.0, 1.0, 2.0)).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in sorted(sizes) for k in range(sizes[s])]
    assert abs(sizes[2] - 1500) < 150 and {r["size"] for r in rows} == {16, 18, 20}


def test_shortage_goes_to_siblings_before_other_families():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    budgets = mixing.leaf_budgets(supply, [{"a": 1.0, "b": 1.0}, {}], 100, 1)
    assert budgets == {("a", "x"): 10.0, ("a", "y"): 40.0, ("b", "z"): 50.0}


def test_mix_takes_prefixes_of_epochs(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "a" if i < 20 else "b") for i in range(220)] + [(999, None, None)],
                                 TEXT + ", epoch string")
    docs = docs.withColumnRenamed("epoch", "source")
    rows = mixing.mix_sources(docs, [F.col("source")], [{"a": 1.0, "b": 1.0, "": 0.0}], 0.5, 3).collect()
    used = Counter(r.source for r in rows)
    assert used["a"] == 55 and used["b"] == 55
    assert max(r.epoch for r in rows if r.source == "a") == 2 and max(r.epoch for r in rows if r.source == "b") == 0
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    assert mixing.mix_sources(docs.limit(0), [F.col("source")], [{}]).count() == 0


def test_language_model_probabilities_sum_to_one():
    text = b"the cat sat on the mat. the dog sat on the log"
    code, counts, _ = perplexity._codes([text])
    model = perplexity.kneser_ney(*np.unique(code[counts], return_counts=True))
    for context in (code[10] & ~np.uint32(63), np.uint32(7 << 12)):
        assert math.isclose(np.exp(model.log_probabilities(context | np.arange(64, dtype=np.uint32))).sum(), 1, rel_tol=1e-6)


def test_rules_count_repeats_and_lines(spark):
    window = " ".join(f"w{i}" for i in range(8))
    docs = spark.createDataFrame([(1, f"{window} x {window}\n#\n#\n\n", "en"), (2, None, None)], TEXT + ", lang string")
    rows = {r.doc_id: r for r in perplexity.apply_quality_rules(docs, perplexity.fit_ngram_model(docs)).collect()}
    assert (rows[1].n_words, rows[1].n_repeat_words, rows[1].n_dup_lines, rows[1].n_symbols) == (19, 16, 1, 2)
    assert rows[1].base_failed and rows[2].base_failed and rows[2].n_words == 0 and not rows[2].kept


def test_shuffled_letters_are_rejected_in_every_script(spark):
    rnd = random.Random(3)
    rows = []
    for lang, first in (("ru", 0x430), ("el", 0x3B1), ("en", 97)):
        # made-up words of few syllables, so that the order of letters can be learnt
        syllables = [chr(first + rnd.randrange(24)) + chr(first + rnd.randrange(24)) for _ in range(30)]
        vocabulary = ["".join(rnd.choices(syllables, k=3)) for _ in range(300)]
        texts = [" ".join(rnd.choices(vocabulary, k=120)) for _ in range(60)]
        shuffled = " ".join("".join(rnd.sample(w, len(w))) for w in texts[0].split())
        rows += [(f"{lang}{i}", t, lang) for i, t in enumerate([*texts, shuffled])]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    found = perplexity.apply_quality_rules(docs, perplexity.fit_ngram_model(docs)).where("NOT kept").collect()
    assert {r.doc_id for r in found} == {"ru60", "el60", "en60"}


def test_unigram_baseline_equals_brute_force(spark):
    texts = ["The cat the dog", "the é", None, "", "new words the"]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXT)
    model, vocabulary = suffix_tree.fit_language_model(docs.where("doc_id < 4"))
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(t for own in tokens[:4] for t in own)
    total = sum(counts.values())
    for r in suffix_tree.score_texts(docs, model, vocabulary).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[t] > 0 for t in own)) and r.score < 0


def test_languages_and_quality_are_learnt(spark):
    # invented words: each language and label has its own
    rows = [(i, " ".join(f"{'drei zwei' if i % 2 else 'une deux'} x{i % 7 * 'y'}" for _ in range(8)) + " ###" * (i % 3 == 0),
             "de" if i % 2 else "fr", int(i % 3 != 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, TEXT + ", lang string, quality int")
    held = docs.where("doc_id % 5 = 0").unionByName(
        spark.createDataFrame([(900, None, None, None), (901, "12 !", None, None)], docs.schema))
    model = languages.fit_language_model(docs.where("doc_id % 5 > 0"))
    found = languages.identify_languages(held, model).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)
    scorer = quality.fit_quality_model(docs.select("doc_id", "text"), docs.where("doc_id % 5 > 0"))
    for r in quality.score_quality(held, scorer).collect():
        assert 0 <= r.score <= 1 and (r.quality is None or (r.score > 0.5) == bool(r.quality))
