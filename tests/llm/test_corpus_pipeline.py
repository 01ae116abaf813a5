"""The stages on rows with missing and repeated ids and extra columns, and the whole pipeline."""

import random

import corpus_pipeline
from txnguard.llm import languages, mixing, quality

SCHEMA = "doc_id long, text string, lang string, source string, row long, leaf string, plan int, component_id long"


def _text(draw, words, n=60):
    return " ".join(draw.choice(words) for _ in range(n))


def _write(spark, folder, rows, items):
    spark.createDataFrame([(*r, 7, "leaf", 1, 2) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def _corpus():
    draw = random.Random(4)
    english = "the and with house river walks under yellow morning people window thought through water".split()
    german = "und der nicht straße über gelbe morgen leute fenster gedacht durch wasser schön zwischen".split()
    rows = [(i, _text(draw, english if i % 2 else german), "en" if i % 2 else "de", f"src{i % 3}") for i in range(80)]
    secret = " ".join(f"question{i}" for i in range(20))
    return rows, secret


def test_contaminated_rows_go_whatever_their_id(spark, scratch):
    rows, secret = _corpus()
    bad = [(None, secret, "en", "src1"), (3, secret + " end", "en", "src1")]
    _write(spark, scratch, [*rows, *bad, (None, None, "en", None)], [("a", secret), (None, None)])
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert left.columns == docs.columns
    found = left.select("doc_id", "text").collect()
    assert len(found) == 81 and not any(secret in (r.text or "") for r in found) and 3 in {r.doc_id for r in found}


def test_whole_pipeline(spark, scratch):
    rows, secret = _corpus()
    copies = [(100 + i, rows[5][1], "en", "src0") for i in range(5)] + [rows[7], (None, rows[7][1], "en", "src1")]
    _write(spark, scratch, [*rows, *copies, (200, secret, "en", "src1"), (201, None, "en", "src1"), (202, "123", None, None)],
           [("a", secret)])
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*(c.split()[0] for c in SCHEMA.split(", ")), "shard"]
    found = out.collect()
    ids = [r.doc_id for r in found]
    assert len(ids) == len(set(ids)) and set(ids) <= set(range(80)) and len(ids) >= 60
    assert all(0 <= r.shard < 40 and r.row == 7 for r in found)


def test_names_without_a_weight_keep_their_share():
    supply = {("en",): 600, ("de",): 300, ("",): 100}
    budgets = mixing.leaf_budgets(supply, [{"en": 0.5, "de": 0.5}], 300, 4)
    assert abs(budgets[("",)] - 30) < 1e-9 and abs(budgets[("en",)] - 135) < 1e-9
    assert mixing.leaf_budgets(supply, [{"fr": 1.0}], 100, 4)[("en",)] == 60


def test_scores_do_not_depend_on_other_texts():
    texts = [b"yes", b"yes we can", b"", "und über".encode(), b"o", b"yes", b"can can"]
    for order in (range(7), [5, 4, 3, 0, 6, 2, 1]):
        own = [texts[i] for i in order]
        grams, offsets, some = languages.ngrams(own)
        x = quality.features(own)
        for i, text in enumerate(own):
            alone, size, letters = languages.ngrams([text])
            assert (grams[:, offsets[i] : offsets[i + 1]] == alone).all() and some[i] == letters[0]
            one = quality.features([text])
            assert sorted(zip(x.bucket[x.text == i], x.value[x.text == i], strict=True)) == sorted(
                zip(one.bucket, one.value, strict=True))
