import hashlib
import math
import random
import re
import zlib
from collections import Counter

from txnguard.llm import resampling


def _expected(docs, target, max_words, buckets, share=10, least=20, seed=2024):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def found(text):
        own = words(text)
        runs = [" ".join(own[i : i + n]) for n in range(1, max_words + 1) for i in range(len(own) - n + 1)]
        return [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = Counter(b for _, x in docs for b in found(x)), Counter(b for x in target for b in found(x))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    rows = []
    for doc, text in docs:
        own = found(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words(text))])
    ranked = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(ranked[: len(ranked) * share // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_draw_equals_brute_force(spark):
    draw = random.Random(8)
    names = ["alpha", "Beta", "gamma", "délta", "x1", "Omega,", "--", "7"]
    texts = ["\n".join(" ".join(draw.choice(names) for _ in range(draw.randint(0, 14))) for _ in range(draw.randint(1, 6)))
             for _ in range(150)]
    docs = [*enumerate(texts), (500, None), (501, ""), (None, texts[0]), (502, texts[0]), (502, texts[0]), (503, "gamma beta " * 9000)]
    target = ["alpha alpha délta\nx1", None, "omega x1"]
    frame = spark.createDataFrame([(d, t, 0, 1) for d, t in docs], "doc_id long, text string, rank int, open int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for max_words, buckets in ((1, 10_000), (3, 50)):
        found = resampling.importance_resample(frame, goal, max_words=max_words, buckets=buckets)
        assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(docs, target, max_words, buckets)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.importance_resample(empty, empty).count() == 0
