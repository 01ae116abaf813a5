"""Personal data against ordinary numbers, very long secrets and very long texts."""

import hashlib
import time

from txnguard.llm import pii

# made up for the test: addresses, numbers and keys that belong to nobody
ORDINARY = ["lines 10, 20, 30, 40 and so on", "the book 978-3-16-148410-0 is out", "on 2019-05-12 12 people came", "secret: everybody knows it",
            "from 1990 - 1995 it rained", "version 3.11.2 of 2,500,000 lines", "password: required field"]


def _documents(spark):
    key = lambda i: hashlib.md5(str(i).encode()).hexdigest()
    rows = [(i, f"{place} user{i}@mail{i % 9}.example or +1 212 555 {1000 + i} from 10.{i % 250}.3.{i % 99} with "
                f"{('4111 1111 1111 1111', '5500-0000-0000-0004')[i % 2]} and token={key(i)} {end}")
            for i in range(400) for place, end in (("write to", "today"), ("the person at", "is here"))]
    return spark.createDataFrame([*rows, *((1000 + i, t) for i, t in enumerate(ORDINARY * 5)), (None, None)], "doc_id long, text string")


def test_ordinary_text_has_no_findings_and_secrets_go_whole(spark):
    docs = _documents(spark)
    model = pii.fit_pii_model(docs)
    assert [pii.find_spans(t, model) for t in ORDINARY] == [[]] * len(ORDINARY)
    token, key = "a1B2" * 125, "0f3" * 150  # made up for the test
    for text, kind in ((f"use token={token} now", "secret"), (f"use {key} now", "secret"), ("mail ann (at) host (dot) example now", "email"),
                       ("call 212 555 0100 now", "phone")):
        spans = pii.find_spans(text, model)
        assert [s[0] for s in spans] == [kind]
        assert token not in pii.redact(text, spans) and pii.redact(text, spans).endswith(" now") and "0f3" not in pii.redact(text, spans)
    start = time.monotonic()
    many = " ".join(f"user{i}@mail.example ann{i} (at) host (dot) example" for i in range(20_000))
    assert len(pii.find_spans(many, model)) == 40_000 and time.monotonic() - start < 60
    assert pii.find_pii(docs.limit(0), pii.fit_pii_model(docs.limit(0))).count() == 0
