import random

import numpy as np

from txnguard.llm import repeated_lines
from txnguard.llm.cuckoo import CuckooFilter


def _expected(rows, indexed=None):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if c.isascii() else c for c in line) if len(line) >= 20 else None

    holders = {}
    for doc, text in indexed if indexed is not None else rows:
        for line in (text or "").split("\n"):
            if doc is not None and text is not None:
                holders.setdefault(key(line), set()).add(doc)
    drop = {k: max(ids) for k, ids in holders.items() if k and len(ids) >= 3}
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or drop.get(key(x), doc) == doc]
        result.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


def _documents(seed):
    draw = random.Random(seed)
    common = [f"  This notice {i} is repeated éverywhere\t" for i in range(12)] + ["short line", "", "Größe über zwanzig Zei"]
    rows = [(i, "\n".join(draw.choice([*common, common[0].upper(), f"only in document number {i}"])
                          for _ in range(draw.randint(1, 9)))) for i in range(60)]
    return [*rows, (70, None), (71, ""), (None, rows[0][1]), (72, common[1] * 3000), rows[5]]


def _frame(spark, rows):
    return spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, line string, n int")


def _cleaned(spark, rows, index):
    found = repeated_lines.drop_repeated_lines(_frame(spark, rows), index)
    return sorted((tuple(r) for r in found.select("doc_id", "n_lines", "n_dropped", "text").collect()), key=str)


def test_lines_equal_brute_force(spark):
    rows = _documents(1)
    assert _cleaned(spark, rows, repeated_lines.insert_documents(_frame(spark, rows))) == _expected(rows)


def test_deletion_undoes_insertion(spark, monkeypatch):
    first, later = _documents(2), [
        (d + 100, t + "\nOnly five later documents say this" * (d < 5)) for d, t in _documents(3)[:60]]
    once = repeated_lines.insert_documents(_frame(spark, first))
    both = repeated_lines.insert_documents(_frame(spark, later), once)
    assert _cleaned(spark, first + later, both) == _expected(first + later)
    gone, left = later[:50] + first[10:20], first[:10] + first[20:] + later[50:]
    rest = repeated_lines.delete_documents(_frame(spark, gone), both)
    # the repeated row stays, as it was inserted with its document
    assert _cleaned(spark, left, rest) == _expected(left)
    assert {r["line"] for r in rest.repeated.collect()} < {r["line"] for r in both.repeated.collect()}
    monkeypatch.setattr(repeated_lines, "FILTER_BYTES", 0)
    assert _cleaned(spark, left, rest) == _expected(left)


def test_no_documents(spark):
    empty = _frame(spark, [])
    index = repeated_lines.insert_documents(empty)
    assert repeated_lines.drop_repeated_lines(empty, index).count() == 0
    assert _cleaned(spark, [(1, "a\nb")], index) == [(1, 2, 0, "a\nb")]


def test_cuckoo_filter_finds_what_is_left():
    hashes = np.random.default_rng(3).integers(0, 2**64, 40_000, dtype=np.uint64)
    own = CuckooFilter.sized(10_000)
    own.insert(hashes[:10_000])
    own.insert(hashes[10_000:20_000])  # more than it has room for
    own.insert(hashes[:10])
    assert own.contains(hashes[:20_000]).all()
    own = CuckooFilter.from_bytes(own.to_bytes(), len(own.layers))
    own.delete(hashes[:12_000])
    assert own.contains(hashes[12_000:20_000]).all() and own.contains(hashes[:10]).all()
    assert own.contains(hashes[20_000:]).mean() < 0.002 and own.contains(hashes[10:12_000]).mean() < 0.002
    own.delete(np.concatenate((hashes[12_000:20_000], hashes[:10])))
    assert not own.layers.any()
