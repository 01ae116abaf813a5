"""Personal data in texts: fixed formats, and likelier candidates chosen by boosted trees.

Four strict formats (e-mail, IPv4 address, payment card, phone number) are always reported.
Broad generators also propose spans that a strict format misses: spaced or spelled-out
addresses, numbers with other separators, keys and passwords.  Proposals may overlap.  Gradient
boosted trees judge each by its shape and its surroundings, and a threshold per kind turns
the calibrated score into a decision.

Positions are code points, with the end excluded.
"""

from __future__ import annotations

import bisect
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from .tables import prepare, stage

#: Kinds with a strict format, in the order in which spans with one start are listed.
STRICT = ("email", "ip", "card", "phone")
KINDS = (*STRICT, "secret")
SAMPLE_ROWS = 20_000
PRECISION = 0.9
STEPS = 1000
#: Weight of a candidate that nothing confirms: it may be right all the same.
UNCONFIRMED = 0.2

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Candidates of high recall: an e-mail address with a spelled-out or spaced sign, four numbers,
#: long or grouped digits, and keys, tokens or passwords.
_BROAD = {
    "email": re.compile(r"[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}){1,4}"),
    "ip": re.compile(r"[0-9]{1,3}(?: ?[.,-] ?[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9](?:[ ./-]{0,2}[0-9]){11,18}"),
    "phone": re.compile(r"[(+]?[0-9][0-9 ()./-]{5,20}[0-9]"),
    "secret": re.compile(r"(?i:password|passwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{6,}"
                         r"|\b(?=[A-Z]*[0-9])[A-Z0-9]{16,}\b|\b(?=[a-f]*[0-9])[0-9a-f]{24,}\b"),
}
_AT = re.compile(r"@|\(at\)|\[at\]")
_HINTS = re.compile(r"[0-9@]|\(at\)|\[at\]|(?i:password|passwd|token|secret|api_?key)")
#: Signs by which a secret counts as certain when the trees are fitted: a name before a value with a digit, or a known start.
_SURE_SECRET = re.compile(r"(?i:password|passwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[^\s\"'0-9]*[0-9]|(?-i:AKIA)")
_YEAR = re.compile(r"(?:19|20)[0-9]{2}(?![0-9])")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each strict format, without overlaps in one kind, sorted by start."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            done = match.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for match in _DOTTED.finditer(text):
        parts, start = match.group().split("."), match.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i : i + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i : i + 4]):
                found.append(("ip", start, end))
            start = end + 1
    for match in _DIGITS.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", match.start(), match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in match.group()) <= 15:
            found.append(("phone", match.start(), match.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Spans of all broad generators; spans of different kinds may overlap."""
    found, done = set(), 0
    for sign in _AT.finditer(text):
        if m := _BROAD["email"].search(text, max(done, sign.start() - 65), sign.end() + 330):
            found.add(("email", m.start(), m.end()))
        done = sign.end()
    found.update((kind, m.start(), m.end()) for kind in KINDS[1:] for m in _BROAD[kind].finditer(text))
    return sorted(found)


def _rewritten(kind: str, own: str) -> str:
    """Confirmed personal data in a format that the strict rules miss; its check sum picks the format."""
    pick = zlib.crc32(own.encode("utf-8", "replace"))
    if kind == "email":
        at, dot = ((" (at) ", " (dot) "), ("(at)", "."), (" @ ", "."), ("[at]", "[dot]"))[pick % 4]
        name, _, host = own.partition("@")
        return name + at + host.replace(".", dot)
    if kind == "ip":
        return own.replace(".", (" . ", ". ", " .", "-")[pick % 4])
    if kind == "card":
        digits = re.sub("[^0-9]", "", own)
        return (".", "/", " - ", "--")[pick % 4].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == "phone":
        return own[1:] if pick % 2 else re.sub(r"^\+[0-9]{1,3}[ .-]+(?=(?:[^0-9]*[0-9]){7})", "", own).lstrip("+")
    return re.sub(r"^[^=:]*[=:]\s*[\"']?", "", own)


def _ordinary(kind: str, own: str) -> str:
    """Harmless text that the generators mistake for this kind; the check sum of the data beside it picks its numbers."""
    n = zlib.crc32(own.encode("utf-8", "replace"))
    year, month, day, small = 1950 + n % 80, 1 + n // 80 % 12, 1 + n // 960 % 28, n // 26_880 % 90
    if kind == "email":
        return (f"{small} @ {small + 1}.{day} each", "look @ this. Then")[n % 2]
    if kind == "ip":
        return (f"{small}, {small + day}, {small + 2 * day}, {small + 3 * day}", f"{month}-{day}-{year % 100}-{small}")[n % 2]
    if kind == "card":
        return (f"978-{small % 10}-{n % 90 + 10}-{n % 900_000 + 100_000}-{day % 10}", f"{year}-{month:02}-{day:02} {small % 24:02}{day + 10}")[n % 2]
    if kind == "phone":
        return (f"{year}-{month:02}-{day:02} {small % 24:02}", f"{year} - {year + 5}", f"{n % 900_000 + 1_000_000}.{day:02}",
                f"{small}, {day} ({year})")[n % 4]
    return ("secret: everybody", "password: required", "token = nothing", "Secret: unknown")[n % 4]


def examples(text: str) -> Iterator[tuple[str, int, list[float]]]:
    """Kind, label and description of what the trees learn from.

    Confirmed data is rewritten within its own surroundings, so that right examples (1) have the
    formats that the trees are asked about.  Dates, lists, book numbers and plain words in the same
    surroundings are wrong ones (-1).  Other candidates outside strict spans have the label 0: nothing
    confirms them, but they may be right.
    """
    strict = strict_spans(text)
    sure = list(strict)
    for span in _apart(proposals(text), strict):
        right = span[0] == "secret" and bool(_SURE_SECRET.match(text, span[1]))
        if right:
            sure.append(span)
        yield span[0], int(right), describe(text, span)
    for kind, start, end in sure:
        own = text[start:end]
        for label, other in ((1, _rewritten(kind, own)), (-1, _ordinary(kind, own))):
            if other == own:
                continue
            before = text[max(0, start - 30) : start]
            near = before + other + text[end : end + 30]
            for span in proposals(near):
                if span[0] == kind and span[1] < len(before) + len(other) and len(before) < span[2]:
                    yield kind, label, describe(near, span)


def _apart(spans: list[tuple[str, int, int]], taken: list[tuple]) -> list[tuple[str, int, int]]:
    """The spans that overlap none of ``taken``."""
    if not taken:
        return spans
    starts, ends = np.array([s[1] for s in taken]), np.array([s[2] for s in taken])
    ends = np.maximum.accumulate(ends[np.argsort(starts, kind="stable")])
    before = np.searchsorted(np.sort(starts), [s[2] for s in spans])  # taken spans that start before a span's end
    return [s for s, n in zip(spans, before.tolist(), strict=True) if not n or ends[n - 1] <= s[1]]


def describe(text: str, span: tuple[str, int, int]) -> list[float]:
    """Shape of a candidate and of the text around it.

    What decides the strict formats (ranges, check digits, a leading plus) is left out, so that
    the trees must learn from other signs and can judge spans in other formats.
    """
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 24]
    n = len(own)
    digits, letters = sum(c.isdigit() for c in own), sum(c.isalpha() for c in own)
    groups = re.findall(r"[0-9]+", own)
    shares = [own.count(c) / n for c in set(own)]
    return [
        *(float(kind == k) for k in KINDS), n, digits, letters / n, sum(c.isupper() for c in own) / n,
        own.count("."), own.count("-"), own.count(" "), len(groups), max(map(len, groups), default=0),
        min(map(len, groups), default=0), len(set(own)), -sum(p * math.log2(p) for p in shares),
        float(before[-1:].isalnum()), float(after[:1].isalnum()), float(not before or before[-1].isspace()),
        sum(c.isdigit() for c in before), sum(c.isdigit() for c in after), own.count(","), own.count("(") + own.count("["),
        float(bool(_YEAR.match(own))), float(own.startswith(("978", "979"))), float(own[:1] in "(+"),
        float(bool(re.search(r"(?i)mail|phone|tel|call|card|contact|password|token|key|ip|login", before))),
    ]


@dataclass
class BoostedTrees:
    """Regression trees of depth 3 as arrays, the calibration, and the threshold of each kind."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    slope: float
    offset: float
    thresholds: dict[str, float]

    def margins(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(3):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
            total += value[node - 7]
        return total

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(x) + self.offset, -30, 30)))


def _tree(x: np.ndarray, cuts: list[np.ndarray], binned: np.ndarray, gap: np.ndarray, weight: np.ndarray):
    """One tree of depth 3 by the gain in the second-order approximation of the loss."""
    feature, cut, value = np.zeros(7, np.int64), np.full(7, np.inf), np.zeros(8)
    node = np.zeros(len(x), dtype=np.int64)
    for at in range(7):
        own = np.flatnonzero(node == at)
        g, h = gap[own], weight[own]
        best = 1e-6
        for f in range(x.shape[1] if len(own) > 20 else 0):
            size = len(cuts[f]) + 1
            gs = np.cumsum(np.bincount(binned[own, f], weights=g, minlength=size))[:-1]
            hs = np.cumsum(np.bincount(binned[own, f], weights=h, minlength=size))[:-1]
            gain = gs**2 / (hs + 1) + (g.sum() - gs) ** 2 / (h.sum() - hs + 1) - g.sum() ** 2 / (h.sum() + 1)
            if len(gain) and gain.max() > best:
                best, feature[at], cut[at] = gain.max(), f, cuts[f][gain.argmax()]
        node[own] = 2 * at + 1 + (x[own, feature[at]] > cut[at])
    leaf = node - 7
    value -= np.bincount(leaf, weights=gap, minlength=8) / (np.bincount(leaf, weights=weight, minlength=8) + 1)
    return feature, cut, value


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3) -> BoostedTrees:
    """Fit on four fifths of the candidates and calibrate on the rest; thresholds are not set."""
    held = np.arange(len(y)) % 5 == 0
    weight, y = np.where(y == 0, UNCONFIRMED, 1.0), np.maximum(y, 0)
    cuts = [np.unique(np.quantile(column, np.linspace(0.02, 0.98, 25))) if len(y) else np.empty(0) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
    margin, trees = np.zeros(len(y)), []
    for _ in range(rounds if len(y) else 0):
        p = 1 / (1 + np.exp(-margin))
        feature, cut, value = _tree(x[~held], cuts, binned[~held], (weight * (p - y))[~held], (weight * p * (1 - p))[~held])
        trees.append((feature, cut, rate * value))
        margin += BoostedTrees(*(np.array([part]) for part in trees[-1]), 1.0, 0.0, {}).margins(x)
    parts = [np.array(part) for part in zip(*trees, strict=True)] or [np.empty((0, 7), np.int64)] * 3
    slope, offset = 1.0, 0.0
    for _ in range(200 if held.any() else 0):  # Platt scaling by gradient steps
        gap = 1 / (1 + np.exp(-np.clip(slope * margin[held] + offset, -30, 30))) - y[held]
        gap *= weight[held] / weight[held].mean()
        slope -= 0.05 * (gap * margin[held]).mean()
        offset -= 0.05 * gap.mean()
    return BoostedTrees(*parts, slope, offset, {})


def choose_thresholds(counts: list[tuple[str, int, int, int]]) -> dict[str, float]:
    """Threshold of each kind from counts of (kind, label, score step).

    It is the lowest score above which at least ``PRECISION`` are right, or the score with the
    highest share if none reaches that, but 0.5 at least.
    """
    thresholds = {}
    for kind in KINDS:
        right, wrong = np.zeros(STEPS + 1), np.zeros(STEPS + 1)
        for _, label, step, n in (c for c in counts if c[0] == kind):
            if label > 0:
                right[step] += n
            else:
                wrong[step] += n if label else UNCONFIRMED * n
        right, wrong = np.cumsum(right[::-1])[::-1], np.cumsum(wrong[::-1])[::-1]
        share = right / np.maximum(right + wrong, 1e-9)
        good = np.flatnonzero(share >= PRECISION)
        best = good[0] if len(good) else share.argmax()
        thresholds[kind] = max(0.5, float(best) / STEPS)
    return thresholds


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The examples of all texts."""
    for batch in batches:
        kinds, labels, rows = [], [], []
        for value in batch.column(0):
            text = value.as_py() or ""
            if not _HINTS.search(text):
                continue
            for kind, label, row in examples(text):
                kinds.append(kind)
                labels.append(label)
                rows.append(row)
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(labels, pa.int32()),
                                          pa.array(rows, pa.list_(pa.float64()))], ["kind", "label", "description"])


def fit_pii_model(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Learn what confirmed candidates look like, from about ``sample_rows`` candidates.

    Each kind has its share of the sample, and thresholds come from the scores of all candidates.

    Confirmed data in other formats counts as right.  Other candidates count as wrong with a low
    weight, as some of them are personal data that nothing confirms.
    """
    prepare(docs.sparkSession)
    found = stage(docs.select(text_col).mapInArrow(_examples, "kind string, label int, description array<double>"),
                  "pii-candidates")
    group = F.concat("kind", F.col("label").cast("string"))
    sizes = {row[0]: row[1] for row in found.groupBy(group).count().collect()}
    sample = found.sampleBy(group, {g: min(1.0, sample_rows / len(sizes) / n) for g, n in sizes.items()}, seed=4).toArrow()
    width = len(describe("0", ("ip", 0, 1)))
    x = np.array(sample["description"].to_pylist(), dtype=np.float64).reshape(-1, width)
    model = fit_boosted_trees(x, sample["label"].to_numpy().astype(np.float64))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(2).flatten().to_numpy().reshape(-1, width)
            step = (shared.value.probabilities(rows) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(step)], ["kind", "label", "step"])

    counts = found.mapInArrow(steps, "kind string, label int, step bigint").groupBy("kind", "label", "step").count()
    model.thresholds = choose_thresholds([tuple(row) for row in counts.collect()])
    return model


def find_spans(text: str, model: BoostedTrees) -> list[tuple[str, int, int, bool]]:
    """All personal data in a text: (kind, start, end, strict), by start and kind.

    A chosen candidate is left out if it overlaps a strict span or a better candidate.
    """
    if not _HINTS.search(text):
        return []
    strict = strict_spans(text)
    others = _apart(proposals(text), strict)
    chosen: list[tuple[str, int, int]] = []
    if others:
        scores = model.probabilities(np.array([describe(text, s) for s in others]))
        starts: list[int] = []  # the chosen spans overlap none of each other, so their neighbours decide
        for i in np.argsort(-scores, kind="stable").tolist():
            kind, start, end = others[i]
            if scores[i] < model.thresholds[kind]:
                continue
            at = bisect.bisect_left(starts, start)
            if (at and chosen[at - 1][2] > start) or (at < len(chosen) and chosen[at][1] < end):
                continue
            starts.insert(at, start)
            chosen.insert(at, others[i])
    return sorted([(*s, True) for s in strict] + [(*s, False) for s in chosen], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_pii(docs: DataFrame, model: BoostedTrees, id_col: str = "doc_id", text_col: str = "text",
             with_redacted: bool = False) -> DataFrame:
    """One row per document: its id and ``spans`` (kind, start, end, strict).

    ``with_redacted`` adds the column ``redacted``, the text without personal data.  NULL texts
    count as empty and have no spans.  Repeated rows give repeated results, other columns are
    ignored, and an empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                     ("strict", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in words.slices(batch.column(1)):
                texts = [t.decode("utf-8", "replace") for t in run]
                spans = [find_spans(t, shared.value) for t in texts]
                columns = {"id": batch.column(0).slice(first, len(run)), "spans": pa.array(
                    [[dict(zip(("kind", "start", "end", "strict"), s, strict=True)) for s in own] for own in spans],
                    spans_type)}
                if with_redacted:
                    columns["redacted"] = pa.array([redact(t, s) for t, s in zip(texts, spans, strict=True)])
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    found = docs.select(id_col, text_col).mapInArrow(
        find, f"id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, strict: boolean>>"
              + ", redacted string" * with_redacted)
    return found.withColumnRenamed("id", id_col)
