"""Finds personal data in texts: fixed formats, plus candidates that boosted trees recognise."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanehouse.session import prepare

KINDS = ("email", "ip", "card", "phone")
#: Documents the trees are fitted on, and the characters read of each.
TRAIN_DOCS, TRAIN_CHARS = 4000, 20000
#: Share of accepted candidates that must be right on the held-out part of the sample.
PRECISION = 0.995

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Everything but e-mail consists of these characters, so only their runs are searched.
NUMERIC = re.compile(r"[+0-9][ ().0-9+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE_NUMBER = re.compile(r"[+(]?[0-9](?:[ ().-]{0,3}[0-9]){6,24}")
LOOSE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:\[at\]|\(at\)|@) ?[A-Za-z0-9-]{1,64}(?: ?(?:\[dot\]|\(dot\)|\.) ?[A-Za-z0-9-]{1,24}){1,4}")
HINTS = {"phone": 1, "tel": 1, "call": 1, "fax": 1, "mobile": 1, "mail": 2, "email": 2, "contact": 2, "card": 3, "visa": 3,
         "account": 3, "ip": 4, "host": 4, "server": 4, "order": 5, "id": 5, "isbn": 5, "no": 5}

#: Context words of numbers that are no personal data.
HARMLESS = {"order", "id", "isbn", "no", "version", "date", "page", "invoice"}

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """Each ``@`` with the longest local part before it and a dotted domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        done = at + 1
        if start < at and (found := DOMAIN.match(text, at + 1)):
            yield "email", start, found.end()
            done = found.end()
        at = text.find("@", done)


def fixed_formats(text: str) -> list[Span]:
    """Spans of all kinds whose format alone tells what they are, by start and then kind."""
    found = list(emails(text)) if "@" in text else []
    for run in NUMERIC.finditer(text):
        a, b = run.span()
        if b - a < 7:
            continue
        found += [("ip", *m.span()) for m in IP.finditer(text, a, b) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text, a, b) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text, a, b) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[Span]:
    """Anything that might be personal data; spans may overlap."""
    numbers = [m.span() for m in LOOSE_NUMBER.finditer(text)]
    loose = [m.span() for m in LOOSE_EMAIL.finditer(text)] if "@" in text or "at]" in text or "at)" in text else []
    return [("phone", *s) for s in numbers] + [("card", *s) for s in numbers if s[1] - s[0] >= 12] + [("email", *s) for s in loose]


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate and of the text around it. The checks of the fixed formats are left out,
    but for the card's check digit."""
    kind, a, b = span
    inner = text[a:b]
    groups = re.findall(r"[0-9]+", inner)
    before = re.findall(r"[A-Za-z]+", text[max(0, a - 24):a].lower())
    edge = lambda c: 0 if not c or c.isspace() else 1 if c.isdigit() else 2 if c.isalpha() else 3
    return [KINDS.index(kind), b - a, sum(map(len, groups)), len(groups), max(map(len, groups), default=0), len(groups[-1]) if groups else 0,
            sum(c in " ().-" for c in inner), inner.count("."), inner.count("("), float(kind == "card" and luhn(_digits(inner))),
            max((HINTS.get(w, 0) for w in before[-3:]), default=0), edge(text[a - 1:a] if a else ""), edge(text[b:b + 1]),
            sum(c.isalpha() for c in inner), inner.count("["), inner.count(". ")]


def disguises(kind: str, value: str) -> list[str]:
    """Other common ways to write a known address or number, which no fixed format covers."""
    if kind == "email":
        name, _, host = value.rpartition("@")
        return [f"{name}{at}{host.replace('.', dot)}" for at, dot in ((" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", " (dot) "), ("(at)", "."), (" [at] ", "."))]
    d = _digits(value)
    if kind == "card":
        return [mark.join(d[i:i + 4] for i in range(0, len(d), 4)) for mark in (".", " - ", "  ")]
    if kind == "phone":
        area, front, back = d[-10:-7], d[-7:-4], d[-4:]
        return [f"({area}) {front}-{back}", f"({area}){front}-{back}", *(mark.join((area, front, back)) for mark in "-. "), *([f"{d[:-10]} ({area}) {front}-{back}"] if d[:-10] else [])]
    return []


def harmless(value: str) -> list[str]:
    """Dates, book and order numbers, amounts, series and prose, with the digits of a known address or number."""
    d = (_digits(value) + "2718281828459")[:13]
    n, month, day = int(d[:2]), int(d[2:4]) % 12 + 1, int(d[4:6]) % 28 + 1
    return [f"{1950 + n}-{month:02d}-{day:02d} {n % 24:02d}", f"{day:02d}.{month:02d}.{1950 + n}", f"{1950 + n}{month:02d}{day:02d}", f"ISBN 978-{d[0]}-{d[1:3]}-{d[3:9]}-{d[9]}",
            f"order {d[:9]}", f"order {d[:3]}-{d[3:10]}", f"{n % 9 + 1}.{d[2:5]}.{d[5:8]}.000", " ".join(str(n + i) for i in range(8)), f"{n} @ {month}.{day:02d}", f"meet @ noon. Then {n}"]


def _refuted(text: str, span: Span) -> bool:
    """Whether a number is part of a longer word, follows a word for other numbers, or is a series."""
    _, a, b = span
    groups = [int(g) for g in re.findall(r"[0-9]+", text[a:b])]
    before = re.findall(r"[a-z]+", text[max(0, a - 24):a].lower())
    return (text[a - 1:a].isalnum() and a > 0 or text[b:b + 1].isalnum() or bool(HARMLESS & set(before[-1:]))
            or len(groups) > 2 and len({y - x for x, y in zip(groups, groups[1:])}) == 1)


def examples(text: str) -> Iterator[tuple[list[float], bool, str]]:
    """Features, truth and kind of candidates whose truth is known without their own format.

    Known spans are written in other ways, in their place in the text; harmless values take their place too.
    """
    sure = fixed_formats(text)
    taken = sorted((a, b) for _, a, b in sure)
    for span in candidates(text):
        if not _overlaps(taken, span) and _refuted(text, span):
            yield features(text, span), False, span[0]
    for kind, a, b in sure:
        before, after = text[max(0, a - 30):a], text[b:b + 30]
        for value, true in [*((v, True) for v in disguises(kind, text[a:b])), *((v, False) for v in harmless(text[a:b]))]:
            changed, end = before + value + after, len(before) + len(value)
            for span in candidates(changed):
                if span[1] < end and span[2] > len(before):
                    whole = abs(span[1] - len(before)) <= 1 and abs(span[2] - end) <= 1
                    if whole or not true:
                        yield features(changed, span), true and span[0] == kind, span[0]


@dataclass
class Trees:
    """Gradient-boosted regression trees on log odds, with a threshold for each kind."""

    bias: float = -20.0
    trees: list = field(default_factory=list)
    threshold: dict[str, float] = field(default_factory=dict)

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        for tree in self.trees:
            total += _values(tree, x)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _values(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    column, cut, low, high = tree
    return np.where(x[:, column] <= cut, _values(low, x), _values(high, x))


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int):
    """The split with the largest second-order gain, recursively; a leaf is a shrunk Newton step."""
    total, mass, best = gradient.sum(), weight.sum(), (1e-6, None)
    if depth and len(x) >= 20:
        for column in range(x.shape[1]):
            cuts = np.unique(x[:, column])[:-1]
            for cut in cuts if len(cuts) <= 16 else np.unique(np.quantile(x[:, column], np.linspace(0.05, 0.95, 16))):
                low = x[:, column] <= cut
                g, h = gradient[low].sum(), weight[low].sum()
                gain = g * g / (h + 1) + (total - g)**2 / (mass - h + 1) - total**2 / (mass + 1)
                if gain > best[0] and 0 < low.sum() < len(x):
                    best = (gain, (column, float(cut)))
    if best[1] is None:
        return 0.3 * total / (mass + 1)
    low = x[:, best[1][0]] <= best[1][1]
    return (*best[1], _grow(x[low], gradient[low], weight[low], depth - 1), _grow(x[~low], gradient[~low], weight[~low], depth - 1))


def fit(texts: list[str], rounds: int = 30, limit: int = 12000) -> Trees:
    """Learn from known spans in disguise and from harmless values.

    A fifth of the texts is held out to set each kind's threshold at ``PRECISION``; a kind that never
    reaches it adds nothing.
    """
    x, y, kinds, held = [], [], [], []
    rng = np.random.default_rng(5)
    for text in texts:
        apart = rng.random() < 0.2
        for row, true, kind in examples(text):
            x.append(row)
            y.append(true)
            kinds.append(kind)
            held.append(apart)
        if len(x) >= limit:
            break
    x, y, kinds, held = np.array(x, float), np.array(y, float), np.array(kinds), np.array(held, bool)
    if not y[~held].any():
        return Trees()
    share = np.clip(y[~held].mean(), 0.01, 0.99)
    model = Trees(bias=float(np.log(share / (1 - share))))
    raw = np.full((~held).sum(), model.bias)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-raw))
        tree = _grow(x[~held], y[~held] - p, p * (1 - p), 3)
        model.trees.append(tree)
        raw += _values(tree, x[~held])
    for kind in KINDS:
        mine = held & (kinds == kind)
        score, truth = model.scores(x[mine]), y[mine]
        for cut in np.unique(np.r_[score[score >= 0.5], 0.9]):
            chosen = score >= cut
            if truth[chosen].sum() >= 20 and truth[chosen].mean() >= PRECISION:
                model.threshold[kind] = float(cut)
                break
    return model


def find(text: str, model: Trees) -> tuple[list[Span], list[Span]]:
    """Spans by fixed format, and all spans: those and accepted candidates that overlap none of them.

    Of overlapping candidates the best scored stays, then the longest, then the first.
    """
    sure = fixed_formats(text)
    if not model.threshold:
        return sure, sure
    taken = [(a, b) for _, a, b in sure]
    starts = sorted(taken)
    loose = [s for s in candidates(text) if s[0] in model.threshold and not _overlaps(starts, s)]
    if not loose:
        return sure, sure
    score = model.scores(np.array([features(text, s) for s in loose], float))
    added: list[Span] = []
    for p, span in sorted(zip(score, loose), key=lambda c: (-c[0], c[1][1] - c[1][2], c[1][1])):
        if p >= model.threshold[span[0]] and not _overlaps(sorted((a, b) for _, a, b in added), span):
            added.append(span)
    return sure, sorted(sure + added, key=lambda s: (s[1], KINDS.index(s[0])))


def _overlaps(taken: list[tuple[int, int]], span: Span) -> bool:
    at = int(np.searchsorted([a for a, _ in taken], span[2])) if taken else 0
    return any(b > span[1] for _, b in taken[max(0, at - 4):at])


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, a, b in spans:
        if a >= done:
            out += [text[done:a], f"[{kind}]"]
        done = max(done, b)
    return "".join([*out, text[done:]])


def personal_data(docs: DataFrame, model: Trees | None = None) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` (kind, start, end in characters) and ``redacted`` text of every row.

    A null text counts as empty and stays null when redacted. Texts are searched whole; equal rows give
    equal results. Without a model one is fitted on about ``TRAIN_DOCS`` documents with an ``@`` or a digit.
    """
    docs = docs.select("doc_id", "text")
    if model is None:
        useful = docs.where(F.col("text").rlike("[0-9]{3}|@"))
        share = TRAIN_DOCS / max(docs.count(), 1)
        drawn = useful.where(F.pmod(F.xxhash64(F.lit("pii"), "doc_id"), F.lit(1_000_000)) < int(min(1.0, share) * 1_000_000))
        rows = drawn.orderBy("doc_id", "text").select(F.substring("text", 1, TRAIN_CHARS)).collect()
        model = fit([r[0] for r in rows])
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda found: [{"kind": k, "start": a, "end": b} for k, a, b in found]
        for batch in batches:
            base, every, clean = [], [], []
            for text in batch.column(1):
                text = text.as_py()
                sure, found = find(text or "", model)
                base.append(as_rows(sure))
                every.append(as_rows(found))
                clean.append(text if text is None else redact(text, found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, spans), pa.array(every, spans), pa.array(clean, pa.string())],
                                             names=["doc_id", "base", "spans", "redacted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    listed = "array<struct<kind:string,start:int,end:int>>"
    return docs.mapInArrow(search, f"doc_id {kind}, base {listed}, spans {listed}, redacted string")


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail and network addresses, card and phone numbers."""
    prepare(spark)
    found = personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
