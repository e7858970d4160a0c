"""Personal data in texts: fixed patterns, and a semi-Markov model for what is written differently.

The model is a conditional random field over segments.  Around digits and @ a
text is cut into units; every run of up to ``LONGEST`` units is a candidate,
scored as a whole per kind (does it have the digits of a card, the parts of an
address, clean edges?), and dynamic programming chooses boundaries and kinds
together.  It learns from what the patterns find in a sample of texts, and from
the same spans rewritten in other notations.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogflow.llm.words import strings

KINDS = ("email", "ip", "card", "phone")
LONGEST = 12
LONGEST_UNIT = 80
SAMPLE_TEXTS = 2000
MARGIN = 1.0

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_ISLAND = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9@]*+[0-9@]\S*+)*")
_EVIDENCE = re.compile(r"[0-9@]")
_UNIT = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9\s]")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(digit) for digit in reversed(digits)]
    return sum(values[::2] + [2 * x - 9 * (x > 4) for x in values[1::2]]) % 10 == 0


def _small(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of e-mail and IP addresses, card and phone numbers, leftmost first per kind."""
    spans = []
    used = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        at = match.start()
        before = text[max(used, text.rfind("@", used, at) + 1) : at]
        length = len(before) - len(before.rstrip(_LOCAL))
        if length:
            used = match.end()
            spans.append((0, at - length, used))
    for match in _IP.finditer(text):
        if all(map(_small, match.group().split("."))):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        if 16 <= match.end() - match.start() and 16 <= len(digits := _NOT_DIGIT.sub("", match.group())) <= 19 and passes_luhn(digits):
            spans.append((2, *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_NOT_DIGIT.sub("", match.group())) <= 15:
            spans.append((3, *match.span()))
    return spans


def segment_features(text: str, start: int, end: int) -> list[float]:
    """What speaks for or against the span being one piece of personal data."""
    span = text[start:end]
    digits = _NOT_DIGIT.sub("", span)
    count, name, parts = len(digits), span.partition("@"), span.split(".")
    letters = any(c.isalpha() for c in span)
    groups = _NOT_DIGIT.sub(" ", span).split()
    years = any(len(group) == 4 and group[:2] in ("19", "20") for group in groups)
    before, after = text[start - 1 : start], text[end : end + 1]
    return [
        1.0,
        float(not letters and 16 <= count <= 19),
        float(not letters and 13 <= count <= 19 and passes_luhn(digits)),
        float(not letters and 8 <= count <= 15),
        float(span[0] == "+" or span.startswith("00")),
        float(bool(name[0]) and "." in name[2].strip(".")),
        float(len(parts) == 4 and all(part.isascii() and part.isdigit() and _small(part) for part in parts)),
        float(letters),
        float(count == 0),
        float("@" in span),
        float(not (span[0].isalnum() or span[0] in "+(") or not span[-1].isalnum()),
        float(bool(before) and (before.isalnum() or before in "+@._%-(")),
        float(bool(after) and (after.isalnum() or after in "@_%-") or (after in (".", " ") and text[end + 1 : end + 2].isdigit())),
        float(sum(c in "()-" for c in span) > 0),
        float(sum(c == " " for c in span)),
        (end - start) / 20,
        float(not letters and len(groups) >= 3 and 10 <= count <= 15 and len(groups[-1]) >= 4 and not years),
        float(not letters and years),
    ]


class SegmentModel:
    """Weights per feature and kind; text outside of any span scores zero."""

    def __init__(self) -> None:
        self.weights = np.zeros((18, len(KINDS)))

    @staticmethod
    def candidates(text: str, begin: int, end: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]], np.ndarray]:
        """Units of a stretch of text, the runs of units that may be spans, and their features."""
        units = [match.span() for match in _UNIT.finditer(text, begin, end)]
        runs = [
            (first, last)
            for last in range(1, len(units) + 1) for first in range(max(0, last - LONGEST), last)
            if units[last - 1][1] - units[first][0] <= LONGEST_UNIT
            and (text[units[last - 1][0]].isalnum() and text[units[first][0]] in "+(" or text[units[first][0]].isalnum() and text[units[last - 1][0]].isalnum())
        ]
        return units, runs, np.array([segment_features(text, units[a][0], units[b - 1][1]) for a, b in runs]).reshape(len(runs), -1)

    def best(self, units: list, runs: list, features: np.ndarray) -> list[tuple[int, int, int]]:
        """The segmentation with the highest total score, as ``(kind, first unit, unit after the last)``."""
        scores = features @ self.weights - MARGIN
        kinds, tops = scores.argmax(axis=1), scores.max(axis=1)
        total, back = [0.0] * (len(units) + 1), [None] * (len(units) + 1)
        place = 0
        for last in range(1, len(units) + 1):
            total[last] = total[last - 1]
            while place < len(runs) and runs[place][1] == last:
                value = total[runs[place][0]] + tops[place]
                if value > total[last]:
                    total[last], back[last] = value, place
                place += 1
        found, last = [], len(units)
        while last:
            if back[last] is None:
                last -= 1
            else:
                found.append((int(kinds[back[last]]), *runs[back[last]]))
                last = runs[back[last]][0]
        return found

    def gradient(self, units: list, runs: list, features: np.ndarray, gold: set[tuple[int, int, int]]) -> np.ndarray:
        """Slope of the log-likelihood of the right segmentation, by the forward-backward sums over all."""
        scores = features @ self.weights
        mass = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(len(units) + 1, -np.inf), np.full(len(units) + 1, -np.inf)
        ahead[0] = behind[-1] = 0
        ends, starts = {}, {}
        for place, (first, last) in enumerate(runs):
            ends.setdefault(last, []).append(place)
            starts.setdefault(first, []).append(place)
        for unit in range(1, len(units) + 1):
            ahead[unit] = np.logaddexp.reduce([ahead[unit - 1], *(ahead[runs[p][0]] + mass[p] for p in ends.get(unit, ()))])
        for unit in range(len(units) - 1, -1, -1):
            behind[unit] = np.logaddexp.reduce([behind[unit + 1], *(behind[runs[p][1]] + mass[p] for p in starts.get(unit, ()))])
        first, last = np.array(runs).T
        chance = np.exp(scores + (ahead[first] + behind[last] - ahead[-1])[:, None])
        right = np.array([[(kind, a, b) in gold for kind in range(len(KINDS))] for a, b in runs], float)
        return features.T @ (right - chance)

    def fit(self, examples: list[tuple[str, list[Span]]], epochs: int = 12) -> None:
        """Learn from texts with their right spans."""
        known = []
        for text, spans in examples:
            for island in _ISLAND.finditer(text):
                units, runs, features = self.candidates(text, *island.span())
                if runs and len(units) <= 60:
                    gold = {(kind, a, b) for kind, start, end in spans for a, b in runs if (units[a][0], units[b - 1][1]) == (start, end)}
                    known.append((units, runs, features, gold))
        squares = np.full_like(self.weights, 1e-2)
        for _ in range(epochs):
            for place in range(0, len(known), 16):
                slope = sum(self.gradient(*example) for example in known[place : place + 16]) - 0.01 * self.weights
                squares += slope**2
                self.weights += 0.5 * slope / np.sqrt(squares)

    def spans(self, text: str) -> list[Span]:
        found = []
        for island in _ISLAND.finditer(text):
            units, runs, features = self.candidates(text, *island.span())
            if runs:
                found += [(kind, units[a][0], units[b - 1][1]) for kind, a, b in self.best(units, runs, features)]
        return found


def rewritten(text: str, spans: list[Span]) -> list[tuple[str, list[Span]]]:
    """Each span with its surroundings in other notations: cards in groups of four, phone numbers without a plus."""
    examples = []
    for kind, start, end in spans:
        left, span, right = text[max(0, start - 30) : start], text[start:end], text[end : end + 30]
        forms = [span]
        if kind == 2:
            digits = _NOT_DIGIT.sub("", span)
            forms += [sign.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sign in " -."]
        if kind == 3:
            forms += ["00" + span[1:], span[1:], re.sub(r"[() ]+", "-", span[1:]), re.sub(r"[() -]+", ".", span[1:])]
        left, right = (re.sub(r"\S*[0-9@]\S*", "", part) for part in (left, right))
        examples += [(f"{left} {form} {right}", [(kind, len(left) + 1, len(left) + 1 + len(form))]) for form in forms]
    return examples


def other_numbers(count: int) -> list[tuple[str, list[Span]]]:
    """Numbers that are no personal data, drawn by rule: dates, times, ranges, versions, amounts, book and order numbers."""
    draw = random.Random(count)
    n = lambda low, high, width=1: f"{draw.randint(low, high):0{width}d}"
    forms = [
        lambda: f"{n(1900, 2050)}-{n(1, 12, 2)}-{n(1, 31, 2)} {n(0, 23, 2)}:{n(0, 59, 2)}", lambda: f"{n(1900, 2050)}-{n(1, 12, 2)}-{n(1, 31, 2)}",
        lambda: f"{n(1, 31, 2)}.{n(1, 12, 2)}.{n(1900, 2050)}", lambda: f"{n(1, 31)}/{n(1, 12)}/{n(1900, 2050)}",
        lambda: f"{n(0, 23, 2)}:{n(0, 59, 2)} - {n(0, 23, 2)}:{n(0, 59, 2)}", lambda: f"{n(1, 500)}-{n(500, 999)}, {n(1900, 1999)}-{n(2000, 2050)}",
        lambda: f"{n(1900, 1999)}-{n(2000, 2050)}", lambda: f"97{n(8, 9)}-{n(0, 9)}-{n(10, 99)}-{n(100000, 999999)}-{n(0, 9)}",
        lambda: f"97{n(8, 9)}{n(10**9, 10**10 - 1)}", lambda: f"{n(0, 9)}-{n(100, 999)}-{n(10000, 99999)}-{n(0, 9)}",
        lambda: n(10**5, 10**9), lambda: n(10**9, 10**12), lambda: f"{n(0, 20)}.{n(0, 40)}.{n(0, 40)}", lambda: f"{n(1, 999)} {n(0, 999, 3)} {n(0, 999, 3)}",
        lambda: f"{n(1, 999)}.{n(0, 999, 3)}.{n(0, 999, 3)}", lambda: f"{n(1, 99)} {n(1, 99)} {n(1, 99)} {n(1, 99)}",
    ]
    return [(f"a {form()} b", []) for _ in range(count // len(forms)) for form in forms]


def windows(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Stretches (``text``) of some 400 characters from everywhere in the texts, those with digits or @; they end between words and numbers."""
    pieces = F.regexp_extract_all(text_column, F.lit(r"(?s).{1,400}+(?:\S| (?=[0-9(])){0,40}+"), F.lit(0))
    return docs.select(F.explode(pieces).alias("text")).where(F.col("text").rlike("[0-9@]"))


def training_texts(docs: DataFrame, text_column: str, sample_texts: int) -> list[str]:
    """At most ``sample_texts`` distinct windows, those with the smallest hashes; only hashes are shuffled to find them."""
    found = windows(docs, text_column).withColumn("hash", F.xxhash64("text"))
    last = found.select("hash").distinct().orderBy("hash").limit(sample_texts).agg(F.max("hash")).first()[0]
    if last is None:
        return []
    return [row["text"] for row in found.where(F.col("hash") <= last).select("hash", "text").distinct().orderBy("hash", "text").limit(sample_texts).collect()]


def learn_segments(docs: DataFrame, text_column: str = "text", sample_texts: int = SAMPLE_TEXTS) -> SegmentModel:
    """Train on at most ``sample_texts`` distinct stretches with digits or @ from all parts of the texts, chosen by their hash."""
    examples = []
    for text in training_texts(docs, text_column, sample_texts):
        spans = pattern_spans(text)
        examples += [(text, spans), *rewritten(text, spans)]
    examples += other_numbers(len(examples) // 2)
    model = SegmentModel()
    model.fit(examples)
    return model


def all_spans(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns, and these together with what the model adds beside them."""
    if not _EVIDENCE.search(text):
        return [], []
    base = pattern_spans(text)
    added = [x for x in model.spans(text) if all(x[2] <= start or end <= x[1] for _, start, end in base)]
    return base, sorted(base + added)


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, model: SegmentModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the spans of the patterns by kind (``n_email`` ... ``n_phone``), their digest and all spans.

    Places are in characters, ends exclusive; spans are ordered by kind and
    start.  A null text counts as empty, repeated rows are answered row by row,
    further columns are ignored.
    """
    fields = [(f"n_{kind}", pa.int64()) for kind in KINDS] + [("base_sha256", pa.string()), ("spans", pa.string())]

    @F.arrow_udf(", ".join([*(f"n_{kind} long" for kind in KINDS), "base_sha256 string", "spans string"]))
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in strings(texts):
            base, spans = all_spans(text.as_py(), model)
            counts = [sum(kind == number for kind, _, _ in base) for number in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
        columns = zip(*rows) if rows else [[] for _ in fields]
        return pa.StructArray.from_arrays([pa.array(list(x), kind) for x, (_, kind) in zip(columns, fields)], [name for name, _ in fields])

    return docs.select(F.col(id_column), find(text_column).alias("found")).select(id_column, "found.*")


def masked(model: SegmentModel) -> Callable[[Column | str], Column]:
    """A column function: the text with every span replaced by its kind in brackets; null stays null."""

    def mask(text: str | None) -> str | None:
        parts, used = [], 0
        for start, end, kind in sorted((start, end, kind) for kind, start, end in all_spans(text or "", model)[1]):
            if start >= used:
                parts += [text[used:start], f"[{KINDS[kind].upper()}]"]
            used = max(used, end)
        return text if not parts else "".join(parts) + text[used:]

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([mask(text.as_py()) for text in texts], pa.string())

    return replace
