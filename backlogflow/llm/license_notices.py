"""Short license notices in whole texts, found although misspelt.

Texts are reduced to lower-case words with one space between them.  A notice
that may differ in ``k`` characters is cut into ``k + 1`` pieces, one of which
must occur unchanged; around each such place the notice is matched with at most
``k`` edits, none of them in a short word: ``kit license`` names no license.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlogflow.llm.words import LETTERS_AND_DIGITS, Words, lower_case, slices, split_words, strings, text_bytes

# Notices as lower-case words, with the license that each one names.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
    "bsd license": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "affero general public license": "agpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "microsoft public license": "ms-pl",
    "common development and distribution license": "cddl",
    "boost software license": "boost",
    "python software foundation license": "psf",
    "artistic license": "artistic",
    "academic free license": "afl",
    "open software license": "osl",
    "open font license": "ofl",
    "open database license": "odbl",
    "creative commons zero": "cc0",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
}
LETTERS_PER_EDIT = 10
SHORTEST_MISSPELT = 5

SPANS = "array<struct<notice string, label string, edits int, first_word long, start long, end long>>"


def plain_words(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words in lower case with a space after each, or a line break after a text's last; where each word begins."""
    lengths = words.end - words.start
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    plain = np.full(begins[-1], 32, np.uint8)
    inside = np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)
    source = inside + np.repeat(words.start - begins[:-1], lengths)
    plain[inside] = lower_case(data[source])
    last = words.first[1:][np.diff(words.first) > 0]
    plain[begins[last] - 1] = 10
    return plain, begins


def fuzzy_pattern(notice: str, edits: int) -> regex.Pattern:
    """Matches the notice as whole words with at most ``edits`` edits in each run of long words; short words must be equal."""
    runs = itertools.groupby(notice.split(" "), lambda word: len(word) >= SHORTEST_MISSPELT)
    parts = [(regex.escape(" ".join(words), literal_spaces=True), long) for long, words in runs]
    inner = " ".join(f"(?:{part}){{e<={edits}}}" if long else part for part, long in parts)
    return regex.compile(rf"(?b)(?<![^ \n])(?:{inner})(?![^ \n])".encode())


class NoticeSearch:
    """Finds a set of notices in plain words."""

    def __init__(self, notices: dict[str, str], letters_per_edit: int):
        self.notices = []
        for notice, label in notices.items():
            text = notice.encode()
            edits = len(text) // letters_per_edit
            cuts = [len(text) * part // (edits + 1) for part in range(edits + 2)]
            self.notices.append((notice, label, text, edits, [(text[a:b], a) for a, b in zip(cuts, cuts[1:])], fuzzy_pattern(notice, edits)))
        self.seen: dict[tuple[str, bytes], tuple[int, int, int] | None] = {}

    def __reduce__(self):
        return _search, tuple(zip(*[(notice[0], notice[1]) for notice in self.notices]))

    def _match(self, notice: str, pattern: regex.Pattern, window: bytes) -> tuple[int, int, int] | None:
        key = (notice, window)
        if key not in self.seen:
            if len(self.seen) > 100_000:
                self.seen.clear()
            found = pattern.search(window)
            self.seen[key] = found and (found.start(), found.end(), sum(found.fuzzy_counts))
        return self.seen[key]

    def find(self, plain: bytes) -> set[tuple[int, int, int, int]]:
        """``(place of the notice in the list, start, end, edits)`` of every match."""
        places: dict[bytes, list[int]] = {}
        for seed in {seed for notice in self.notices for seed, _ in notice[4]}:
            hits = places[seed] = []
            at = plain.find(seed)
            while at >= 0:
                hits.append(at)
                at = plain.find(seed, at + 1)
        found = set()
        for number, (notice, _, text, edits, seeds, pattern) in enumerate(self.notices):
            for start, at in {(at - offset, at) for seed, offset in seeds for at in places[seed]}:
                end = start + len(text)
                if start >= 0 and plain[start:end] == text and (not start or plain[start - 1] in b" \n") and plain[end] in b" \n":
                    found.add((number, start, end, 0))
                    continue
                begin = max(start - edits - 1, plain.rfind(b"\n", 0, at) + 1 if b"\n" in plain[max(0, start - edits - 1) : at] else 0)
                match = self._match(notice, pattern, plain[begin : min(end + edits + 1, plain.index(b"\n", at) + 1)])
                if match and match[2] <= edits:
                    found.add((number, begin + match[0], begin + match[1], match[2]))
        return found


def _search(notices: tuple[str, ...], labels: tuple[str, ...]) -> NoticeSearch:
    return NoticeSearch(dict(zip(notices, labels)), LETTERS_PER_EDIT)


def license_notices(
    docs: DataFrame, notices: dict[str, str] | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_words`` and ``found``, the notices in it.

    Words are runs of ASCII letters and digits and of non-ASCII characters.
    Each entry of ``found`` has the notice, its label, the number of edits, the
    number of its first word (from 0) and the span of its words in the text in
    characters, end exclusive.  A null text counts as empty, repeated rows are
    answered row by row, further columns are ignored.
    """
    search = NoticeSearch(notices or NOTICES, LETTERS_PER_EDIT)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column("text"))
            for begin, end in slices(texts):
                data, offsets = text_bytes(texts[begin:end])
                words = split_words(data, offsets, LETTERS_AND_DIGITS)
                plain, begins = plain_words(data, words)
                spans: list[list[dict]] = [[] for _ in range(end - begin)]
                for number, start, stop, edits in sorted(search.find(plain.tobytes())):
                    word, last = (int(np.searchsorted(begins, at, "right")) - 1 for at in (start, max(start, stop - 1)))
                    row = int(np.searchsorted(words.first, word, "right")) - 1
                    head = data[offsets[row] : words.start[word]]
                    inner = data[words.start[word] : words.end[last]]
                    at = int(((head & 0xC0) != 0x80).sum())
                    spans[row].append({
                        "notice": search.notices[number][0], "label": search.notices[number][1], "edits": edits,
                        "first_word": word - int(words.first[row]), "start": at, "end": at + int(((inner & 0xC0) != 0x80).sum()),
                    })
                kind = pa.struct([("notice", pa.string()), ("label", pa.string()), ("edits", pa.int32()), ("first_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[begin:end], pa.array(np.diff(words.first), pa.int64()), pa.array(spans, pa.list_(kind))],
                    names=["id", "n_words", "found"],
                )

    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, found {SPANS}").withColumnRenamed("id", id_column)
