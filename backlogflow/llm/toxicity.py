"""Scores texts for toxicity by a learned lexicon whose terms are also found misspelt.

The lexicon holds word beginnings that are far more frequent in toxic texts.
An automaton that accepts each term with at most one edit is intersected with
the lexicon's trie and compiled into one transition table, so all words of a
batch are matched at once, letter by letter in any script and case.  Around each term a window of
words tells whether the term is quoted and whether others stand near it.  A
logistic model turns these figures into a score.
"""

from __future__ import annotations

import functools
import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backlogflow.llm.words import slices, strings
from backlogflow.session import materialize

SAMPLE_ROWS = 20_000
SHORTEST_TERM, LONGEST_TERM = 2, 12
SHORTEST_MISSPELT = 5
WINDOW_WORDS = 8
EVIDENCE = 18.0
LEAST_ODDS = 4.0

_QUOTES = np.array([ord(mark) for mark in "\"«»“”„"], np.uint32)
# Letters of all scripts have smaller code points.
LAST_LETTER = 0x32400


@functools.cache
def small_letters() -> np.ndarray:
    """For each code point the small letter, digit or accent that it stands for, 0 for all other characters."""
    small = np.zeros(0x110000, np.uint32)
    for code in range(LAST_LETTER):
        letter = chr(code)
        if letter.isalnum() or unicodedata.category(letter)[0] == "M":
            low = letter.lower()
            small[code] = ord(low) if len(low) == 1 else code
    return small


class LetterWords(NamedTuple):
    """Texts as small letters with words as spans in them; ``first`` and ``begin`` are each text's first word and letter (one more at the end)."""

    letters: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    quotes: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> LetterWords:
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        begin = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])]).astype(np.int64)
        letters = small_letters()[codes]
        edges = np.flatnonzero(np.diff(letters > 0, prepend=False, append=False))
        quotes = np.concatenate([[0], np.cumsum(np.isin(codes, _QUOTES))])
        return cls(letters, edges[::2], edges[1::2], np.searchsorted(edges[::2], begin), begin, quotes)

    def quoted(self, word: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Whether an odd number of quotation marks stands both within a window before and after each word."""
        first, last = word - WINDOW_WORDS, word + WINDOW_WORDS
        begin = np.where(first > self.first[text], self.start[np.maximum(first, 0)] - 1, self.begin[text])
        end = np.where(last < self.first[text + 1] - 1, self.end[np.minimum(last, len(self.end) - 1)] + 1, self.begin[text + 1])
        before, after = self.quotes[self.start[word]] - self.quotes[begin], self.quotes[end] - self.quotes[self.end[word]]
        return (before % 2 == 1) & (after % 2 == 1)


class TermAutomaton:
    """Recognises words that begin with a term, or with a term changed by one edit.

    ``table[state, class of letter]`` is the next state; state 0 is the start and
    state 1 accepts nothing any more.  ``term`` and ``edits`` tell what a word
    that ends in a state has matched (-1: nothing).
    """

    def __init__(self, terms: list[str]):
        self.terms = terms
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in children[node]:
                    children.append({})
                    children[node][letter] = len(children) - 1
                node = children[node][letter]
            ends[node] = number
        letters = sorted({letter for term in terms for letter in term})
        self.classes = np.zeros(LAST_LETTER, np.uint16)
        self.classes[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)

        def step(state: frozenset[tuple[int, int]], letter: str | None) -> frozenset[tuple[int, int]]:
            reached = set()
            for node, edits in state:
                if node in ends:
                    reached.add((node, edits))
                if letter in children[node]:
                    reached.add((children[node][letter], edits))
                if not edits:
                    reached.add((node, 1))
                    for child in children[node].values():
                        reached.add((child, 1))
                        if letter in children[child]:
                            reached.add((children[child][letter], 1))
            return frozenset(x for x in reached if not x[1] or (x[0], 0) not in reached)

        def outcome(state: frozenset[tuple[int, int]]) -> tuple[int, int]:
            final = [(edits, ends[node]) for node, edits in state if node in ends]
            final += [(1, ends[child]) for node, edits in state if not edits for child in children[node].values() if child in ends]
            final = [x for x in final if not x[0] or len(terms[x[1]]) >= SHORTEST_MISSPELT]
            return min(final, default=(0, -1))

        start, dead = frozenset({(0, 0)}), frozenset()
        states, rows = {start: 0, dead: 1}, []
        queue = [start, dead]
        for state in queue:
            row = []
            for letter in [None, *letters]:
                following = step(state, letter)
                if following not in states:
                    states[following] = len(states)
                    queue.append(following)
                row.append(states[following])
            rows.append(row)
        self.table = np.array(rows, np.int32)
        self.edits, self.term = np.array([outcome(state) for state in queue], np.int32).T

    def match(self, letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The state in which each word of ``letters`` ends."""
        state = np.zeros(len(start), np.int32)
        row = np.flatnonzero(end > start)
        for place in range(max(map(len, self.terms), default=0) + 2):
            state[row] = self.table[state[row], self.classes[letters[start[row] + place]]]
            row = row[(state[row] != 1) & (start[row] + place + 1 < end[row])]
            if not len(row):
                break
        return state


class ToxicityModel:
    """A lexicon with the log odds of its terms, and the weights of the figures drawn from a text."""

    def __init__(self, lexicon: dict[str, float]):
        self.odds = np.array([*lexicon.values(), 0.0])
        self.automaton = TermAutomaton(list(lexicon))
        self.weights = np.zeros(7)

    def figures(self, texts: pa.Array) -> np.ndarray:
        """Per text: a constant, summed log odds of exact, misspelt and quoted terms, the largest one, density, neighbours."""
        result = np.zeros((len(texts), 7))
        result[:, 0] = 1
        for begin, end in slices(texts):
            words = LetterWords.of(texts[begin:end].to_pylist())
            state = self.automaton.match(words.letters, words.start, words.end)
            hits = np.flatnonzero(self.automaton.term[state] >= 0)
            if not len(hits):
                continue
            row = np.searchsorted(words.first, hits, "right") - 1
            odds, misspelt = self.odds[self.automaton.term[state[hits]]], self.automaton.edits[state[hits]] > 0
            near = np.zeros(len(hits), bool)
            near[1:] = (np.diff(hits) <= WINDOW_WORDS) & (np.diff(row) == 0)
            near[:-1] |= near[1:].copy()
            quoted = words.quoted(hits, row)
            figures = result[begin:end]
            for column, chosen in ((1, ~misspelt & ~quoted), (2, misspelt & ~quoted), (3, quoted)):
                np.add.at(figures[:, column], row[chosen], odds[chosen])
            np.maximum.at(figures[:, 4], row[~quoted], np.where(misspelt, odds / 2, odds)[~quoted])
            np.add.at(figures[:, 6], row[near & ~quoted], 1)
            figures[:, 5] = figures[:, 1] / np.maximum(np.diff(words.first), 20)
        result[:, [1, 2, 3, 6]] = np.log1p(result[:, [1, 2, 3, 6]])
        return result

    def fit(self, figures: np.ndarray, toxic: np.ndarray) -> None:
        """Weights of a logistic model with a small quadratic penalty, by Newton's steps."""
        penalty = np.diag([1e-3, *[0.1] * 6])
        for _ in range(30):
            chance = self.scores(figures)
            slope = figures.T @ (toxic - chance) - penalty @ self.weights
            curve = (figures * (chance * (1 - chance))[:, None]).T @ figures + penalty
            change = np.linalg.solve(curve, slope)
            self.weights = self.weights + change / max(1.0, np.abs(change).max() / 4)
            if np.abs(change).max() < 1e-6:
                break

    def scores(self, figures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(figures @ self.weights, -30, 30)))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word beginning occurs, in parts."""
    for batch in batches:
        texts, labels = strings(batch.column("text")), batch.column("toxic").to_pylist()
        for begin, end in slices(texts):
            words = LetterWords.of(texts[begin:end].to_pylist())
            letters = words.letters.astype("<u4").tobytes().decode("utf-32-le")
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for row, toxic in enumerate(labels[begin:end]):
                own = slice(words.first[row], words.first[row + 1])
                distinct = {letters[a : min(b, a + LONGEST_TERM)] for a, b in zip(words.start[own].tolist(), words.end[own].tolist())}
                counts[toxic].update({word[:length] for word in distinct for length in range(SHORTEST_TERM, len(word) + 1)})
            terms = [*(counts[0].keys() | counts[1].keys())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array([counts[kind][x] for x in terms], pa.int64()) for kind in (1, 0))],
                names=["term", "toxic", "other"],
            )


def choose_terms(rows: list[tuple[str, int, int]], toxic: int, other: int) -> dict[str, float]:
    """All beginnings with high enough odds; of those that nest one stays, made as long as it loses few texts."""
    odds = {term: math.log((yes + 0.5) / (toxic + 1)) - math.log((no + 0.5) / (other + 1)) for term, yes, no in rows}
    counts = {term: yes for term, yes, _ in rows if odds[term] >= LEAST_ODDS}
    longer: dict[str, list[str]] = {term: [] for term in counts}
    for term in counts:
        for length in range(SHORTEST_TERM, len(term) + 1):
            if term[:length] in longer:
                longer[term[:length]].append(term)
    lexicon: dict[str, float] = {}
    merged: set[str] = set()
    for term in sorted(counts, key=lambda x: (len(x), x)):
        if term in merged:
            continue
        longest = max((x for x in longer[term] if 10 * counts[x] >= 9 * counts[term]), key=lambda x: (len(x), x))
        lexicon[longest] = odds[longest]
        merged.update(longest[:length] for length in range(SHORTEST_TERM, len(longest)))
        merged.update(longer[longest])
    return lexicon


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Learn from the texts of at most ``sample_rows`` labelled ids, chosen by their hash.

    Three quarters of them give the lexicon, the rest the weights.  Rows whose
    id or label is null are left out; an id with several labels takes the
    largest.  Without toxic examples every text gets a low score.
    """
    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .groupBy(F.col(id_column).alias("id")).agg((F.max(label_column) > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = materialize(
        texts.join(F.broadcast(chosen), "id").groupBy("text").agg(F.max("toxic").alias("toxic"))
        .withColumn("part", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)))
    )
    split = {row["toxic"]: row["n"] for row in sample.where("part > 0").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, other = split.get(1, 0), split.get(0, 0)
    share = min(max(toxic / max(1, toxic + other), 1e-9), 1 - 1e-9)
    seen = F.col("toxic") + F.col("other")
    evidence = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (seen * share))
        + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (seen * (1 - share)))).otherwise(0)
    )
    counted = (
        sample.where("part > 0").select("text", "toxic").mapInArrow(_beginnings, "term string, toxic long, other long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    telling = counted.where((F.col("toxic") > 0) & (odds >= LEAST_ODDS) & (evidence >= EVIDENCE)).orderBy("term").collect()
    model = ToxicityModel(choose_terms([tuple(row) for row in telling], toxic, other))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = model.figures(strings(batch.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(figures.tolist(), pa.list_(pa.float64())), batch.column("toxic")], names=["figures", "toxic"])

    held = sample.where("part = 0").select("text", "toxic").mapInArrow(measure, "figures array<double>, toxic int").toPandas()
    if len(held):
        model.fit(np.array(held["figures"].tolist()), held["toxic"].to_numpy(float))
    return model


def toxicity_score(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function: the chance, 0 to 1, that a text is toxic; a null text counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(shared.value.figures(strings(texts))))

    return score
