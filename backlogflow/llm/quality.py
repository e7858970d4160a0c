"""A quality score for documents by co-training two classifiers that see different things.

One classifier sees the text, the other only what is known about the document:
its language, source, length and layout.  In each round each of them labels the
unlabelled documents it is surest about, and both learn from these too.  At the
end their calibrated outputs are combined into one score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlogflow.llm.words import distinct, slices, split_words, strings, text_bytes
from backlogflow.session import materialize

SAMPLE_ROWS = 12_000
ROUNDS = 4
TAKEN_PER_ROUND = 0.1
HASHED = 16

_CLASSES = np.full(256, 6, np.uint8)
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58], _CLASSES[[32, 9, 10, 11, 12, 13]] = 0, 1, 2, 3
_CLASSES[[ord(c) for c in ".,;:'?-"]], _CLASSES[128:] = 4, 5


def text_figures(texts: pa.Array) -> np.ndarray:
    """Per text: shares of character classes, word length, repeated and distinct words."""
    result = np.zeros((len(texts), 12))
    for begin, end in slices(texts):
        data, offsets = text_bytes(texts[begin:end])
        size = np.maximum(np.diff(offsets), 1)
        classes, rows = _CLASSES[data], result[begin:end]
        for kind in range(7):
            sums = np.concatenate([[0], np.cumsum(classes == kind)])
            rows[:, kind] = (sums[offsets[1:]] - sums[offsets[:-1]]) / size
        words = split_words(data, offsets)
        count = np.diff(words.first)
        again = np.concatenate([[0], np.cumsum(np.append(False, words.hashes[1:] == words.hashes[:-1]))])[: len(words.hashes) + 1]
        rows[:, 7] = (again[words.first[1:]] - again[words.first[:-1]]) / np.maximum(count, 1)
        rows[:, 8] = np.diff(distinct(words.hashes, words.first)[1]) / np.maximum(count, 1)
        rows[:, 9] = size / np.maximum(count, 1) / 10
        rows[:, 10] = np.log1p(count) / 10
        rows[:, 11] = count == 0
    return result


def metadata_figures(described: pa.Array) -> np.ndarray:
    """Per document: its logarithmic length and lines, and hashed language and source."""
    result = np.zeros((len(described), 4 + 2 * HASHED))
    chars, lines = (described.field(name).fill_null(0).to_numpy(zero_copy_only=False).astype(float) for name in ("chars", "lines"))
    result[:, 0], result[:, 1] = np.log1p(chars) / 10, np.log1p(lines) / 5
    result[:, 2], result[:, 3] = result[:, 0] ** 2, np.log1p(chars / (1 + lines)) / 10
    for place, name in enumerate(("lang", "source")):
        values = described.field(name).dictionary_encode()
        slot = np.array([xxhash.xxh32_intdigest(value or "") % HASHED for value in values.dictionary.to_pylist()] + [0])
        codes = values.indices.fill_null(len(slot) - 1).to_numpy(zero_copy_only=False)
        result[np.arange(len(result)), 4 + place * HASHED + slot[codes]] = 1
    return result


class Logistic:
    """Logistic regression on standardised figures, fitted by Newton's steps."""

    def fit(self, figures: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Logistic:
        self.centre, self.scale = figures.mean(axis=0), figures.std(axis=0) + 1e-6
        rows = self._rows(figures)
        self.weights = np.zeros(rows.shape[1])
        penalty = np.eye(rows.shape[1])
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))
            slope = rows.T @ (weight * (target - chance)) - penalty @ self.weights
            change = np.linalg.solve((rows * (weight * chance * (1 - chance))[:, None]).T @ rows + penalty, slope)
            self.weights = self.weights + change / max(1.0, np.abs(change).max() / 4)
            if np.abs(change).max() < 1e-5:
                break
        return self

    def _rows(self, figures: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(figures)), np.clip((figures - self.centre) / self.scale, -8, 8)])

    def odds(self, figures: np.ndarray) -> np.ndarray:
        return np.clip(self._rows(figures) @ self.weights, -30, 30)


class CoTrained:
    """The two classifiers and the model that joins their log odds."""

    def __init__(self, views: tuple[np.ndarray, np.ndarray], label: np.ndarray):
        """``label`` is 1 or 0, or -1 where unknown; every fourth labelled row is kept for calibration."""
        known = np.flatnonzero(label >= 0)
        held, taught = known[::4], np.setdiff1d(known, known[::4])
        unknown = np.flatnonzero(label < 0)
        labels = [label.astype(float), label.astype(float)]
        weights = [np.isin(np.arange(len(label)), taught).astype(float) for _ in views]
        for turn in range(ROUNDS + 1):
            self.models = [Logistic().fit(view[w > 0], y[w > 0], w[w > 0]) for view, y, w in zip(views, labels, weights)]
            if turn == ROUNDS or not len(unknown):
                break
            for teacher, learner in ((0, 1), (1, 0)):
                odds = self.models[teacher].odds(views[teacher][unknown])
                surest = np.argsort(-np.abs(odds), kind="stable")[: int(TAKEN_PER_ROUND * (turn + 1) * len(unknown))]
                surest = surest[np.abs(odds[surest]) > np.log(9)]
                labels[learner][unknown[surest]] = odds[surest] > 0
                weights[learner][unknown[surest]] = 0.3
        joined = np.column_stack([model.odds(view[held]) for model, view in zip(self.models, views)])
        self.joint = Logistic().fit(joined, label[held].astype(float), np.ones(len(held)))

    def scores(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        joined = np.column_stack([model.odds(view) for model, view in zip(self.models, views)])
        return 1 / (1 + np.exp(-self.joint.odds(joined)))


def _description(text: str, lang: str, source: str) -> Column:
    lines = F.length(text) - F.length(F.translate(text, "\n", ""))
    return F.struct(F.length(text).alias("chars"), lines.alias("lines"), F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source"))


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    lang_column: str = "lang", source_column: str = "source", sample_rows: int = SAMPLE_ROWS,
) -> CoTrained | None:
    """Co-train on at most ``sample_rows`` labelled and as many unlabelled documents, chosen by the hash of their id.

    With fewer than two labelled documents there is nothing to learn and no model.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("id"))
    known = known.agg((F.min(label_column) > 0).cast("int").alias("label"))
    order = [F.xxhash64("id"), "id"]
    some = materialize(known.orderBy(*order).limit(sample_rows))
    ids = docs.select(F.col(id_column).alias("id")).where("id is not null").distinct()
    others = materialize(ids.join(known, "id", "left_anti").orderBy(*order).limit(sample_rows).withColumn("label", F.lit(-1)))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), _description(text_column, lang_column, source_column).alias("about"))

    @F.arrow_udf("struct<text: array<double>, about: array<double>>")
    def measure(texts: pa.Array, about: pa.Array) -> pa.Array:
        views = [text_figures(strings(texts)), metadata_figures(about)]
        return pa.StructArray.from_arrays([pa.array(view.tolist(), pa.list_(pa.float64())) for view in views], ["text", "about"])

    sample = rows.join(F.broadcast(some.unionByName(others)), "id").select("id", "label", measure("text", "about").alias("views"))
    table = sample.select("id", "label", "views.*").toPandas().sort_values(["id", "label"], key=lambda x: x.map(lambda v: xxhash.xxh64_intdigest(str(v))))
    views = tuple(np.array(table[name].tolist()).reshape(len(table), width) for name, width in (("text", 12), ("about", 4 + 2 * HASHED)))
    if (table["label"] >= 0).sum() < 2:
        return None
    return CoTrained(views, table["label"].to_numpy())


def quality_score(model: CoTrained | None, text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> Column:
    """The chance, 0 to 1, that a document is of good quality; null texts count as empty, null language or source as its own value.

    Without a model every document scores one half.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array, about: pa.Array) -> pa.Array:
        return pa.array(model.scores((text_figures(strings(texts)), metadata_figures(about))))

    return score(F.col(text_column), _description(text_column, lang_column, source_column))
