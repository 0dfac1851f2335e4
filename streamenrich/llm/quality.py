"""Quality scores from a generalised additive model with pairwise interactions.

Every text is described by a few plain measures. Shallow trees are boosted in turn on one measure
at a time and then on the pairs that explain most of what is left; their sum is a lookup table for
each measure and pair, so scoring adds up table entries.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import rows_with_text, slices

_BYTES = np.arange(256)
#: Upper case, lower case, digits, white space, sentence marks, other ASCII marks, beyond ASCII.
CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122),
    (_BYTES >= 48) & (_BYTES <= 57), np.isin(_BYTES, [9, 10, 11, 12, 13, 32]),
    np.isin(_BYTES, [33, 44, 46, 58, 59, 63]),
    np.isin(_BYTES, list(b"\"#$%&'()*+-/<=>@[\\]^_`{|}~")), _BYTES > 127], axis=1).astype(float)
MEASURES = ("log_bytes", "upper", "lower", "digits", "white", "sentence_marks", "other_marks",
            "beyond_ascii", "word_length", "distinct_words", "top_word", "repeated_words",
            "line_length", "distinct_lines", "compressed", "longest_word")


def measures(text: bytes) -> list[float]:
    """The measures of one text; an empty text has all zeros."""
    if not text:
        return [0.0] * len(MEASURES)
    n = len(text)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASSES / n
    words = text.split() or [b""]
    count = Counter(words)
    lines = text.splitlines() or [b""]
    return [np.log(n), *shares.tolist(), n / len(words), len(count) / len(words),
            max(count.values()) / len(words),
            sum(map(bytes.__eq__, words, words[1:])) / len(words),
            n / len(lines), len(set(lines)) / len(lines), len(zlib.compress(text, 1)) / n,
            float(max(map(len, count)))]


def measure(docs: DataFrame, *extra: Column) -> DataFrame:
    """doc_id, ``extra`` columns and the measures of every row as an array."""
    rows = rows_with_text(docs, *extra)
    kept = [f for f in rows.schema.fields if f.name != "text"]

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part[f.name] for f in kept]
                + [pa.array([measures(t) for t in part["text"].to_pylist()],
                            pa.list_(pa.float64()))], [f.name for f in kept] + ["measures"])

    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(describe, f"{out}, measures array<double>")


@dataclass
class AdditiveModel:
    """Cut points by measure, and lookup tables of one or two measures' bins."""

    base: float
    cuts: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i], "right") for i, c in enumerate(self.cuts)],
                        axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of measures."""
        bins, total = self.bins(x), np.full(len(x), self.base)
        for columns, table in self.tables.items():
            total += table[tuple(bins[:, c] for c in columns)]
        return 1 / (1 + np.exp(-total))


def best_split(gradient: np.ndarray, weight: np.ndarray, shrink: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    left, right = g[:-1] ** 2 / (w[:-1] + shrink), (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + shrink)
    gain = left + right - g[-1] ** 2 / (w[-1] + shrink)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, shrink: float = 5.0) -> np.ndarray:
    """Newton steps, by bin, of a tree with up to three cuts for one measure, or one cut along each
    axis for two."""
    step = np.zeros_like(gradient)
    if gradient.ndim == 2:
        _, a = best_split(gradient.sum(axis=1), weight.sum(axis=1), shrink)
        parts = []
        for rows in (slice(0, a), slice(a, None)):
            _, b = best_split(gradient[rows].sum(axis=0), weight[rows].sum(axis=0), shrink)
            parts += [(rows, slice(0, b)), (rows, slice(b, None))]
    else:
        _, a = best_split(gradient, weight, shrink)
        parts = []
        for low, high in ((0, a), (a, len(gradient))):
            if high - low > 1:
                _, b = best_split(gradient[low:high], weight[low:high], shrink)
                parts += [slice(low, low + b), slice(low + b, high)]
            else:
                parts.append(slice(low, high))
    for part in parts:
        step[part] = gradient[part].sum() / (weight[part].sum() + shrink)
    return step


def fit(x: np.ndarray, y: np.ndarray, bins: int = 48, rounds: int = 150, rate: float = 0.15,
        pairs: int = 8) -> AdditiveModel:
    """Boost the tables of all measures in turn, then those of the ``pairs`` pairs of measures
    with the largest gain on what is left. Without rows of both labels the score is constant."""
    positive = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(positive / (1 - positive)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0)
            for c in x.T] if len(x) else [np.zeros(0)] * len(MEASURES)
    model = AdditiveModel(base, cuts, {})
    if len(np.unique(y)) < 2:
        return model
    binned, total = model.bins(x), np.full(len(x), base)
    sizes = [len(c) + 1 for c in cuts]

    def histograms(columns: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = tuple(sizes[c] for c in columns)
        flat = np.ravel_multi_index(tuple(binned[:, c] for c in columns), shape)
        chance = 1 / (1 + np.exp(-total))
        cells = int(np.prod(shape))
        return (np.bincount(flat, y - chance, cells).reshape(shape),
                np.bincount(flat, chance * (1 - chance), cells).reshape(shape), flat)

    def boost(terms: list[tuple[int, ...]], rounds: int) -> None:
        for _ in range(rounds):
            for columns in terms:
                gradient, weight, flat = histograms(columns)
                step = rate * shallow_tree(gradient, weight)
                model.tables[columns] = model.tables.get(columns, 0) + step
                total[:] += step.ravel()[flat]

    usable = [i for i, s in enumerate(sizes) if s > 1]
    boost([(i,) for i in usable], rounds)

    def gain(columns: tuple[int, ...]) -> float:
        gradient, weight, _ = histograms(columns)
        step = shallow_tree(gradient, weight)
        return float((gradient * step).sum())

    boost(sorted(combinations(usable, 2), key=gain, reverse=True)[:pairs], rounds)
    return model


def fit_on_labels(measured: DataFrame, labels: DataFrame, label: str, most: int = 50_000,
                  ) -> AdditiveModel:
    """Fit on at most ``most`` labelled rows, chosen by a hash of doc_id."""
    labels = labels.select("doc_id", F.col(label).cast("double").alias("label")).where(
        "label is not null")
    rows = (measured.join(labels, "doc_id").select("measures", "label")
            .orderBy(F.xxhash64("doc_id"), "label").limit(most).toArrow())
    x = np.array(rows["measures"].to_pylist(), float).reshape(-1, len(MEASURES))
    return fit(x, rows["label"].to_numpy())


def score(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    """The columns of ``measured`` but the measures, with score: the chance of label 1."""
    kept = [f for f in measured.schema.fields if f.name != "measures"]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch["measures"].to_pylist(), float).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch[f.name] for f in kept]
                                             + [pa.array(model.score(x))],
                                             [f.name for f in kept] + ["score"])

    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return measured.mapInArrow(add, f"{out}, score double")
