"""Language identification by mixture inference.

Each language has a distribution over byte n-grams, learned from labelled documents. A document is
taken as a mixture: every word comes from one language, with the likelihood of its n-grams there.
Expectation-maximisation finds the languages' shares of the document; the number of languages is
the one with the best likelihood after a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import rows_with_text, slices

UNKNOWN = "und"
GRAM_BITS = 17
SLICE = 1 << 20
#: ASCII characters other than letters to spaces.
LETTERS = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed byte 4-grams of the lower-cased words, the first gram of each word, and the number
    of words of each text. A word's grams start at the space before it."""
    cleaned = [t.decode().lower().encode().translate(LETTERS) for t in texts]
    codes = np.frombuffer(b" " + b" ".join(cleaned) + b"    ", np.uint8)
    letter = codes != 32
    start = np.flatnonzero(letter[1:] & ~letter[:-1])
    c = codes.astype(np.uint32)
    packed = (c[:-3] << 24) | (c[1:-2] << 16) | (c[2:-1] << 8) | c[3:]
    hashed = (packed * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    used = letter[1:len(hashed) + 1]
    ends = np.cumsum([len(t) + 1 for t in cleaned])
    per_text = np.diff(np.searchsorted(start, ends), prepend=0)
    # The gram that starts at a space belongs to the word after it; spaces before spaces have none.
    first = np.cumsum(used)[start] - 1
    return hashed[used], first, per_text


def learn(docs: DataFrame, label: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their log n-gram distributions, (2^17, languages), from all labelled rows.

    The size depends on the number of languages only. Rows with a null label are not used.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches, SLICE):
            labels = np.array(part["label"].to_pylist(), object)
            texts = np.array(part["text"].to_pylist(), object)
            for name in set(labels.tolist()):
                found = np.bincount(grams(texts[labels == name].tolist())[0],
                                    minlength=1 << GRAM_BITS)
                totals[name] = totals.get(name, 0) + found
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"label": [name] * len(seen), "gram": seen, "n": total[seen]},
                pa.schema([("label", pa.string()), ("gram", pa.int32()), ("n", pa.int64())]))

    rows = (rows_with_text(docs, F.col(label).cast("string").alias("label"))
            .where("label is not null").select("label", "text")
            .mapInArrow(count, "label string, gram int, n long")
            .groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(rows["label"].to_pylist()))
    counts = np.full((1 << GRAM_BITS, len(names)), 0.1)
    if names:
        column = np.searchsorted(names, rows["label"].to_pylist())
        counts[rows["gram"].to_numpy(), column] += rows["n"].to_numpy()
    return names, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def shares(likelihood: np.ndarray, words: np.ndarray, rounds: int = 12,
           ) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages in each document, and its log likelihood, by EM.

    ``likelihood`` has a row of log likelihoods for each language and a column for each word;
    ``words`` is the number of words of each document, at least one.
    """
    top = likelihood.max(axis=0)
    scaled = np.exp(likelihood - top)
    first = np.cumsum(words) - words
    share = np.full((len(likelihood), len(words)), 1 / len(likelihood))
    for _ in range(rounds):
        joint = scaled * np.repeat(share, words, axis=1)
        joint /= np.maximum(joint.sum(axis=0), 1e-30)
        share = np.add.reduceat(joint, first, axis=1) / words
    total = np.maximum((scaled * np.repeat(share, words, axis=1)).sum(axis=0), 1e-30)
    return share, np.add.reduceat(np.log(total) + top, first)


def infer(texts: list[bytes], model: np.ndarray, penalty: float = 6.0) -> np.ndarray:
    """Each text's shares of the languages, of which the fewest that explain it are above 0.

    Languages are added in the order of their shares, as long as the next one raises the log
    likelihood by ``penalty`` and by half the logarithm of the number of words. Up to
    three are tried in any case.
    """
    gram, first, per_text = grams(texts)
    chosen = np.zeros((len(texts), model.shape[1]))
    if not len(first) or not model.shape[1]:
        return chosen
    present = np.flatnonzero(per_text)
    words = per_text[present]
    likelihood = np.ascontiguousarray(np.add.reduceat(model[gram], first).T, np.float64)
    share, _ = shares(likelihood, words)
    top = np.argsort(-share, axis=0, kind="stable")
    likelihood = np.take_along_axis(likelihood, np.repeat(top, words, axis=1), axis=0)
    best = np.full(len(words), -np.inf)
    for size in range(1, len(top) + 1):
        share, score = shares(likelihood[:size], words, rounds=1 if size == 1 else 12)
        score -= (size - 1) * (penalty + 0.5 * np.log(words))
        better = score > best
        best[better] = score[better]
        chosen[present[better]] = 0
        chosen[present[better], top[:size, better]] = share[:, better]
        if size > 2:
            # Only texts that the last language helped get a further one.
            likelihood = likelihood[:, np.repeat(better, words)]
            present, words, best, top = present[better], words[better], best[better], top[:, better]
            if not len(present):
                break
    return chosen


def detect(docs: DataFrame, model: tuple[list[str], np.ndarray], *extra: Column) -> DataFrame:
    """Every row's doc_id, ``extra`` columns, lang_pred (the language with the largest share),
    score (that share) and languages (all shares above 0).

    Text without a letter, empty and null text is ``und`` with score 0.
    """
    rows = rows_with_text(docs, *extra)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in rows.schema.fields if f.name != "text"]
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for part in slices(batches, SLICE):
            texts = part["text"].to_pylist()
            found = infer(texts, table)
            best = found.argmax(axis=1).tolist() if names else [0] * len(texts)
            known = [bool(names) and has_letter(t.decode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part[f.name] for f in kept] + [
                    pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)]),
                    pa.array([min(1.0, float(row[b])) if k else 0.0
                              for row, b, k in zip(found, best, known)]),
                    pa.array([[(names[i], float(row[i])) for i in np.flatnonzero(row)]
                              if k else [] for row, k in zip(found, known)],
                             pa.map_(pa.string(), pa.float64()))],
                [f.name for f in kept] + ["lang_pred", "score", "languages"])

    return rows.mapInArrow(
        predict, f"{out}, lang_pred string, score double, languages map<string, double>")
