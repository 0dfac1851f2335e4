"""Toxicity scores of texts whose insults may be disguised.

Words that hide letters behind digits or signs, stretch them or space them out are restored first:
each character opens a few readings, and the Viterbi algorithm finds the likeliest path through
this lattice under a character language model of the corpus. Where letters are spaced out, a second
pass tells from word frequencies which spaces are edges of words. A lexicon of words and word
beginnings, learned from labelled documents, then scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from .text import rows_with_text, slices

#: Letters that a digit or sign may stand for.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
            "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
WORD = re.compile(r"[^\W\d_]+")
_SIGNS = re.escape("".join(READINGS))
_ONE = rf"(?:[^\W\d_]|[{_SIGNS}])"
#: In a token: letters and signs together; three equal letters; or four single characters with the
#: same separator between them. The first two start where no such character is before them, which
#: keeps the search linear in long tokens.
DISGUISED = re.compile(
    rf"(?<!{_ONE})(?:[^\W\d_]+[{_SIGNS}]|[{_SIGNS}]+[^\W\d_]){_ONE}*"
    rf"|(?<![^\W\d_])[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*"
    rf"|(?<![^\W_]){_ONE}([.\-_*]){_ONE}(?:\2{_ONE}){{2,}}(?![^\W_])")
#: What every disguised token has; quick to look for.
SUSPECT = re.compile(rf"[{_SIGNS}.\-_*][^\W_]|[^\W\d_][{_SIGNS}]|([^\W\d_])\1\1")
#: Four or more single characters with a space between them.
SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
#: What every such text has within it; quick to look for.
SINGLES = re.compile(r" \S \S ")
SEPARATORS = str.maketrans("", "", " .-_*")
PAIR = re.compile(r"(.)\1")
TRIPLE = re.compile(r"(.)\1\1")
#: Longer tokens are read anew each time.
LONGEST = 40
#: The language model's symbols: 0 for a word's edge, 1-26 for a-z, the others share 27-63.
SYMBOLS = 64
SHORTEST_START, LONGEST_START = 4, 9
#: Words told apart in spaced-out text have at most so many letters.
LONGEST_WORD = 24


def symbol(character: str) -> int:
    return int(SYMBOL[min(ord(character), len(SYMBOL) - 1)])


_CODES = np.arange(1 << 16)
SYMBOL = np.where((_CODES >= 97) & (_CODES <= 122), _CODES - 96,
                  np.where(_CODES >= 0xC0, 27 + _CODES % 37, 0)).astype(np.int32)


def symbols(text: str) -> np.ndarray:
    """The text as symbols, with all but letters as edges."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    return SYMBOL[np.minimum(codes, len(SYMBOL) - 1)]


def survey(docs: DataFrame) -> DataFrame:
    """Counts over all texts, as (gram, text, n): how often three symbols follow each other, and in how
    many documents each lower-cased word and each spaced-out text stands. A word counts once for each
    different token of a document that has it."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(SYMBOLS ** 3, np.int64), Counter()
        for part in slices(batches, 1 << 20):
            texts = [t.decode().lower() for t in part["text"].to_pylist()]
            s = symbols(" " + " ".join(texts) + " ")
            total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:],
                                 minlength=len(total))
            for text in texts:
                seen.update({*text.split(), *spaced_out(text)})
            if len(seen) > 500_000:
                yield emptied(seen)
        yield emptied(seen)
        grams = np.flatnonzero(total)
        yield table(grams, None, total[grams])

    def emptied(seen: Counter[str]) -> pa.RecordBatch:
        found: Counter[str] = Counter()
        for token, n in seen.items():
            for word in [token] if " " in token or token.isalpha() else WORD.findall(token):
                found[word] += n
        seen.clear()
        return table(None, found.keys(), found.values())

    def table(grams: Iterable | None, texts: Iterable | None, n: Iterable) -> pa.RecordBatch:
        n = pa.array(n, pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(n), pa.int64()) if grams is None else pa.array(grams, pa.int64()),
             pa.nulls(len(n), pa.string()) if texts is None else pa.array(texts, pa.string()), n],
            ["gram", "text", "n"])

    return materialize(rows_with_text(docs).select("text").mapInArrow(
        count, "gram long, text string, n long"), "survey")


def spaced_out(text: str) -> list[str]:
    """Texts of four or more single characters with a space between them."""
    return SPACED.findall(text) if SINGLES.search(text) else []


def learn_letters(counted: DataFrame) -> np.ndarray:
    """log P(symbol | two symbols before) from a ``survey``, a table of 64^3 entries."""
    rows = counted.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SYMBOLS ** 3)
    counts[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    shorter = counts.sum(axis=0) + 0.1
    shorter /= shorter.sum(axis=1, keepdims=True)
    return np.log((counts + 5 * shorter) / (counts.sum(axis=2, keepdims=True) + 5))


def readings(run: str, last: bool, pairs: bool) -> list[str]:
    """What a run of one character may stand for: one or two letters, for a sign each that it
    resembles. With ``pairs`` two characters are two letters. Exclamation marks at the end may be
    just that."""
    fewest = 2 if pairs and len(run) == 2 else 1
    found = [letter * k for letter in READINGS.get(run[0], run[0])
             for k in range(fewest, min(len(run), 2) + 1)]
    return [*found, ""] if last and run[0] == "!" else found


def restore(word: str, letters: list, pairs: bool = False) -> str:
    """The likeliest plain word behind a disguised one, by Viterbi decoding."""
    runs = [m[0] for m in re.finditer(r"(.)\1*", word.lower().translate(SEPARATORS))]
    # Each path is linked to the one it goes on from, so a long word takes no longer per character.
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for i, run in enumerate(runs):
        reached: dict[tuple[int, int], tuple[float, tuple]] = {}
        options = readings(run, i == len(runs) - 1, pairs)
        for (a, b), (score, path) in paths.items():
            for option in options:
                x, y, value = a, b, score
                for character in option:
                    s = symbol(character)
                    x, y, value = y, s, value + letters[x][y][s]
                if value > reached.get((x, y), (-math.inf,))[0]:
                    reached[x, y] = value, (path, option)
        paths = reached
    _, path = max(((score + letters[a][b][0], path) for (a, b), (score, path) in paths.items()),
                  key=lambda x: x[0])
    found = []
    while path:
        path, option = path
        found.append(option)
    return "".join(reversed(found))


def split_words(text: str, costs: dict[str, float], longest: int = LONGEST_WORD) -> list[str]:
    """The likeliest words in a text without spaces. ``costs`` has the negative log chance of known
    words; unknown ones cost as much as the rarest, and more with each letter."""
    unknown = max(costs.values(), default=0.0)
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        best.append(min((best[start][0] + costs.get(text[start:end], unknown + 2.3 * (end - start)), start)
                        for start in range(max(0, end - longest), end)))
    words, end = [], len(text)
    while end:
        start = best[end][1]
        words.append(text[start:end])
        end = start
    return words[::-1]


class Readings(dict):
    """Lower-cased words of a token (text between white space), with the plain word behind a
    disguised one; remembered for up to ``limit`` tokens. With ``costs`` (see ``split_words``) several
    words may be spaced out together."""

    def __init__(self, letters: np.ndarray, costs: dict[str, float] | None = None, limit: int = 300_000):
        super().__init__()
        # Single entries are read faster from lists than from arrays.
        self.letters, self.costs, self.limit = letters.tolist(), costs, limit

    def read(self, token: str) -> tuple:
        if " " in token:
            return tuple(word for pairs in (False, True)
                         for word in split_words(restore(token, self.letters, pairs), self.costs))
        if token.isalpha() and not TRIPLE.search(token):
            return (token,)
        found = WORD.findall(token)
        if SUSPECT.search(token):
            for m in DISGUISED.finditer(token):
                found.append(restore(m[0], self.letters))
                # A pair may be stretched or not, which the letters around it seldom tell.
                if PAIR.search(m[0].translate(SEPARATORS)):
                    found.append(restore(m[0], self.letters, pairs=True))
        return tuple(found)

    def __missing__(self, token: str) -> tuple:
        found = self.read(token)
        if len(token) <= LONGEST:
            if len(self) >= self.limit:
                self.clear()
            self[token] = found
        return found

    def of(self, text: str) -> set:
        """What ``read`` gives for all tokens of a text, and for words spaced out over tokens."""
        text = text.lower()
        found: set = set()
        spaced = [run if self.costs else run.replace(" ", "") for run in spaced_out(text)]
        for part in map(self.__getitem__, {*text.split(), *spaced}):
            if part:
                found.update(part)
        return found


class Weights(Readings):
    """Words of a token that the lexicon gives a weight, with it."""

    def __init__(self, letters: np.ndarray, lexicon: dict[str, float], costs: dict[str, float] | None = None):
        super().__init__(letters, costs)
        self.lexicon, self.starts = lexicon, starts(lexicon)

    def read(self, token: str) -> tuple:
        return tuple((w, x) for w in super().read(token)
                     if (w + " ")[:SHORTEST_START] in self.starts and (x := weight(w, self.lexicon)))


def terms(words: Iterable[str]) -> set[str]:
    """Whole words, marked by a final space, and word beginnings of 4 to 9 characters."""
    found = set()
    for word in words:
        found.add(word + " ")
        found.update(word[:n] for n in range(SHORTEST_START, min(len(word), LONGEST_START) + 1))
    return found


def starts(among: Iterable[str]) -> set[str]:
    """First characters of terms. A word with none of them has none of the terms, as most words do."""
    return {term[:SHORTEST_START] for term in among}


def weight(word: str, lexicon: dict[str, float]) -> float:
    """The weight of a word's best term, 0 without one."""
    best = lexicon.get(word + " ", 0.0)
    for n in range(SHORTEST_START, min(len(word), LONGEST_START) + 1):
        best = max(best, lexicon.get(word[:n], 0.0))
    return best


def evidence(weights: list[float]) -> tuple[float, float]:
    """The largest weight, and the logarithm of 1 and the sum of all."""
    return (max(weights), math.log1p(sum(weights))) if weights else (0.0, 0.0)


class Terms(dict):
    """Terms of a word, or those among some terms; remembered for up to ``limit`` words."""

    def __init__(self, among: set[str] | None = None, limit: int = 300_000):
        super().__init__()
        self.among, self.limit = among, limit
        self.starts = starts(among or ())

    def __missing__(self, word: str) -> tuple:
        if len(self) >= self.limit:
            self.clear()
        if self.among is None:
            value = tuple(terms([word]))
        elif (word + " ")[:SHORTEST_START] in self.starts:
            value = tuple(terms([word]) & self.among)
        else:
            value = ()
        self[word] = value
        return value


def labelled_words(docs: DataFrame, labels: DataFrame, label: str, letters: np.ndarray) -> DataFrame:
    """(toxic, half, words) of every labelled document."""
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"),
                           (F.col(label).cast("int") == 1).alias("toxic")).where("toxic is not null")
    # An id and a flag take about a hundredth of a text, so the texts stay where they are.
    rows = rows_with_text(docs).join(F.broadcast(labels), "doc_id")
    shared = docs.sparkSession.sparkContext.broadcast(letters)

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readings = Readings(shared.value)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part["toxic"], part["half"],
                 pa.array([list(readings.of(t.decode())) for t in part["text"].to_pylist()],
                          pa.list_(pa.string()))],
                ["toxic", "half", "words"])

    # Copies of a text fall into the same half, so they cannot confirm each other.
    return materialize(rows.select("toxic", F.pmod(F.xxhash64(F.substring("text", 1, 200)), F.lit(2))
                                   .cast("int").alias("half"), "text").mapInArrow(
        split, "toxic boolean, half int, words array<string>"), "words")


def count_terms(words: DataFrame, among: set[str] | None = None) -> DataFrame:
    """(term, n): documents with each term, or with each of some terms."""
    shared = words.sparkSession.sparkContext.broadcast(among)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of, seen = Terms(shared.value), Counter()
        for batch in batches:
            for found in batch["words"].to_pylist():
                seen.update(set().union(*map(terms_of.__getitem__, found)))
            if len(seen) > 500_000:
                yield emptied(seen)
        yield emptied(seen)

    def emptied(seen: Counter[str]) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()),
                                            pa.array(seen.values(), pa.int64())], ["term", "n"])
        seen.clear()
        return batch

    return words.select("words").mapInArrow(count, "term string, n long").groupBy("term").agg(
        F.sum("n").alias("n"))


def learn_lexicons(words: DataFrame, least: int = 5, ratio: float = 10.0,
                   ) -> tuple[dict[str, float], dict[str, float]]:
    """Log odds of the terms that mark toxic documents, from half 0 of the documents and from all.

    A term needs ``least`` toxic documents, and to be ``ratio`` times as common there.
    """
    sizes = {r.toxic: (r.first, r.n) for r in words.groupBy("toxic").agg(
        F.count_if(F.col("half") == 0).alias("first"), F.count("*").alias("n")).collect()}
    marked = [count_terms(words.where(f"toxic and half = {half}")) for half in (0, 1)]
    both = marked[0].withColumn("first", F.col("n")).unionByName(marked[1].withColumn("first", F.lit(0)))
    found = {r.term: (r.first, r.n) for r in both.groupBy("term").agg(
        F.sum("first").alias("first"), F.sum("n").alias("n")).where(F.col("n") >= least).collect()}

    def telling(part: int, usual: Counter[str]) -> dict[str, float]:
        toxic, clean = (sizes.get(x, (0, 0))[part] + 1 for x in (True, False))
        odds = {t: math.log((n[part] / toxic) / ((usual[t] + 0.5) / clean))
                for t, n in found.items() if n[part] >= least}
        return {t: x for t, x in odds.items() if x > math.log(ratio)}

    def usual(half: int, among: set[str]) -> Counter[str]:
        rows = count_terms(words.where(f"not toxic and half = {half}"), among).collect()
        return Counter({r.term: r.n for r in rows})

    first = usual(0, set(found))
    # Terms that half of the clean documents have too often are out; the other half can't change that.
    return telling(0, first), telling(1, first + usual(1, set(telling(1, first))))


def logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 0.1, rounds: int = 30,
             ) -> np.ndarray:
    """Coefficients of a logistic regression with an intercept, by Newton's method; ``n`` is how
    often each row counts."""
    x = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (n * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        beta += np.linalg.solve(hessian, x.T @ (n * (y - p)) - ridge * beta)
    return beta


def calibrate(words: DataFrame, lexicon: dict[str, float]) -> np.ndarray:
    """Weights of the two kinds of evidence, from all documents of half 1.

    Evidence is rounded to hundredths, so that Spark can count equal documents and the fit takes a
    table of bounded size.
    """
    shared = words.sparkSession.sparkContext.broadcast(lexicon)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = starts(shared.value)
        for batch in batches:
            found = [evidence([x for w in words if (w + " ")[:SHORTEST_START] in first
                               and (x := weight(w, shared.value))])
                     for words in batch["words"].to_pylist()]
            most, total = np.array(found, float).reshape(-1, 2).round(2).T
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(most), pa.array(total)],
                                             ["toxic", "most", "total"])

    rows = words.where("half = 1").select("toxic", "words").mapInArrow(
        weigh, "toxic boolean, most double, total double").groupBy("toxic", "most", "total").count()
    table = np.array([(r.most, r.total, r.toxic, r["count"]) for r in rows.collect()], float).reshape(-1, 4)
    return logistic(table[:, :2], table[:, 2], table[:, 3])


def word_costs(counted: DataFrame, letters: np.ndarray, least: int = 3) -> dict[str, float]:
    """Negative log chance of the words that at least ``least`` documents of a ``survey`` have.

    Only words that some spaced-out text may hold are kept, which changes no split. The empty word
    has the cost of the rarest.
    """
    texts = counted.where("text is not null")
    spaced = F.col("text").contains(" ")
    words = texts.where(~spaced).groupBy("text").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    total = words.agg(F.sum("n")).first()[0]
    if not total:
        return {}
    shared = counted.sparkSession.sparkContext.broadcast(letters)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, table = set(), shared.value.tolist()
        for batch in batches:
            for text in batch["text"].to_pylist():
                for plain in {restore(text, table, pairs) for pairs in (False, True)}:
                    for start in range(len(plain)):
                        found.update(plain[start:stop] for stop in range(
                            start + 1, min(start + LONGEST_WORD, len(plain)) + 1))
                        if len(found) > 100_000:
                            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["text"])
                            found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["text"])

    held = texts.where(spaced).select("text").distinct().mapInArrow(pieces, "text string").distinct()
    costs = {r.text: math.log(total / r.n) for r in words.join(held, "text").collect()}
    return costs | {"": math.log(total / least)}


class Model:
    """Letters, lexicon, costs of words and the weights of the two kinds of evidence."""

    def __init__(self, letters: np.ndarray, lexicon: dict[str, float], beta: np.ndarray,
                 costs: dict[str, float] | None = None):
        self.letters, self.lexicon, self.beta, self.costs = letters, lexicon, beta, costs

    def score(self, found: set[tuple[str, float]]) -> float:
        value = float(self.beta @ (1.0, *evidence([x for _, x in found])))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, value))))


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Model:
    """Letters and words from all texts, the lexicon and its calibration from all labelled ones.

    The calibration fits on one half with the lexicon of the other; the final lexicon uses both.
    """
    counted = survey(docs)
    letters = learn_letters(counted)
    words = labelled_words(docs, labels, label, letters)
    half, lexicon = learn_lexicons(words)
    return Model(letters, lexicon, calibrate(words, half), word_costs(counted, letters))


def detect(docs: DataFrame, model: Model, *extra: Column) -> DataFrame:
    """doc_id, ``extra`` columns and score, the chance that the text is toxic, of every row.

    An empty or null text has the score of a text without evidence.
    """
    rows = rows_with_text(docs, *extra)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in rows.schema.fields if f.name != "text"]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        weights = Weights(m.letters, m.lexicon, m.costs)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part[f.name] for f in kept]
                + [pa.array([m.score(weights.of(t.decode()))
                             for t in part["text"].to_pylist()], pa.float64())],
                [f.name for f in kept] + ["score"])

    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(predict, f"{out}, score double")
