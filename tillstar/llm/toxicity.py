"""Toxic words in documents, tagged by a linear-chain conditional random field.

Documents are labelled as wholes. Word forms that stand in many toxic and
hardly any other documents label the tokens; the field learns from these how
word forms and neighbouring tags go together. Its marginal probabilities give
the offending words and, added up, the score of a document.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.training import held_out, labelled_sample
from tillstar.llm.words import spaced_words, utf8_values

#: Words in one column of the arrays that texts are laid out in; longer texts go on in the next column.
CHAIN = 64
#: Lengths in bytes of the word beginnings that are features beside the word.
PREFIXES = (4, 5, 6, 7, 8)
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
SCHEMA = "doc_id long, held_out boolean, score double, predicted int, spans array<struct<start: int, end: int>>"


def word_features(word: bytes) -> list[bytes]:
    return [word + b" ", *(word[:n] for n in PREFIXES if len(word) >= n)]


def marginals(odds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains that lie in the columns of ``odds``.

    ``odds`` weighs tag 1 against tag 0 for each word, ``moves`` the changes
    of tag. Returns the probability of tag 1 for each word and the expected
    count of each change.
    """
    n = len(odds)
    ahead, back = np.empty_like(odds), np.ones_like(odds)
    ahead[0] = odds[0]
    for t in range(1, n):
        ahead[t] = odds[t] * (moves[0, 1] + moves[1, 1] * ahead[t - 1]) / (moves[0, 0] + moves[1, 0] * ahead[t - 1])
    for t in range(n - 2, -1, -1):
        after = odds[t + 1] * back[t + 1]
        back[t] = (moves[1, 0] + moves[1, 1] * after) / (moves[0, 0] + moves[0, 1] * after)
    both = ahead * back
    after = odds[1:] * back[1:]
    changes = np.stack(
        [np.full_like(after, moves[0, 0]), moves[0, 1] * after, moves[1, 0] * ahead[:-1], moves[1, 1] * ahead[:-1] * after]
    )
    return both / (1 + both), (changes / changes.sum(axis=0)).sum(axis=(1, 2)).reshape(2, 2)


def chains(values: np.ndarray, fill: float) -> np.ndarray:
    """A text's values as columns of ``CHAIN`` rows, the last one filled up."""
    whole = np.full(-(-len(values) // CHAIN) * CHAIN, fill, values.dtype)
    whole[: len(values)] = values
    return whole.reshape(-1, CHAIN).T


def text_marginals(odds: np.ndarray, moves: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Probability of tag 1 for each word, forward and backward over whole texts.

    The texts lie in columns of ``odds``. ``last`` is the row of a text's last
    word in the column where it ends, and ``CHAIN`` where the next column goes on
    with it. All columns are first passed as if texts began and ended there.
    Then those that go on start from what their neighbour passes on, until no
    column passes on anything new.
    """

    def ahead_of(columns: np.ndarray, factor: np.ndarray | float) -> np.ndarray:
        part = odds[:, columns]
        out = np.empty_like(part)
        out[0] = part[0] * factor
        for t in range(1, CHAIN):
            out[t] = part[t] * (moves[0, 1] + moves[1, 1] * out[t - 1]) / (moves[0, 0] + moves[1, 0] * out[t - 1])
        return out

    def back_of(columns: np.ndarray, after: np.ndarray | None) -> np.ndarray:
        part, ends = odds[:, columns], last[columns]
        out = np.ones_like(part)
        for t in range(CHAIN - 1, -1, -1):
            if t < CHAIN - 1:
                after = part[t + 1] * out[t + 1]
            if after is not None:
                passed = (moves[1, 0] + moves[1, 1] * after) / (moves[0, 0] + moves[0, 1] * after)
                out[t] = np.where(ends == t, 1.0, passed)
        return out

    every, goes_on = np.arange(odds.shape[1]), last == CHAIN
    ahead, back = ahead_of(every, 1.0), back_of(every, None)
    columns = np.flatnonzero(goes_on) + 1
    while len(columns):
        before = ahead[-1, columns - 1]
        new = ahead_of(columns, (moves[0, 1] + moves[1, 1] * before) / (moves[0, 0] + moves[1, 0] * before))
        moved = columns[np.abs(new[-1] - ahead[-1, columns]) > 1e-12 * new[-1]]
        ahead[:, columns] = new
        columns = moved[goes_on[moved]] + 1
    columns = np.flatnonzero(goes_on)
    while len(columns):
        new = back_of(columns, odds[0, columns + 1] * back[0, columns + 1])
        moved = columns[np.abs(new[0] - back[0, columns]) > 1e-12 * new[0]]
        back[:, columns] = new
        columns = moved[(moved > 0) & goes_on[moved - 1]] - 1
    both = ahead * back
    return both / (1 + both)


@dataclass
class ToxicityModel:
    """Weights of the field and of the logistic score over its marginals."""

    weights: dict[bytes, float] = field(default_factory=dict)
    bias: float = -8.0
    moves: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    #: Constant, weight of the surest word's log odds, weights of the logs of the expected count and of the text's length.
    score: np.ndarray = field(default_factory=lambda: np.zeros(4))
    known: dict[bytes, float] = field(default_factory=dict)

    def word_odds(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > 500_000:
            known.clear()
        out = list(map(known.get, words))
        if None in out:
            for i, value in enumerate(out):
                if value is None:
                    word = words[i]
                    total = self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))
                    out[i] = known[word] = float(np.exp(min(max(total, -25.0), 25.0)))
        return np.array(out)

    def tag(self, texts: list[bytes]) -> list[np.ndarray]:
        """For each text the probability that each of its words is toxic."""
        odds = [self.word_odds(spaced_words(text).split()) for text in texts]
        columns = [chains(o, 1e-9) for o in odds]
        if not columns:
            return []
        last = np.full(sum(c.shape[1] for c in columns), CHAIN)
        filled = [(c.shape[1], len(o)) for c, o in zip(columns, odds) if len(o)]
        last[np.cumsum([width for width, _ in filled], dtype=int) - 1] = [(n - 1) % CHAIN for _, n in filled]
        toxic = text_marginals(np.concatenate(columns, axis=1), self.moves, last)
        ends = np.cumsum([c.shape[1] for c in columns])[:-1]
        return [part.T.ravel()[: len(o)] for part, o in zip(np.split(toxic, ends, axis=1), odds)]

    def summary(self, toxic: np.ndarray) -> tuple[float, float, float, float]:
        if not len(toxic):
            return 1.0, -12.0, 0.0, 0.0
        top = min(max(float(toxic.max()), 6e-6), 1 - 6e-6)
        return 1.0, float(np.log(top / (1 - top))), float(np.log1p(toxic.sum())), float(np.log1p(len(toxic)))

    def scores(self, tagged: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.array([self.summary(t) for t in tagged]).reshape(-1, 4) @ self.score))


def _telling(
    rows: Iterable[tuple[set[bytes], int]], least: int = 4, ratio: float = 12.0
) -> tuple[set[int], set[int]]:
    """Features in at least ``least`` documents, and those that tell toxic ones.

    The latter are ``ratio`` times rarer in others, and stand in more toxic
    documents than chance would give even one of all these features. Features
    are given by their ``hash``, as most stand in one document only and need not
    be held.
    """
    found: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    for features, label in rows:
        found[label].append(np.fromiter(map(hash, features), np.int64, len(features)))
    n = [len(of_label) for of_label in found]
    keys, label_of = np.concatenate(found[0] + found[1]), np.repeat([0, 1], [sum(map(len, f)) for f in found])
    keys, place = np.unique(keys, return_inverse=True)
    clean, toxic = (np.bincount(place[label_of == i], minlength=len(keys)) for i in (0, 1))
    common = clean + toxic >= least
    share, by_chance = toxic / np.maximum(clean + toxic, 1), n[1] / sum(n)
    # Chernoff's bound for so many of a feature's documents being toxic.
    rare = clean * np.log(np.maximum(1 - share, 1e-300) / (1 - by_chance)) + toxic * np.log(np.maximum(share, 1e-300) / by_chance)
    tells = common & (toxic / n[1] >= ratio * (clean + 0.5) / n[0]) & (rare >= np.log(max(1, common.sum())))
    return set(keys[common].tolist()), set(keys[tells].tolist())


def fit(
    texts: list[bytes], labels: list[int], *, toxic_share: float | None = None, steps: int = 60, clean_chains: int = 8_000
) -> ToxicityModel:
    """Learn from whole texts that are toxic (1) or not (0).

    The field's weights are learned from stretches of ``CHAIN`` words: all that
    hold a labelled word, and about ``clean_chains`` evenly spaced others.

    ``toxic_share`` is the share of toxic texts where the sample comes from,
    if the sample has another; the scores then allow for it.

    Without texts of both kinds every score is the share of toxic ones, or a
    half without any text.
    """
    model = ToxicityModel()
    if len(set(labels)) < 2:
        share = min(max(sum(labels) / len(labels), 0.01), 0.99) if labels else 0.5
        model.score = np.array([np.log(share / (1 - share)), 0.0, 0.0, 0.0])
        return model
    # Texts as word numbers: each distinct word is held once.
    number: dict[bytes, int] = {}
    numbered = [
        np.array([number.setdefault(word, len(number)) for word in spaced_words(text).split()], np.int32) for text in texts
    ]
    vocabulary = list(number)
    common, telling = _telling(
        ({f for i in np.unique(of_text) for f in word_features(vocabulary[i])}, y) for of_text, y in zip(numbered, labels)
    )

    # Chains of word numbers: all with a labelled word, and so many without.
    marked = np.array([not telling.isdisjoint(map(hash, word_features(word))) for word in vocabulary] + [False])
    columns = [chains(of_text, len(vocabulary)) for of_text in numbered if len(of_text)]
    toxic = np.repeat([y for of_text, y in zip(numbered, labels) if len(of_text)], [c.shape[1] for c in columns]).astype(bool)
    ids = np.concatenate(columns, axis=1)
    tags = marked[ids] & toxic
    holds = tags.any(axis=0)
    rest = np.flatnonzero(~holds)
    chosen = np.concatenate((np.flatnonzero(holds), rest[:: max(1, len(rest) // clean_chains)]))
    ids, tags = ids[:, chosen], tags[:, chosen]

    used = np.unique(ids)
    names: dict[bytes, int] = {}
    place = np.zeros(len(vocabulary) + 1, np.int64)
    place[used] = np.arange(len(used))
    flat = array("q")
    for i in used[used < len(vocabulary)]:
        for f in word_features(vocabulary[i]):
            if hash(f) in common:
                flat.extend((place[i], names.setdefault(f, len(names))))
    pairs = np.array(flat, np.int64).reshape(-1, 2)
    ids = place[ids]
    real = used[ids] < len(vocabulary)
    observed = np.array(
        [[np.sum((tags[:-1] == a) & (tags[1:] == b)) for b in (False, True)] for a in (False, True)], float
    )

    # Gradient ascent with steps scaled by each weight's past gradients.
    theta = np.zeros(len(names) + 5)
    theta[len(names)] = -4.0
    square = np.full_like(theta, 1e-2)
    for _ in range(steps):
        weights, bias, log_moves = theta[: len(names)], theta[len(names)], theta[len(names) + 1 :]
        moves = np.exp(log_moves.reshape(2, 2))
        of_word = np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(used)) + bias
        p, expected = marginals(np.where(real, np.exp(np.clip(of_word, -25, 25))[ids], 1e-9), moves)
        off = np.where(real, tags - p, 0.0)
        by_word = np.bincount(ids.ravel(), off.ravel(), len(used))
        slope = np.concatenate(
            (np.bincount(pairs[:, 1], by_word[pairs[:, 0]], len(names)), [off.sum()], (observed - expected).ravel())
        )
        slope -= 0.1 * theta
        square += slope**2
        theta += 1.0 * slope / np.sqrt(square)
    model.weights = {f: float(theta[i]) for f, i in names.items() if abs(theta[i]) > 1e-3}
    model.bias, model.moves = float(theta[len(names)]), np.exp(theta[len(names) + 1 :].reshape(2, 2))

    parts = (texts[start : start + 200] for start in range(0, len(texts), 200))
    x, y = np.array([model.summary(t) for part in parts for t in model.tag(part)]), np.array(labels, float)
    share = y.mean() if toxic_share is None else toxic_share
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    for _ in range(30):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ model.score, -30, 30)))
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(4)
        model.score = model.score + np.linalg.solve(bend, x.T @ (weight * (y - p)) - 1e-2 * model.score)
    model.known.clear()
    return model


def train(documents: DataFrame, labels: DataFrame, *, folds: int = 5, fold: int = 0, per_class: int = 1500) -> ToxicityModel:
    """Fit on up to ``per_class`` documents for each value of ``labels.toxic``."""
    sample = labelled_sample(documents, labels, "toxic", folds=folds, fold=fold, per_class=per_class)
    rows = sample.orderBy(F.xxhash64("text"), "label").collect()
    share = labels.where(~held_out(F.col("doc_id"), folds, fold) & F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
    texts = [row["text"].encode("utf-8", "replace") for row in rows]
    return fit(texts, [row["label"] for row in rows], toxic_share=share)


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, folds: int = 5, fold: int = 0) -> DataFrame:
    """Toxicity of each document row: score, prediction and offending characters.

    ``documents`` has ``doc_id`` and ``text``. ``held_out`` tells whether the
    model was kept from the document's label. ``spans`` are the places, in
    characters from 0, of words that are more likely toxic than not. Null and
    empty texts get a score and no spans; repeated rows each get a row; null
    ids are kept and other columns ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                texts = utf8_values(batch["text"])
                tagged = model.tag(texts)
                scores = model.scores(tagged)
                spans = [_spans(text, toxic > 0.5) for text, toxic in zip(texts, tagged)]
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        batch["held_out"],
                        pa.array(scores),
                        pa.array((scores >= 0.5).astype(np.int32)),
                        pa.array(spans, kind),
                    ],
                    ["doc_id", "held_out", "score", "predicted", "spans"],
                )

    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id"), folds, fold).alias("held_out"), "text"
    )
    return rows.mapInArrow(scored, SCHEMA)


def _spans(text: bytes, toxic: np.ndarray) -> list[dict[str, int]]:
    if not toxic.any():
        return []
    places = [match.span() for match in WORD.finditer(text.decode("utf-8", "replace"))]
    return [{"start": places[i][0], "end": places[i][1]} for i in np.flatnonzero(toxic)]


def drop_toxic(documents: DataFrame, labels: DataFrame, *, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    model = train(documents, labels)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                yield batch.filter(pa.array(model.scores(model.tag(utf8_values(batch["text"]))) < limit))

    return documents.mapInArrow(kept, documents.schema)
