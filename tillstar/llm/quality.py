"""Text quality by a generalised additive model with pairwise interactions.

Counts of characters, words and lines describe a text. For each of them a
lookup table over its bins is learned by boosting shallow trees in turn, one
for each feature in a round; tables for pairs of features then learn what is
left. A score adds up the table entries of a text's bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.training import held_out, labelled_sample
from tillstar.llm.words import utf8_values

FEATURES = (
    "log_bytes", "upper", "digits", "spaces", "non_ascii", "commas_stops", "other_marks", "commonest_mark",
    "word_length", "distinct_words", "long_words", "words_per_line", "distinct_lines", "lines_ending_in_stop", "entropy",
)
_CODES = np.arange(128)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SPACE = np.isin(_CODES, [32, 9, 10, 13])
_STOPS = np.isin(_CODES, [ord(c) for c in ".,"])
_MARKS = (_CODES > 32) & (_CODES < 127) & ~_DIGIT & ~_UPPER & ~((_CODES >= 97) & (_CODES <= 122)) & ~_STOPS


def describe(text: bytes) -> list[float]:
    """The ``FEATURES`` of a text; all but the first are shares or means."""
    n = max(1, len(text))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ascii_counts, share = counts[:128], counts[counts > 0] / n
    words, lines = text.split(), [line for line in text.split(b"\n") if line]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    return [
        np.log1p(len(text)),
        ascii_counts[_UPPER].sum() / n,
        ascii_counts[_DIGIT].sum() / n,
        ascii_counts[_SPACE].sum() / n,
        counts[128:].sum() / n,
        ascii_counts[_STOPS].sum() / n,
        ascii_counts[_MARKS].sum() / n,
        ascii_counts[_MARKS].max() / n,
        sum(map(len, words)) / n_words,
        len(set(words)) / n_words,
        sum(len(word) > 20 for word in set(words)) / n_words,
        n_words / n_lines,
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"?", b"!")) for line in lines) / n_lines,
        float(-(share * np.log2(share)).sum()) if len(text) else 0.0,
    ]


def _leaf(slope: float, bend: float) -> float:
    return slope / (bend + 1.0)


def _split(slope: np.ndarray, bend: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins; place 0 is no cut."""
    left_s, left_b = np.cumsum(slope)[:-1], np.cumsum(bend)[:-1]
    all_s, all_b = slope.sum(), bend.sum()
    gain = left_s**2 / (left_b + 1) + (all_s - left_s) ** 2 / (all_b - left_b + 1) - all_s**2 / (all_b + 1)
    if not len(gain) or gain.max() <= 1e-9:
        return 0.0, 0
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(slope: np.ndarray, bend: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over the bins of one feature, as a value for each bin."""
    _, at = _split(slope, bend) if depth else (0.0, 0)
    if not at:
        return np.full(len(slope), _leaf(slope.sum(), bend.sum()))
    return np.concatenate((_tree(slope[:at], bend[:at], depth - 1), _tree(slope[at:], bend[at:], depth - 1)))


def _pair_tree(slope: np.ndarray, bend: np.ndarray) -> tuple[float, np.ndarray]:
    """The better of two trees that cut a grid one way and both parts the other."""
    best = (-1.0, np.zeros_like(slope))
    for turned in (False, True):
        s, b = (slope.T, bend.T) if turned else (slope, bend)
        table = np.zeros_like(s)
        gain, at = _split(s.sum(axis=1), b.sum(axis=1))
        for part in (slice(0, at), slice(at, None)) if at else (slice(None),):
            more, _ = _split(s[part].sum(axis=0), b[part].sum(axis=0))
            table[part] = _tree(s[part].sum(axis=0), b[part].sum(axis=0), 1)
            gain += more
        if gain > best[0]:
            best = (gain, table.T if turned else table)
    return best


@dataclass
class QualityModel:
    base: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    #: Tables over pairs of features, whose bins are taken ``coarse`` at a time.
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    coarse: int = 4

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cut, rows[:, i], "right") for i, cut in enumerate(self.cuts)], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of good quality for rows of ``FEATURES``."""
        total = np.full(len(rows), self.base)
        if self.cuts and len(rows):
            bins = self.bins(rows)
            for i, table in enumerate(self.tables):
                total += table[bins[:, i]]
            for (i, j), table in self.pairs.items():
                total += table[bins[:, i] // self.coarse, bins[:, j] // self.coarse]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray, labels: np.ndarray, *, n_bins: int = 32, rounds: int = 150, n_pairs: int = 8, rate: float = 0.1
) -> QualityModel:
    """Learn tables from rows of ``FEATURES`` and labels 0 and 1.

    Without rows of both kinds every score is the share of label 1, or a half
    without rows.
    """
    share = min(max(float(labels.mean()), 0.01), 0.99) if len(labels) else 0.5
    model = QualityModel(base=float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    model.cuts = [np.unique(np.quantile(column, np.arange(1, n_bins) / n_bins)) for column in rows.T]
    model.tables = [np.zeros(n_bins) for _ in model.cuts]
    bins = model.bins(rows)
    # Both kinds weigh the same in the trees' cuts, however rare one is.
    total = np.full(len(rows), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i in range(len(model.cuts)):
            slope, bend = (np.bincount(bins[:, i], v, n_bins) for v in slopes())
            step = rate * _tree(slope, bend)
            model.tables[i] += step
            total += step[bins[:, i]]
    side = -(-n_bins // model.coarse)

    def grid(i: int, j: int) -> tuple[np.ndarray, list[np.ndarray]]:
        cell = bins[:, i] // model.coarse * side + bins[:, j] // model.coarse
        return cell, [np.bincount(cell, v, side * side).reshape(side, side) for v in slopes()]

    gains = {pair: _pair_tree(*grid(*pair)[1])[0] for pair in combinations(range(len(model.cuts)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pairs = {pair: np.zeros((side, side)) for pair in chosen}
    for _ in range(rounds // 3):
        for pair in chosen:
            cell, sums = grid(*pair)
            step = rate * _pair_tree(*sums)[1]
            model.pairs[pair] += step
            total += step.ravel()[cell]
    return model


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [describe(text) for text in utf8_values(batch["text"])]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["label"]], ["features", "label"])


def train(documents: DataFrame, labels: DataFrame, *, folds: int = 3, fold: int = 1, per_class: int = 10_000) -> QualityModel:
    """Fit on up to ``per_class`` documents for each value of ``labels.quality``.

    The texts are described where they lie; only the features are gathered.
    """
    sample = labelled_sample(documents, labels, "quality", folds=folds, fold=fold, per_class=per_class)
    found = sample.mapInArrow(_described, "features array<double>, label int").collect()
    found.sort(key=lambda row: (row["features"], row["label"]))
    rows = np.array([row["features"] for row in found], float).reshape(-1, len(FEATURES))
    return fit(rows, np.array([row["label"] for row in found], float))


def score_quality(documents: DataFrame, model: QualityModel, *, folds: int = 3, fold: int = 1) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of each document row.

    ``documents`` has ``doc_id`` and ``text``. Null and empty texts are scored
    like any other; repeated rows each get a row; null ids are kept and other
    columns ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([describe(text) for text in utf8_values(batch["text"])], float).reshape(-1, len(FEATURES))
            scores = model.scores(rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id"), folds, fold).alias("held_out"), "text"
    )
    return rows.mapInArrow(scored, "doc_id long, held_out boolean, score double, predicted int")
