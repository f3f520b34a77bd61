"""A hidden Markov language model of whole corpora.

Words are emitted by a few latent states, which come to stand for languages and
kinds of text. Each training pass runs the forward-backward recursion over the
documents in parallel and adds up the expected counts by word (Baum-Welch). The
common words have probabilities of their own in every state. A rare word shares
that of its ending and takes its part of it by its count in the corpus, which a
join looks up; so the model stays small while every word counts.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.scratch import settle
from tillstar.llm.training import held_out
from tillstar.llm.words import utf8_values

#: Words with a probability of their own, and classes of endings for all others.
COMMON, ENDINGS = 1 << 16, 512
#: Words whose recursion runs at once.
BLOCK = 1 << 20
#: Different words a task counts before it passes the counts on.
HELD_WORDS = 1 << 20

ENCODED = (
    "row long, doc_id string, held_out boolean, ids binary, n_common long, "
    "common_log double, rare array<struct<word:string,n:bigint>>"
)


def words(text: bytes) -> list[bytes]:
    """Runs without white space; A-Z become lower case."""
    return text.lower().split()


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts; the empty word counts their ends."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in utf8_values(batch["text"]):
                counts.update(words(text))
                counts[b""] += 1
                if len(counts) > HELD_WORDS:
                    yield _counts(counts)
                    counts.clear()
        yield _counts(counts)

    return documents.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(counts: Counter[bytes]) -> pa.RecordBatch:
    columns = [pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["word", "n"])


def _ending(word: Column) -> Column:
    return F.pmod(F.crc32(F.substring(word.cast("binary"), -2, 2)), F.lit(ENDINGS)).cast("int")


@dataclass
class Vocabulary:
    """Counts of the common words and of the rare ones with each ending."""

    common: dict[bytes, int]
    common_counts: np.ndarray
    #: Training words with each ending and, with one more for unseen words, their shares' sum.
    ending_counts: np.ndarray
    ending_sums: np.ndarray
    total: int
    different: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        # The end of a text is always among the common words.
        top = counts.orderBy(F.col("word") != "", F.desc("n"), "word").limit(COMMON)
        rows = top.collect()
        common = {row["word"].encode(): i for i, row in enumerate(rows)} or {b"": 0}
        rare = counts.join(F.broadcast(top.select("word")), "word", "left_anti") if different > COMMON else counts.limit(0)
        sums = rare.groupBy(_ending(F.col("word")).alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
        ending_counts, ending_sums = np.zeros(ENDINGS), np.ones(ENDINGS)
        for ending, n, different_words in sums.collect():
            ending_counts[ending] = n
            ending_sums[ending] += n + different_words
        found = np.array([row["n"] for row in rows] or [0], float)
        return cls(common, found, ending_counts, ending_sums, total, different)


class Numbers(dict):
    """Numbers of the common words; any other word has that of its ending."""

    def __missing__(self, word: bytes) -> int:
        return COMMON + zlib.crc32(word[-2:]) % ENDINGS


def encoded_texts(documents: DataFrame, vocabulary: Vocabulary, held: Column) -> DataFrame:
    """Each text as numbers of common words and endings, with its rare words.

    The numbers are 32-bit integers in one binary value, which Spark moves as a whole.
    """
    numbers, logs = Numbers(vocabulary.common), np.log10(vocabulary.common_counts + 1)
    known = int(vocabulary.common_counts[0] > 0)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n_common, common_log = [], [], []
            rare_words, times, rare_upto = [], [], [0]
            for text in utf8_values(batch["text"]):
                found = words(text)
                found.append(b"")
                mine = np.fromiter(map(numbers.__getitem__, found), np.int32, len(found))
                rare = Counter([found[at] for at in np.flatnonzero(mine >= COMMON).tolist()])
                rare_words += rare.keys()
                times += rare.values()
                rare_upto.append(len(times))
                usual = mine[mine < COMMON]
                ids.append(mine.tobytes())
                n_common.append(len(usual) if known else 0)
                common_log.append(float(logs[usual].sum()))
            counted = [pa.array(rare_words, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())]
            rare_lists = pa.ListArray.from_arrays(pa.array(rare_upto, pa.int32()), pa.StructArray.from_arrays(counted, ["word", "n"]))
            names = ["row", "doc_id", "held_out", "ids", "n_common", "common_log", "rare"]
            sums = [pa.array(n_common, pa.int64()), pa.array(common_log, pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names[:3]), pa.array(ids, pa.binary()), *sums, rare_lists], names)

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("doc_id"), held.alias("held_out"), "text"
    )
    return rows.mapInArrow(encoded, ENCODED)


@dataclass
class Model:
    """Probabilities of the first state, of the next one, and of each word in a state.

    Single precision: each word is scaled on its own, so nothing adds up in it.
    """

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


@dataclass
class Texts:
    """Texts side by side, longest first, so that step ``t`` works on a slice of each array."""

    ids: np.ndarray
    begins: np.ndarray
    active: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> Texts:
        """``texts`` have at least one word each and come longest first."""
        sizes = np.array([len(text) for text in texts])
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        begins = np.concatenate(([0], np.cumsum(active)))
        ids = np.empty(begins[-1], np.int32)
        for i, text in enumerate(texts):
            ids[begins[: len(text)] + i] = text
        return cls(ids, begins, active)


def forward(model: Model, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Scaled state probabilities after each word, and the scales."""
    states = model.emit[texts.ids]
    scales = np.empty(len(texts.ids), states.dtype)
    before = None
    for begin, end in zip(texts.begins, texts.begins[1:]):
        now = states[begin:end]
        now *= model.start if before is None else before[: end - begin] @ model.step
        scale = now.sum(axis=1)
        now /= scale[:, None]
        scales[begin:end] = scale
        before = now
    return states, scales


def log10_likelihoods(model: Model, texts: Texts) -> np.ndarray:
    """The probability of each whole text."""
    logs = np.log10(forward(model, texts)[1].astype(float))
    place = np.arange(len(logs)) - np.repeat(texts.begins[:-1], texts.active)
    return np.bincount(place, weights=logs)


def expected_counts(model: Model, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, moves between states, and states at each word."""
    states, scales = forward(model, texts)
    moves = np.zeros(model.step.shape)
    later = states[:0]
    for begin, end, beyond in zip(texts.begins[-2::-1], texts.begins[:0:-1], [texts.begins[-1], *texts.begins[:0:-1]]):
        n = beyond - end
        now = states[begin:end]
        after = np.ones_like(now)
        if n:
            weighted = model.emit[texts.ids[end:beyond]]
            weighted *= later
            weighted /= scales[end:beyond, None]
            moves += now[:n].T @ weighted
            after[:n] = weighted @ model.step.T
        now *= after
        later = after
    return states[: texts.active[0]].sum(axis=0), moves * model.step, states


def _blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, Texts]]:
    """Places of texts in ``column`` and the texts, some ``BLOCK`` words at a time."""
    texts = [np.frombuffer(text, np.int32) for text in column.to_pylist()]
    sizes = np.array(list(map(len, texts)))
    order = np.argsort(-sizes, kind="stable")
    block = np.cumsum(sizes[order]) // BLOCK
    for part in np.split(order, np.flatnonzero(np.diff(block)) + 1):
        if len(part):
            yield part, Texts.of([texts[i] for i in part])


def _updated(vocabulary: Vocabulary, start: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> Model:
    """The model that expected counts call for, each smoothed by the counts over all states."""
    overall = np.concatenate((np.zeros(COMMON), vocabulary.ending_counts)) + 0.5
    overall[: len(vocabulary.common_counts)] += vocabulary.common_counts
    overall[len(vocabulary.common_counts) : COMMON] = 0
    overall /= overall.sum()
    # The overall counts weigh as much as one word in a thousand, and a hundred words at least.
    weight = emitted.sum(axis=0) / 1000 + 100
    emit = (emitted + overall[:, None] * weight) / (emitted.sum(axis=0) + weight)
    emit[COMMON:] /= vocabulary.ending_sums[:, None]
    step, start = moves + 1, start + 1
    return Model(*(part.astype(np.float32) for part in (start / start.sum(), step / step.sum(axis=1, keepdims=True), emit)))


def train(texts: DataFrame, vocabulary: Vocabulary, *, states: int, passes: tuple[int, ...]) -> Model:
    """Fit a model to the ``ids`` of ``texts``.

    Each of ``passes`` reads all texts, in so many parts. The model learns after
    each part from all parts of the pass so far, so that parts bring a new model
    on its way sooner; the last pass should have one. Only sums for each word and state come to the driver,
    whose number ``COMMON``, ``ENDINGS`` and ``states`` bound.
    """
    rng = np.random.default_rng(11)
    counts = np.concatenate((np.zeros(COMMON), vocabulary.ending_counts))
    counts[: len(vocabulary.common_counts)] = vocabulary.common_counts
    # States begin with the corpus's words, weighted at random, and tend to stay.
    emitted = counts[:, None] * rng.gamma(1.0, size=(len(counts), states))
    stay = np.eye(states) * 20 * states + 1
    model = _updated(vocabulary, np.ones(states), stay * 1000, emitted)
    sums = ", ".join(f"s{i} double" for i in range(states))

    def counted(model: Model):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # After the words come the first states and the moves from each state.
            total = np.zeros((COMMON + ENDINGS + 1 + states, states))
            for batch in batches:
                for _, block in _blocks(batch["ids"]):
                    first, moves, at_word = expected_counts(model, block)
                    for i in range(states):
                        total[: COMMON + ENDINGS, i] += np.bincount(block.ids, at_word[:, i], COMMON + ENDINGS)
                    total[COMMON + ENDINGS] += first
                    total[COMMON + ENDINGS + 1 :] += moves
            some = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([some, *total[some].T.copy()], ["id", *(f"s{i}" for i in range(states))])

        return run

    for parts in passes:
        # Dealt once, so that a part reads no other.
        part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part")
        dealt = texts.select("ids") if parts == 1 else settle(texts.select("ids", part), "training-parts", "part")
        words_end = COMMON + ENDINGS
        total = np.zeros((words_end + 1 + states, states))
        for at in range(parts):
            counts = (dealt if parts == 1 else dealt.where(F.col("part") == at)).select("ids").mapInArrow(counted(model), f"id long, {sums}")
            added = counts.groupBy("id").agg(*(F.sum(f"s{i}").alias(f"s{i}") for i in range(states))).toPandas()
            if added.empty:
                continue
            total[added["id"].to_numpy()] += added.drop(columns="id").to_numpy()
            model = _updated(vocabulary, total[words_end], total[words_end + 1 :], total[:words_end])
    return model


def score_texts(
    documents: DataFrame, *, folds: int = 7, fold: int = 2, states: int = 12, passes: tuple[int, ...] = (8, 1)
) -> DataFrame:
    """How likely each text is, by a model of the corpus without the held-out fold.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Of
    the ``folds`` that a hash of ``doc_id`` gives, ``fold`` is ``held_out``.
    The result has for each row ``n_tokens``, its words and one end; ``n_known``,
    those that training texts have; ``train_tokens``, the tokens of all training
    texts; ``base_score`` and ``score``, the log10 probability of the text by
    word counts alone and by the hidden Markov model.

    A null text is empty and has only an end. Repeated rows are scored alike.
    Rows without a ``doc_id`` are used for training. Without training texts all
    words are unknown and the base score is 0.
    """
    held = held_out(F.col("doc_id"), folds, fold)
    counts = settle(word_counts(documents.where(~held)), "word-counts")
    vocabulary = Vocabulary.of(counts)
    texts = settle(encoded_texts(documents, vocabulary, held), "encoded-texts")
    model = train(texts.where("NOT held_out"), vocabulary, states=states, passes=passes)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for places, block in _blocks(batch["ids"]):
                score[places] = log10_likelihoods(model, block)
            names = ["row", "doc_id", "held_out", "n_common", "common_log"]
            sizes = pc.divide(pc.binary_length(batch["ids"]), np.int32().itemsize)
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), sizes.cast(pa.int64()), score], [*names, "n_tokens", "score"])

    # A rare word stands at most once for each text, so no word is a hot key.
    rare = texts.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", F.col("rare.n").alias("times"))
    n = F.coalesce("n", F.lit(0))
    looked_up = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("n_rare"), F.sum(F.col("times") * F.log10(n + 1)).alias("rare_log")
    )
    schema = "row long, doc_id string, held_out boolean, n_common long, common_log double, n_tokens long, score double"
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    types = math.log10(vocabulary.total + vocabulary.different + 1)
    return texts.drop("rare").mapInArrow(scored, schema).join(looked_up, "row", "left").select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"),
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("common_log") + rare_log - F.col("n_tokens") * types).alias("base_score"),
        (F.col("score") + rare_log).alias("score"),
    )
