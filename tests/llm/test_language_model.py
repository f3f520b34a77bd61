"""The language model against sums over all state sequences. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import language_model as lm


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(4)
    parts = rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 5, 3).T
    return lm.Model(*(part.astype(np.float32) for part in parts))


TEXTS = [[1, 2, 0, 4, 3], [3, 3, 1], [2, 0], [0]]


def weight(model, text, path):
    moves = math.prod(float(model.step[a, b]) for a, b in itertools.pairwise(path))
    return model.start[path[0]] * moves * math.prod(float(model.emit[w, s]) for w, s in zip(text, path))


def test_recursions_match_sums_over_all_paths(model):
    texts = lm.Texts.of([np.array(text, np.int32) for text in TEXTS])
    first, moves, at_word = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text, found in zip(TEXTS, lm.log10_likelihoods(model, texts)):
        paths = {path: weight(model, text, path) for path in itertools.product(range(3), repeat=len(text))}
        total = sum(paths.values())
        assert found == pytest.approx(math.log10(total), rel=1e-5)
        for path, share in paths.items():
            first[path[0]] += share / total
            for word, state in zip(text, path):
                at_word[word, state] += share / total
            for move in itertools.pairwise(path):
                moves[move] += share / total
    got = lm.expected_counts(model, texts)
    assert got[0] == pytest.approx(first, rel=1e-4)
    assert got[1] == pytest.approx(moves, rel=1e-4)
    by_word = np.zeros((5, 3))
    np.add.at(by_word, texts.ids, got[2])
    assert by_word == pytest.approx(at_word, rel=1e-4)


def two_languages(n):
    """Made-up texts of one of two vocabularies each, with words of their own."""
    rng = random.Random(9)
    vocabularies = [[f"{letter}{i}" for i in range(40)] for letter in "aé"]
    return [" ".join(rng.choices(vocabularies[i % 2], k=rng.randint(5, 60)) + [f"Only{i}"]) for i in range(n)]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK", 500)  # some texts in each block
    texts = two_languages(300) + [None, "", " \t\n", "unheard words UNHEARD", "a1 " * 5000, "x y\x1cz"]
    rows = [(i, text, 1, "w") for i, text in enumerate(texts)] + [(3, texts[3], 1, "w"), (None, "a1 a2", 1, "w")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n int, word string")
    # Two states for the languages and one for the text of a single word.
    found = lm.score_texts(documents, states=3, passes=(1,) * 20).collect()
    assert sorted(map(str, (row["doc_id"] for row in found))) == sorted(str(row[0]) for row in rows)

    def tokens(text):
        return [*(text or "").encode().lower().split(), b""]

    held = {i for i, *_ in rows if i is not None and zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(word for i, text, *_ in rows if i not in held for word in tokens(text))
    total = sum(counts.values())
    by_id = {row[0]: tokens(row[1]) for row in rows}
    for row in found:
        mine = by_id[row["doc_id"]]
        assert (row["held_out"], row["n_tokens"]) == (row["doc_id"] in held, len(mine))
        assert (row["n_known"], row["train_tokens"]) == (sum(counts[word] > 0 for word in mine), total)
        base = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in mine)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0
    # Knowing the language tells almost a bit more for each word.
    unseen = [row for row in found if row["held_out"] and row["n_tokens"] > 20]
    gain = sum(row["score"] - row["base_score"] for row in unseen) / sum(row["n_tokens"] for row in unseen)
    assert len(unseen) > 20 and gain > 0.2


def test_a_pass_in_parts_counts_all_texts(spark):
    """With one state the model is the words' shares, however many parts a pass has."""
    documents = spark.createDataFrame(list(enumerate(two_languages(60))), "doc_id long, text string")
    vocabulary = lm.Vocabulary.of(lm.word_counts(documents))
    texts = lm.encoded_texts(documents, vocabulary, F.lit(False)).cache()
    whole, dealt = (lm.train(texts, vocabulary, states=1, passes=(parts,)).emit for parts in (1, 5))
    assert dealt == pytest.approx(whole, rel=1e-5)


def test_probabilities_of_all_words_add_up_to_one(spark, monkeypatch):
    """Whatever is common or rare, the one-word texts and the unseen word of each ending share one."""
    monkeypatch.setattr(lm, "COMMON", 8)
    counts = spark.createDataFrame([("", 9), *((f"w{i}", 1 + i % 5) for i in range(30))], "word string, n long")
    vocabulary = lm.Vocabulary.of(counts)
    assert len(vocabulary.common) == 8 and vocabulary.common[b""] == 0
    emitted = np.random.default_rng(2).random((8 + lm.ENDINGS, 2)) * 50
    emit = lm._updated(vocabulary, np.ones(2), np.ones((2, 2)), emitted).emit
    sums = emit[:8].sum(axis=0) + (emit[8:] * vocabulary.ending_sums[:, None]).sum(axis=0)
    assert sums == pytest.approx([1, 1], rel=1e-5)
    rare = {row["word"]: row["n"] for row in counts.collect() if row["word"].encode() not in vocabulary.common}
    endings = Counter()
    for word, n in rare.items():
        endings[zlib.crc32(word.encode()[-2:]) % lm.ENDINGS] += n + 1
    assert {i: int(n) - 1 for i, n in enumerate(vocabulary.ending_sums) if n > 1} == dict(endings)


def test_without_training_texts(spark):
    documents = spark.createDataFrame([(i, "some words") for i in range(40) if zlib.crc32(str(i).encode()) % 7 == 2], "doc_id long, text string")
    rows = lm.score_texts(documents, states=2, passes=(1,)).collect()
    assert rows and all((r["n_known"], r["train_tokens"], r["base_score"]) == (0, 0, 0.0) and r["score"] < 0 for r in rows)
    assert lm.score_texts(documents.limit(0), states=2, passes=(1,)).count() == 0
