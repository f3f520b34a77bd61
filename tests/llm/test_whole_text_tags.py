"""Tags of words over whole texts against a plain pass from word to word."""

from __future__ import annotations

import numpy as np
import pytest

from tillstar.llm.toxicity import CHAIN, ToxicityModel


def plain(odds, moves):
    """Forward-backward with both tags' weights, one word after the other."""
    ahead, back = np.ones((len(odds), 2)), np.ones((len(odds), 2))
    for t, odd in enumerate(odds):
        ahead[t] = np.array([1.0, odd]) * (ahead[t - 1] @ moves if t else 1.0)
        ahead[t] /= ahead[t].sum()
    for t in range(len(odds) - 2, -1, -1):
        back[t] = moves @ (np.array([1.0, odds[t + 1]]) * back[t + 1])
        back[t] /= back[t].sum()
    both = ahead * back
    return both[:, 1] / both.sum(axis=1)


@pytest.mark.parametrize("moves", [[[1.0, 0.3], [0.4, 2.0]], [[1.0, 0.001], [0.001, 1.0]]])
def test_neighbours_count_across_columns(moves):
    rng = np.random.default_rng(9)
    model = ToxicityModel(moves=np.array(moves))
    words = [b"w%d" % i for i in range(50)]
    model.known = {word: float(np.exp(rng.normal(0, 0.2))) for word in words}
    sizes = [0, 1, CHAIN, 5 * CHAIN + 7, 0, CHAIN - 1, 2 * CHAIN, CHAIN + 1, 700, 0]
    texts = [[words[i] for i in rng.integers(0, 50, n)] for n in sizes]
    for text, found in zip(texts, model.tag([b" ".join(text) for text in texts]), strict=True):
        assert found == pytest.approx(plain([model.known[word] for word in text], model.moves), abs=1e-9)
