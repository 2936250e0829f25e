"""Sampled segmentations against all ways to cut a word."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from clima.llm import pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_segmentations_are_drawn_by_their_weight(path):
    lattice, word, draws = pieces.PieceLattice(path, 0.3), "stone", 40_000
    known = {b.decode(): i for i, b in enumerate(lattice.bytes) if b and lattice.weight[i] < 0 and b.isascii()}

    def cuts(rest):
        return [[]] if not rest else [[known[rest[:n]], *more] for n in range(1, len(rest) + 1) if rest[:n] in known
                                      for more in cuts(rest[n:])]

    weight = {tuple(c): np.exp(sum(lattice.weight[i] for i in c)) for c in cuts(word)}
    found = Counter(tuple(p.tolist()) for p in lattice.encode([word] * draws, range(draws)))
    assert set(found) <= set(weight) and len(weight) > 5
    for cut, w in weight.items():
        share = w / sum(weight.values())
        assert abs(found[cut] / draws - share) < 5 * (share * (1 - share) / draws) ** 0.5 + 1e-4


def test_pieces_do_not_depend_on_what_a_worker_remembers(path, monkeypatch):
    texts = [f"word{n} and  some more é中{n % 7} ▁" for n in range(300)] + ["", " ", "and"]
    at_once = pieces.PieceLattice(path, 0.3).encode(texts, range(len(texts)))
    monkeypatch.setattr(pieces, "REMEMBERED", 20)
    worker = pieces.PieceLattice(path, 0.3)
    for n in reversed(range(len(texts))):
        (own,) = worker.encode([texts[n]], [n])
        assert own.tolist() == at_once[n].tolist() and worker.decode(own.tolist()) == texts[n]
