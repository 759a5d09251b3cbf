"""Small helpers for tables that tests build."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def prose():
    """Invented sentences: ``prose(words, seed)`` gives that many made-up words."""

    def make(words: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(["ka", "lo", "mi", "ter", "su", "ne"], k=rng.randint(1, 4))) for _ in range(words))

    return make
