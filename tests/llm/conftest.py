"""Made-up rows shared by the tests of the corpus operators."""

import random

import pytest


@pytest.fixture()
def words():
    """A function that makes up ``n`` words, the same ones for the same seed."""
    def make(n: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdefghé") for _ in range(rng.randint(2, 7))) for _ in range(n))
    return make


ODD_TEXTS = [None, "", "   \n", "x", "\u0000  \U0001F600", "a " * 30_000]
"""Texts that are missing, empty, tiny, unusual or very long."""
