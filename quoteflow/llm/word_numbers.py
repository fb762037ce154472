"""Numbering the distinct words that a worker meets, so that each is worked on once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class WordNumbers(dict):
    """Word -> number, counted from 0 in the order of first sight; looking up a new word adds it."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number

    def numbers(self, words: Iterable[str]) -> np.ndarray:
        """The number of each word."""
        return np.fromiter(map(self.__getitem__, words), np.int64)

    def since(self, number: int) -> list[str]:
        """The words from ``number`` on."""
        words = []
        for word in reversed(self):
            if len(self) - len(words) <= number:
                break
            words.append(word)
        return words[::-1]
