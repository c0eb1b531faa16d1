"""Encoding whole texts by encoding each distinct word of them once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import regex

# How the vocabularies split text before merging: contractions, words, numbers, other signs
# and white space, each with at most one space before it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
split = regex.compile(SPLIT).findall

WORDS_KEPT = 400_000        # distinct words a Python worker remembers before it starts anew
CHARS_KEPT = 16_000_000

_wide_gap = re.compile(r"\s (?:\s|\Z)").search


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of every range, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + sizes, sizes)]


class WordCache(dict):
    """Remembers the token ids of words.

    ``encode_all`` takes a list of strings and returns their ids, joined, and the number of
    each. The split pattern never joins a character and a space after it, so a text may be cut
    before each space without changing its ids; only a space amid other white space must stay.
    A text with such a gap is cut by the pattern itself. A key is a word with the space before
    it left out; a string without that space is kept with a space in front.
    """

    def __init__(self, encode_all: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        super().__init__()
        self.encode_all = encode_all
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids = np.zeros(0, np.int32)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.chars = 0

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.new.append(word[1:] if word[:1] == " " else " " + word)
        self.chars += len(word)
        return code

    def codes(self, text: str) -> np.ndarray:
        if _wide_gap(text):
            words = [" " + piece for piece in split(text)]
        elif text:
            words = text.split(" ")
            words[0] = " " + words[0]
        else:
            words = []
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and how many each text has."""
        if len(self) > WORDS_KEPT or self.chars > CHARS_KEPT:
            self.reset()
        codes = [self.codes(text) for text in texts]
        if self.new:
            ids, sizes = self.encode_all(self.new)
            begin = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, begin])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.new = []
        ids, counts = [np.zeros(0, np.int32)], []
        for code in codes:
            sizes = self.sizes[code]
            ids.append(gather(self.ids, self.starts[code], sizes))
            counts.append(len(ids[-1]))
        return np.concatenate(ids), np.array(counts, np.int64)
