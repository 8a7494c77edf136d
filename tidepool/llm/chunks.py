"""Cut text at single spaces where every byte-level split pattern cuts it too, so equal words are encoded once."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Published split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ids of distinct words that a Python process remembers before it starts anew.
REMEMBERED = 2_500_000
#: Text that is put together at once.
SLICE_BYTES = 4 << 20

#: A word that is empty or begins with white space makes the space before it part of a longer run.
_joins_neighbour = regex.compile(r"\s|$").match


def pick(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The runs ``chosen`` of a flat array, one after the other; run k ends at ``ends[k + 1]``."""
    sizes = ends[chosen + 1] - ends[chosen]
    stops = np.cumsum(sizes)
    return values[np.repeat(ends[chosen] - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]


def cut(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Packed 32-bit ids of each text; text t has those from ``ends[t]`` to before ``ends[t + 1]``."""
    data, at = ids.astype("<u4", copy=False).tobytes(), (4 * ends).tolist()
    return [data[a:b] for a, b in zip(at, at[1:])]


#: Ids of several texts one after the other, and how many each has.
Ids = tuple[np.ndarray, np.ndarray]


class WordMemory:
    """Puts the ids of texts together from the ids of their words, each distinct word encoded once.

    ``encode_texts`` gives the ids of whole texts, ``encode_words`` those of words with a space before each.
    The ids of all words lie in one flat array; a word stands for a number there.
    """

    def __init__(self, encode_texts: Callable[[list[str]], Ids], encode_words: Callable[[list[str]], Ids]) -> None:
        self.encode_texts, self.encode_words = encode_texts, encode_words
        self._forget()

    def _forget(self) -> None:
        # Run 0 is empty; words that join a neighbour have it, and their texts are encoded whole.
        self.opening, self.following, self.ids, self.ends = {}, {}, array("I"), array("q", [0, 0])

    def _numbers(self, coded: pa.DictionaryArray, follows: bool) -> np.ndarray:
        """Number of each word, after those not yet known are encoded."""
        known, encode = (self.following, self.encode_words) if follows else (self.opening, self.encode_texts)
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in known]
        if follows and new:
            known.update((w, 0) for w in new if _joins_neighbour(w))
            new = [w for w in new if w not in known]
        if new:
            ids, sizes = encode(new)
            known.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new)), strict=True))
            self.ends.frombytes((np.cumsum(sizes) + len(self.ids)).astype(np.int64).tobytes())
            self.ids.frombytes(ids.astype(np.uint32).tobytes())
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed 32-bit ids of each text, equal to those of the whole text; null counts as empty."""
        if len(self.ids) > REMEMBERED:
            self._forget()
        parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
        first = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        words = parts.flatten()
        follows = np.ones(len(words), bool)
        follows[first[:-1]] = False
        chosen = np.zeros(len(words), np.int64)
        chosen[follows] = self._numbers(words.filter(pa.array(follows)).dictionary_encode(), True)
        joined = np.flatnonzero(follows & (chosen == 0))
        chosen[first[:-1]] = self._numbers(words.take(pa.array(first[:-1])).dictionary_encode(), False)
        ends = np.array(self.ends)
        cuts = np.concatenate(([0], np.cumsum(ends[chosen + 1] - ends[chosen])))[first]
        found = cut(pick(np.array(self.ids, np.uint32), ends, chosen), cuts)
        if len(joined):
            whole = np.unique(np.searchsorted(first, joined, "right") - 1).tolist()
            ids, sizes = self.encode_texts(texts.take(pa.array(whole)).to_pylist())
            for t, encoded in zip(whole, cut(ids, np.concatenate(([0], np.cumsum(sizes)))), strict=True):
                found[t] = encoded
        return found
