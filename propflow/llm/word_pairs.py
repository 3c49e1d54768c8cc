"""How often one frequent word follows another: a two-level n-gram trie, mapped into memory.

Words are numbers.  The followers of a word lie together in sorted order; where they begin is
an Elias-Fano sequence, and a query searches the followers of its own context only.  Chances
are logarithms in steps of 1/1000, rounded down so that a context never gives away over 1.
"""

from __future__ import annotations

import numpy as np

from propflow.llm.ngram_trie import Monotone, map_arrays, pack_arrays, successor

PAIR_DISCOUNT = 0.75
_SCALE = 1000.0


def _packed(chances: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(-np.log10(chances) * _SCALE), 65535).astype(np.uint16)


def build_pairs(first: np.ndarray, second: np.ndarray, times: np.ndarray, totals: np.ndarray) -> bytes:
    """The file of all pairs, given how often each occurs and each word's own count.

    What a context doesn't give to the followers it lists is left for single words.
    """
    order = np.lexsort((second, first))
    first, second, times = first[order], second[order], times[order]
    chances = np.maximum(times - PAIR_DISCOUNT, 0.01) / totals[first]
    left = np.maximum(1 - np.bincount(first, chances, len(totals)), 1e-6)
    begins = np.searchsorted(first, np.arange(len(totals) + 1))
    # One entry more keeps searches that end past the last pair inside the file.
    return pack_arrays({"words": np.append(second, -1).astype(np.int32), "logs": np.append(_packed(chances), 65535).astype(np.uint16),
                        "left": _packed(left), "longest": np.diff(begins).max(initial=0, keepdims=True)}
                       | Monotone.encode(begins, "begins"))


class WordPairs:
    """Chances of a word after another one."""

    def __init__(self, path: str):
        self.parts = map_arrays(path)
        self.begins = Monotone(self.parts, "begins")[np.arange(len(self.parts["left"]) + 1)]
        self.steps = int(self.parts["longest"][0]).bit_length()

    def chances(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each context gives to the pair itself, and what it leaves for single words."""
        place = successor(self.parts["words"], self.begins[first], self.begins[first + 1], second, self.steps)
        own = np.where(place >= 0, 10 ** (self.parts["logs"][place] / -_SCALE), 0.0)
        return own, 10 ** (self.parts["left"][first] / -_SCALE)
