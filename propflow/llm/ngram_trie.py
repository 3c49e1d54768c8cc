"""A compact n-gram trie of symbols, mapped into memory.

Each level holds the n-grams of one length in sorted order.  Where the followers of a node
begin in the next level is a monotone pointer, kept in Elias-Fano form: low bits packed, high
bits in unary.  A query walks down from the oldest symbol and searches the followers of each
context only.  Probabilities and back-off weights are logarithms in steps of 1/1000.
"""

from __future__ import annotations

import json

import numpy as np

SYMBOL_BITS = 5
ORDER = 5
_SCALE = 1000.0
_ONES = np.array([bin(b).count("1") for b in range(256)], np.int64)
_PLACES = np.array([([k for k in range(8) if b >> k & 1] + [0] * 8)[:8] for b in range(256)], np.int64)


class Monotone:
    """A non-decreasing sequence in Elias-Fano form."""

    def __init__(self, parts: dict[str, np.ndarray], name: str):
        self.low_bits = int(parts[f"{name}.bits"][0])
        self.lows, self.highs, self.ranks = (parts[f"{name}.{k}"] for k in ("lows", "highs", "ranks"))

    @staticmethod
    def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        values = values.astype(np.int64)
        bits = max(int(values[-1] // len(values)).bit_length() - 1, 0)
        places = np.arange(bits)
        lows = np.packbits((values[:, None] >> places & 1).astype(np.uint8).ravel(), bitorder="little")
        unary = np.zeros(-(-(int(values[-1] >> bits) + len(values)) // 64) * 64, np.uint8)
        unary[(values >> bits) + np.arange(len(values))] = 1
        highs = np.packbits(unary, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(_ONES[highs].reshape(-1, 8).sum(1))[:-1]])
        return {f"{name}.bits": np.array([bits]), f"{name}.lows": np.concatenate([lows, np.zeros(8, np.uint8)]),
                f"{name}.highs": highs, f"{name}.ranks": ranks.astype(np.uint32)}

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ranks, index, side="right") - 1
        left = index - self.ranks[word]
        octets = self.highs[word[:, None] * 8 + np.arange(8)]
        sums = np.cumsum(_ONES[octets], axis=1)
        octet = (sums <= left[:, None]).sum(1)
        rows = np.arange(len(index))
        inner = left - np.where(octet > 0, sums[rows, octet - 1], 0)
        high = word * 64 + octet * 8 + _PLACES[octets[rows, octet], inner] - index
        start = index * self.low_bits
        window = np.zeros(len(index), np.int64)
        for k in range(5):  # low parts have under 33 bits
            window |= self.lows[(start >> 3) + k].astype(np.int64) << (8 * k)
        return high << self.low_bits | window >> (start & 7) & ((1 << self.low_bits) - 1)


def pack_arrays(arrays: dict[str, np.ndarray]) -> bytes:
    """Named arrays as one file: a length, a JSON table of contents and the aligned arrays."""
    table, body = {}, b""
    for name, array in arrays.items():
        table[name] = [array.dtype.str, len(body), len(array)]
        body += array.tobytes() + bytes(-array.nbytes % 8)
    head = json.dumps(table).encode()
    head += b" " * (-len(head) % 8)
    return len(head).to_bytes(8, "little") + head + body


def map_arrays(path: str) -> dict[str, np.ndarray]:
    data = np.memmap(path, np.uint8, "r")
    first = 8 + int(data[:8].view("<u8")[0])
    table = json.loads(data[8:first].tobytes())
    return {name: data[first + at : first + at + size * np.dtype(kind).itemsize].view(kind)
            for name, (kind, at, size) in table.items()}


def successor(symbols: np.ndarray, low: np.ndarray, end: np.ndarray, symbol: np.ndarray, steps: int) -> np.ndarray:
    """Where each symbol stands in its own sorted stretch ``symbols[low:end]``, or -1.

    A stretch holds fewer than ``2**steps`` symbols.
    """
    high, last = end, len(symbols) - 1
    for _ in range(steps):
        middle = (low + high) >> 1
        less = (low < high) & (symbols[np.minimum(middle, last)] < symbol)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    return np.where((low < end) & (symbols[np.minimum(low, last)] == symbol), low, -1)


def _grams(codes: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a smaller order: the last ``order`` symbols of the longest ones."""
    short, where = np.unique(codes & ((1 << SYMBOL_BITS * order) - 1), return_inverse=True)
    return short, np.bincount(where, counts, len(short))


def build_trie(codes: np.ndarray, counts: np.ndarray) -> bytes:
    """The trie file of all n-grams up to ORDER symbols, given the counts of the longest.

    Probabilities are smoothed by Witten and Bell's rule: a context gives as much weight to
    its shorter form as it has different followers.
    """
    levels, chances = [], {0: (np.zeros(1, np.int64), np.full(1, 2.0**-SYMBOL_BITS))}
    for order in range(1, ORDER + 1):
        grams, times = _grams(codes, counts, order)
        contexts, where = np.unique(grams >> SYMBOL_BITS, return_inverse=True)
        totals, kinds = np.bincount(where, times), np.bincount(where)
        shorter, low = chances[order - 1]
        below = low[np.searchsorted(shorter, grams & ((1 << SYMBOL_BITS * (order - 1)) - 1))]
        chance = (times + kinds[where] * below) / (totals + kinds)[where]
        chances[order] = grams, chance
        levels.append((grams, chance, contexts, kinds / (totals + kinds)))
    nodes = [levels[-1][0]]
    for order in range(ORDER - 1, 0, -1):  # a context that never ended an n-gram is a node too
        nodes.insert(0, np.union1d(levels[order - 1][0], nodes[0] >> SYMBOL_BITS))
    out = {"root": np.array([levels[0][3][0]])}
    for k, here in enumerate(nodes):
        grams, chance, _, _ = levels[k]
        logs = np.full(len(here), 65535, np.uint16)  # not an n-gram of its own
        logs[np.searchsorted(here, grams)] = np.minimum(np.rint(-np.log10(chance) * _SCALE), 65534)
        out |= {f"{k}.symbols": (here & ((1 << SYMBOL_BITS) - 1)).astype(np.uint8), f"{k}.logs": logs}
        if k + 1 < ORDER:
            _, _, contexts, weights = levels[k + 1]
            back = np.zeros(len(here), np.uint16)
            back[np.searchsorted(here, contexts)] = np.rint(-np.log10(weights) * _SCALE)
            begins = np.searchsorted(nodes[k + 1] >> SYMBOL_BITS, np.append(here, here[-1] + 1))
            out |= {f"{k}.back": back} | Monotone.encode(begins, f"{k}.begins")
    return pack_arrays(out)


class NgramTrie:
    """Log10 probabilities of symbols after their contexts."""

    def __init__(self, path: str):
        self.parts = map_arrays(path)
        self.begins = [Monotone(self.parts, f"{k}.begins") for k in range(ORDER - 1)]

    def _follower(self, level: int, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The node of ``symbol`` among the followers of each node, or -1."""
        symbols = self.parts[f"{level}.symbols"]
        if level:
            low, end = self.begins[level - 1][node], self.begins[level - 1][node + 1]
        else:
            low, end = np.zeros(len(node), np.int64), np.full(len(node), len(symbols))
        return successor(symbols, low, end, symbol, SYMBOL_BITS + 1)

    def logs(self, codes: np.ndarray) -> np.ndarray:
        """log10 P(last symbol | the ones before) for n-gram codes of ORDER symbols."""
        out, open_ = np.zeros(len(codes)), np.arange(len(codes))
        for order in range(ORDER, 0, -1):
            node, context = np.zeros(len(open_), np.int64), np.full(len(open_), -1)
            for level in range(order):
                symbol = codes[open_] >> (SYMBOL_BITS * (order - 1 - level)) & ((1 << SYMBOL_BITS) - 1)
                context = node if level == order - 1 and level else context
                after = self._follower(level, np.maximum(node, 0), symbol)
                node = np.where(node < 0, -1, after)
            value = self.parts[f"{order - 1}.logs"][np.maximum(node, 0)].astype(float)
            found = (node >= 0) & (value < 65535)
            out[open_[found]] -= value[found] / _SCALE
            known = ~found & (context >= 0)
            if order > 1:
                out[open_[known]] -= self.parts[f"{order - 2}.back"][context[known]] / _SCALE
            open_ = open_[~found]
        # A symbol that was never seen: the root's share for new symbols, over all of them.
        out[open_] += np.log10(self.parts["root"][0] * 2.0**-SYMBOL_BITS)
        return out
