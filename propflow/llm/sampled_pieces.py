"""Distinct random segmentations of whole texts, drawn without replacement.

Drawing the ``samples`` segmentations with the largest Gumbel-perturbed log probabilities
is the same as drawing them one after another without replacement.  They are found by a
best-first search: the largest perturbed value of a set of segmentations is itself a Gumbel
value of the set's total probability, so the search keeps sets by that value, opens the best
one, draws its best segmentation and splits what is left by the first decision that differs.

``log_inclusion`` is the log of the chance that a segmentation is among those drawn, given
the next best perturbed value.  Random numbers follow from ``seed`` and doc_id alone, so a
document has the same samples in any job.  A text with fewer segmentations than asked for
has all of them.  Null counts as empty; an empty text has one segmentation, a single space.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.pieces import Lattice, build_lattice, default_model, load_vocabulary, portions, pretokens
from propflow.llm.tables import shared_file
from propflow.llm.textcodes import mix

_U = np.uint64
_ROW = _U(0x9E3779B97F4A7C15)


def _uniform(keys: np.ndarray, *counters) -> np.ndarray:
    """Numbers in (0, 1) that depend on the keys and counters only."""
    for c in counters:
        keys = mix(keys + np.asarray(c).astype(_U) * _ROW + _U(1))
    return ((keys >> _U(12)).astype(float) + 0.5) / 2.0**52


def _limits(lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """The first edge of every node, and for each edge the summed chances of its node up to it."""
    nodes = lattice.edge_node
    chances = np.exp(lattice.edge_log)
    sums = np.cumsum(chances)
    first = np.searchsorted(nodes, np.arange(len(lattice.total)))
    limits = sums - (sums - chances)[first[nodes]]
    limits[np.diff(nodes, append=-1) != 0] = 1.0
    return first, limits


def _draw(lattice: Lattice, first: np.ndarray, limits: np.ndarray, kind: np.ndarray, keys: np.ndarray, draw: int):
    """A random segmentation of every pre-token: edges from its last piece to its first.

    Returns the edges and where each pre-token's begin.
    """
    node, active, steps = lattice.ends[kind], np.arange(len(kind)), []
    counts = np.zeros(len(kind), np.int64)
    while len(active):
        edge, point = first[node], _uniform(keys[active], draw, len(steps))
        later = np.flatnonzero(point >= limits[edge])
        while len(later):  # the longest piece comes first and is mostly the one
            edge[later] += 1
            later = later[point[later] >= limits[edge[later]]]
        steps.append((active, edge))
        counts[active] += 1
        node = lattice.edge_before[edge]
        active, node = active[node > 0], node[node > 0]
    begins = np.concatenate([[0], np.cumsum(counts)])
    edges = np.empty(begins[-1], np.int64)
    for k, (which, edge) in enumerate(steps):
        edges[begins[which] + k] = edge
    return edges, begins


class _Sample:
    """One segmentation: edges in the order of decision, and the sets split off after it."""

    def __init__(self, edges, logs, bound, start, excluded, key, number):
        self.edges, self.logs, self.start, self.excluded = edges, logs, start, excluded
        self.log = float(logs.sum())
        # Sets of a chance below exp(-80) can't hold the largest value: random numbers don't reach that far.
        before = np.concatenate([[0.0], np.cumsum(logs)])
        end = min(max(int(np.searchsorted(-before, 80.0)), start + 1), len(logs))
        left = -np.expm1(logs[start:end])  # the chance of deciding otherwise
        if excluded:
            left[0] -= sum(excluded.values())
        with np.errstate(divide="ignore", invalid="ignore"):
            mass = before[start:end] + np.log(np.where(left > 1e-12, left, 0))
            free = mass - np.log(-np.log(_uniform(np.full(len(left), key), number, np.arange(start, end))))
            self.values = -np.logaddexp(-bound, -free)

    def best(self):
        k = int(np.argmax(self.values))
        return float(self.values[k]), k + self.start


def _search(lattice: Lattice, draws, first: int, last: int, key, samples: int):
    """The edges, log probability and log inclusion of each sample of one text (pre-tokens first to last)."""
    def own(draw, word):
        edges, begins = draws[draw]
        return edges[begins[word] : begins[last]]

    top = -np.log(-np.log(_uniform(np.array([key]), 1 << 20)))[0]
    edges = own(0, first)
    found = [_Sample(edges, lattice.edge_log[edges], top, 0, {}, key, 0)]
    heap = [(-found[0].best()[0], 0)]
    while len(found) < samples and np.isfinite(heap[0][0]):
        _, which = heapq.heappop(heap)
        parent, number = found[which], len(found)
        value, at = parent.best()
        # Choose another edge at the decision, then finish the pre-token and the text afresh.
        taken = {int(parent.edges[at]): float(np.exp(parent.logs[at]))} | (parent.excluded if at == parent.start else {})
        node = int(lattice.edge_node[parent.edges[at]])
        path, step = [], 0
        while node:
            low, high = np.searchsorted(lattice.edge_node, [node, node + 1])
            chances = np.exp(lattice.edge_log[low:high])
            if not step:
                chances[[e - low for e in taken]] = 0
            sums = np.cumsum(chances)
            point = _uniform(np.array([key]), number, (1 << 21) + step)[0] * sums[-1]
            path.append(low + int(np.searchsorted(sums, point, side="right")))
            node, step = int(lattice.edge_before[path[-1]]), step + 1
        done = int(np.count_nonzero(lattice.edge_before[parent.edges[:at]] == 0))  # pre-tokens finished before
        edges = np.concatenate([parent.edges[:at], np.array(path, np.int64), own(number, first + done + 1)])
        found.append(_Sample(edges, lattice.edge_log[edges], value, at, taken, key, number))
        # What is left of the parent's set at this decision belongs to the new sample now.
        parent.values[at - parent.start] = -np.inf
        for k in (which, number):
            heapq.heappush(heap, (-found[k].best()[0], k))
    threshold = -heap[0][0]
    for sample in found:
        log = sample.log
        with np.errstate(over="ignore"):
            rate = np.exp(log - threshold) if np.isfinite(threshold) else np.inf
        yield sample.edges, log, (log - threshold if rate < 1e-9 else float(np.log(-np.expm1(-rate))))


def _in_order(lattice: Lattice, edges: np.ndarray) -> np.ndarray:
    """Pieces in the order of the text: within a pre-token the last decision comes first."""
    ends = np.flatnonzero(lattice.edge_before[edges] == 0)
    begins = np.concatenate([[0], ends[:-1] + 1])
    counts = ends - begins + 1
    return lattice.edge_piece[edges[np.repeat(begins + ends, counts) - np.arange(len(edges))]]


def sample_pieces(docs: DataFrame, samples: int = 2, seed: int = 0, model_path: str | None = None) -> DataFrame:
    """(doc_id, sample, pieces, log_prob, log_inclusion): up to ``samples`` rows per row of ``docs``."""
    with open(model_path or default_model(), "rb") as source:
        file = shared_file(docs.sparkSession, "pieces.model", source.read())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(SparkFiles.get(file))
        for batch in portions(batches):
            words = pretokens(batch.column("text").cast(pa.binary()).to_pylist(), vocabulary)
            lattice = build_lattice(words, vocabulary)
            ids = batch.column("doc_id").to_pylist()
            rows = mix(np.array([(k or 0) & (1 << 64) - 1 for k in ids], _U) * _ROW + _U(seed))
            first_edges, limits = _limits(lattice)
            sizes = np.diff(words.texts)
            keys = mix(np.repeat(rows, sizes) + (np.arange(len(words.kind)) - np.repeat(words.texts[:-1], sizes)).astype(_U))
            draws = [_draw(lattice, first_edges, limits, words.kind, keys, d) for d in range(samples)]
            out = [(k, n, _in_order(lattice, edges), log, inclusion)
                   for k, key, first, last in zip(ids, rows, words.texts[:-1], words.texts[1:])
                   for n, (edges, log, inclusion) in enumerate(_search(lattice, draws, first, last, key, samples))]
            if not out:
                continue
            doc, number, pieces, logs, inclusions = zip(*out)
            offsets = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(number, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pieces), pa.int32())),
                 pa.array(logs, pa.float64()), pa.array(inclusions, pa.float64())],
                ["doc_id", "sample", "pieces", "log_prob", "log_inclusion"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        task, "doc_id long, sample int, pieces array<int>, log_prob double, log_inclusion double")


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, sample, pieces) as (doc_id, sample, text): the exact original texts."""
    with open(model_path or default_model(), "rb") as source:
        file = shared_file(encoded.sparkSession, "pieces.model", source.read())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(SparkFiles.get(file))
        for batch in batches:
            texts = [vocabulary.decode(p) for p in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("sample"), pa.array(texts, pa.string())],
                                             ["doc_id", "sample", "text"])

    return encoded.select("doc_id", "sample", "pieces").mapInArrow(task, "doc_id long, sample int, text string")
