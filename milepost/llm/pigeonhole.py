"""Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of at least -1, summing to d - m + 1. Two
fingerprints within Hamming distance d are then within the threshold on some partition (Qin et
al., 2018). Any such allocation finds every neighbour, so each fingerprint uses the cheapest: it
skips partitions where its key is frequent and uses a larger search radius where its key is rare.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_count, col, posexplode

from milepost.operators.joins import TILE, split_into_tiles

FINGERPRINT_BITS = 64
BLOCK_ROWS = 2048

# Shuffling and sorting one probe costs about as much as verifying this many candidates.
PROBE_COST = 20

_HISTOGRAM_BITS = 11
_PROBES_PER_BATCH = 1_000_000


def find_hamming_neighbours(
    fingerprints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Pair each ``fingerprint`` with every smaller ``neighbour`` within ``max_distance`` bits.

    ``fingerprints`` must be a materialised table of distinct longs. All pairs are found, but the
    result may contain duplicates. The number of possible neighbours per fingerprint is fixed, so
    output size is at most linear in the input. Skewed buckets are joined in tiles of ``block_rows``.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    total, correlation = _compute_bit_correlation(fingerprints)
    max_selective_parts = max(2, round(FINGERPRINT_BITS / math.log2(total + 2)))
    parts = partition_bits(correlation, min(max_distance + 1, max_selective_parts))
    planner = ProbePlanner.measure(fingerprints, total, parts, max_distance)
    probes, index_entries = split_into_tiles(
        fingerprints.mapInArrow(planner.probes, "fingerprint long, part int, key long"),
        _explode_partition_keys(fingerprints, parts),
        ["part", "key"],
        "fingerprint",
        block_rows,
    )
    index_entries = index_entries.withColumnRenamed("fingerprint", "neighbour")
    fingerprint = col("fingerprint")
    neighbour = col("neighbour")
    return (
        probes.join(index_entries.hint("merge"), ["part", "key", *TILE])
        .where(
            (neighbour < fingerprint)
            & (bit_count(fingerprint.bitwiseXOR(neighbour)) <= max_distance)
        )
        .select(fingerprint, neighbour)
    )


def partition_bits(correlation: np.ndarray, num_parts: int) -> list[list[int]]:
    """Split the bits into evenly sized partitions, greedily grouping the most correlated bits.

    This concentrates data skew in a few partitions, which threshold allocation can then avoid.
    """
    abs_correlation = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for remaining_parts in range(num_parts, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            scores = abs_correlation[np.ix_(unassigned, part or unassigned)].sum(axis=1)
            part.append(unassigned.pop(int(scores.argmax())))
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each row's minimum-cost thresholds with full recall, by dynamic programming.

    ``costs[row, part, t + 1]`` is the cost of threshold t, from -1 up to the maximum distance.
    """
    num_rows, num_parts, num_choices = costs.shape
    min_costs = costs[:, 0]
    backpointers = [np.broadcast_to(np.arange(num_choices), (num_rows, num_choices))]
    for part in range(1, num_parts):
        candidates = np.full((num_rows, num_choices, num_choices), np.inf)
        for choice in range(num_choices):
            candidates[:, choice:, choice] = (
                min_costs[:, : num_choices - choice] + costs[:, part, choice, None]
            )
        min_costs = candidates.min(axis=2)
        backpointers.append(candidates.argmin(axis=2))
    allocation = np.empty((num_rows, num_parts), int)
    remaining = np.full(num_rows, num_choices - 1)
    for part in reversed(range(num_parts)):
        allocation[:, part] = backpointers[part][np.arange(num_rows), remaining]
        remaining -= allocation[:, part]
    return allocation - 1


@dataclass(frozen=True)
class ProbePlanner:
    """Chooses each fingerprint's thresholds from histograms of all fingerprints.

    Each partition is split into slices of a few bits. ``shares`` holds one table per slice, where
    ``[value, e]`` is the fraction of fingerprints at Hamming distance e from value on that slice.
    """

    total: int
    parts: Sequence[Sequence[int]]
    max_distance: int
    shares: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def measure(
        cls,
        fingerprints: DataFrame,
        total: int,
        parts: Sequence[Sequence[int]],
        max_distance: int,
    ) -> Self:
        """Build histograms over all fingerprints: a few thousand cells regardless of input size."""
        slices = [bits for part in parts for bits in _slice_partition(part)]
        histogram = (
            _explode_partition_keys(fingerprints, slices)
            .groupBy("part", "key")
            .count()
            .toArrow()
        )
        slice_ids, keys, counts = (column.to_numpy() for column in histogram.columns)
        shares = {}
        for slice_id, bits in enumerate(slices):
            table = np.zeros((2 ** len(bits), max_distance + 1))
            in_slice = slice_ids == slice_id
            table[_extract_bits(keys[in_slice], bits), 0] = counts[in_slice] / max(
                total, 1
            )
            for bit in range(len(bits)):
                table[:, 1:] += table[np.arange(len(table)) ^ (1 << bit), :-1]
            shares[bits] = table
        return cls(total, parts, max_distance, shares)

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return one threshold per fingerprint and partition; -1 skips the partition."""
        return allocate_thresholds(
            np.stack([self._costs(values, part) for part in self.parts], axis=1)
        )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the probe keys within each fingerprint's threshold on each partition."""
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for part_id, thresholds in enumerate(self.thresholds(values).T):
                for distance in range(thresholds.max(initial=-1) + 1):
                    yield from self._probes_at(
                        values[thresholds >= distance], part_id, distance
                    )

    def _probes_at(
        self, values: np.ndarray, part_id: int, distance: int
    ) -> Iterator[pa.RecordBatch]:
        bits = self.parts[part_id]
        flip_masks = np.array(
            [_build_bitmask(flipped) for flipped in combinations(bits, distance)]
        )
        for chunk in np.array_split(
            values, math.ceil(len(values) * len(flip_masks) / _PROBES_PER_BATCH)
        ):
            keys = ((chunk & _build_bitmask(bits))[:, None] ^ flip_masks).ravel()
            part_ids = np.full(len(keys), part_id, np.int32)
            yield pa.record_batch(
                {
                    "fingerprint": chunk.repeat(len(flip_masks)),
                    "part": part_ids,
                    "key": keys,
                }
            )

    def _costs(self, values: np.ndarray, part: Sequence[int]) -> np.ndarray:
        num_distances = self.max_distance + 1
        distance_probs = np.eye(1, num_distances)
        for bits in _slice_partition(part):
            slice_probs = self.shares[bits][_extract_bits(values, bits)]
            distance_probs = np.stack(
                [
                    (distance_probs[:, : e + 1] * slice_probs[:, e::-1]).sum(axis=1)
                    for e in range(num_distances)
                ],
                axis=1,
            )
        probe_counts = np.array(
            [math.comb(len(part), e) for e in range(num_distances)], float
        )
        return np.pad(
            (distance_probs * self.total + probe_counts * PROBE_COST).cumsum(axis=1),
            [(0, 0), (1, 0)],
        )


def _compute_bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the pairwise bit correlation matrix."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)
            ) & 1
            bits = np.column_stack([bits, np.ones(len(bits))])
            counts += bits.T @ bits
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

    partial_counts = fingerprints.mapInArrow(
        count_cooccurrences, "cell long, count double"
    )
    cells, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
    cooccurrences = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    cooccurrences.flat[cells.to_numpy()] = counts.to_numpy()
    total = int(cooccurrences[FINGERPRINT_BITS, FINGERPRINT_BITS])
    joint_probs = cooccurrences[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-12
    return total, covariance / np.outer(stddev, stddev)


def _explode_partition_keys(
    fingerprints: DataFrame, parts: Sequence[Sequence[int]]
) -> DataFrame:
    keys = array(
        *(col("fingerprint").bitwiseAND(_build_bitmask(bits)) for bits in parts)
    )
    return fingerprints.select("fingerprint", posexplode(keys).alias("part", "key"))


def _slice_partition(part: Sequence[int]) -> list[tuple[int, ...]]:
    return [
        tuple(part[i : i + _HISTOGRAM_BITS])
        for i in range(0, len(part), _HISTOGRAM_BITS)
    ]


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _extract_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(((values >> bit) & 1) << i for i, bit in enumerate(bits))
