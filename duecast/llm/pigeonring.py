"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle.

Treat the bits as a ring of m segments. If two fingerprints differ in at most t bits, some segment
starts a chain whose first l segments differ in at most l * t / m bits, for every l (Qin and Xiao,
"Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).

The principle is applied twice. Under those thresholds only a few segments of a chain can differ,
so each choice of differing segments leaves a set of equal segments to use as a bucket key.
Candidate pairs in a bucket are then checked for such a chain before computing their full distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit

from duecast.functions.expressions import with_columns
from duecast.llm.components import EDGES_DDL, UnionFind
from duecast.llm.tables import materialise
from duecast.operators.joins import skew_aware_join

SLICE_SIZE = 1024
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class PigeonringConfig:
    """Distance threshold and search tuning parameters. Only `max_distance` affects the results.

    More segments and longer chains give more keys with more bits each. The default has 70 keys of
    32 bits; 10 segments with chains of 8 have 210 keys of 38, for tens of billions of documents.
    """

    max_distance: int = 4
    segments: int = 8
    chain: int = 7

    def __post_init__(self):
        if not (
            0 <= self.max_distance < self.segments <= 64
            and 1 <= self.chain <= self.segments
        ):
            raise ValueError(
                "need max_distance < segments <= 64 and 1 <= chain <= segments"
            )

    def budgets(self) -> list[int]:
        """Return the maximum Hamming distance for the first 1, 2, ... segments of a chain."""
        return [
            n * self.max_distance // self.segments for n in range(1, self.chain + 1)
        ]

    def masks(self) -> list[int]:
        """Return the bit mask of each segment."""
        bounds = [64 * n // self.segments for n in range(self.segments + 1)]
        return [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])]

    def keys(self) -> list[int]:
        """Return the bucket key masks. Any pair with a viable chain is equal under at least one."""
        budgets, masks = self.budgets(), self.masks() * 2
        return sorted(
            {
                sum(
                    masks[start + step]
                    for step in range(self.chain)
                    if step not in differing
                )
                for differing in combinations(range(self.chain), budgets[-1])
                if all(i < budgets[step] for i, step in enumerate(differing))
                for start in range(self.segments)
            }
        )

    def has_chain(self, differences: np.ndarray) -> np.ndarray:
        """Given the XOR of each pair, check whether some chain stays within all of its budgets."""
        bit_counts = np.stack(
            [np.bitwise_count(differences & np.uint64(m)) for m in self.masks()]
        )
        prefix_distances = np.zeros_like(bit_counts)
        viable = np.ones(bit_counts.shape, bool)
        for step, budget in enumerate(self.budgets()):
            prefix_distances += np.roll(bit_counts, -step, axis=0)
            viable &= prefix_distances <= budget
        return viable.any(axis=0)


def find_spanning_edges(
    fingerprints: DataFrame, ring: PigeonringConfig, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return edges giving distinct `fingerprint`s the same components as all matching pairs would.

    A skewed bucket is split into slices of about `slice_size`, and each pair of slices gets its own
    tile, which distributes the work across the cluster without missing any pair. Bucket sizes are
    estimated from a sample of the fingerprints, which affects only the partitioning. Pairs are
    never shuffled: each task emits at most one edge per fingerprint.
    """
    keys = lit(np.array(ring.keys(), np.uint64).view(np.int64))
    bucketed = fingerprints.select(
        "fingerprint", explode(keys).alias("key")
    ).selectExpr("fingerprint", "xxhash64(key, fingerprint & key) AS bucket")
    sample_interval = max(1, slice_size // _SAMPLES_PER_SLICE)
    skewed_buckets = (
        bucketed.filter(f"pmod(hash(fingerprint), {sample_interval}) = 0")
        .groupBy("bucket")
        .agg((F.count("*") * sample_interval).alias("n_rows"))
        .withColumn("slices", ceil(col("n_rows") / slice_size))
        .filter("slices > 1")
    )
    sliced = with_columns(
        skew_aware_join(bucketed, materialise(skewed_buckets), ["bucket"], "left"),
        own="pmod(xxhash64(fingerprint), coalesce(slices, 1))",
        other="explode(sequence(0, coalesce(slices, 1) - 1))",
    )
    tile = "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile"
    tiles = (
        sliced.selectExpr(tile, "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(partial(_find_partition_edges, ring), EDGES_DDL)


def _find_partition_edges(
    ring: PigeonringConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by tile, buffering the last tile as it may span batches."""
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, buffered = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _find_tile_edges(ring, *complete)
    yield _find_tile_edges(ring, *buffered)


def _find_tile_edges(
    ring: PigeonringConfig, tiles: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    union_find = UnionFind(fingerprints)
    left = np.arange(len(tiles))
    for offset in count(1):
        left = left[left + offset < len(tiles)]
        left = left[tiles[left + offset] == tiles[left]]
        if not len(left):
            return union_find.stars()
        differences = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        viable = ring.has_chain(differences)
        matches = left[viable][
            np.bitwise_count(differences[viable]) <= ring.max_distance
        ]
        union_find.link(matches, matches + offset)
