"""Assignment of blocks from multiple sources to shards, emulating a global shuffle without cross-shard communication.

The root of a binary tree holds every source's quota. Each node splits its quotas between its two children with one
multivariate hypergeometric draw. Draws are seeded per node, so shards traverse the tree independently and get
consistent results (Sanders et al., "Efficient Parallel Random Sampling", 2018).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from moundwork.llm.arrays import enumerate_runs, mix64

_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class SplittingTree:
    """Assigns `quotas` blocks per source to shards of `shard_blocks` blocks; only the last shard may be smaller."""

    quotas: np.ndarray
    shard_blocks: int
    seed: int

    @property
    def shards(self) -> int:
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return, per source, the number of blocks assigned to earlier shards and the number assigned to this one."""
        start = 0
        end = self.shards
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_counts = multivariate_hypergeometric(
                counts, (middle - start) * self.shard_blocks, rng
            )
            if shard < middle:
                end, counts = middle, left_counts
            else:
                start = middle
                offsets = offsets + left_counts
                counts = counts - left_counts
        return offsets, counts

    def blocks(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the source index and block index at each position in the shard."""
        offsets, counts = self.share(shard)
        source_idx, local_idx = enumerate_runs(counts)
        keys = mix64(mix64(source_idx.astype(np.uint64)) + self.seed)
        block_idx = permute(
            offsets[source_idx] + local_idx, self.quotas[source_idx], keys
        )
        order = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
            len(block_idx)
        )
        return source_idx[order], block_idx[order]


def multivariate_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample without replacement and return the count per category. NumPy's sampler is limited to a billion items.

    Takes a Bernoulli sample, then adds or removes a few items at random to reach `sample_size`, which keeps every
    subset of that size equally likely.
    """
    sampled = rng.binomial(counts, sample_size / counts.sum())
    surplus = int(sampled.sum()) - sample_size
    eligible = sampled if surplus > 0 else counts - sampled
    adjusted_categories = np.searchsorted(
        np.cumsum(eligible),
        rng.choice(eligible.sum(), abs(surplus), replace=False),
        "right",
    )
    return sampled - np.sign(surplus) * np.bincount(
        adjusted_categories, minlength=len(counts)
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of range(size), using a Feistel network with cycle walking."""
    half_bits = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while pending.size:
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(mix64(keys[pending] + round_idx) + right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending].view(np.int64) >= sizes[pending]]
    return values.view(np.int64)
