"""Hash-based row sampling for each tree, independent of how rows are partitioned into blocks."""

from functools import cache

import numpy as np
from pandas.util import hash_array

# Row counts up to this limit are sampled directly; larger counts use a normal approximation.
_MAX_INDIVIDUAL_DRAWS = 64
_ROW_SAMPLING_STREAM = 2
_BOOTSTRAP_STREAM = 3
_QUANTILE_BITS = 16


def subsample_counts(
    keys: np.ndarray, counts: np.ndarray, fraction: float, seed: int, tree_number: int
) -> np.ndarray:
    """Return the label counts of a Bernoulli sample, given row hashes and label counts."""
    rng = np.random.default_rng([seed, tree_number, _ROW_SAMPLING_STREAM])
    salted_keys = (keys ^ rng.integers(1 << 63, size=(2, 1))).ravel()
    flat_counts = counts.ravel()
    sampled = np.zeros_like(flat_counts)
    nonzero_idx = np.flatnonzero(flat_counts > 0)
    sampled[nonzero_idx] = _hash_to_uniform(salted_keys.take(nonzero_idx)) < fraction

    # Most rows are unique, so only expand those with duplicates.
    duplicate_idx = np.flatnonzero(flat_counts > 1)
    is_small = flat_counts[duplicate_idx] <= _MAX_INDIVIDUAL_DRAWS
    small_idx = duplicate_idx[is_small]
    large_idx = duplicate_idx[~is_small]
    extra_copies = flat_counts[small_idx].astype(np.intp) - 1
    group_ids = np.repeat(np.arange(len(small_idx)), extra_copies)
    copy_ids = (
        np.arange(1, len(group_ids) + 1)
        - (extra_copies.cumsum() - extra_copies)[group_ids]
    )
    is_sampled = (
        _hash_to_uniform(salted_keys[small_idx][group_ids] + copy_ids) < fraction
    )
    sampled[small_idx] += np.bincount(
        group_ids[is_sampled], minlength=len(small_idx)
    ).astype(sampled.dtype)

    radius, angle = _hash_to_polar(salted_keys[large_idx])
    mean = fraction * flat_counts[large_idx]
    noise = np.sqrt(-2 * np.log1p(-radius) * mean * (1 - fraction)) * np.cos(angle)
    sampled[large_idx] = np.rint(mean + noise).clip(0, flat_counts[large_idx])
    return sampled.reshape(counts.shape)


def bootstrap_counts(
    keys: np.ndarray, counts: np.ndarray, seed: int, tree_number: int
) -> np.ndarray:
    """Return the label counts of a Poisson bootstrap sample, given row hashes and label counts.

    Each copy of a row is sampled Poisson(1) times, so the total for n copies is Poisson(n).
    """
    rng = np.random.default_rng([seed, tree_number, 0, _BOOTSTRAP_STREAM])
    salts = rng.integers(1 << 63, size=3)
    quantiles = (
        hash_array(keys ^ salts[-1]).view(np.uint16).reshape(len(keys), -1).T[:2]
    )
    lookup_idx = np.minimum(counts, _MAX_INDIVIDUAL_DRAWS).astype(np.intp)
    lookup_idx <<= _QUANTILE_BITS
    lookup_idx += quantiles
    sampled = _poisson_quantiles().take(lookup_idx)
    if counts.max() > _MAX_INDIVIDUAL_DRAWS:
        labels, rows = large_idx = np.divmod(
            np.flatnonzero(counts > _MAX_INDIVIDUAL_DRAWS), len(keys)
        )
        radius, angle = _hash_to_polar(keys[rows] ^ salts[labels])
        noise = np.sqrt(-2 * np.log1p(-radius) * counts[large_idx]) * np.cos(angle)
        approx_counts = np.rint(counts[large_idx] + noise).clip(0)
        sampled = sampled.astype(np.min_scalar_type(int(approx_counts.max())))
        sampled[large_idx] = approx_counts
    return sampled


@cache
def _poisson_quantiles() -> np.ndarray:
    """Build a lookup table of evenly spaced Poisson quantiles, with one row per small mean."""
    levels = (np.arange(1 << _QUANTILE_BITS) + 0.5) / (1 << _QUANTILE_BITS)
    table = np.empty((_MAX_INDIVIDUAL_DRAWS + 1, len(levels)), np.uint8)
    for mean, row in enumerate(table):
        pmf = np.append(np.exp(-mean), mean / np.arange(1, 255)).cumprod()
        row[:] = pmf.cumsum().searchsorted(levels)
    return table


def _hash_to_polar(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _hash_to_uniform(keys), 2 * np.pi * _hash_to_uniform(keys + 1)


def _hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    return (hash_array(keys) >> 11) / (1 << 53)
