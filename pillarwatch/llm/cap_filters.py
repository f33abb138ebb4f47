"""Spherical-cap filters built from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving" (2016). A filter is a direction, and a vector passes it if their
cosine similarity reaches a fixed threshold, the cap height. A code splits the space into a few random
orthogonal blocks, each with a small subcode. Its directions are all concatenations of one codeword per
block, so the filters a vector passes can be enumerated without testing the millions of others.
"""

import math
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from pillarwatch.llm.hashing import mix

SIGN_BITS = 128

# Expected number of unrelated vectors per filter, and of filters a vector passes per code.
# Directions within a code overlap, so many small codes need fewer filters in total than a few large ones.
_RANDOM_COLLISIONS_PER_FILTER = 1 / 16
_FILTERS_PER_CODE = 1 / 8
_MAX_CAP_FRACTION = 1e-3
_MAX_CODEWORDS = 256

# Vectors below this range are padded. Those above it are projected, which shifts a cosine of 0.9 by about 0.01.
_FEWEST_DIMENSIONS, _MOST_DIMENSIONS = 48, 256
_SCORE_BATCH_SIZE = 1 << 18
_TUNING_PAIRS = 4096
_TUNING_MEETINGS = 400
_TUNING_TRIALS = 500


class ProductCode(NamedTuple):
    """A code with ``words`` unit codewords per block. A vector passes if its block scores sum to at least ``height``."""

    blocks: int
    words: int
    height: float

    def draw(self, rng: np.random.Generator, dimensions: int) -> np.ndarray:
        """Sample a random codebook of shape ``(words, blocks, dimensions)``."""
        basis, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        subcodes = [
            _random_unit_vectors(rng, self.words, len(block)) @ block
            for block in np.array_split(basis.T, self.blocks)
        ]
        return np.stack(subcodes, axis=1).astype(np.float32)

    def decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode ``scores[word, block, column]`` into the (column, direction) pairs that reach ``height``.

        A prefix is pruned if it cannot reach ``height`` even with the best codewords of the remaining blocks.
        """
        max_scores = scores.max(axis=0)
        columns = np.flatnonzero(max_scores.sum(axis=0) >= self.height)
        sums = np.zeros(len(columns), np.float32)
        directions = np.zeros(len(columns), np.int64)
        for block in range(self.blocks):
            next_sums = sums + scores[:, block, columns]
            codewords, prefixes = np.nonzero(
                next_sums + max_scores[block + 1 :, columns].sum(axis=0) >= self.height
            )
            columns = columns[prefixes]
            sums = next_sums[codewords, prefixes]
            directions = directions[prefixes] * self.words + codewords
        return columns, directions


@dataclass(frozen=True)
class CapFilters:
    """Filters tuned for few random collisions among ``vectors`` rows and the target ``recall`` at ``cosine``."""

    vectors: int
    cosine: float
    recall: float

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter passed by a row of ``unit_vectors``."""
        input_dim = unit_vectors.shape[1]
        if input_dim > _MOST_DIMENSIONS:
            unit_vectors = unit_vectors @ _gaussian_matrix(input_dim, _MOST_DIMENSIONS)
            unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        dimensions = max(unit_vectors.shape[1], _FEWEST_DIMENSIONS)
        code, num_codes = _tune_product_code(self, dimensions)
        batch_size = max(_SCORE_BATCH_SIZE // (code.words * code.blocks), 1)
        # Every task generates the same codebooks one at a time, so none has to hold them all in memory.
        rng = np.random.default_rng(input_dim)
        columns = unit_vectors.T.astype(np.float32)
        rows = []
        filters = []
        for code_id in rng.integers(0, 2**64, num_codes, np.uint64):
            codebook = code.draw(rng, dimensions).reshape(-1, dimensions)[
                :, : len(columns)
            ]
            for start in range(0, len(unit_vectors), batch_size):
                scores = codebook @ columns[:, start : start + batch_size]
                batch_indices, directions = code.decode(
                    scores.reshape(code.words, code.blocks, -1)
                )
                rows.append(start + batch_indices)
                filters.append(directions.view(np.uint64) + code_id)
        return np.concatenate(rows), mix(np.concatenate(filters)).view(np.int64)


def signs(unit_vectors: np.ndarray) -> np.ndarray:
    """Return each row's :data:`SIGN_BITS`-bit SimHash as two longs. Bits differ with probability angle / pi."""
    return np.packbits(
        unit_vectors @ _gaussian_matrix(unit_vectors.shape[1], SIGN_BITS) > 0, axis=1
    ).view(np.int64)


@cache
def _tune_product_code(filters: CapFilters, dimensions: int) -> tuple[ProductCode, int]:
    """Return the product code parameters and the number of codes needed for the target recall."""
    cap_fraction = min(
        _RANDOM_COLLISIONS_PER_FILTER / max(filters.vectors, 1), _MAX_CAP_FRACTION
    )
    code_size = _FILTERS_PER_CODE / cap_fraction
    blocks = max(math.ceil(math.log(code_size, _MAX_CODEWORDS)), 2)
    code = ProductCode(
        blocks,
        math.ceil(code_size ** (1 / blocks)),
        _cap_height(cap_fraction, dimensions) * math.sqrt(blocks),
    )
    collision_rate = _estimate_collision_rate(code, dimensions, filters.cosine)
    return code, math.ceil(math.log1p(-filters.recall) / math.log1p(-collision_rate))


def _cap_height(cap_fraction: float, dimensions: int) -> float:
    """Return the cosine threshold of a spherical cap that covers ``cap_fraction`` of the sphere."""
    angles = np.linspace(0, math.pi, 20_000)
    cumulative_area = np.cumsum(np.sin(angles) ** (dimensions - 2))
    return math.cos(
        angles[np.searchsorted(cumulative_area, cap_fraction * cumulative_area[-1])]
    )


def _estimate_collision_rate(
    code: ProductCode, dimensions: int, cosine: float
) -> float:
    """Conservatively estimate the probability that a pair with similarity ``cosine`` shares a filter in one code.

    Codes are randomly oriented, so the rate depends only on the angle and random pairs are representative of any data.
    """
    rng, collisions = np.random.default_rng(0), 0
    for trials in range(1, _TUNING_TRIALS + 1):
        codebook = code.draw(rng, dimensions)
        left, noise = (
            _random_unit_vectors(rng, _TUNING_PAIRS, dimensions) for _ in range(2)
        )
        noise -= (noise * left).sum(axis=1, keepdims=True) * left
        right = cosine * left + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
            noise, axis=1, keepdims=True
        )
        matches = [
            set(zip(*map(np.ndarray.tolist, code.decode(codebook @ side.T))))
            for side in (left, right)
        ]
        collisions += len({pair_index for pair_index, _ in matches[0] & matches[1]})
        if collisions >= _TUNING_MEETINGS:
            return (collisions - 2 * math.sqrt(collisions)) / (trials * _TUNING_PAIRS)
    raise ValueError(
        f"a cosine of {cosine} is too low to be told from chance among so many vectors"
    )


def _random_unit_vectors(
    rng: np.random.Generator, count: int, dimensions: int
) -> np.ndarray:
    vectors = rng.standard_normal((count, dimensions), np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=2)
def _gaussian_matrix(rows: int, columns: int) -> np.ndarray:
    return np.random.default_rng([rows, columns]).standard_normal(
        (rows, columns), np.float32
    )
