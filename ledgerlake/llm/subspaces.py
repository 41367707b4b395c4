"""Geometry for the pigeonhole similarity join: rotation, coordinate blocks and grid partitioning.

Unit vectors with cosine similarity c have squared distance 2 - 2c. If the coordinates are split
into blocks and each block gets a proportional share of that distance budget, a similar pair is
within budget in at least one block, by the pigeonhole principle. Coordinates are rounded to
integers and the budgets widened to match, so every task computes exactly the same distances.
"""

import math
from dataclasses import dataclass

import numpy as np

from ledgerlake.llm.arrays import concat_ranges

# Squared distances at this scale stay below 2 ** 24, and so are exact in single precision.
SCALE = 1024

_ROTATION_ROUNDS = 3

# A quantized coordinate is one byte, covering this many standard deviations on either side of zero.
_QUANTIZATION_LIMIT = 127
_QUANTIZATION_STDDEVS = 3


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow and underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows, rotate them to spread variance across coordinates, and scale to integers.

    Random sign flips and the Hartley transform are both orthogonal, and need no rotation matrix.
    """
    rotated = normalize_vectors(vectors)
    for signs in np.random.default_rng(0).choice(
        [-1, 1], (_ROTATION_ROUNDS, rotated.shape[1])
    ):
        spectrum = np.fft.fft(rotated * signs, norm="ortho")
        rotated = spectrum.real - spectrum.imag
    return np.rint(rotated * SCALE).astype("<i2")


def quantize_points(points: np.ndarray) -> np.ndarray:
    """Quantize points to one byte per coordinate. Clipping outliers never increases a distance."""
    quantized = np.rint(points / _quantization_step(points.shape[1]))
    return np.clip(quantized, -_QUANTIZATION_LIMIT, _QUANTIZATION_LIMIT).astype(np.int8)


def _quantization_step(dimensions: int) -> float:
    return max(
        1.0, _QUANTIZATION_STDDEVS * SCALE / math.sqrt(dimensions) / _QUANTIZATION_LIMIT
    )


@dataclass(frozen=True)
class Block:
    """A contiguous range of coordinates and the maximum squared distance allowed within it."""

    columns: slice
    budget: int

    def coarse(self, dimensions: int) -> "Block":
        """Rescale the block for ``quantize_points`` output, without losing any matching pair."""
        rounding_error = math.sqrt(self.columns.stop - self.columns.start)
        radius = (
            math.sqrt(self.budget) / _quantization_step(dimensions) + rounding_error
        )
        return Block(self.columns, math.ceil(radius**2))

    def admits(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the row pairs whose squared distance is within the budget."""
        diffs = points[left, self.columns] - points[right, self.columns]
        return np.einsum("ij,ij->i", diffs, diffs) <= self.budget


def split_into_blocks(
    dimensions: int, block_dimensions: int, threshold: float
) -> list[Block]:
    """Build near-equal-width blocks so that any pair meeting ``threshold`` matches in some block."""
    blocks = []
    for axes in np.array_split(
        np.arange(dimensions), math.ceil(dimensions / block_dimensions)
    ):
        radius = SCALE * math.sqrt((2 - 2 * threshold) * len(axes) / dimensions)
        rounding_error = math.sqrt(len(axes))
        columns = slice(int(axes[0]), int(axes[-1]) + 1)
        blocks.append(Block(columns, math.ceil((radius + rounding_error) ** 2) + 1))
    return blocks


@dataclass(frozen=True)
class Grid:
    """A roughly equal-frequency grid over one block, with split points ``cuts`` for each axis."""

    block: Block
    cuts: list[np.ndarray]

    @classmethod
    def fit(cls, block: Block, sample: np.ndarray, target_cells: float) -> "Grid":
        """Bisect the axes round-robin at the sample's quantiles to reach ``target_cells``."""
        coordinates = sample[:, block.columns].T
        num_splits = math.ceil(math.log2(max(target_cells, 1)))
        cuts = []
        for axis, values in enumerate(coordinates):
            num_bins = 2 ** len(range(axis, num_splits, len(coordinates)))
            cuts.append(
                np.unique(
                    np.rint(np.quantile(values, np.arange(1, num_bins) / num_bins))
                )
            )
        return cls(block, cuts)

    def visits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign points to cells, returning point indices, cell ids and a home-cell mask.

        A point is assigned to its home cell and replicated to every higher-numbered cell within the
        budget, so a close pair is compared exactly once, in the higher of its two home cells.
        """
        point_ids = np.arange(len(points))
        home_cells = cells = np.zeros(len(points), np.int64)
        slack = np.full(len(points), float(self.block.budget))
        for values, cuts in zip(
            points[:, self.block.columns].T.astype(float), self.cuts
        ):
            home_cells = home_cells * (len(cuts) + 1) + np.searchsorted(
                cuts, values, "right"
            )
            coords, radius = values[point_ids], np.sqrt(np.maximum(slack, 0))
            first_bin = np.searchsorted(cuts, coords - radius, "right")
            counts = np.searchsorted(cuts, coords + radius, "right") - first_bin + 1
            bins = concat_ranges(first_bin, counts)
            point_ids, cells, slack, coords = (
                x.repeat(counts) for x in (point_ids, cells, slack, coords)
            )
            edges = np.concatenate([[-np.inf], cuts, [np.inf]])
            slack = (
                slack - (coords - np.clip(coords, edges[bins], edges[bins + 1])) ** 2
            )
            cells = cells * (len(cuts) + 1) + bins
        keep_mask = cells >= home_cells[point_ids]
        return (
            point_ids[keep_mask],
            cells[keep_mask],
            (cells == home_cells[point_ids])[keep_mask],
        )
