"""Helpers for validating embedding columns and converting them to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def is_finite_vector(vector: str) -> str:
    """Return a SQL predicate rejecting null vectors and those with null, NaN or infinite values."""
    # Spark orders NaN above infinity.
    return f"""coalesce(size({vector}) = 0 OR (
        array_max({vector}) < double('inf') AND array_min({vector}) > double('-inf')
        AND size(array_compact({vector})) = size({vector})), false)"""


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > dimensions:
        raise ValueError(
            f"a vector has {lengths.max()} entries, not at most {dimensions}"
        )
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the corresponding unit eigenvectors.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    variances, axes = np.linalg.eigh(covariance)
    largest_entries = axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))]
    return variances[::-1], (axes * np.sign(largest_entries))[:, ::-1]
