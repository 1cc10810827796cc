"""Landmark-based (ALT) heuristic that gives A* search a lower bound on the remaining weight."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sentinel landmark distance meaning "unreachable". Small enough for sums to stay exact.
FAR_MS = 1 << 48


class Guide(NamedTuple):
    """ALT heuristic (Goldberg and Harrelson, 2005).

    ``marks`` has one row of landmark potentials per vertex. No potential increases along an arc by
    more than the arc's weight. ``aims`` has, per source, the minimum of each potential over its
    goals. The largest component of ``aims[source] - marks[vertex]`` is therefore a lower bound on
    the weight from that vertex to any of the source's goals.
    """

    marks: np.ndarray
    aims: np.ndarray

    @classmethod
    def towards(
        cls,
        potentials: np.ndarray,
        goal_potentials: np.ndarray,
        source: np.ndarray,
        num_sources: int,
    ) -> "Guide":
        """Build the heuristic for a set of goals. ``source`` maps each goal to its source index."""
        min_goal_potentials = np.full((num_sources, potentials.shape[1]), float(FAR_MS))
        np.minimum.at(min_goal_potentials, source, goal_potentials)
        return cls(potentials, min_goal_potentials)

    def of(self, sources: slice) -> "Guide":
        return Guide(self.marks, self.aims[sources])

    def remaining(self, source: np.ndarray, vertex: np.ndarray) -> np.ndarray:
        lower_bounds = self.aims.take(source, axis=0) - self.marks.take(vertex, axis=0)
        return np.ascontiguousarray(lower_bounds.T).max(axis=0, initial=0)


def as_marks(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array column to a float matrix with ``width`` columns."""
    values = column.combine_chunks().flatten().to_numpy()
    return values.reshape(len(column), width).astype(float)
