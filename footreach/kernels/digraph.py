"""Shortest-path search and connected components on a directed graph that fits in one task.

Costs are encoded as complex numbers, ``weight + length * 1j``. NumPy adds them componentwise and
compares them lexicographically, which matches the routing rule: minimize weight, then length. Both
are integers far below 2**53, so all sums and comparisons are exact.
"""

import itertools
from collections.abc import Iterator
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

from footreach.kernels.arrays import concatenated_ranges, sorted_distinct
from footreach.kernels.guide import Guide

UNREACHED = complex(np.inf, np.inf)

# Sources are batched into blocks of roughly this many (source, vertex) labels.
_BLOCK_LABELS = 1 << 20
_STEPS_BETWEEN_LIMITS = 8
_BUCKET_WIDTH_IN_ARCS = 0.7
# The A* estimate stays constant while moving towards a goal, so the threshold can rise far slower.
_GUIDED_STEP_FACTOR = 0.05


class Legs(NamedTuple):
    """Access legs between points and the graph: one row per alternative, one column per point."""

    vertex: np.ndarray
    cost: np.ndarray

    def of(self, points: np.ndarray | slice) -> "Legs":
        return Legs(self.vertex[:, points], self.cost[:, points])


class Seeds(NamedTuple):
    """Initial search labels, sorted by source."""

    source: np.ndarray
    vertex: np.ndarray
    cost: np.ndarray

    @classmethod
    def from_legs(cls, legs: Legs) -> "Seeds":
        num_alternatives, num_points = legs.vertex.shape
        source = np.arange(num_points).repeat(num_alternatives)
        return cls(source, legs.vertex.T.ravel(), legs.cost.T.ravel())


class Goals(NamedTuple):
    """Search targets, sorted by source. A goal is abandoned if its weight exceeds ``cap``."""

    source: np.ndarray
    legs: Legs
    cap: np.ndarray

    @classmethod
    def unlimited(cls, sources: int) -> "Goals":
        """Create one unreachable goal per source to force an exhaustive search."""
        unreachable_legs = Legs(
            np.zeros((1, sources), dtype=np.int64), np.full((1, sources), UNREACHED)
        )
        return cls(np.arange(sources), unreachable_legs, np.full(sources, np.inf))


class SearchBlock(NamedTuple):
    """Search results for a batch of consecutive sources, valid until the next block is requested.

    ``labels`` has one row per source and is exact up to that source's weight in ``limit``, minus
    the heuristic's remaining weight if a guide is used. ``touched`` lists the flat indices of the
    labels that were set and may contain duplicates.
    """

    sources: slice
    seeds: slice
    goals: slice
    labels: np.ndarray
    limit: np.ndarray
    touched: np.ndarray
    goal_cost: np.ndarray


class Digraph:
    """Directed graph on vertices ``0 .. size - 1``, with arcs grouped by tail.

    Impassable arcs (those with a non-finite weight) are dropped.
    """

    def __init__(
        self, size: int, tails: np.ndarray, heads: np.ndarray, costs: np.ndarray
    ):
        passable = np.flatnonzero(np.isfinite(costs.real))
        self.size = size
        self.given_as = passable[np.argsort(tails[passable], kind="stable")]
        self.tails, self.heads = tails[self.given_as], heads[self.given_as]
        self.costs = costs[self.given_as].astype(complex)
        self._degree = np.bincount(self.tails, minlength=size)
        self._first = self._degree.cumsum() - self._degree

    def arcs_from(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the out-degree of each vertex and the concatenated outgoing arc indices."""
        degree = self._degree.take(vertices)
        return degree, concatenated_ranges(self._first.take(vertices), degree)

    def reversed(self) -> "Digraph":
        """Return the graph with every arc reversed."""
        return Digraph(self.size, self.heads, self.tails, self.costs)

    def flood(self, vertices: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Compute the multi-source shortest-path cost from ``vertices`` to every vertex."""
        labels = np.full(self.size, UNREACHED)
        frontier = _relax_labels(labels, vertices, costs.astype(complex))
        while len(frontier):
            frontier = sorted_distinct(self._relax(labels, frontier, frontier))
        return labels

    def closure(
        self, source: np.ndarray, vertex: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (source, vertex) pairs, sorted by source, to all vertices reachable from them."""
        sources = int(source.max(initial=-1)) + 1
        seeds = Seeds(source, vertex, np.zeros(len(source), dtype=complex))
        keys = [np.empty(0, dtype=np.int64)]
        for block in self.search(sources, seeds, Goals.unlimited(sources)):
            keys.append(block.touched + block.sources.start * self.size)
        return np.divmod(np.concatenate(keys), self.size)

    def search(
        self,
        sources: int,
        seeds: Seeds,
        goals: Goals,
        floor: np.ndarray | None = None,
        guide: Guide | None = None,
    ) -> Iterator[SearchBlock]:
        """Run an independent shortest-path search from each source until its goals are settled.

        ``floor`` optionally gives each vertex's minimum weight from any source. A source's excess
        over this lower bound never decreases along a route, so labels with more excess than all of
        the source's goals are also pruned. In that case the goals must be reachable, and only
        their costs are exact.

        With a ``guide``, labels are ranked as in A*: weight plus a lower bound on the remaining
        weight to a goal.
        """
        block_rows = max(1, min(sources, _BLOCK_LABELS // max(self.size, 1)))
        labels = np.full(block_rows * self.size, UNREACHED)
        for start in range(0, sources, block_rows):
            source_slice = slice(start, min(start + block_rows, sources))
            seed_slice = slice(
                *np.searchsorted(seeds.source, (source_slice.start, source_slice.stop))
            )
            goal_slice = slice(
                *np.searchsorted(goals.source, (source_slice.start, source_slice.stop))
            )
            legs = goals.legs.of(goal_slice)
            block_goals = Goals(
                goals.source[goal_slice] - start, legs, goals.cap[goal_slice]
            )
            table = labels.reshape(block_rows, self.size)[: source_slice.stop - start]
            seed_keys = (seeds.source[seed_slice] - start) * self.size + seeds.vertex[
                seed_slice
            ]
            frontier = _relax_labels(labels, seed_keys, seeds.cost[seed_slice])
            updated_keys = self._frontiers(
                table, frontier, block_goals, floor, guide and guide.of(source_slice)
            )
            keys = np.concatenate([frontier, *updated_keys])
            cost = least(
                labels.take(block_goals.source * self.size + legs.vertex) + legs.cost
            )
            limit = _max_per_source(
                np.minimum(cost.real, block_goals.cap), block_goals.source, len(table)
            )
            yield SearchBlock(
                source_slice, seed_slice, goal_slice, table, limit, keys, cost
            )
            labels[keys] = UNREACHED

    @cached_property
    def _stride(self) -> float:
        """Delta-stepping bucket width: slightly less than a typical arc weight."""
        weights = self.costs.real[self.costs.real > 0]
        if not len(weights):
            return np.inf
        return (
            _BUCKET_WIDTH_IN_ARCS * weights[weights <= np.quantile(weights, 0.9)].mean()
        )

    def _frontiers(
        self,
        table: np.ndarray,
        frontier: np.ndarray,
        goals: Goals,
        floor: np.ndarray | None,
        guide: Guide | None,
    ) -> Iterator[np.ndarray]:
        """Expand a block's frontier arc by arc, pruning labels that cannot improve any goal.

        Uses delta-stepping (Meyer and Sanders, 2003): labels above a rising threshold are deferred
        to reduce redundant relaxations. Yields the keys of the labels updated in each step.
        """
        labels, sources = table.reshape(-1), len(table)
        limit = _max_per_source(goals.cap, goals.source, sources)
        excess_limit = None
        threshold = 0.0
        for step in itertools.count(1):
            if not len(frontier):
                return
            row = frontier // self.size
            weight = labels.take(frontier).real
            vertex = frontier - row * self.size
            should_update_limits = step % _STEPS_BETWEEN_LIMITS == 0
            estimate = weight + guide.remaining(row, vertex) if guide else weight
            if should_update_limits or guide:
                min_estimate = np.full(sources, np.inf)
                np.minimum.at(min_estimate, row, estimate)
            if should_update_limits:
                # A goal is settled once its weight is below its source's minimum frontier estimate.
                vertex_weights = labels.take(
                    goals.source * self.size + goals.legs.vertex
                ).real
                best_weight = np.minimum(
                    least(vertex_weights + goals.legs.cost.real), goals.cap
                )
                pending = np.flatnonzero(best_weight >= min_estimate.take(goals.source))
                goals = Goals(
                    goals.source[pending], goals.legs.of(pending), best_weight[pending]
                )
                limit = _max_per_source(goals.cap, goals.source, sources)
                excess_limit = (
                    None if floor is None else _excess_limits(goals, floor, sources)
                )
            within_limit = estimate <= limit.take(row)
            if excess_limit is not None:
                within_limit &= weight - floor.take(vertex) <= excess_limit.take(row)
            if guide:
                threshold = np.maximum(
                    threshold + _GUIDED_STEP_FACTOR * self._stride,
                    min_estimate + self._stride,
                )
                in_bucket = within_limit & (estimate <= threshold.take(row))
            else:
                threshold = max(threshold, weight.min()) + self._stride
                in_bucket = within_limit & (weight <= threshold)
            improved = self._relax(labels, frontier[in_bucket], vertex[in_bucket])
            frontier = sorted_distinct(
                np.concatenate([improved, frontier[within_limit ^ in_bucket]])
            )
            yield improved

    def _relax(
        self, labels: np.ndarray, keys: np.ndarray, vertices: np.ndarray
    ) -> np.ndarray:
        """Relax the outgoing arcs of ``vertices``, whose labels are at flat indices ``keys``."""
        degree, arcs = self.arcs_from(vertices)
        targets = self.heads.take(arcs)
        candidate_costs = self.costs.take(arcs)
        targets += (keys - vertices).repeat(degree)
        candidate_costs += labels.take(keys).repeat(degree)
        return _relax_labels(labels, targets, candidate_costs)


def least(alternatives: np.ndarray) -> np.ndarray:
    """Return the minimum across a few rows; much faster than ``min(axis=0)`` on complex arrays."""
    return reduce(np.minimum, alternatives)


def _excess_limits(goals: Goals, floor: np.ndarray, sources: int) -> np.ndarray:
    """Return, per source, the maximum excess over ``floor`` of a label on a path to a goal."""
    goal_lower_bound = least(floor.take(goals.legs.vertex) + goals.legs.cost.real)
    return _max_per_source(goals.cap - goal_lower_bound, goals.source, sources)


def _max_per_source(values: np.ndarray, source: np.ndarray, sources: int) -> np.ndarray:
    """Return the maximum per source, or -1 (below any weight) for a source without values."""
    max_values = np.full(sources, -1.0)
    np.maximum.at(max_values, source, values)
    return max_values


def _relax_labels(
    labels: np.ndarray, keys: np.ndarray, candidate_costs: np.ndarray
) -> np.ndarray:
    """Update labels in place with any lower cost; return the updated keys, including duplicates."""
    improved = (candidate_costs < labels.take(keys)).nonzero()[0]
    keys = keys.take(improved)
    np.minimum.at(labels, keys, candidate_costs.take(improved))
    return keys


def join_chains(
    endpoints: np.ndarray, is_preserved: np.ndarray, costs: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Merge chains of links through vertices with in- and out-degree 1, summing their costs.

    ``endpoints`` holds the tails and heads. Cycles with no preserved vertex or junction are dropped.
    """
    (tails, heads), links = endpoints, np.arange(endpoints.shape[1])
    out_degree, in_degree = (
        np.bincount(endpoint, minlength=len(is_preserved)) for endpoint in endpoints
    )
    is_interior = (out_degree == 1) & (in_degree == 1) & ~is_preserved
    incoming_link = np.zeros(len(is_preserved), dtype=np.int64)
    incoming_link[heads] = links
    first_link = np.where(is_interior[tails], incoming_link[tails], links)
    for _ in range(len(links).bit_length()):
        first_link = first_link[first_link]
    last_link = np.flatnonzero(~is_interior[heads])
    totals = [np.zeros(len(links), dtype=complex) for _ in costs]
    for total, cost in zip(totals, costs, strict=True):
        np.add.at(total, first_link, cost)
    return np.stack([tails[first_link[last_link]], heads[last_link]]), [
        total[first_link[last_link]] for total in totals
    ]


def component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest vertex id in its undirected connected component."""
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return root


def strong_roots(size: int, tails: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Label each vertex with the root of its strongly connected component (Kosaraju's algorithm)."""
    successors: list[list[int]] = [[] for _ in range(size)]
    predecessors: list[list[int]] = [[] for _ in range(size)]
    for tail, head in zip(tails.tolist(), heads.tolist(), strict=True):
        successors[tail].append(head)
        predecessors[head].append(tail)

    postorder, visited = [], [False] * size
    stack = [(vertex, False) for vertex in range(size)]
    while stack:
        vertex, is_done = stack.pop()
        if is_done:
            postorder.append(vertex)
        elif not visited[vertex]:
            visited[vertex] = True
            stack.append((vertex, True))
            stack.extend((head, False) for head in successors[vertex])

    root = [-1] * size
    for leader in reversed(postorder):
        to_visit = [leader]
        while to_visit:
            vertex = to_visit.pop()
            if root[vertex] < 0:
                root[vertex] = leader
                to_visit.extend(predecessors[vertex])
    return np.array(root, dtype=np.int64)
