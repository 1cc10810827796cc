"""Locate the features of a large FeatureCollection by scanning byte ranges independently.

Whether a comma separates two features depends on the parser state at that offset: the nesting
depth and whether it is inside a string. The first pass computes a ``RangeSummary`` of how each
range changes that state, assuming it starts either outside or inside a string. Prefix sums of the
summaries give each range its actual start state, which the second pass uses to find its
``Boundary`` markers.
"""

import json
import re
from collections.abc import Iterable
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(int) - np.isin(
    np.arange(256), list(b"]}")
)
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b"[]{},"))
_LOOK_BACK_BYTES = 256
# Features are elements of an array that is a member of the top-level object.
_FEATURE_DEPTH = 2


class RangeSummary(NamedTuple):
    """A range's quote count and its net depth change when starting outside or inside a string."""

    quotes: int
    rise_outside: int
    rise_inside: int


class Boundary(NamedTuple):
    """A top-level member's opening or closing bracket, or the first of ``count`` commas in it.

    The kind 'beyond' marks trailing content after the end of the top-level value.
    """

    offset: int
    kind: str
    count: int = 1


class FeatureRange(NamedTuple):
    """A byte range of complete features. ``last_fid`` is None if the range may be empty."""

    first_fid: int
    last_fid: int | None
    start: int
    end: int


def summarize_range(file: pa.NativeFile, start: int, end: int) -> RangeSummary:
    num_quotes, _, depth_deltas, after_odd_quotes = _scan_structure(file, start, end)
    return RangeSummary(
        num_quotes,
        int(depth_deltas[~after_odd_quotes].sum()),
        int(depth_deltas[after_odd_quotes].sum()),
    )


def find_boundaries(
    file: pa.NativeFile, start: int, end: int, in_string: bool, depth: int
) -> list[Boundary]:
    """Find the boundaries in a byte range, given the parser state at its start."""
    _, offsets, depth_deltas, after_odd_quotes = _scan_structure(file, start, end)
    offsets, depth_deltas = (
        column[after_odd_quotes == in_string]
        for column in (offsets + start, depth_deltas)
    )
    depths = depth + depth_deltas.cumsum()
    if (root_ends := np.flatnonzero(depths[:-1] <= 0)).size:
        return [Boundary(int(offsets[root_ends[0] + 1]), "beyond")]
    at_feature_depth = np.maximum(depths, depths - depth_deltas) == _FEATURE_DEPTH
    offsets, depth_deltas = offsets[at_feature_depth], depth_deltas[at_feature_depth]
    run_starts = np.flatnonzero(
        (depth_deltas != 0) | (np.diff(depth_deltas, prepend=2) != 0)
    )
    kinds = np.array(["close", "comma", "open"])[depth_deltas[run_starts] + 1]
    counts = np.diff(run_starts, append=len(depth_deltas))
    return list(
        map(Boundary, offsets[run_starts].tolist(), kinds.tolist(), counts.tolist())
    )


def feature_ranges(
    file: pa.NativeFile, boundaries: Iterable[Boundary]
) -> list[FeatureRange]:
    """Split the features array at the sorted boundaries and validate all surrounding JSON."""
    members, skeleton, position = [], b"", 0
    for boundary in boundaries:
        if boundary.kind == "beyond":
            raise ValueError(f"the JSON text goes on at byte {boundary.offset}")
        if boundary.kind == "open":
            skeleton += file.read_at(
                boundary.offset - position, position
            ) + b"[%d]" % len(members)
            members.append([])
        members[-1].append(boundary)
        position = boundary.offset + 1
    if members and members[-1][-1].kind != "close":
        raise ValueError("the JSON text is cut off")
    skeleton += file.read_at(file.size() - position, position)
    match json.loads(skeleton.decode("utf-8-sig")):
        case {"type": "FeatureCollection", "features": [member_index]}:
            feature_boundaries = members.pop(member_index)
        case _:
            raise ValueError("the JSON text is no FeatureCollection")
    for first, *_, last in members:
        json.loads(file.read_at(last.offset + 1 - first.offset, first.offset).decode())
    if (
        file.read_at(1, feature_boundaries[0].offset)
        + file.read_at(1, feature_boundaries[-1].offset)
        != b"[]"
    ):
        raise ValueError("the features are no array")
    if len(feature_boundaries) == 2:
        return [
            FeatureRange(
                1, None, feature_boundaries[0].offset + 1, feature_boundaries[1].offset
            )
        ]
    last_fids = accumulate(boundary.count for boundary in feature_boundaries)
    return [
        FeatureRange(last_fid - start.count + 1, last_fid, start.offset + 1, end.offset)
        for (start, end), last_fid in zip(
            pairwise(feature_boundaries), last_fids, strict=False
        )
    ]


def all_boundaries(file: pa.NativeFile, range_bytes: int) -> list[Boundary]:
    """Find all boundaries in a file by scanning its byte ranges sequentially."""
    num_quotes, depth, boundaries = 0, 0, []
    for start in range(0, file.size(), range_bytes):
        boundaries += find_boundaries(
            file, start, start + range_bytes, num_quotes % 2 == 1, depth
        )
        summary = summarize_range(file, start, start + range_bytes)
        depth += summary.rise_inside if num_quotes % 2 else summary.rise_outside
        num_quotes += summary.quotes
    return boundaries


def _scan_structure(
    file: pa.NativeFile, start: int, end: int
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return the quote count and each bracket or comma's offset, depth delta and quote parity."""
    escape_prefix = b"\\" * (_count_preceding_backslashes(file, start) % 2)
    text = _ESCAPE.sub(
        b"__", escape_prefix + file.read_at(min(end, file.size()) - start, start)
    )
    data = np.frombuffer(text, np.uint8)[len(escape_prefix) :]
    quote_offsets = np.flatnonzero(data == ord('"'))
    offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[data])
    return (
        len(quote_offsets),
        offsets,
        _DEPTH_DELTA[data[offsets]],
        np.searchsorted(quote_offsets, offsets) % 2 == 1,
    )


def _count_preceding_backslashes(file: pa.NativeFile, position: int) -> int:
    for end in range(position, 0, -_LOOK_BACK_BYTES):
        start = max(end - _LOOK_BACK_BYTES, 0)
        if stripped := file.read_at(end - start, start).rstrip(b"\\"):
            return position - start - len(stripped)
    return position
