"""Distributed splitting of layer files into pieces."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footreach.kernels import json_ranges
from footreach.operators.frames import aggregate, choose_task_count, union_all
from footreach.sources.layer_pieces import (
    PIECE_SCHEMA,
    Piece,
    split_at_boundaries,
    split_by_fid,
)
from footreach.sources.scratch import stage, stage_and_count
from footreach.sources.task_files import open_file

_FILE_KEY = ("file_name", "layer", "table_name")
_BOUNDARIES_TYPE = "array<struct<offset: long, kind: string, count: long>>"


def split_files(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Split files with a ``length`` column into ``PIECE_SCHEMA`` rows, repartitioned for reading."""
    is_large = f"length > {piece_bytes}"
    total_bytes, num_large_files = files.selectExpr(
        "nvl(sum(length), 0)", f"count_if({is_large})"
    ).first()
    piece_dfs = [files.where(f"NOT {is_large}").to(StructType.fromDDL(PIECE_SCHEMA))]

    def split_file(length: int, **file: object) -> list[dict]:
        pieces = split_by_fid(Piece(**file), length, piece_bytes)
        return (
            [piece._asdict() for piece in pieces]
            if pieces
            else [{**file, "length": length}]
        )

    if num_large_files:
        splits = map_rows(
            files.where(is_large), split_file, f"{PIECE_SCHEMA}, length long"
        )
        splits, num_json_files = stage_and_count(splits, "pieces", "length IS NOT NULL")
        piece_dfs.append(splits.where("length IS NULL").drop("length"))
        piece_dfs += (
            [_split_json(splits.where("length IS NOT NULL"), piece_bytes)]
            if num_json_files
            else []
        )
    num_tasks = choose_task_count(files, total_bytes / piece_bytes)
    return union_all(piece_dfs).repartition(num_tasks, "file_name", "first_fid")


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over rows describing files or file ranges, passing columns as keywords."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(func(**row)), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _split_json(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split JSON files by scanning byte ranges in parallel, shuffling only per-range summaries."""

    def summarize_range(start: int, **file: str) -> list[dict]:
        with open_file(file["file_name"]) as stream:
            summary = json_ranges.summarize_range(stream, start, start + range_bytes)
        return [{**file, "start": start, **summary._asdict()}]

    def find_boundaries(
        start: int, in_string: bool, depth: int, **file: str
    ) -> list[dict]:
        with open_file(file["file_name"]) as stream:
            boundaries = json_ranges.find_boundaries(
                stream, start, start + range_bytes, in_string, depth
            )
        return [{**file, "boundaries": boundaries}]

    def build_pieces(boundaries: list[dict], **file: str) -> list[dict]:
        split_points = [json_ranges.Boundary(**boundary) for boundary in boundaries]
        return [
            piece._asdict()
            for piece in split_at_boundaries(Piece(**file), split_points)
        ]

    def sum_preceding(expr: str) -> str:
        window_frame = "ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"nvl(sum({expr}) OVER (PARTITION BY {', '.join(_FILE_KEY)} {window_frame}), 0)"

    key_schema = ", ".join(f"{name} string" for name in _FILE_KEY)
    start_expr = f"explode(sequence(0L, length - 1, {range_bytes})) AS start"
    ranges = files.selectExpr(*_FILE_KEY, start_expr).distinct()
    num_tasks = choose_task_count(files, ranges.count())
    summaries = (
        f"{key_schema}, start long, quotes long, rise_outside long, rise_inside long"
    )
    summaries = stage(
        map_rows(ranges.repartition(num_tasks), summarize_range, summaries), "ranges"
    )
    states = summaries.selectExpr(
        "*", f"{sum_preceding('quotes')} % 2 = 1 AS in_string"
    )
    depth = sum_preceding("if(in_string, rise_inside, rise_outside)")
    states = states.selectExpr(*_FILE_KEY, "start", "in_string", f"{depth} AS depth")
    range_boundaries = map_rows(
        states.repartition(num_tasks),
        find_boundaries,
        f"{key_schema}, boundaries {_BOUNDARIES_TYPE}",
    )
    file_boundaries = aggregate(
        range_boundaries,
        _FILE_KEY,
        "sort_array(flatten(collect_list(boundaries))) boundaries",
    )
    return stage(map_rows(file_boundaries, build_pieces, PIECE_SCHEMA), "pieces")
