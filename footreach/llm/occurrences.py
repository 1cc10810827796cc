"""Materialized occurrence relations for SETM, and the relational operations on them.

A relation lists the occurrences of all phrases of one length, sorted by text segment and position.
There is an occurrence for nearly every word in the corpus, so each Spark row stores a whole run of
them in columnar form. A run has:

- ``steps``: delta-encoded positions. A position is the word's index in the run plus its segment
  index, so two positions can be consecutive only within one segment.
- ``codes``: the run-local group index of each occurrence.
- ``heads``, ``tails``, ``counts``: each group's key and its count in the run. A word's key is its
  language and text; a longer phrase's key is the ids of the two phrases it was merged from.

Groups are sorted by key hash, so each counting task receives one contiguous slice. The hash is used
only for partitioning: keys are compared in full. No data is broadcast or collected to the driver.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footreach.llm.tasks import Batches
from footreach.llm.texts import (
    Ragged,
    Words,
    hash_ranges,
    is_whitespace,
    to_ascii_lower,
    lengths_to_offsets,
    run_starts,
    mix64,
    small_batches,
)
from footreach.operators.frames import aggregate, choose_task_count
from footreach.sources.scratch import stage

RUN_BYTES = 4 << 20
TASK_GROUPS = 1_500_000

_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_RUN_SCHEMA = "steps binary, codes binary, heads array<{0}>, tails array<{0}>, counts array<int>, size int"


def word_occurrences(texts: DataFrame) -> DataFrame:
    """Build the single-word occurrence relation from non-null ``lang`` and ``text`` columns."""

    def tokenize(batches: Batches) -> Batches:
        for batch in small_batches(batches, size=RUN_BYTES):
            data, offsets = to_ascii_lower(Ragged.from_binary(batch["text"]))
            segment_ends = np.flatnonzero(_IS_PHRASE_DELIMITER[data])
            data[segment_ends] = ord(" ")
            words = Words.of(Ragged(data, offsets))
            doc_indices = Ragged(words.starts, words.offsets).owners()
            positions = (
                np.arange(len(doc_indices))
                + doc_indices
                + np.searchsorted(segment_ends, words.starts)
            )
            word_bytes = Ragged(
                data[~is_whitespace(data)],
                lengths_to_offsets(words.ends - words.starts),
            )
            languages, language_codes = _dictionary_encode(batch["lang"])
            vocabulary, word_codes = _dictionary_encode(word_bytes.to_binary())
            yield _run(
                positions,
                languages,
                language_codes[doc_indices],
                vocabulary.view(pa.string()),
                word_codes,
            )

    runs = texts.mapInArrow(tokenize, _RUN_SCHEMA.format("string"))
    return _persist(runs.selectExpr("*", "monotonically_increasing_id() AS run"))


def count_groups(relation: DataFrame, min_count: int) -> DataFrame:
    """Sum group counts across all runs and assign ids to the frequent groups.

    The result has two row types: frequent groups (``id``, ``head``, ``tail``, ``count``), and
    mappings from the frequent codes (``kept``) in one slice of a ``run`` to their ``ids``.
    """
    key_type = relation.schema["heads"].dataType.elementType.simpleString()
    schema = StructType.fromDDL(
        f"id long, head {key_type}, tail {key_type}, count long,"
        " run long, kept array<long>, ids array<long>"
    )
    arrow_schema = to_arrow_schema(schema)
    num_tasks = choose_task_count(
        relation, (relation.selectExpr("sum(size)").first()[0] or 0) / TASK_GROUPS
    )

    def split_by_task(batches: Batches) -> Batches:
        for batch in batches:
            for run, *list_columns in zip(*batch.columns, strict=True):
                heads, tails, counts = (column.values for column in list_columns)
                task_ids = (_hashes(heads, tails) * num_tasks) >> 31
                starts = np.flatnonzero(run_starts(task_ids))
                offsets = pa.array([*starts, len(task_ids)], pa.int32())
                slices = [
                    pa.ListArray.from_arrays(offsets, values)
                    for values in (heads, tails, counts)
                ]
                names = ["run", "task", "first", "heads", "tails", "counts"]
                metadata = (
                    pa.repeat(run, len(starts)),
                    task_ids[starts].astype(np.int32),
                    starts,
                )
                yield pa.record_batch([*metadata, *slices], names)

    def count_slices(slices: pa.Table) -> pa.Table:
        tables = _count_strips(slices, min_count, num_tasks)
        return pa.concat_tables(tables, promote_options="default").cast(arrow_schema)

    list_fields = f"heads array<{key_type}>, tails array<{key_type}>, counts array<int>"
    groups = relation.select("run", "heads", "tails", "counts")
    slices = groups.mapInArrow(
        split_by_task, f"run long, task int, first long, {list_fields}"
    )
    # Hash partitioning on the task id would give some partitions several tasks and others none.
    group_counts = (
        slices.repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(count_slices, schema)
    )
    return stage(group_counts, "groups", compression="zstd", has_large_rows=True)


def extend(relation: DataFrame, group_counts: DataFrame) -> DataFrame:
    """Filter to occurrences of frequent groups and join each with the one at the next position."""

    def merge_adjacent(batches: Batches) -> Batches:
        for batch in batches:
            for run, deltas, codes, size, frequent_codes, ids in zip(
                *batch.columns, strict=True
            ):
                code_to_index = np.full(size.as_py(), -1)
                code_to_index[frequent_codes.values.to_numpy()] = np.arange(
                    len(frequent_codes)
                )
                indices = code_to_index[_unpack_byte_planes(codes)]
                positions = _unpack_byte_planes(deltas).cumsum()[indices >= 0]
                indices = indices[indices >= 0]
                # This is a self-join on a sorted relation, so a match can only be the next row.
                left = np.flatnonzero(positions[:-1] + 1 == positions[1:])
                merged = _run(
                    positions[left],
                    ids.values,
                    indices[left],
                    ids.values,
                    indices[left + 1],
                )
                yield merged.append_column("run", pa.repeat(run, 1))

    slices_expr = "collect_list(struct(kept, ids)) AS strips"
    id_mappings = aggregate(group_counts.where("run IS NOT NULL"), ["run"], slices_expr)
    runs = relation.join(id_mappings.hint("merge"), "run").selectExpr(
        "run",
        "steps",
        "codes",
        "size",
        "flatten(strips.kept) kept",
        "flatten(strips.ids) ids",
    )
    return _persist(
        runs.mapInArrow(merge_adjacent, f"{_RUN_SCHEMA.format('long')}, run long")
    )


def _persist(runs: DataFrame) -> DataFrame:
    return stage(
        runs.where("size > 0"), "occurrences", compression="zstd", has_large_rows=True
    )


def _run(
    positions: np.ndarray,
    heads: pa.Array,
    head: np.ndarray,
    tails: pa.Array,
    tail: np.ndarray,
) -> pa.RecordBatch:
    """Encode the occurrences keyed by ``heads[head]`` and ``tails[tail]`` as a single run row."""
    heads, tails, codes = _distinct_keys(heads, head, tails, tail)
    order = np.argsort(_hashes(heads, tails))
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    counts = pa.array(np.bincount(codes), pa.int32())
    list_columns = {"heads": heads, "tails": tails, "counts": counts}
    return pa.record_batch(
        {
            "steps": [
                _pack_byte_planes(np.diff(positions.astype(np.int64), prepend=0))
            ],
            "codes": [_pack_byte_planes(rank[codes])],
            **{
                name: pa.ListArray.from_arrays([0, len(order)], values.take(order))
                for name, values in list_columns.items()
            },
            "size": pa.array([len(order)], pa.int32()),
        }
    )


def _count_strips(slices: pa.Table, min_count: int, num_tasks: int) -> list[pa.Table]:
    heads, tails, counts = (
        slices[name].combine_chunks().flatten() for name in ("heads", "tails", "counts")
    )
    heads, tails, group_indices = _distinct_keys(
        *_dictionary_encode(heads), *_dictionary_encode(tails)
    )
    totals = np.zeros(len(heads), dtype=np.int64)
    np.add.at(totals, group_indices, counts.to_numpy().astype(np.int64))
    is_frequent = totals >= min_count
    ids = is_frequent.cumsum() * num_tasks + slices["task"][0].as_py()
    groups = pa.table({"id": ids, "head": heads, "tail": tails, "count": totals})

    offsets = lengths_to_offsets(pc.list_value_length(slices["counts"]).to_numpy())
    frequent = Ragged(np.arange(len(group_indices)), offsets).where(
        is_frequent[group_indices]
    )
    codes = (
        frequent.values + (slices["first"].to_numpy() - offsets[:-1])[frequent.owners()]
    )
    id_mappings = {"kept": codes, "ids": ids[group_indices[frequent.values]]}
    id_mappings = {
        name: Ragged(values, frequent.offsets).to_lists()
        for name, values in id_mappings.items()
    }
    id_mappings = pa.table({"run": slices["run"], **id_mappings})
    return [groups.filter(is_frequent), id_mappings.filter(frequent.lengths > 0)]


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _distinct_keys(
    heads: pa.Array, head: np.ndarray, tails: pa.Array, tail: np.ndarray
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the distinct (``heads[head]``, ``tails[tail]``) pairs and each input pair's code."""
    pairs, codes = _dictionary_encode(pa.array(head << 32 | tail))
    pairs = pairs.to_numpy()
    return heads.take(pairs >> 32), tails.take(pairs & 0xFFFFFFFF), codes


def _hashes(heads: pa.Array, tails: pa.Array) -> np.ndarray:
    """Return a 31-bit hash of each key."""

    def to_uint64(column: pa.Array) -> np.ndarray:
        if pa.types.is_integer(column.type):
            return column.to_numpy().view(np.uint64)
        data, offsets = Ragged.from_binary(column)
        return hash_ranges(data, offsets[:-1], offsets[1:])

    return (mix64(mix64(to_uint64(heads)) + to_uint64(tails)) >> np.uint64(33)).view(
        np.int64
    )


def _pack_byte_planes(numbers: np.ndarray) -> bytes:
    """Compress integers with bytes grouped by significance, as the high bytes are mostly zero."""
    return zstandard.compress(
        numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack_byte_planes(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        4, -1
    )
    return planes.T.copy().view("<u4").ravel()
