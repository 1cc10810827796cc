"""Skew-tolerant many-to-many joins.

A key can be small in bytes yet produce billions of matches, which adaptive query execution does not
detect. The join strategy is therefore chosen from heavy-hitter summaries of both sides:

- A side known to be small is broadcast, so the other side is not shuffled.
- If that side has no hot keys, the other side is not profiled, since its size predicts its cost.
- Otherwise each hot key is salted in proportion to its number of matches.

Each side is staged before profiling to avoid recomputation. The strategy never affects the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.operators import frames
from footreach.operators.frames import aggregate, join_lookup, choose_task_count
from footreach.operators.summaries import KeySummary, get_key_summary
from footreach.sources.scratch import stage, ensure_staged

BROADCAST_BYTES = 32 << 20

# Up to this fan-out, Spark's size-based partitioning is good enough.
_MATCHES_PER_ROW = 300
# Beyond this limit, tasks grow in size instead of in number.
_MAX_TASKS_PER_CORE = 64
_KEY_BYTES = 8
# A Bloom filter of 2^20 words still rejects most non-matching keys when it holds 20 million keys.
_FILTER_WORD_BITS = 20
_FILTER_BYTES = 16 << _FILTER_WORD_BITS


def _as_it_is(table: DataFrame) -> DataFrame:
    return table


@dataclass(frozen=True)
class JoinSide:
    """One side of a join, defined as the ``spread`` transform applied to ``table``.

    By default, key frequencies are computed on the transformed rows. If ``spread`` only replicates
    each row to keys at the given ``offsets`` from its ``home`` column, ``table`` is profiled on
    that column instead, so the summary can be reused across joins. ``is_view`` means the table is
    already as cheap as a scan and needs no staging. ``is_sparse`` means most rows on the other side
    have no matching key. ``counted_share`` is passed to ``get_key_summary``.
    """

    table: DataFrame
    spread: Callable[[DataFrame], DataFrame] = _as_it_is
    home: str | None = None
    offsets: Sequence[int] = (0,)
    is_view: bool = False
    is_sparse: bool = False
    counted_share: float = 1.0

    @property
    def rows(self) -> DataFrame:
        return self.spread(self.table)

    def summarised(self, key: str) -> "_Known":
        side = (
            self
            if self.is_view
            else replace(self, table=ensure_staged(self.table, "join-side"))
        )
        rows = side.rows
        base_summary = get_key_summary(
            side.table if side.home else rows, side.home or key, side.counted_share
        )
        size = base_summary.size * len(side.offsets)
        return _Known(rows, replace(base_summary.copied_to(side.offsets), size=size))


class _Known(NamedTuple):
    rows: DataFrame
    summary: KeySummary


def salted_join(
    probe_side: DataFrame | JoinSide,
    build_side: DataFrame | JoinSide,
    key: str,
    others: Sequence[str] = (),
    condition: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Join on an integer ``key``, the extra keys in ``others`` and ``condition``, salting hot keys.

    Supports inner, left, semi and anti joins. ``build_side`` is broadcast or, for hot keys,
    replicated to every salt. The two sides must share no columns other than the join keys.
    """
    probe_side, build_side = (
        side if isinstance(side, JoinSide) else JoinSide(side)
        for side in (probe_side, build_side)
    )
    keys = [key, *others]

    def join_with_hint(left: DataFrame, right: DataFrame, strategy: str) -> DataFrame:
        aliases = {name: f"_few_{name}" for name in keys}
        key_predicates = (f"{name} = {alias}" for name, alias in aliases.items())
        join_condition = F.expr(" AND ".join([*key_predicates, f"({condition})"]))
        joined = left.join(
            right.withColumnsRenamed(aliases).hint(strategy), join_condition, how
        )
        return joined.drop(*aliases.values(), "_salt")

    build = build_side.summarised(key)
    is_broadcastable = _can_broadcast(build.rows, build.summary.size)
    if build_side.is_sparse and not is_broadcastable and how in ("inner", "left_semi"):
        probe_side = _prefilter_by_keys(probe_side, build, key)
    if build.summary.peak <= min(_MATCHES_PER_ROW, math.isqrt(frames.TASK_PAIRS)):
        return join_with_hint(
            probe_side.rows, build.rows, "broadcast" if is_broadcastable else "merge"
        )

    probe = probe_side.summarised(key)
    left, right, max_matches = (
        probe.rows,
        build.rows,
        probe.summary.most_matches(build.summary),
    )
    target_tasks = choose_task_count(left, max_matches / frames.TASK_PAIRS)
    num_tasks = min(target_tasks, _MAX_TASKS_PER_CORE * choose_task_count(left))
    has_high_fanout = max_matches > max(
        frames.TASK_PAIRS, _MATCHES_PER_ROW * probe.summary.rows
    )
    salt_counts = _listed_salts(probe.summary, build.summary)
    if is_broadcastable:
        return join_with_hint(
            left.repartition(num_tasks) if has_high_fanout or salt_counts else left,
            right,
            "broadcast",
        )

    if (hot_keys := _hot_keys(probe, build, key, salt_counts)) is not None:
        # Rows are read from files in a fixed order, so a retried task assigns the same salts.
        left = left.selectExpr("*", "xxhash64(monotonically_increasing_id()) AS _draw")
        left, right = (
            join_lookup(side, hot_keys, [key]).fillna(1, "_salts")
            for side in (left, right)
        )
        left = left.selectExpr(
            "* EXCEPT (_draw, _salts)", "pmod(_draw, _salts) AS _salt"
        )
        right = right.selectExpr(
            "* EXCEPT (_salts)", "explode(sequence(0L, _salts - 1)) AS _salt"
        )
        keys.append("_salt")
    if has_high_fanout or hot_keys is not None:
        left, right = (side.repartition(num_tasks, *keys) for side in (left, right))
    return join_with_hint(left, right, "merge")


def likely_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``others``, plus false positives, without a shuffle.

    Use this to prefilter one side of an exact join. Each key in ``others`` sets three bits in a
    Bloom filter of bounded size, which is broadcast as a table of words.
    """
    if not _can_broadcast(rows, _FILTER_BYTES):
        return rows
    return _apply_bloom_filter(rows, others, keys, "left_semi")


def without_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join, shuffling only the rows that pass ``likely_matches``.

    Both inputs are read more than once.
    """
    unmatched = likely_matches(rows, others, keys).join(others, list(keys), "left_anti")
    if not _can_broadcast(rows, _FILTER_BYTES):
        return unmatched
    return unmatched.unionByName(_apply_bloom_filter(rows, others, keys, "left_anti"))


def _apply_bloom_filter(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    cast_keys = (
        f"CAST({name} AS {rows.schema[name].dataType.simpleString()})" for name in keys
    )
    hash_expr = f"xxhash64({', '.join(cast_keys)})"
    word_index = f"shiftrightunsigned({hash_expr}, {64 - _FILTER_WORD_BITS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    bloom_filter = others.selectExpr(f"{word_index} AS _word", f"{mask} AS _bits")
    bloom_filter = aggregate(bloom_filter, ["_word"], "bit_or(_bits) AS _bits")
    might_contain = F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if a table of ``size`` bytes in memory is safe to broadcast."""
    return F.broadcast(rows) if _can_broadcast(rows, size) else rows


def _can_broadcast(rows: DataFrame, size: int) -> bool:
    """Check that ``size`` is within the limit and the session has not disabled auto-broadcast."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return size <= BROADCAST_BYTES and not threshold.startswith("-")


def _prefilter_by_keys(probe_side: JoinSide, build: _Known, key: str) -> JoinSide:
    """Drop unmatched probe rows before the shuffle, using a Bloom filter for large key sets."""
    transform = probe_side.spread
    if not _can_broadcast(build.rows, build.summary.rows * _KEY_BYTES):
        return replace(
            probe_side,
            spread=lambda table: likely_matches(transform(table), build.rows, [key]),
        )
    build_keys = F.broadcast(build.rows.select(key).distinct())
    return replace(
        probe_side,
        spread=lambda table: transform(table).join(build_keys, key, "left_semi"),
    )


def _salt_count(probe_count: int, build_count: int) -> int:
    return min(math.ceil(probe_count * build_count / frames.TASK_PAIRS), probe_count)


def _listed_salts(
    probe_summary: KeySummary, build_summary: KeySummary
) -> dict[int, int]:
    """Return the salt count for each heavy-hitter key that needs more than one salt."""
    keys = probe_summary.heavy.keys() | build_summary.heavy.keys()
    salt_counts = {
        key: _salt_count(probe_summary.at_most(key), build_summary.at_most(key))
        for key in keys
    }
    return {key: count for key, count in salt_counts.items() if count > 1}


def _hot_keys(
    probe: _Known, build: _Known, key: str, salt_counts: dict[int, int]
) -> DataFrame | None:
    """Return each hot key with its salt count in ``_salts``, or None if no salting is needed.

    Falls back to exact counts if the summaries may not include every hot key.
    """
    if _salt_count(probe.summary.floor, build.summary.floor) > 1:
        tagged_keys = probe.rows.selectExpr(key, "1D AS n").union(
            build.rows.selectExpr(key, "0D")
        )
        salt_count_expr = (
            f"ceil(least(sum(n) * sum(1 - n) / {frames.TASK_PAIRS}, sum(n))) AS _salts"
        )
        return stage(
            aggregate(tagged_keys, [key], salt_count_expr).where("_salts > 1"),
            "hot-keys",
        )
    if not salt_counts:
        return None
    hot_keys = pa.table({key: list(salt_counts), "_salts": list(salt_counts.values())})
    return F.broadcast(probe.rows.sparkSession.createDataFrame(hot_keys))
