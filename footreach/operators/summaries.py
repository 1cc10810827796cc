"""Heavy-hitter summaries that estimate a table's size and identify its most frequent keys."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType

from footreach.functions.sql import quoted

CAPACITY = 1024

_WORD_BYTES = 8
_summary_cache: WeakKeyDictionary[DataFrame, tuple[Lock, dict]] = WeakKeyDictionary()


@dataclass(frozen=True)
class KeySummary:
    """Upper bounds on row counts per key: one per ``heavy`` key, and ``floor`` for all others.

    ``rows`` is the table's row count and ``size`` its approximate in-memory size in bytes.
    Summaries have bounded size and can be merged to summarise a union of tables, as in
    Agarwal et al., "Mergeable Summaries" (2012).
    """

    rows: int
    heavy: Mapping[int, int]
    floor: int = 0
    size: int = 0

    @classmethod
    def merged(cls, summaries: Iterable["KeySummary"]) -> "KeySummary":
        rows, floor, size, excess_by_key = 0, 0, 0, {}
        for summary in summaries:
            rows, floor, size = (
                rows + summary.rows,
                floor + summary.floor,
                size + summary.size,
            )
            for key, bound in summary.heavy.items():
                excess_by_key[key] = excess_by_key.get(key, 0) + bound - summary.floor
        return cls(
            rows,
            {key: floor + excess for key, excess in excess_by_key.items()},
            floor,
            size,
        ).trimmed()

    def trimmed(self) -> "KeySummary":
        """Keep at most ``CAPACITY`` top keys, raising ``floor`` to bound the evicted ones."""
        ranked = sorted(self.heavy.items(), key=lambda entry: -entry[1])
        floor = max(
            [self.floor, *(bound for _, bound in ranked[CAPACITY : CAPACITY + 1])]
        )
        return replace(
            self, heavy={key: n for key, n in ranked if n > floor}, floor=floor
        )

    def copied_to(self, offsets: Iterable[int]) -> "KeySummary":
        """Return the summary after replicating each row to ``key + offset`` for every offset."""
        return self.merged(
            replace(
                self, heavy={key + offset: bound for key, bound in self.heavy.items()}
            )
            for offset in offsets
        )

    def at_most(self, key: int) -> int:
        return self.heavy.get(key, self.floor)

    @property
    def peak(self) -> int:
        return max(self.heavy.values(), default=self.floor)

    def most_matches(self, other: "KeySummary") -> int:
        """Return an upper bound on the row count of an inner join of the two tables."""
        return min(self._matches_in(other), other._matches_in(self))

    def _matches_in(self, other: "KeySummary") -> int:
        excess_matches = (
            self.at_most(key) * (bound - other.floor)
            for key, bound in other.heavy.items()
        )
        return self.rows * other.floor + sum(excess_matches)


def get_key_summary(
    table: DataFrame, key: str, sample_fraction: float = 1.0
) -> KeySummary:
    """Summarise a table by an integer key expression, cached for the lifetime of the DataFrame.

    Keys are counted exactly, and each task emits only its most frequent ones. The floor is thus
    the true count of the next most frequent key, whereas a sketch's would grow with the table. If
    only keys with many hundreds of rows matter, ``sample_fraction`` gives a cheap estimate.
    """
    lock, cached_summaries = _summary_cache.setdefault(table, (Lock(), {}))
    with lock:
        if (key, sample_fraction) not in cached_summaries:
            cached_summaries[key, sample_fraction] = _compute_key_summary(
                table, key, sample_fraction
            )
    return cached_summaries[key, sample_fraction]


def _compute_key_summary(
    table: DataFrame, key: str, sample_fraction: float
) -> KeySummary:
    size = " + ".join(
        _byte_size_expr(quoted(field.name), field.dataType) for field in table.schema
    )
    sampled = table.sample(sample_fraction, seed=0) if sample_fraction < 1 else table
    totals = sampled.selectExpr(f"{key} AS key", f"{size} AS size").rollup("key")
    totals = totals.agg(F.count("*").alias("count"), F.sum("size").alias("size"))
    # The rollup's grand total has the highest count, so it is collected with the heavy hitters.
    top_rows = totals.orderBy(F.desc("count"), "key").take(CAPACITY + 3)
    if not top_rows:
        return KeySummary(0, {})
    bounds = {
        key: round(count / sample_fraction)
        for key, count, _ in top_rows
        if key is not None
    }
    count, size = (round(total / sample_fraction) for total in top_rows[0][1:])
    return KeySummary(count, bounds, size=size).trimmed()


def _byte_size_expr(column: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's size within a row, in bytes.

    Each array or map entry occupies a full word, however short its string form is.
    """
    if isinstance(kind, StructType):
        field_sizes = (
            _byte_size_expr(f"{column}.{quoted(field.name)}", field.dataType)
            for field in kind
        )
        return " + ".join([f"{_WORD_BYTES}L", *field_sizes])
    if isinstance(kind, NumericType | BooleanType):
        return f"{_WORD_BYTES}L"
    bytes_per_char = _WORD_BYTES if kind.typeName() in ("array", "map") else 1
    return (
        f"{_WORD_BYTES}L + {bytes_per_char}L * nvl(octet_length(string({column})), 0)"
    )
