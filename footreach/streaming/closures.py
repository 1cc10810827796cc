"""Detecting from map edits when a way closes to walkers and when it opens again."""

from pyspark.sql import DataFrame

from footreach.operators import rules
from footreach.operators.changes import counting_way_changes
from footreach.operators.frames import with_running_offset
from footreach.operators.profile import DEFAULT_PROFILE, Profile
from footreach.sources.scratch import stage
from footreach.sources.store import KeyedTable
from footreach.streaming.base import StreamJob

_EDIT_SCHEMA = "change_id bigint, way_id bigint, version int, changed_at timestamp, walkable boolean"
_CLOSURE_SCHEMA = (
    "change_id bigint, way_id bigint, closed_at timestamp, reopened_at timestamp"
)


class WayClosures(StreamJob):
    """One row per edit that made a walkable way unwalkable, with the time of its reopening.

    A late edit can make, end or undo a closure, so each batch retells the history of its ways.
    """

    def __init__(
        self, ways: DataFrame, output: str, profile: Profile = DEFAULT_PROFILE
    ):
        super().__init__(ways.sparkSession, output)
        self._ways, self._profile = ways, profile
        self._edits = KeyedTable(
            self.spark, f"{output}/edits", ["change_id"], _EDIT_SCHEMA
        )
        self._closures = KeyedTable(
            self.spark, f"{output}/closures", ["change_id"], _CLOSURE_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        rated = rules.with_speeds(stream, self._profile)
        walkable = f"op = 'put' AND {rules.IS_WALKABLE} AS walkable"
        return rated.selectExpr(
            "change_id", "way_id", "version", "op", "changed_at", walkable
        )

    def apply(self, batch: DataFrame) -> None:
        def of_edited_ways(rows: DataFrame) -> DataFrame:
            return rows.join(batch.select("way_id").distinct(), "way_id", "left_semi")

        self._edits.merge(counting_way_changes(batch.distinct(), self._ways))
        stored = rules.with_speeds(of_edited_ways(self._ways), self._profile)
        first_states = stored.selectExpr(
            "way_id", "version", f"{rules.IS_WALKABLE} AS walkable"
        )
        history = of_edited_ways(self._edits.read()).unionByName(first_states, True)
        found = closures(stage(history, "way-history"))
        self._closures.merge(found, deleted=of_edited_ways(self._closures.read()))

    def result(self) -> DataFrame:
        return self._closures.read()


def closures(history: DataFrame) -> DataFrame:
    """The closures in the states of ways, which follow each other by ``version``, ``change_id``."""
    states = _with_adjacent_state(history, -1, "walkable AS was_walkable")
    switches = stage(
        states.where("walkable != coalesce(was_walkable, false)"), "way-switches"
    )
    dated = _with_adjacent_state(switches, 1, "changed_at AS reopened_at")
    return dated.where("NOT walkable").selectExpr(
        "change_id", "way_id", "changed_at AS closed_at", "reopened_at"
    )


def _with_adjacent_state(states: DataFrame, offset: int, column: str) -> DataFrame:
    """Like ``lag`` and ``lead``, but without sorting a much-edited way in a single task."""
    numbered = with_running_offset(states, ["way_id"], ["version", "change_id"])
    neighbours = numbered.selectExpr(
        "way_id", f"position - ({offset}) AS position", column
    )
    return numbered.join(neighbours, ["way_id", "position"], "left").drop("position")
