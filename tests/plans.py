"""Helpers for inspecting every physical plan a job executes, including intermediate ones."""

from contextlib import contextmanager

import pytest

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@contextmanager
def scalable_plans_only(spark):
    """Fail on writing, staging or collecting a DataFrame whose plan has an unscalable operator."""
    df_class = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not (
                violations := [op for op in UNSCALABLE_OPERATORS if op in plan]
            ), violations
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(with_plan_check(df_class.write.fget)))
        for name in ("collect", "toArrow"):
            patch.setattr(df_class, name, with_plan_check(getattr(df_class, name)))
        yield


@contextmanager
def measured_plans(spark):
    """Yield a list that records (kind, path, value) scan and shuffle metrics of DataFrame actions.

    Metrics cannot be read back after a write, so each DataFrame is executed an extra time.
    """
    df_class, steps = type(spark.range(0)), []

    def with_metrics(action):
        def wrapper(df):
            execution = df.select("*")._jdf.queryExecution()
            execution.executedPlan().executeCollect()
            steps.extend(_walk_plan(execution.executedPlan()))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(with_metrics(df_class.write.fget)))
        for name in ("collect", "toArrow", "count", "isEmpty"):
            patch.setattr(df_class, name, with_metrics(getattr(df_class, name)))
        yield steps


def count_scanned_rows(steps, folder):
    """Return the number of rows scanned under ``folder``, as recorded by ``measured_plans``."""
    return sum(
        rows for kind, path, rows in steps if kind == "scan" and str(folder) in path
    )


def count_shuffled_rows(steps):
    return sum(rows for kind, _, rows in steps if kind == "shuffle")


def count_shuffled_bytes(steps):
    """Return the total uncompressed shuffle size in bytes."""
    return sum(size for kind, _, size in steps if kind == "shuffled bytes")


def _walk_plan(node):
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        path = node.relation().location().rootPaths().head().toString()
        yield "scan", path, node.metrics().apply("numOutputRows").value()
    elif node_type == "BatchScanExec":
        yield "source", "", node.metrics().apply("numOutputRows").value()
    elif node_type == "ShuffleExchangeExec":
        yield "shuffle", "", node.metrics().apply("shuffleRecordsWritten").value()
        yield "shuffled bytes", "", node.metrics().apply("dataSize").value()
    if node_type == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from _walk_plan(child)
