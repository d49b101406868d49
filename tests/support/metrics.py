"""What the steps of a query did when it ran."""

from __future__ import annotations

from pyspark.sql import DataFrame


def metric_values(rows: DataFrame, step: str, metric: str) -> list[int]:
    """Compute the rows, and give one metric of each step of that name in the final plan."""
    rows.collect()
    values = []
    pending = [rows._jdf.queryExecution().executedPlan()]
    while pending:
        node = pending.pop()
        name = node.nodeName()
        if name == step:
            values.append(node.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            pending.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            pending.append(node.plan())
        else:
            pending.extend(map(node.children().apply, range(node.children().size())))
    return values
