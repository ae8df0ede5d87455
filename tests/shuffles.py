"""What a query moves between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffles(df: DataFrame) -> list[tuple[int, int]]:
    """Rows and columns that each shuffle of ``df`` wrote when it was collected; call ``collect`` on it first."""
    nodes, found = [df._jdf.queryExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif kind != "ReusedExchangeExec":
            if kind == "ShuffleExchangeExec":
                found.append((node.metrics().apply("shuffleRecordsWritten").value(), node.output().size()))
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found
