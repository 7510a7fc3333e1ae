"""Helpers for inspecting Spark physical plans."""

import re

from pyspark.sql import DataFrame

from cryoledger.workspace import session_settings


def count_column_scans(column: str, *dfs: DataFrame) -> int:
    """Count the file scans that read ``column`` across the physical plans of ``dfs``."""
    explain = dfs[0].sparkSession._jvm.PythonSQLUtils.explainString
    plans = (explain(_new_query_execution(df), "formatted") for df in dfs)
    return sum(len(re.findall(rf"ReadSchema: .*\b{column}:", plan)) for plan in plans)


def count_operator_rows(
    df: DataFrame, operator: str, metric: str = "numOutputRows"
) -> int:
    """Execute ``df`` and sum ``metric`` over the plan nodes whose name starts with ``operator``."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        stack, row_count = [_new_query_execution(df).executedPlan()], 0
        stack[0].execute().count()
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName().startswith(operator):
            row_count += node.metrics().apply(metric).value()
    return row_count


def _new_query_execution(df: DataFrame):
    return df.select("*")._jdf.queryExecution()
