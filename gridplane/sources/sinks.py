"""Writers for result files and quarantine tables.

Output that exists is an error unless the caller asks for the save mode ``overwrite``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridplane.session import cut_lineage


RANGE_CHARACTERS = 64
"""Start of a text key that deals rows to tasks."""


TASK_BYTES = 64_000_000
"""About the most text that one task sorts."""


def _range_keys(df: DataFrame, order_by: list[Column]) -> list[Column]:
    """Keys whose ranges deal rows to tasks in the order of ``order_by``.

    Spark gathers samples of them. Of a text, which may be a whole long line, the start is
    enough, but rows that share it stay together, so that no later key can part them.
    """
    keys = []
    for key, (_, kind) in zip(order_by, df.select(*order_by).dtypes):
        if kind == "string":
            return [*keys, F.substring(key, 1, RANGE_CHARACTERS)]
        keys.append(key)
    return keys


def write_lines(df: DataFrame, line: Column, path: str, order_by: list[Column], mode: str = "error", one_file: bool = False) -> None:
    """Write one text line per row, headerless and in order.

    The sort is distributed, and part files follow the order. With ``one_file``, for results
    that a person or a small tool reads, one task then copies the sorted lines to one file.
    """
    keys = _range_keys(df, order_by)
    tasks = (df.select(F.octet_length(line).alias("n")).agg(F.sum("n")).first()[0] or 0) // TASK_BYTES + 1
    dealt = df.repartitionByRange(tasks, *keys) if tasks > 1 else df.repartitionByRange(*keys)
    ordered = dealt.sortWithinPartitions(*order_by).select(line.alias("value"))
    if one_file:
        # The parts of a checkpoint keep their order, and coalescing reads them one by one.
        ordered = cut_lineage(ordered).coalesce(1)
    ordered.write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a Parquet table."""
    df.write.mode(mode).parquet(path)
