"""One row per key.

Both helpers are a single hash shuffle on the key followed by a sort within
each partition.  Rows move before they are sorted: a task that reads a large
file would otherwise sort all of it, only to find that few keys repeat.
The number of tasks follows the size of the rows, so that none has to sort
more than fits its memory.
Only rows with a NULL in their key are thinned out first
(``WindowGroupLimit``), as there may be very many of one key.
NULL key parts count as equal, as window partitions and GROUP BY treat them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
TASK_BYTES = 16 << 20  # of stored rows for one task; in memory, sorted, they take up to twenty times as much
_UNKNOWN_BYTES = 1 << 50  # Spark takes tables of unknown size, and products of joins, for larger ones


def _ordered(order: Sequence[Column | str], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if descending:
        return [c.desc_nulls_last() for c in cols]
    return [c.asc_nulls_first() for c in cols]


def tasks_for(rows: DataFrame) -> int | None:
    """Tasks that ``rows`` need so that each holds a bounded part; None if the session's number will do."""
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    tasks = size // TASK_BYTES
    return tasks if size < _UNKNOWN_BYTES and tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt_out(rows: DataFrame, keys: Sequence[str], tasks: int | None, by_range: bool = False) -> DataFrame:
    """``rows`` with equal keys in one task, of as many tasks as given or the session's number."""
    deal = rows.repartitionByRange if by_range else rows.repartition
    return deal(*keys) if tasks is None else deal(tasks, *keys)


def _top_per_key(df: DataFrame, keys: Sequence[str], order: list[Column], by_range: bool = False) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    top = lambda rows: rows.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
    partial = reduce(or_, [F.col(k).isNull() for k in keys])
    whole = dealt_out(df.where(~partial), keys, tasks_for(df), by_range)
    return top(whole).union(top(df.where(partial)))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], by_range: bool = False) -> DataFrame:
    """Keep the earliest row of each key by ``order`` (ascending).

    ``by_range`` leaves neighbouring keys side by side, so that a table which is
    partitioned by ranges of the key takes the rows without another shuffle.
    """
    return _top_per_key(df, keys, _ordered(order, descending=False), by_range)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the latest row of each key by ``order``; the newest change wins."""
    return _top_per_key(df, keys, _ordered(order, descending=True))


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition matching keys with NULL equal to NULL (still an equi-join)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def plain_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition with SQL '=', under which NULL keys never match."""
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond
