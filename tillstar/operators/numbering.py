"""Dense sequence numbers that stay balanced under skew.

``row_number()`` over a window puts a whole group in one task, and over no
partition at all puts the whole table in one task. Here the rows are range
partitioned on the full sort key instead, so Spark's sampler splits even a
group holding a third of the table across many tasks. Each task numbers its
own slice (Arrow batches, in order); a summary of one row per partition
then gives each slice its offset. That summary is bounded by the partition
count, so broadcasting it is safe at any data size.

The sort key must be a total order (unique within a group) so that ties
cannot be numbered differently by different runs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.session import ensure_checkpoint_dir

_PID, _IDX, _LOC = "_seq_pid", "_seq_idx", "_seq_local"


def _local_numbers(group_cols: Sequence[str]):
    """Per-partition pass: slice index and number within the group's run."""

    def run(batches):
        pid = TaskContext.get().partitionId()
        seen = 0
        prev_key = None
        prev_num = 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            pdf[_PID] = np.int32(pid)
            pdf[_IDX] = np.arange(seen, seen + n, dtype=np.int64)
            seen += n
            if not group_cols:
                pdf[_LOC] = pdf[_IDX] + 1
            else:
                same = np.ones(n, dtype=bool)
                first_same = prev_key is not None
                for i, c in enumerate(group_cols):
                    s = pdf[c]
                    prev = s.shift(1)
                    same &= ((s == prev) | (s.isna() & prev.isna())).to_numpy()
                    if first_same:
                        v, p = s.iloc[0], prev_key[i]
                        first_same = (pd.isna(v) and pd.isna(p)) or (
                            not pd.isna(v) and not pd.isna(p) and v == p
                        )
                same[0] = first_same
                run_id = np.cumsum(~same)
                nums = pd.Series(1, index=pdf.index).groupby(run_id).cumsum().to_numpy()
                if same[0]:
                    nums[run_id == run_id[0]] += prev_num
                pdf[_LOC] = nums.astype(np.int64)
                prev_key = tuple(pdf[c].iloc[-1] for c in group_cols)
                prev_num = int(nums[-1])
            yield pdf

    return run


def sequence_numbers(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "seq",
    start: int | F.Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order_cols`` order.

    With no ``group_cols`` the numbering is global. ``start`` shifts the first
    number (a column may carry a value computed from another table, such as
    the current maximum key plus one). The result does not depend on how the
    input is split or ordered.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    if group_cols:
        # pandas holds no time after the year 2262, so times pass as text.
        times = (T.TimestampType, T.TimestampNTZType, T.DateType)
        stamps = {f.name: f.dataType for f in ranged.schema.fields if isinstance(f.dataType, times)}
        ranged = ranged.withColumns({c: F.col(f"`{c}`").cast("string") for c in stamps})
        schema = T.StructType(
            ranged.schema.fields
            + [
                T.StructField(_PID, T.IntegerType(), False),
                T.StructField(_IDX, T.LongType(), False),
                T.StructField(_LOC, T.LongType(), False),
            ]
        )
        local = ranged.mapInPandas(_local_numbers(list(group_cols)), schema)
        local = local.withColumns({c: F.col(f"`{c}`").cast(kind) for c, kind in stamps.items()})
    else:
        pid = F.spark_partition_id()
        idx = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
        local = ranged.select("*", pid.alias(_PID), idx.alias(_IDX), (idx + 1).alias(_LOC))
    # Both the summary and the numbering read these slices. A reliable
    # checkpoint fixes them once, so a retried or re-planned stage cannot
    # re-sample the range bounds and hand out different partition ids.
    local = local.checkpoint(eager=True)

    gkey = F.struct(*[F.col(c) for c in group_cols]) if group_cols else F.lit(0)
    summary = local.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(gkey, F.col(_IDX)).alias("_first"),
        F.max_by(gkey, F.col(_IDX)).alias("_last"),
        F.max_by(F.col(_LOC), F.col(_IDX)).alias("_tail"),
    )
    w = Window.orderBy(_PID)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        summary.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn("_prev_last", F.lag("_last").over(w))
        .withColumn("_continues", F.col("_first").eqNullSafe(F.col("_prev_last")))
        .withColumn(
            "_run_start",
            F.when(
                F.col("_first").eqNullSafe(F.col("_last")) & F.col("_continues"),
                F.lit(None),
            ).otherwise(F.col("_offset") + F.col("_n") - F.col("_tail")),
        )
        .withColumn("_start", F.last("_run_start", ignorenulls=True).over(before))
        .select(
            _PID,
            F.col("_first"),
            F.col("_offset"),
            F.when(F.col("_continues"), F.col("_offset") - F.col("_start"))
            .otherwise(F.lit(0))
            .alias("_carry"),
        )
    )
    joined = local.join(F.broadcast(summary), _PID)
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    if group_cols:
        carry = F.when(gkey.eqNullSafe(F.col("_first")), F.col("_carry")).otherwise(0)
        number = F.col(_LOC) + carry
    else:
        number = F.col("_offset") + F.col(_IDX) + 1
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (number + start_col - 1).alias(name),
    )
