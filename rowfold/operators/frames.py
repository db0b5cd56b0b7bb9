"""Apply window functions with bounded row frames to series of any length."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import explode, expr

from rowfold.operators.measures import row_number
from rowfold.operators.series import Series

BLOCK_ROWS = 65536


def with_bounded_window(
    series: Series,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    back: int = 0,
    ahead: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``build_columns(window)``: lags, leads and ROWS frames within ``back`` preceding and ``ahead`` following rows.

    A long series is repartitioned into blocks of consecutive rows. Each block includes the overlapping rows that its
    frames need from adjacent blocks, and these are dropped afterwards.

    Example::

        with_bounded_window(quotes, lambda w: {"mean": F.avg("price").over(w.rowsBetween(-4, 0))}, back=4)
    """
    if not series.is_sliced:
        return series.rows.withColumns(build_columns(series.slice_window))
    block_ids = expr(
        f"sequence((__place - {ahead}) div {block_rows}, (__place + {back}) div {block_rows})"
    )
    return (
        series.add(__place=row_number())
        .rows.withColumn("__block", explode(block_ids))
        .withColumns(
            build_columns(
                Window.partitionBy(*series.keys, "__block").orderBy("__place")
            )
        )
        .filter(f"__block = __place div {block_rows}")
        .drop("__block", "__place")
    )
