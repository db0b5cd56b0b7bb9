"""As-of join: match each row to the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import last, lit, struct
from pyspark.sql.types import DateType

from rowfold.functions.predicates import all_not_null
from rowfold.operators.joins import attach
from rowfold.operators.measures import latest
from rowfold.operators.series import Series
from rowfold.plans.sizing import joined_by_shuffle
from rowfold.plans.workspace import materialize


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    same_time_counts: bool = False,
) -> DataFrame:
    """Add the value columns of the latest ``history`` row with the same keys and an earlier ``time_col``.

    The added columns are null if there is no match, or if a key or the time is null. The distinct (keys, time) values
    of ``df`` are unioned with the history into one timeline per key, which avoids a many-to-many join, and the matches
    are then joined back. ``history`` rows with the same keys and time should be exact duplicates. ``df`` is read twice.
    """
    join_keys = [*keys, time_col]
    value_cols = [name for name in history.columns if name not in join_keys]
    probes = df.select(*join_keys, lit(0).alias("__turn"))
    tiebreaker = lit(-1 if same_time_counts else 1).alias("__turn")
    history_values = history.select(
        *join_keys, tiebreaker, struct(*value_cols).alias("__known")
    )
    timeline = (
        probes.unionByName(history_values, allowMissingColumns=True)
        .filter(all_not_null(join_keys))
        .distinct()
    )
    if keys and isinstance(timeline.schema[time_col].dataType, DateType):
        # The number of distinct dates bounds each window partition, however many rows the key has.
        window = (
            Window.partitionBy(*keys)
            .orderBy(time_col, "__turn")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        filled = timeline.withColumn(
            "__match", last("__known", ignorenulls=True).over(window)
        )
    else:
        series = Series.of(
            materialize(timeline, "timeline"), keys, [time_col, "__turn"]
        )
        filled = series.add(__match=latest("__known")).rows
    matches = filled.filter("__turn = 0").select(*join_keys, "__match")
    return attach(df, joined_by_shuffle(matches), join_keys).select(
        *df.columns, "__match.*"
    )
