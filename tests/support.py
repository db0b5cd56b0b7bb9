"""Helpers for comparing results as multisets of rows, ignoring order."""

import math
import unicodedata
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rowfold.operators.hierarchy import BUCKET_ROWS_SETTING
from rowfold.plans.slicing import SLICE_ROWS_SETTING
from rowfold.sources.datasets import SCHEMAS

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
# Force the large-table code paths with only a few hundred rows.
LARGE_DATA_CONFIG = {
    SLICE_ROWS_SETTING: "2",
    BUCKET_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Disable broadcast joins and lower the AQE partition size thresholds to a few kilobytes.
SHUFFLE_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.shuffle.partitions": "40",
}
SMALL_TO_LARGE_KANA = str.maketrans(
    "ァィゥェォッャュョヮヵヶ", "アイウエオツヤユヨワカケ"
)
HIRAGANA_TO_KATAKANA = {code: code + 0x60 for code in range(0x3041, 0x3097)}


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats to 12 significant digits and treating NaNs as equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(_normalize_value(value) for value in row) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:5]}\n{len(missing)} missing: {missing[:5]}"


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


def normalize_for_collation(text):
    """Normalize text so that comparisons ignore case, accents, width, kana type and trailing spaces."""
    if text is None:
        return None
    base_chars = (
        char
        for char in unicodedata.normalize("NFKD", text.rstrip(" "))
        if not unicodedata.combining(char)
    )
    return (
        "".join(base_chars)
        .casefold()
        .translate(HIRAGANA_TO_KATAKANA)
        .translate(SMALL_TO_LARGE_KANA)
    )


def get_parquet_mtimes(directory):
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*.parquet")
        if file.is_file()
    }


def count_parquet_rows(files):
    return sum(pq.read_metadata(file).num_rows for file in files)


def collect_scan_metrics(df, directory):
    """Execute ``df`` and return the number of "files" and "rows" scanned under ``directory``."""
    df.collect()
    counts = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif (
            node_type == "FileSourceScanExec"
            and str(directory) in node.relation().location().rootPaths().toString()
        ):
            metrics = node.metrics()
            counts.update(
                files=metrics.apply("numFiles").value(),
                rows=metrics.apply("numOutputRows").value(),
            )
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value
