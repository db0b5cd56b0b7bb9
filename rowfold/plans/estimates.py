"""Helpers for Spark's cost-based optimizer (CBO): enable it, read row estimates, and save or restore statistics.

PySpark prints estimates and catalog statistics only in rounded or partial form, so they are read from the JVM.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowfold.session import create_sibling_session

CBO_SETTINGS = {
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
}
STATISTICS_CLASS = "org.apache.spark.sql.catalyst.catalog.CatalogStatistics"


def create_cbo_session(spark: SparkSession) -> SparkSession:
    """Create a sibling session that uses catalog statistics to choose join order and join strategies."""
    return create_sibling_session(spark, CBO_SETTINGS)


def estimated_rows(df: DataFrame) -> int | None:
    """Return the optimizer's row count estimate without running the query, or None if statistics are missing."""
    session_class = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.classic.SparkSession"
    )
    # Estimates are computed lazily, using the configuration of the thread's active session.
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(df.sparkSession._jsparkSession)
    try:
        plan = df._jdf.queryExecution().optimizedPlan()
        plan.invalidateStatsCache()
        row_count = plan.stats().rowCount()
        return int(row_count.get()) if row_count.isDefined() else None
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def get_catalog_statistics(
    spark: SparkSession, table_name: str
) -> dict[str, Any] | None:
    """Return a catalog table's ANALYZE TABLE statistics as a dict, or None if it has none."""
    catalog, identifier = _resolve_catalog_table(spark, table_name)
    return json.loads(
        _json_mapper(spark).writeValueAsString(
            catalog.getTableMetadata(identifier).stats()
        )
    )


def restore_statistics(
    spark: SparkSession, table_name: str, statistics: dict[str, Any]
) -> None:
    """Restore statistics returned by ``get_catalog_statistics`` without scanning the table."""
    (catalog, identifier), mapper = _resolve_catalog_table(
        spark, table_name
    ), _json_mapper(spark)
    jvm_statistics = mapper.readValue(
        json.dumps(statistics), mapper.getTypeFactory().findClass(STATISTICS_CLASS)
    )
    catalog.alterTableStats(identifier, spark._jvm.scala.Some(jvm_statistics))


def _resolve_catalog_table(spark: SparkSession, table_name: str) -> tuple[Any, Any]:
    state = spark._jsparkSession.sessionState()
    return state.catalog(), state.sqlParser().parseTableIdentifier(table_name)


def _json_mapper(spark: SparkSession) -> Any:
    jackson = spark._jvm.com.fasterxml.jackson
    mapper = jackson.databind.ObjectMapper().registerModule(
        jackson.module.scala.DefaultScalaModule()
    )
    return mapper.configure(
        jackson.databind.DeserializationFeature.USE_LONG_FOR_INTS, True
    )
