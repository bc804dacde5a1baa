"""Column-level data quality monitors: a registry and the functions that compute their metrics."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
)

from tillsight.functions.dates import timestamp_ntz_literal
from tillsight.operators.joins import union_all
from tillsight.operators.reshape import explode_records
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.raw import RawTables
from tillsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each function takes the monitored column and the measurement timestamp.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "null_count": lambda column, now: count_if(column.isNull()),
    "duplicate_count": lambda column, now: count(column) - count_distinct(column),
    "unique_count": lambda column, now: count_distinct(column),
    "freshness": lambda column, now: floor((now - F.max(column)).cast("decimal(20,6)")),
}
MUST_BE_ZERO = ("null_count", "duplicate_count")


@dataclass(frozen=True)
class Monitor:
    """A data quality metric on one column, with its intended evaluation interval."""

    table_name: str
    column_name: str
    metric_name: str
    schedule_minutes: int = 60

    def __post_init__(self):
        if self.metric_name not in MEASURES:
            raise ValueError(
                f"{self.metric_name!r} is not one of {', '.join(MEASURES)}"
            )

    @property
    def kind(self) -> str:
        return f"{self.metric_name.removesuffix('_count')}_monitor"

    @property
    def name(self) -> str:
        return f"{self.metric_name}({self.table_name}.{self.column_name})"


class MonitorRegistry:
    """Registry of the monitors attached to a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._registry = warehouse.registry("monitors")

    def attach(self, *monitors: Monitor) -> list[Monitor]:
        """Attach monitors and return the new ones. Those already attached are logged and skipped."""
        added = self._registry.add(
            {monitor.name: asdict(monitor) for monitor in monitors}
        )
        for monitor in monitors:
            status = "attached" if monitor.name in added else "already attached"
            log.info("%s: %s", monitor.name, status)
        return [monitor for monitor in monitors if monitor.name in added]

    def detach(self, monitor: Monitor) -> bool:
        """Detach a monitor and return whether it was attached."""
        return self._registry.discard(monitor.name)

    def monitors(self) -> list[Monitor]:
        return [Monitor(**entry) for entry in self._registry.entries().values()]

    def listing(self) -> DataFrame:
        """Return one row per monitor, with its schedule."""
        schema = "table_name string, column_name string, metric_name string, schedule_minutes int"
        return create_local_dataframe(
            self._spark, map(astuple, self.monitors()), schema
        )


def measure(tables: RawTables, monitors: Iterable[Monitor], now: datetime) -> DataFrame:
    """Return one result row per monitor, scanning each monitored table once."""
    by_table: dict[str, list[Monitor]] = {}
    for monitor in monitors:
        by_table.setdefault(monitor.table_name, []).append(monitor)
    if not by_table:
        raise ValueError("no monitor is attached")
    results_df = union_all(
        _measure_table(tables[name], table_monitors, timestamp_ntz_literal(now))
        for name, table_monitors in by_table.items()
    )
    is_violation = col("metric_name").isin(*MUST_BE_ZERO) & (col("metric_value") > 0)
    return results_df.withColumns(
        {"is_violation": is_violation, "measured_at": timestamp_ntz_literal(now)}
    )


def profile_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """Count the nulls in every column of a table in a single pass."""
    non_null_counts_sql = ", ".join(f"'{name}', count(`{name}`)" for name in df.columns)
    return (
        df.selectExpr("count(*) AS total_rows", f"map({non_null_counts_sql}) AS filled")
        .select("total_rows", explode("filled").alias("column_name", "values"))
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            "total_rows",
            (col("total_rows") - col("values")).alias("null_count"),
        )
    )


def _measure_table(
    df: DataFrame, monitors: Sequence[Monitor], now: Column
) -> DataFrame:
    metric_exprs = [
        MEASURES[monitor.metric_name](col(monitor.column_name), now).cast("long")
        for monitor in monitors
    ]
    return df.agg(array(*metric_exprs).alias("values")).select(
        explode_records(
            {
                "table_name": monitor.table_name,
                "column_name": monitor.column_name,
                "metric_name": monitor.metric_name,
                "metric_value": col("values")[index],
            }
            for index, monitor in enumerate(monitors)
        )
    )
