"""Source tables read with fixed schemas.

``FreightSources`` bundles the seven warehouse tables the export reads.  It can
be built from a folder of Parquet files (one ``<name>.parquet`` per table) or
from DataFrames the caller already has, for example tables of a catalog.
Reading is lazy: filters and column selections of later steps reach the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulwise import schemas
from haulwise.functions.columns import utc_wall_clock


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read one Parquet table, forcing the expected column names and types.

    Missing columns read as NULL.  Zoned timestamps are converted to UTC
    wall-clock time; naive ones are taken as UTC already.
    """
    df = spark.read.parquet(path)
    cols = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name in types:
            c = F.col(field.name)
            if isinstance(types[field.name], T.TimestampType) and isinstance(field.dataType, T.TimestampNTZType):
                # Zoned instants become UTC wall-clock time, never session-zone time.
                c = utc_wall_clock(c)
            cols.append(c.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_path(folder, name), schemas.SOURCE_SCHEMAS[name])


@dataclass(frozen=True)
class FreightSources:
    """The warehouse tables the trace and milestone exports read."""

    tracking_updates: DataFrame
    stop_events: DataFrame
    route_stops: DataFrame
    routes: DataFrame
    orders: DataFrame
    order_references: DataFrame
    driver_assignments: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "FreightSources":
        def r(name):
            return read_named(spark, folder, name)

        return cls(
            tracking_updates=r("tracking_updates"),
            stop_events=r("stop_events"),
            route_stops=r("route_stops"),
            routes=r("routes"),
            orders=r("freight_orders"),
            order_references=r("order_references"),
            driver_assignments=r("driver_assignments"),
        )

    def replace(self, **tables: DataFrame) -> "FreightSources":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(tables)
        return FreightSources(**values)
