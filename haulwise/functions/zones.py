"""Time-zone abbreviations and UTC offsets as a join, not a per-row function.

Spark has no per-row zone abbreviation: ``date_format(ts, "zzz")`` prints the
session zone and ``convert_timezone`` rejects bad names by failing the whole
job.  Instead the IANA database is expanded into a table of intervals

    (zone, year, valid_from, valid_to, abbreviation, offset_minutes)

with one row for every stretch of constant offset and abbreviation in each
calendar year.  Rows are labelled by a broadcast equi-join on zone and year
plus ``valid_from <= ts < valid_to``, so each row probes only the few
intervals of its own zone and year.

The table serves any date.  No zone changed before its first year, and after
its last one every zone follows a yearly rule without end.  Such a rule
depends only on the weekday of 1 January and on the leap day, so a later date
is looked up in a year of the table that agrees in both.

The table is built on the executors (one task per zone and year) from Python's
``zoneinfo``, written once under the checkpoint folder and reused.  It has the
same size for any data, which is what makes broadcasting it safe.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
import zoneinfo
from datetime import date, datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulwise import paths
from haulwise.functions import columns as C

FIRST_YEAR = 1840
#: The last 28 years have every kind of year: all weekdays of 1 January, with and without a leap day.
LAST_YEAR = 2128

ZONE_TABLE_SCHEMA = T.StructType([
    T.StructField("tz_zone", T.StringType(), False),
    T.StructField("tz_year", T.IntegerType(), False),
    T.StructField("tz_from", T.TimestampNTZType(), False),
    T.StructField("tz_to", T.TimestampNTZType(), False),
    T.StructField("tz_abbreviation", T.StringType(), True),
    T.StructField("tz_offset_minutes", T.IntegerType(), False),
])

_cache: dict[str, str] = {}
_BUILDING = threading.Lock()


def zone_names() -> list[str]:
    """Every key ``zoneinfo.ZoneInfo`` accepts on this host, links included."""
    return sorted(zoneinfo.available_timezones())


def _fingerprint(names: list[str]) -> str:
    probe = datetime(2020, 6, 1, tzinfo=timezone.utc)
    h = hashlib.sha1()
    for n in names:
        z = zoneinfo.ZoneInfo(n)
        h.update(f"{n}:{probe.astimezone(z).utcoffset()}".encode())
    return h.hexdigest()[:12]


def _intervals(pdf_iter):
    """mapInPandas body: expand (zone, year) rows into constant intervals.

    Looks at every day: some places kept summer time for under a week.
    """
    day = 86400

    def state(tz, t):
        d = datetime.fromtimestamp(t, tz)
        return d.utcoffset(), d.tzname()

    for pdf in pdf_iter:
        out = []
        for name, year in zip(pdf["tz_zone"], pdf["tz_year"]):
            tz = zoneinfo.ZoneInfo(name)
            start = int(datetime(int(year), 1, 1, tzinfo=timezone.utc).timestamp())
            end = int(datetime(int(year) + 1, 1, 1, tzinfo=timezone.utc).timestamp())
            now = state(tz, start)
            for t in range(start, end, day):
                later = min(t + day, end - 1)
                if (then := state(tz, later)) == now:
                    continue
                while later - t > 1:
                    middle = (t + later) // 2
                    if state(tz, middle) == now:
                        t = middle
                    else:
                        later = middle
                out.append((name, int(year), start, later, now[1] or "UTC", now[0] // timedelta(minutes=1)))
                start, now = later, then
            out.append((name, int(year), start, end, now[1] or "UTC", now[0] // timedelta(minutes=1)))
        res = pd.DataFrame(
            out,
            columns=["tz_zone", "tz_year", "f", "t", "tz_abbreviation", "tz_offset_minutes"],
        )
        res["tz_from"] = pd.to_datetime(res.pop("f"), unit="s")
        res["tz_to"] = pd.to_datetime(res.pop("t"), unit="s")
        res["tz_year"] = res["tz_year"].astype("int32")
        res["tz_offset_minutes"] = res["tz_offset_minutes"].astype("int32")
        yield res[[f.name for f in ZONE_TABLE_SCHEMA.fields]]


def zone_table(spark: SparkSession) -> DataFrame:
    """The interval table for ``FIRST_YEAR`` to ``LAST_YEAR`` inclusive."""
    names = zone_names()
    key = spark.sparkContext.applicationId
    with _BUILDING:
        path = _cache.get(key)
        if path is None or not paths.is_committed(spark, path):
            root = f"{paths.checkpoint_root(spark)}/haulwise/zones/{_fingerprint(names)}-{FIRST_YEAR}-{LAST_YEAR}"
            path = next((p for n in paths.list_dirs(spark, root) if paths.is_committed(spark, p := f"{root}/{n}")), None)
            if path is None:
                # a folder of its own, as other applications may build the table at the same time
                path = f"{root}/{uuid.uuid4().hex}"
                _build(spark, names, path)
            _cache[key] = path
    return spark.read.schema(ZONE_TABLE_SCHEMA).parquet(path)


def _build(spark: SparkSession, names, path: str) -> None:
    grid = spark.createDataFrame([(n, y) for n in names for y in range(FIRST_YEAR, LAST_YEAR + 1)], "tz_zone string, tz_year int")
    tasks = max(1, spark.sparkContext.defaultParallelism) * 4
    grid.repartition(tasks).mapInPandas(_intervals, ZONE_TABLE_SCHEMA).write.parquet(path)


def _years_ahead(ts: Column) -> Column:
    """Years from ``ts`` to a year of the table whose labels fall on the same days."""
    year = F.year(ts)
    kind = F.dayofweek(F.make_date(year, F.lit(1), F.lit(1))) * 1000 + F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))
    alike = {}
    for y in range(LAST_YEAR - 27, LAST_YEAR + 1):
        weekday = date(y, 1, 1).isoweekday() % 7 + 1
        alike[weekday * 1000 + date(y, 12, 31).timetuple().tm_yday] = y
    years = F.create_map(*[F.lit(x) for pair in alike.items() for x in pair])
    return F.when(year > LAST_YEAR, F.element_at(years, kind) - year).otherwise(F.greatest(F.lit(0), FIRST_YEAR - year))


def offset_text(minutes, exact: bool = False) -> Column:
    """'UTC+5:30' style text for an offset in minutes.

    By default hours are floored, so a negative fractional offset such as
    -210 minutes prints 'UTC-4:30', the established format partners already
    receive.  ``exact=True`` prints the true offset ('UTC-3:30').
    """
    m = C.col(minutes)
    if exact:
        h = F.when(m >= 0, F.floor(m / 60)).otherwise(-F.floor(-m / 60))
        r = F.abs(m - h * 60)
        sign = F.when(m >= 0, F.lit("+")).otherwise(F.lit("-"))
    else:
        h = F.floor(m / 60)
        r = m - h * 60
        sign = F.when(h >= 0, F.lit("+")).otherwise(F.lit("-"))
    tail = F.when(r > 0, F.concat(F.lit(":"), F.lpad(r.cast("string"), 2, "0"))).otherwise(F.lit(""))
    return F.concat(F.lit("UTC"), sign, F.abs(h).cast("string"), tail)


def with_time_labels(
    df: DataFrame,
    ts: str,
    zone: str,
    *,
    exact_offsets: bool = False,
    few_rows: bool = False,
) -> DataFrame:
    """Add date_time, key_time, zone_ok, zone_code, zone_offset.

    With ``few_rows``, intervals are made for the rows' own zones and years
    only, and no table is written.

    * NULL zone: code 'UTC', offset 'UTC+0'.
    * A zone that is not an exact database name ('' and 'CST' included):
      ``zone_ok`` false and NULL labels.
    """
    names = zone_names()
    z = F.col(zone)
    t = F.col(ts)
    # a column of its own, as the join needs it four times
    looked_up = F.col("_looked_up")
    dated = df.withColumn("_looked_up", t + F.make_ym_interval(_years_ahead(t)))
    if few_rows:
        own = dated.where(z.isin(names) & t.isNotNull()).select(z.alias("tz_zone"), F.year(looked_up).alias("tz_year")).distinct()
        table = own.mapInPandas(_intervals, ZONE_TABLE_SCHEMA)
    else:
        table = zone_table(df.sparkSession)
    # texts are made once per interval, not once per row
    table = table.withColumn("tz_offset", offset_text("tz_offset_minutes", exact_offsets)).drop("tz_offset_minutes")
    labelled = dated.join(
        table if few_rows else F.broadcast(table),
        (z == F.col("tz_zone"))
        & (F.year(looked_up) == F.col("tz_year"))
        & (F.col("tz_from") <= looked_up)
        & (looked_up < F.col("tz_to")),
        "left",
    )
    known = z.isin(names)
    matched = F.col("tz_zone").isNotNull()
    return (
        labelled.withColumn("date_time", C.zulu_datetime(t))
        .withColumn("key_time", C.key_time(t))
        .withColumn("zone_ok", z.isNull() | known)
        .withColumn(
            "zone_code",
            F.when(z.isNull(), F.lit("UTC")).when(matched, F.col("tz_abbreviation")),
        )
        .withColumn(
            "zone_offset",
            F.when(z.isNull(), F.lit("UTC+0")).when(matched, F.col("tz_offset")),
        )
        .drop("_looked_up", "tz_zone", "tz_year", "tz_from", "tz_to", "tz_abbreviation", "tz_offset")
    )
