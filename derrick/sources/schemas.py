"""Declared schemas of the seven operational tables.

The first column of each table is its primary key. Keys are 64-bit. Measures
are fixed-point decimals and times carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ID = T.LongType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


SCHEMAS: dict[str, T.StructType] = {
    "wells": T.StructType(
        [
            T.StructField("well_id", _ID, False),
            T.StructField("well_name", T.StringType()),
            T.StructField("field", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("start_date", T.DateType()),
        ]
    ),
    "production": T.StructType(
        [
            T.StructField("id", _ID, False),
            T.StructField("well_id", _ID),
            T.StructField("prod_date", T.DateType()),
            T.StructField("oil_volume", _dec(10, 2)),
            T.StructField("gas_volume", _dec(10, 2)),
            T.StructField("water_cut", _dec(5, 2)),
        ]
    ),
    "telemetry": T.StructType(
        [
            T.StructField("id", _ID, False),
            T.StructField("well_id", _ID),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("pressure", _dec(8, 2)),
            T.StructField("temperature", _dec(6, 2)),
            T.StructField("power", _dec(8, 2)),
            T.StructField("pump_runtime", _dec(5, 2)),
            T.StructField("downtime", _dec(5, 2)),
        ]
    ),
    "well_targets": T.StructType(
        [
            T.StructField("id", _ID, False),
            T.StructField("well_id", _ID),
            T.StructField("target_date", T.DateType()),
            T.StructField("target_volume", _dec(10, 2)),
        ]
    ),
    "pump_sensors": T.StructType(
        [
            T.StructField("id", _ID, False),
            T.StructField("pump_id", _ID),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("vibration", _dec(6, 3)),
            T.StructField("temperature", _dec(6, 2)),
            T.StructField("current_a", _dec(6, 2)),
            T.StructField("rpm", T.IntegerType()),
        ]
    ),
    "pump_failures": T.StructType(
        [
            T.StructField("id", _ID, False),
            T.StructField("pump_id", _ID),
            T.StructField("fail_ts", T.TimestampNTZType()),
            T.StructField("fail_type", T.StringType()),
        ]
    ),
    "deliveries": T.StructType(
        [
            T.StructField("id", _ID, False),
            T.StructField("delivery_date", T.DateType()),
            T.StructField("driver", T.StringType()),
            T.StructField("route", T.StringType()),
            T.StructField("distance_km", _dec(8, 2)),
            T.StructField("volume_t", _dec(8, 2)),
            T.StructField("cost", _dec(10, 2)),
            T.StructField("delay_min", T.IntegerType()),
            T.StructField("weather", T.StringType()),
        ]
    ),
}

# Tables in the order the reports list them.
SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Primary key of each table.
PRIMARY_KEYS: dict[str, str] = {t: s.fields[0].name for t, s in SCHEMAS.items()}

# The column whose calendar day places a row in the lake; wells has none.
TIME_COLUMNS: dict[str, str] = {
    "production": "prod_date",
    "telemetry": "ts",
    "well_targets": "target_date",
    "pump_sensors": "ts",
    "pump_failures": "fail_ts",
    "deliveries": "delivery_date",
}

FACT_TABLES: tuple[str, ...] = tuple(TIME_COLUMNS)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Give ``df`` exactly the declared columns and types of ``table``.

    Columns are selected in declared order and cast; casts that change nothing
    are removed by the optimizer. Floating-point NaN, which a database would
    store as NULL, becomes NULL.
    """
    schema = SCHEMAS[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(present.get(field.name), (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(present[field.name]))
        if present.get(field.name) != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)
