"""Readers for the recording, run and log tables, with declared cleaning.

Every reader takes the folder holding the tables; nothing here names a fixed path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomark.functions.numbers import nan_to_null, plain_decimal

# Sensor columns of the valve rigs, in table order (``voltage`` arrives as text).
VALVE_FEATURES = ["vib_x", "vib_y", "motor_current", "pressure", "temp_body",
                  "temp_fluid", "voltage", "flow_rate"]
VALVE_DOUBLES = [c for c in VALVE_FEATURES if c != "voltage"]
VALVE_META = ["reading_id", "source_group", "file_name", "recorded_at",
              "anomaly", "changepoint"]

# Sensor columns of the water network, in table order.
NETWORK_FEATURES = ["level_t1", "level_t2", "level_t3", "level_t4",
                    "flow_pu1", "flow_pu2", "flow_pu3",
                    "pressure_j1", "pressure_j2", "pressure_j3"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def recorded_seconds() -> F.Column:
    """Numeric span of a valve reading's time text, for blocking long recordings.

    The text is local time. It is read without a time zone, so the span keeps
    the order of the text where clocks change.
    """
    at = F.to_timestamp_ntz(F.col("recorded_at"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.unix_date(at.cast("date")).cast("long") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)


def source_file_col() -> F.Column:
    """Recording key: folder and file name joined by an underscore."""
    return F.concat(F.col("source_group"), F.lit("_"), F.col("file_name"))


def distinct_valve_readings(raw: DataFrame) -> DataFrame:
    """One row per ``reading_id``: repeated deliveries are exact copies.

    Copies are equal in every column, so keeping any row per ``reading_id``
    keeps the reading. Copies are few, so rows are dealt out before they are
    compared; otherwise every task would first sort the whole file part it reads.
    """
    return raw.repartition("reading_id").dropDuplicates(["reading_id"])


def typed_valve_readings(raw: DataFrame) -> DataFrame:
    """Distinct readings with the recording key, NaN as null and voltage parsed."""
    return typed_columns(distinct_valve_readings(raw))


def typed_columns(df: DataFrame) -> DataFrame:
    """The recording key, NaN as null and voltage parsed; every row stays."""
    cols = [F.col("reading_id"), F.col("source_group"),
            source_file_col().alias("source_file"), F.col("recorded_at")]
    for c in VALVE_FEATURES:
        if c == "voltage":
            cols.append(plain_decimal(F.col("voltage")).alias("voltage"))
        else:
            cols.append(nan_to_null(F.col(c)).alias(c))
    cols += [F.col("anomaly"), F.col("changepoint")]
    return df.select(*cols)


def attack_label(flag: F.Column) -> F.Column:
    """Anomaly label of the network: -999 means normal, other flags pass through."""
    return F.when(flag == -999, F.lit(0)).otherwise(flag).cast("int")


def typed_network_readings(raw: DataFrame) -> DataFrame:
    cols = [F.col("row_id"), F.col("district"), F.col("datetime")]
    cols += [nan_to_null(F.col(c)).alias(c) for c in NETWORK_FEATURES]
    cols.append(attack_label(F.col("att_flag")).alias("anomaly"))
    return raw.select(*cols)
