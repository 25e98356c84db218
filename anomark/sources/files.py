"""Readers for raw files: CSV recordings, result logs and per-run metrics JSON.

All readers are single multi-path scans, so a folder of thousands of files is
read in parallel; file-level keys come from the ``_metadata`` column, not from
a driver-side loop over files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from anomark.functions.runid import run_id_parts

# A header line is no longer than this.
HEADER_BYTES = 1 << 16
# Encodings that need Spark's legacy Java charset support.
LEGACY_CHARSETS = {"cp1254", "windows-1254"}


def read_csv(spark: SparkSession, paths: str | Sequence[str], sep: str = ",",
             encoding: str = "UTF-8", schema: StructType | str | None = None) -> DataFrame:
    """CSV files with a header; column names are trimmed of white space.

    Without a schema every column is read as text, so numeric cleaning stays
    explicit and strict (see ``functions.numbers``). Files may order their
    columns differently or lack some: each distinct header is read by itself
    and the parts are united by name.
    """
    return _read_by_name(spark, paths, sep, encoding, schema).drop("_path")


def _read_by_name(spark: SparkSession, paths: str | Sequence[str], sep: str = ",",
             encoding: str = "UTF-8", schema: StructType | str | None = None) -> DataFrame:
    """The files as ``read_csv`` gives them, with the path of each row's file in ``_path``."""
    if encoding.lower() in LEGACY_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
              .option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
        df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
        return df.select("*", F.col("_metadata.file_path").alias("_path")).toDF(*[c.strip() for c in df.columns], "_path")
    first_line = F.substring_index(F.decode(F.substring("content", 1, HEADER_BYTES), "ISO-8859-1"), "\n", 1)
    headers = (spark.read.format("binaryFile").load(list(paths) if not isinstance(paths, str) else paths)
               .groupBy(first_line.alias("header")).agg(F.sort_array(F.collect_list("path")).alias("paths"))
               .orderBy("header").collect())
    parts = []
    for same in headers:
        df = reader.csv(same["paths"])
        parts.append(df.select("*", F.col("_metadata.file_path").alias("_path")).toDF(*[c.strip() for c in df.columns], "_path"))
    if not parts:
        raise FileNotFoundError(f"no files at {paths}")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def recordings_from_folders(spark: SparkSession, root: str, groups: Sequence[str],
                            sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """Union of every CSV file under ``root/<group>/`` for the listed groups,
    with ``source_group`` (the folder) and ``file_name`` / ``source_file``
    (``<folder>_<file name>``) taken from each row's file path. Files with
    different column sets are aligned by name (missing columns are null)."""
    parts = []
    for g in groups:
        df = _read_by_name(spark, f"{root.rstrip('/')}/{g}/*.csv", sep, encoding)
        name = F.element_at(F.split(F.col("_path"), "/"), -1)
        parts.append(df.select("*", F.lit(g).alias("source_group"), name.alias("file_name")).drop("_path"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.withColumn("source_file", F.concat(F.col("source_group"), F.lit("_"), F.col("file_name")))


def tolerant_log_scan(spark: SparkSession, path: str, columns: Sequence[str],
                      sep: str = ",") -> DataFrame:
    """A result log written as CSV text: lines with more fields than the
    header are skipped, lines with fewer are padded with nulls, and a missing
    or empty log gives no rows (with the given columns)."""
    cols = list(columns)
    schema = StructType([StructField(c, StringType()) for c in cols]
                        + [StructField("_overflow", StringType())])
    ddl = ", ".join(f"`{c}` string" for c in cols) + ", `_overflow` string"
    empty = spark.createDataFrame([], StructType(schema.fields[:-1]))
    try:
        text = spark.read.text(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return empty
        raise
    header = sep.join(cols)
    body = text.where(F.trim("value") != F.lit(header)).where(F.length(F.trim("value")) > 0)
    parsed = body.select(F.from_csv("value", ddl, {"sep": sep}).alias("r")).select("r.*")
    return parsed.where(F.col("_overflow").isNull()).drop("_overflow")


METRICS_JSON_SCHEMA = StructType([StructField(c, DoubleType()) for c in
                                  ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc",
                                   "pos_weight")] + [StructField("loss_type", StringType())])


def run_metrics_scan(spark: SparkSession, runs_root: str, file_name: str = "metrics.json") -> DataFrame:
    """One row per ``<runs_root>/<run_id>/<file_name>``: the run id from its
    folder, the metrics (missing ones null, a missing ``loss_type`` empty)."""
    df = (spark.read.schema(METRICS_JSON_SCHEMA).option("multiLine", True)
          .json(f"{runs_root.rstrip('/')}/*/{file_name}"))
    run_id = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    out = df.select(run_id.alias("run_id"), *[F.col(f.name) for f in METRICS_JSON_SCHEMA.fields])
    out = out.withColumn("loss_type", F.coalesce(F.col("loss_type"), F.lit("")))
    return out.withColumn("parsed", run_id_parts(F.col("run_id"))["valid"])
