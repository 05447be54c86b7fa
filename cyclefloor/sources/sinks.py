"""Writers and readers for job outputs.

Outputs are published as versions: each run writes a fresh folder ``<base>/runs/<run id>`` and only
after every write has succeeded records a commit marker ``<base>/_commits/<run id>``. Readers take
the latest committed version, so a failed run leaves the previous outputs readable and unchanged,
and nothing is deleted. Per-key tables that are refreshed in place use Spark's dynamic partition
overwrite instead, which replaces only the partitions being written.
"""

from __future__ import annotations

import os

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cyclefloor.session import materialize, new_run_id
from cyclefloor.sources import key_files

# Ship the writer by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(key_files)

# Gap report columns as written to CSV: the key is named ``country`` and flags are written as 0.0/1.0.
CSV_REPORT_COLUMNS = [
    "country",
    "quarter",
    "urate_gap",
    "urate_gap_ratio",
    "urate",
    "urate_ceiling",
    "urate_peak",
    "urate_trough",
]
REPORT_COLUMNS = [
    "area",
    "quarter",
    "urate_gap",
    "urate_gap_ratio",
    "urate",
    "urate_ceiling",
    "urate_peak",
    "urate_trough",
]


def version_dir(base: str, run_id: str) -> str:
    return f"{base.rstrip('/')}/runs/{run_id}"


def commit(spark: SparkSession, base: str, run_id: str) -> None:
    """Record that run ``run_id`` of ``base`` is complete."""
    marker = spark.createDataFrame([(run_id,)], "run_id STRING")
    marker.coalesce(1).write.mode("errorifexists").json(f"{base.rstrip('/')}/_commits/{run_id}")


def latest_run(spark: SparkSession, base: str) -> str | None:
    """The latest committed run id of ``base``; None when nothing was committed."""
    try:
        marks = spark.read.schema("run_id STRING").json(f"{base.rstrip('/')}/_commits/*")
        row = marks.agg(F.max("run_id")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row[0] if row else None


def current_dir(spark: SparkSession, base: str) -> str:
    run = latest_run(spark, base)
    if run is None:
        raise FileNotFoundError(f"no committed output under {base}")
    return version_dir(base, run)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_columns(key: str = "area") -> list[Column]:
    """The columns of a report in file layout: key named ``country``, flags as doubles."""
    flags = ("urate_peak", "urate_trough")
    others = [F.col(c).cast("double").alias(c) if c in flags else F.col(c) for c in CSV_REPORT_COLUMNS[1:]]
    return [F.col(key).alias("country"), *others]


def report_for_csv(report: DataFrame, key: str = "area") -> DataFrame:
    """The report in file layout, rows in key order."""
    return report.select(*csv_columns(key))


def write_report_csv(report: DataFrame, path: str, key: str = "area", single_file: bool = True) -> None:
    """The combined report as CSV with a header; null as an empty field.

    ``single_file`` gathers the rows into one file in key and quarter order, as a dashboard expects.
    They are sorted in many tasks and saved; one task then copies them to the file in that order, row by
    row, so it needs little memory however long the report is.
    """
    out = report_for_csv(report, key)
    if single_file:
        out = materialize(out.orderBy("country", "quarter")).coalesce(1)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, key: str = "area") -> DataFrame:
    """Read a written report CSV with its schema.

    Empty fields read as null; ``inf``, ``Infinity`` and ``+inf`` in any letter case read as
    +Infinity; the 0.0/1.0 flags read as integers.
    """
    raw = spark.read.schema(
        "country STRING, quarter STRING, urate_gap STRING, urate_gap_ratio STRING, urate STRING, "
        "urate_ceiling STRING, urate_peak STRING, urate_trough STRING"
    ).option("header", True).csv(path)

    def number(c: str):
        t = F.lower(F.trim(F.col(c)))
        return (
            F.when(t.isNull() | (t == ""), F.lit(None).cast("double"))
            .when(t.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
            .when(t.isin("-inf", "-infinity"), F.lit(float("-inf")))
            .when(t == "nan", F.lit(float("nan")))
            .otherwise(t.cast("double"))
        )

    return raw.select(
        F.col("country").alias(key),
        "quarter",
        number("urate_gap").alias("urate_gap"),
        number("urate_gap_ratio").alias("urate_gap_ratio"),
        number("urate").alias("urate"),
        number("urate_ceiling").alias("urate_ceiling"),
        number("urate_peak").cast("int").alias("urate_peak"),
        number("urate_trough").cast("int").alias("urate_trough"),
    )


def one_file_per_key(rows: DataFrame, key: str, *order: str) -> DataFrameWriter:
    """A writer that gives each key's folder one file, in the given order.

    The work grows with the number of files more than with their size. So it is shared by all shuffle
    partitions, even if the rows would fit in few, and each task moves its own files into place.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = rows.repartition(tasks, key).sortWithinPartitions(key, *order)
    moved_by_tasks = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    return clustered.write.mode("errorifexists").options(**moved_by_tasks).partitionBy(key)


def write_by_key(report: DataFrame, parquet_path: str, csv_path: str, key: str = "area") -> None:
    """One Parquet and one CSV output per key, rows with any null dropped, sorted by quarter.

    A key without any complete row gets a Parquet folder without rows and a CSV of the header alone.
    ``report`` may be read several times and should be stored.
    """
    folders = [local_folder(report.sparkSession, path) for path in (parquet_path, csv_path)]
    if None in folders:
        write_by_key_to_store(report, parquet_path, csv_path, key)
    else:
        write_by_key_to_disk(report, *folders, key)


def local_folder(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a local or mounted disk; None for one in any other store."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getPath() if fs.getScheme() == "file" else None


def write_by_key_to_disk(report: DataFrame, parquet_folder: str, csv_folder: str, key: str) -> None:
    """:func:`write_by_key` in one pass: each task gathers the rows of its keys and writes both files of each."""
    complete = F.lit(True)
    for name, kind in report.dtypes:
        complete &= F.col(name).isNotNull() & (~F.isnan(name) if kind == "double" else F.lit(True))
    columns = ["quarter", *[c for c in report.columns if c not in (key, "quarter")]]
    row = F.struct(*columns, F.to_csv(F.struct(*csv_columns(key))).alias("line"))
    tasks = int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    gathered = (
        report.filter(F.col(key).isNotNull())
        .select(key, F.when(complete, row).alias("row"))
        .repartition(tasks, key)
        .groupBy(key)
        .agg(F.array_sort(F.collect_list("row")).alias("rows"))
    )
    for folder in (parquet_folder, csv_folder):
        os.makedirs(folder)
    header = ",".join(CSV_REPORT_COLUMNS)
    gathered.mapInArrow(key_files.file_writer(parquet_folder, csv_folder, header), "keys LONG").agg(F.sum("keys")).collect()
    for folder in (parquet_folder, csv_folder):
        open(f"{folder}/_SUCCESS", "w").close()


def write_by_key_to_store(report: DataFrame, parquet_path: str, csv_path: str, key: str) -> None:
    """:func:`write_by_key` through Spark's own writers, which reach any store."""
    complete = report.dropna()
    one_file_per_key(complete, key, "quarter").parquet(parquet_path)
    rows = report_for_csv(complete, key).withColumn(key, F.col("country"))
    one_file_per_key(rows, key, "quarter").option("header", True).csv(csv_path)
    keys = report.select(key).distinct().filter(F.col(key).isNotNull())
    empty = keys.join(complete.select(key).distinct(), key, "left_anti")
    header = F.lit(",".join(report_for_csv(report, key).columns))
    named = empty.select(key, header.alias("value"))
    named.write.mode("append").partitionBy(key).text(csv_path)
    # Readers skip files whose name starts with an underscore, so these only make the folders.
    named.write.mode("append").option("mapreduce.output.basename", "_no_rows").partitionBy(key).text(parquet_path)


def new_version(base: str) -> tuple[str, str]:
    run = new_run_id()
    return run, version_dir(base, run)
