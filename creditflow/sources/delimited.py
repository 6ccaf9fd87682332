"""Semicolon-separated UTF-8 text with a header: the exchange format of the
hourly proposal archive and of the analysis extract."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Nulls are written as \N and empty text as "", so the two stay apart.
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _options(writer_or_reader, extra=None):
    opts = dict(CSV_OPTIONS)
    opts.update(extra or {})
    for k, v in opts.items():
        if v is not None:
            writer_or_reader = writer_or_reader.option(k, v)
    return writer_or_reader


def write_delimited(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as ';' text with a header line; nulls are written as \\N
    and empty text as "", so the two stay apart on re-read."""
    # A record limit of the session would cut a partition's file in two.
    writer = _options(df.write.mode("errorifexists"), {"maxRecordsPerFile": "0"} if partition_by else None)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some value under `path` holds a line break: it leaves an odd number of quotes on its line."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_delimited(spark: SparkSession, path: str, schema: StructType | str | None = None,
                   multiline: bool | None = None) -> DataFrame:
    """Read ';' text with a header, with a declared schema (or inferred over
    the whole input when none is given).

    With `multiline` each file is one task, which values with line breaks
    need; without, large files are read in parts. Unless given, a scan of the
    quotes decides."""
    if multiline is None:
        multiline = has_line_breaks(spark, path)
    reader = _options(spark.read, {"mode": "FAILFAST", "multiLine": str(multiline).lower()})
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_hourly_files(rows: DataFrame, out: str) -> DataFrame:
    """One ';' file per value of column `arquivo`, named by that value.

    Rows are shuffled by file name so each file is written by one task; the
    part file of each partition folder is then renamed to `out/<arquivo>`.
    The shuffle has an explicit partition count (the session's shuffle
    partitions): left to adaptive execution, the small archive would be
    coalesced into one task that opens every file in turn. A file in several
    parts is an error, never left out.
    Returns one row per file: hora, arquivo, n_linhas (data lines), counted
    in the written files.
    """
    spark = rows.sparkSession
    staging = f"{out}/_staging"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_delimited(rows.repartition(tasks, "arquivo"), staging, partition_by=["arquivo"])
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path
    fs = hpath(staging).getFileSystem(conf)
    by_file: dict[str, list] = {}
    for status in fs.globStatus(hpath(f"{staging}/arquivo=*/part-*")) or []:
        part = status.getPath()
        by_file.setdefault(part.getParent().getName()[len("arquivo="):], []).append(part)
    if split := sorted(name for name, parts in by_file.items() if len(parts) > 1):
        raise RuntimeError(f"{len(split)} files were written in several parts, the first is {split[0]}")

    def publish(name: str) -> None:
        if not fs.rename(by_file[name][0], hpath(f"{out}/{name}")):
            raise RuntimeError(f"{name} could not be moved to {out}")

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(publish, by_file))
    text = StructType([StructField(f.name, f.dataType) for f in rows.schema.fields if f.name != "arquivo"])
    if not by_file:
        return spark.createDataFrame([], "hora timestamp, arquivo string, n_linhas bigint")
    counts = (read_delimited(spark, out, text, multiline=True).groupBy(F.col("_metadata.file_name").alias("arquivo"))
              .agg(F.count(F.lit(1)).alias("n_linhas")))
    hour_text = F.regexp_extract("arquivo", r"(\d{8}_\d{2})", 1)
    return counts.select(F.to_timestamp(hour_text, "yyyyMMdd_HH").alias("hora"), "arquivo", "n_linhas")
