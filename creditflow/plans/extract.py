"""Exchange of the analysis extract as semicolon-separated text.

The modelling side historically received the extract as a ';' text file
and re-inferred its types. This job writes the extract in that format and
reads it back with the table's declared schema, so a hand-off through text
loses nothing: nulls stay apart from empty text, padding and accents
survive, quotes and separators inside text are escaped, NaN stays NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.session import work_dir
from creditflow.sources.delimited import read_delimited, write_delimited
from creditflow.sources.tables import read_table, schema_of


def export_extract(df: DataFrame, path: str) -> None:
    write_delimited(df, path)


def import_extract(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, schema_of("base_analitica"))


def analysis_extract_roundtrip_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write base_analitica as ';' text and read it back with its schema."""
    path = out or work_dir(spark, "analysis_extract")
    export_extract(read_table(spark, root, "base_analitica"), path)
    return import_extract(spark, path)
