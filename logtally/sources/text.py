"""Text files in, headerless tab-separated part files out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per line of the text files under ``path``: ``(path, line)``.

    Line breaks (``\\n``, ``\\r\\n``, ``\\r``) are removed. Large files are split
    across tasks by the text reader, so one big file does not make one big task.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def write_tsv(df: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Write rows as ``col1<TAB>col2...`` lines, no header, no quoting, plus ``_SUCCESS``.

    Nulls are written as empty fields. Values holding a tab or line break would
    shift columns, so the write fails on them instead of writing a bad file.
    Rows keep the partitioning and the order within partitions of ``df``, so a
    caller that sorts within partitions gets sorted part files.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    bad = F.lit(False)
    for f in fields:
        bad = bad | f.rlike("[\\t\\n\\r]")
    line = F.when(bad, F.raise_error(F.lit("tab or line break inside a TSV field"))).otherwise(
        F.concat_ws("\t", *fields)
    )
    df.select(line.alias("value")).write.mode(mode).text(out)


def read_tsv_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` part files back as ``(word string, count bigint)``.

    Spark takes a U+FEFF at the start of a file for a byte order mark and skips it, so a first
    word that begins with that character comes back without it.
    """
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
    return spark.read.schema(schema).option("sep", "\t").option("quote", "").option(
        "escape", ""
    ).option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(
        path
    )
