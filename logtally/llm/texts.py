"""Run a function over the whole text of every document, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.session import scratch_path

_ARROW = {
    "long": (T.LongType(), pa.int64()),
    "double": (T.DoubleType(), pa.float64()),
    "boolean": (T.BooleanType(), pa.bool_()),
    "string": (T.StringType(), pa.string()),
    "longs": (T.ArrayType(T.LongType()), pa.list_(pa.int64())),
    "ints": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32())),
}


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; a null text is empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def with_row_place(docs: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` of every row, and ``at``: the file and row number, which tell apart rows that repeat.

    A table that isn't read from Parquet files is written to the checkpoint folder first.
    """
    try:
        source = docs.metadataColumn("_metadata")
        at = F.struct(F.xxhash64(source["file_path"]).alias("file"), source["row_index"].alias("row"))
        return docs.select(at.alias("at"), *[column.alias(name) for name, column in columns.items()])
    except AnalysisException:
        path = scratch_path(docs.sparkSession, "rows")
        docs.select(*[column.alias(name) for name, column in columns.items()]).write.parquet(path)
        return with_row_place(docs.sparkSession.read.parquet(path), **{name: F.col(name) for name in columns})


def map_texts(
    docs: DataFrame,
    outputs: dict[str, str],
    prepare: Callable[[], Callable],
    id_column: str = "doc_id",
    text_column: str = "text",
    by_batch: bool = False,
) -> DataFrame:
    """One row per document: its id and the values computed from its UTF-8 bytes.

    ``outputs`` names the values and their types (long, double, boolean, string, longs, ints).
    ``prepare`` runs once in each task and returns the function for one text, so
    tables and caches are built once and not for every row; with ``by_batch``, the function gets an
    iterator of texts and returns their rows. Only the id and the text are read, whatever
    other columns the table has.
    """
    schema = T.StructType(
        [docs.schema[id_column], *[T.StructField(name, _ARROW[kind][0]) for name, kind in outputs.items()]]
    )
    kinds = [_ARROW[kind][1] for kind in outputs.values()]
    names = [id_column, *outputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = prepare()
        for batch in batches:
            texts = utf8_texts(batch.column(1))
            rows = of_text(texts) if by_batch else [of_text(text) for text in texts]
            values = zip(*rows, strict=True) if rows else [()] * len(kinds)
            columns = [pa.array(v, type=kind) for v, kind in zip(values, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(run, schema)
