"""Avro files with a declared record schema.

Spark's Avro source ships inside the Spark distribution but is registered
under the short name ``avro`` only when its module is on the classpath as a
package; the fully qualified class name works either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str, avro_schema: str | None = None) -> DataFrame:
    """Read Avro files; with ``avro_schema`` as reader schema, extra fields are skipped."""
    reader = spark.read.format(AVRO_FORMAT)
    if avro_schema:
        reader = reader.option("avroSchema", avro_schema)
    return reader.load(path)


def write_avro(df: DataFrame, out: str, avro_schema: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro files with the given writer schema.

    Required fields stay required: a null in one fails the write rather than
    being written with a changed schema.
    """
    df.write.format(AVRO_FORMAT).option("avroSchema", avro_schema).mode(mode).save(out)
