"""Readers and writers: Parquet tables, text files, Avro files, TSV part files."""

from logtally.sources.avro import AVRO_FORMAT, read_avro, write_avro
from logtally.sources.tables import read_table, table_path
from logtally.sources.text import read_tsv_pairs, scan_text, write_tsv
from logtally.sources.values import scan_repeated, scan_values

__all__ = [
    "AVRO_FORMAT", "read_avro", "read_table", "read_tsv_pairs", "scan_repeated", "scan_text",
    "scan_values", "table_path", "write_avro", "write_tsv",
]
