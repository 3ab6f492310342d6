"""Schemas of the mail log, the typed report inputs, the report and their Avro records."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The twelve fields of the mail event record, in record order.
MAIL_FIELDS = [
    "status", "email", "reason", "memberId", "campaign", "created",
    "id", "lang", "premium", "visits", "adId", "monthly",
]

MAIL_RECORD_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("memberId", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("created", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("premium", T.BooleanType()),
    T.StructField("visits", T.IntegerType()),
    T.StructField("adId", T.IntegerType()),
    T.StructField("monthly", T.BooleanType()),
])

# The mail log as stored: the record plus the template id and the load time.
MAIL_LOG_SCHEMA = T.StructType(
    MAIL_RECORD_SCHEMA.fields
    + [T.StructField("templateId", T.IntegerType()), T.StructField("loaded_at", T.TimestampType())]
)

MAIL_LOG_COLUMNS = [f.name for f in MAIL_LOG_SCHEMA.fields]

INPUT_RECORD_TYPE = T.StructType([
    T.StructField("day", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("monthly", T.BooleanType()),
])

# The four keys of the daily report, in table order.
REPORT_KEYS = ["day", "campaign", "status", "monthly"]

# Report table columns, in table order.
REPORT_COLUMNS = [
    "day", "campaign", "status", "count", "start_date", "median_date", "end_date", "monthly",
]

REPORT_SCHEMA = T.StructType([
    T.StructField("day", T.LongType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("start_date", T.LongType()),
    T.StructField("median_date", T.LongType()),
    T.StructField("end_date", T.LongType()),
    T.StructField("monthly", T.BooleanType()),
])

# Field order of the packed report record and of its Avro files.
REPORT_RECORD_FIELDS = [
    "day", "status", "count", "campaign", "start_date", "median_date", "end_date", "monthly",
]

_AVRO_TYPES = {
    T.StringType(): "string",
    T.LongType(): "long",
    T.IntegerType(): "int",
    T.BooleanType(): "boolean",
}


def avro_record_schema(name: str, namespace: str, schema: T.StructType, order: list[str]) -> str:
    """Avro schema JSON with every field required (no unions, no defaults)."""
    by_name = {f.name: f for f in schema.fields}
    fields = [{"name": n, "type": _AVRO_TYPES[by_name[n].dataType]} for n in order]
    return json.dumps({"type": "record", "name": name, "namespace": namespace, "fields": fields})


MAIL_AVRO_SCHEMA = avro_record_schema("MailReport", "logtally.mail", MAIL_RECORD_SCHEMA, MAIL_FIELDS)
REPORT_AVRO_SCHEMA = avro_record_schema("BIReport", "logtally.mail", REPORT_SCHEMA, REPORT_RECORD_FIELDS)
