"""Match mails sent with their opens while both arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.schemas import MAIL_LOG_SCHEMA
from logtally.streaming.reports import read_mail_stream

#: Rows reach the log at most so long after their event; later ones don't count.
MAX_DELAY = "INTERVAL '1' DAY"
#: A send whose first open comes later is reported as unopened.
OPEN_WITHIN = "INTERVAL '7' DAYS"

# Sends of rows that arrived within a day, with the first open in the seven days after them.
SEND_OPEN_SQL = """
WITH r AS (SELECT DISTINCT campaign, memberId, status, created FROM mail_events
           WHERE campaign IS NOT NULL AND memberId IS NOT NULL
             AND epoch_us(loaded_at) - created::HUGEINT * 1000 BETWEEN 0 AND 86400000000)
SELECT s.campaign, s.memberId, s.created AS sent_at, min(o.created) AS opened_at
FROM r s LEFT JOIN r o ON o.status = 'opened' AND o.campaign = s.campaign AND o.memberId = s.memberId
                      AND o.created BETWEEN s.created AND s.created + 604800000
WHERE s.status = 'sent' GROUP BY ALL
"""


def match_opens(events: DataFrame) -> DataFrame:
    """``(campaign, memberId, sent_at, opened_at)`` for every send of the stream ``events``, once its outcome is final.

    The watermark trails the latest event by the greatest delay of a row, so no row that counts comes too
    late. The join keeps a send until no open can follow it, and an open until no send before it can; the
    aggregation then has all opens of the send, and repeated rows, together.
    """
    delay = F.col("loaded_at") - F.timestamp_millis("created")
    in_time = events.where((delay >= F.expr("INTERVAL '0' DAY")) & (delay <= F.expr(MAX_DELAY)))
    timed = in_time.dropna(subset=["campaign", "memberId"]).withColumn("at", F.timestamp_millis("created"))
    sends = timed.where("status = 'sent'").select("campaign", "memberId", F.col("at").alias("sent"))
    opens = timed.where("status = 'opened'").select(
        F.col("campaign").alias("open_campaign"), F.col("memberId").alias("open_member"), F.col("at").alias("opened")
    )
    # A row exactly as old as the watermark is too late for Spark, hence the extra second.
    sends, opens = sends.withWatermark("sent", "86401 seconds"), opens.withWatermark("opened", "86401 seconds")
    same = (F.col("campaign") == F.col("open_campaign")) & (F.col("memberId") == F.col("open_member"))
    follows = F.expr(f"opened >= sent AND opened <= sent + {OPEN_WITHIN}")
    matched = sends.join(opens, same & follows, "left_outer").select(
        "campaign", "memberId", "sent", F.unix_millis("opened").alias("opened_at")
    )
    return matched.groupBy("campaign", "memberId", "sent").agg(F.min("opened_at").alias("opened_at")).select(
        "campaign", "memberId", F.unix_millis("sent").alias("sent_at"), "opened_at"
    )


def run_send_opens(spark: SparkSession, landing: str, out: str, checkpoint: str, last: bool = False) -> None:
    """Append to ``out`` every send whose outcome the mail log now in ``landing`` has made final, then stop.

    Files must arrive in the order of load times. The next call goes on from ``checkpoint``, and every
    send is written exactly once. With ``last``, the log ends here: sends that still wait are reported with what is known of
    them, and rows that arrive later are ignored.
    """
    closing = f"{checkpoint}/closing"
    end = "TIMESTAMP '9999-01-01 00:00:00Z'"
    marks = spark.range(2).select(
        F.when(F.col("id") == 0, "sent").otherwise("opened").alias("status"), F.lit("").alias("memberId"),
        F.lit("").alias("campaign"), F.expr(f"unix_millis({end})").alias("created"), F.expr(end).alias("loaded_at"),
    )
    # A send and an open far in the future move the watermark past everything before them.
    (marks if last else marks.where("false")).write.mode("append").parquet(closing)
    ending = spark.readStream.schema(MAIL_LOG_SCHEMA).parquet(closing)
    query = (
        match_opens(read_mail_stream(spark, landing).unionByName(ending))
        .writeStream.outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", f"{checkpoint}/query")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_send_opens(spark: SparkSession, out: str) -> DataFrame:
    """All sends reported so far."""
    return spark.read.schema("campaign string, memberId string, sent_at long, opened_at long").parquet(out)
