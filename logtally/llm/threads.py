"""Rebuild conversations from mail-like messages that quote each other.

Quoted lines begin with one ``>`` per level. Without the first mark, what a message quotes is the
text of the message that it answers, with that one's own quotes inside. Hashes of this text, down to
each level, lead to the answered message; so do hashes of single lines if only a part is quoted.
Answers and the messages they answer form conversations, in which every text stands
once and without quotes. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.operators.graph import connected_components
from logtally.operators.history import latest_so_far
from logtally.session import scratch_path

_MARKS = r"^(?:[ \t]*>)+"
#: The time line of a text that very many messages have is worked on in so many parts.
_SPANS = 10_000


def message_keys(messages: DataFrame) -> DataFrame:
    """``(id, at, quoted, digest)`` of what every message says itself, and of what it quotes.

    There is a digest of each line, of the whole text down to each level of quotes, and of the whole
    text with its end. They ignore case, blank lines, and how much white space there is.
    """
    def parsed(line: Column) -> Column:
        words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"(?U)\s+", " "))
        level = F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))
        return F.struct(level.alias("level"), words.alias("words"))

    def digest(text: Column) -> Column:
        return F.md5(text.cast("binary"))

    def keys(quoted: int) -> Column:
        lines = F.filter("lines", lambda x: x.level >= quoted)

        def whole(part: Column) -> Column:
            return F.array_join(F.transform(part, lambda x: F.concat_ws(" ", x.level - quoted, x.words)), "\n")

        single = F.transform(F.filter(lines, lambda x: x.level == quoted), lambda x: digest(x.words))
        levels = F.array_distinct(F.transform(lines, lambda x: x.level))
        passages = F.transform(levels, lambda k: digest(whole(F.filter(lines, lambda x: x.level <= k))))
        closed = F.when(F.size(lines) > 0, F.array(digest(F.concat(whole(lines), F.lit("\n"))))).otherwise(F.array())
        return F.transform(
            F.array_distinct(F.concat(single, passages, closed)), lambda x: F.struct(F.lit(quoted == 1).alias("quoted"), x.alias("digest"))
        )

    lines = F.filter(F.transform(F.split("text", "\r?\n"), parsed), lambda x: x.words != "")
    return (
        messages.select("id", "at", lines.alias("lines"))
        .select("id", "at", F.explode(F.concat(keys(0), keys(1))).alias("key")).select("id", "at", "key.*")
    )


def _latest_writers(keys: DataFrame, stored) -> DataFrame:
    """``(id, source, writers)`` for what each message quotes: the latest earlier message that says it, and how many do.

    Messages are reduced to one per digest and time, and the times of each digest are split
    into spans, so a greeting that most messages begin with is spread over many tasks.
    """
    # Twice the time, and one less for what is quoted: a message never answers one of the same time.
    said = keys.where("not quoted and id is not null and at is not null").groupBy("digest", (F.col("at") * 2).alias("at")).agg(
        F.max(F.struct("at", "id")).alias("source"), F.count_distinct("id").alias("n")
    )
    quoted = keys.where("quoted and at is not null").select("id", "digest", (F.col("at") * 2 - 1).alias("at"))
    times = stored(said.unionByName(quoted.select("digest", "at").distinct(), allowMissingColumns=True), "times")
    writers = stored(times.groupBy("digest").agg(F.sum("n").alias("writers")).where("writers is not null"), "writers")
    ends = times.agg(F.min("at").alias("first"), F.max("at").alias("last")).first()
    span = ((ends["last"] or 0) - (ends["first"] or 0)) // _SPANS + 1
    sources = stored(latest_so_far(times.drop("n"), ["digest"], "at", "source", span).where("source is not null"), "sources")
    return quoted.join(sources, ["digest", "at"]).join(writers, "digest").where("source.id != id").select("id", "source", "writers")


def rebuild_threads(
    messages: DataFrame, id_column: str = "message_id", sent_column: str = "sent", text_column: str = "text"
) -> DataFrame:
    """The conversation, the answered message and the unquoted text of every message.

    Returns the id, ``conversation_id`` (the least id in the conversation), ``parent_id`` (the message it
    answers, or null), ``quote_levels`` (the deepest quote), the time sent and ``body``, the text
    without quoted lines. Within a conversation, the order of ``sent`` puts every
    message after the one that it answers.

    The answered message is earlier than the answer and has the quoted text, or lines of it, as its own. What
    the fewest messages have decides: the whole text with the quotes inside it before
    the text alone, and that before single lines, of which a new one counts more than a
    signature. Of several messages with the same, it is the latest before the answer. A null or empty text has an
    empty body and no parent. A message without a time answers none, and none answers it. Rows with a null id are left as conversations of
    their own with a null ``conversation_id``; rows that repeat an id are one message and come back
    as often. An empty table gives an empty result.
    """
    spark = messages.sparkSession
    base = scratch_path(spark, "threads")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    named = messages.select(
        F.col(id_column).alias("id"), F.col(sent_column).alias("sent"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    numeric = isinstance(messages.schema[sent_column].dataType, T.NumericType)
    at = F.col("sent").cast("long") if numeric else F.unix_micros(F.col("sent").cast("timestamp"))
    keys = stored(message_keys(named.withColumn("at", at)), "keys")
    votes = _latest_writers(keys, stored).groupBy("id", "source").agg(
        F.min("writers").alias("writers"), F.count("*").alias("votes")
    )
    parents = stored(
        votes.groupBy("id").agg(F.max_by("source.id", F.struct(-F.col("writers"), "votes", "source")).alias("parent_id")),
        "parents",
    )
    conversations = stored(
        connected_components(parents.select(F.col("id").alias("src"), F.col("parent_id").alias("dst"))), "conversations"
    )
    links = stored(
        conversations.select(F.col("node").alias("id"), F.col("component").alias("conversation_id")).join(parents, "id", "left"),
        "links",
    )
    split = F.split("text", "\r?\n")
    depth = F.array_max(F.transform(split, lambda x: F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), "[^>]", ""))))
    body = F.array_join(F.filter(split, lambda x: ~x.rlike(_MARKS)), "\n")
    return named.join(links, "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("conversation_id", "id").alias("conversation_id"),
        "parent_id",
        depth.cast("long").alias("quote_levels"),
        F.col("sent").alias(sent_column),
        F.regexp_replace(body, r"(?U)^\s+|\s+\z", "").alias("body"),
    )
