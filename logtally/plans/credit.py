"""How much each campaign adds to the clicks of all."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.dedup import first_loaded
from logtally.operators.joins import stored_side
from logtally.operators.running import previous_row
from logtally.sources.tables import read_table

#: Fewer lost clicks than this are none.
LEAST_LOSS = 1e-6


def campaign_moves(events: DataFrame) -> DataFrame:
    """``(origin, campaign, moves, clicks)``: how often members went on from one campaign to the next, and clicked there.

    A member's opens and clicks form journeys that end with a click or with the log; ``origin`` is null where one starts.
    Each event id counts once, by its first-loaded copy. Rows without a member, campaign or time are left out.
    """
    once = first_loaded(events, columns=["id", "memberId", "campaign", "status", "created"])
    steps = once.where(F.col("status").isin("opened", "clicked")).dropna(subset=["memberId", "campaign", "created"])
    order = [F.col("memberId"), F.col("created"), F.col("id")]
    followed = previous_row(steps, order, F.struct("memberId", "campaign", "status"), "before")
    goes_on = (F.col("before.memberId") == F.col("memberId")) & (F.col("before.status") == "opened")
    return followed.groupBy(F.when(goes_on, F.col("before.campaign")).alias("origin"), "campaign").agg(
        F.count("*").alias("moves"), F.count_if(F.col("status") == "clicked").alias("clicks")
    )


def campaign_click_credit(events: DataFrame) -> DataFrame:
    """Per campaign its ``clicks``, and ``lost_clicks``: those that all campaigns together would lose without it.

    Members are taken to move between campaigns with the chances seen in the log (``campaign_moves``). Without a campaign,
    every journey that comes to it ends there. What is lost is the chance to come to the campaign
    at all, times the chance of a click from there on.

    Spark reduces the log to one row for every two campaigns. Only that table goes to the Spark driver, which solves the chances
    of all campaigns at once: its memory grows with the square of the number of campaigns and not with the log.
    """
    moves = stored_side(campaign_moves(events), "campaign-moves").toPandas()
    names = sorted(moves["campaign"].unique())
    place = {name: i for i, name in enumerate(names)}
    to = moves["campaign"].map(place).to_numpy(dtype=int)
    seen = np.bincount(to, moves["moves"], len(names))
    clicks = np.bincount(to, moves["clicks"], len(names))
    lost = np.zeros(len(names))
    if clicks.sum():
        starts = moves["origin"].isna().to_numpy()
        first = np.bincount(to[starts], moves["moves"][starts], len(names))
        chances = np.zeros((len(names), len(names)))
        chances[moves["origin"][~starts].map(place).to_numpy(dtype=int), to[~starts]] = moves["moves"][~starts]
        # Expected visits to each campaign, from each other one and from the start of a journey.
        visits = np.linalg.inv(np.eye(len(names)) - chances / seen[:, None])
        started = first / first.sum()
        reached = started @ visits / visits.diagonal()
        clicked = visits @ (clicks / seen)
        lost = clicks.sum() * reached * clicked / (started @ clicked)
        lost[lost < LEAST_LOSS] = 0.0
    rows = [(name, int(n), float(loss)) for name, n, loss in zip(names, clicks, lost, strict=True)]
    return events.sparkSession.createDataFrame(rows, "campaign string, clicks long, lost_clicks double")


def campaign_click_credit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clicks would be lost without each campaign."""
    return campaign_click_credit(read_table(spark, tables_dir, "mail_events"))
