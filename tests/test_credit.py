"""Clicks lost without a campaign, against a plain simulation of all chances."""

import random
from collections import Counter

import pytest

from logtally.plans.credit import campaign_click_credit
from tests.test_journeys import events


def click_chance(moves, without=None):
    """Chance of a click from the start, by following all moves until hardly anyone is left."""
    leaving = Counter()
    for (origin, _), n in moves.items():
        leaving[origin] += n
    at, clicked = {"start": 1.0}, 0.0
    while sum(at.values()) > 1e-13:
        then = Counter()
        for (origin, to), n in moves.items():
            then[to] += at.get(origin, 0.0) * n / leaving[origin]
        clicked += then.pop("click", 0.0)
        at = {state: share for state, share in then.items() if state not in ("exit", without)}
    return clicked


def test_lost_clicks_equal_following_all_moves(spark):
    rng = random.Random(4)
    rows = [(f"{i:03}", rng.choice("abcdefgh"), rng.choice("uvwxyz"), rng.choice(["opened", "opened", "clicked", "sent"]), rng.randrange(40), 1) for i in range(150)]
    rows += [("900", "solo", "quiet", "opened", 1, 1)]
    moves, clicks = Counter(), Counter()
    for member in {r[1] for r in rows}:
        state = "start"
        for _, _, campaign, status, _, _ in sorted((r for r in rows if r[1] == member and r[3] != "sent"), key=lambda r: (r[4], r[0])):
            moves[state, campaign] += 1
            state = campaign
            if status == "clicked":
                moves[campaign, "click"] += 1
                clicks[campaign] += 1
                state = "start"
        if state != "start":
            moves[state, "exit"] += 1
    odd = [*rows[:20], ("901", None, "u", "clicked", 1, 1), ("902", "a", None, "clicked", 1, 1), ("000", "a", "u", "clicked", 1, 2)]
    got = {r.campaign: (r.clicks, r.lost_clicks) for r in campaign_click_credit(events(spark, rows + odd)).collect()}
    everything, total = click_chance(moves), sum(clicks.values())
    assert set(got) == {*"uvwxyz", "quiet"}
    for campaign, (own, lost) in got.items():
        assert own == clicks[campaign] and own - 1e-6 <= lost <= total + 1e-6
        assert lost == pytest.approx(total * (1 - click_chance(moves, campaign) / everything), abs=1e-6)


def test_no_clicks_are_lost_where_nobody_clicks(spark):
    rows = [("1", "a", "x", "opened", 1, 1)]
    assert [tuple(r) for r in campaign_click_credit(events(spark, rows)).collect()] == [("x", 0, 0.0)]
    assert campaign_click_credit(events(spark, rows).where("false")).count() == 0
