"""Physical plans: one shuffle per report or count, no Python in the hot path, broadcast catalog."""

from logtally.operators.aggregates import group_count, group_min
from logtally.operators.joins import join_small
from logtally.plans import reports, words


def plan_of(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_exchanges(plan):
    return sum(1 for line in plan.splitlines() if line.strip().startswith("(") and "Exchange" in line and "Reused" not in line)


def test_report_is_one_aggregation_one_shuffle(spark, data_root, capsys):
    events = spark.read.parquet(f"{data_root}/sf0.001/mail_events.parquet")
    plan = plan_of(reports.campaign_report(events), capsys)
    assert count_exchanges(plan) == 1
    assert "HashAggregate" in plan and "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<status:string,campaign:string,created:bigint,monthly:boolean>" in plan


def test_word_count_is_one_shuffle_without_python(spark, data_root, capsys):
    lines = spark.read.parquet(f"{data_root}/sf0.001/text_lines.parquet")
    plan = plan_of(words.word_count(lines), capsys)
    assert count_exchanges(plan) == 1 and "Python" not in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_join_of_small_report_parts_broadcasts(spark, data_root, capsys):
    rows = reports.with_day(spark.read.parquet(f"{data_root}/sf0.001/mail_events.parquet"))
    keys = ["day", "campaign", "status", "monthly"]
    plan = plan_of(join_small(group_count(rows, keys), group_min(rows, keys, "created"), keys), capsys)
    assert "BroadcastHashJoin" in plan


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
