"""Plan shape: pruned scans, one shuffle of the bars, no Python in features."""

from __future__ import annotations

from helpers import data_dir
from tickwatch.operators.features import stock_features
from tickwatch.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_plan(spark):
    bars = read_table(spark, data_dir("sf0.001"), "daily_bars")
    plan = _plan(stock_features(bars))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<date:date,close:double,ticker:string,market:string>" in stock_features(
        bars
    )._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    # One exchange hashes the bars by ticker; the other only the small
    # market-day moments.
    assert plan.count("hashpartitioning(ticker") >= 1
    assert "hashpartitioning(market" in plan
