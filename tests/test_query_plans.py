"""Check physical query plans for scalability problems that correctness tests on small tables would miss."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tapeloom.operators.joins import with_group_aggregates
from tapeloom.plans import calls, history, market, peers, posts, quotes, signals, tape
from tapeloom.workspace import materialize, get_checkpoint_root
from tests.support import settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [
        signals.trading_signals,
        signals.pooled_trading_signals,
        quotes.trade_quote_asof,
        quotes.trades_in_halts,
        quotes.overlapping_halts,
        tape.trailing_trade_window,
        tape.price_quantiles,
        tape.market_event_tape,
        tape.sector_activity_join,
        market.most_correlated_symbols,
        market.return_density,
        calls.call_threshold_curves,
        peers.nearest_peers,
        posts.post_tfidf,
    ],
    ids=lambda report: report.__name__,
)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    spark, tiny, report
):
    with settings(spark, NO_BROADCASTS):
        assert not re.search(
            "CartesianProduct|Broadcast|SinglePartition|BatchEvalPython",
            get_executed_plan(report(spark, tiny)),
        )


def test_signal_windows_run_in_jvm_with_one_shuffle_and_at_most_three_sorts(
    spark, tiny
):
    plan = get_executed_plan(signals.trading_signals(spark, tiny))
    post_shuffle_plan = plan[: plan.index("Exchange")]
    assert not re.search("Python|Pandas|Arrow", plan)
    assert post_shuffle_plan.count("Window ") == plan.count("Window ")
    assert post_shuffle_plan.count("Sort ") <= 3
    assert "open_text" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    plan = get_executed_plan(history.smoothed_closes(spark, tiny))
    assert "GreaterThan(close_px,0.0)" in plan
    assert "ReadSchema: struct<symbol:string,trade_date:date,close_px:double>" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, tiny):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(market.daily_top_movers(spark, tiny)),
    )


def test_group_aggregate_join_splits_skewed_partitions(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCASTS | skew_conf):
        joined = with_group_aggregates(df, ["key"], {"n": F.count("*")})
        assert len(joined.toArrow()) == 60_000
        assert "skew=true" in get_executed_plan(joined)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3))
    checkpoint_path = (
        materialized._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_path


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
