"""Test that results are unchanged when an executor repeatedly loses its shuffle output and cached blocks."""

import threading
from contextlib import contextmanager

import pytest

from tapeloom.plans import factor_models, peers, quotes, signals, tape
from tests.support import assert_same_rows


@contextmanager
def losing_work(spark, times=12, every=0.25):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks while the context is open."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_and_cache():
        for _ in range(times):
            if stop_event.wait(every):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keySet()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_injector = threading.Thread(target=drop_shuffle_and_cache)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "report",
    [
        signals.scaled_model_input,
        tape.market_event_tape,
        tape.stratified_trade_sample,
        quotes.trade_quote_asof,
        peers.density_clusters,
        factor_models.robust_return_models,
        factor_models.chained_outlook,
    ],
    ids=lambda report: report.__name__,
)
def test_recomputation_after_executor_loss_is_deterministic(spark, small, report):
    expected = report(spark, small).toArrow()
    with losing_work(spark):
        actual = report(spark, small).toArrow()
    assert_same_rows(actual, expected)
