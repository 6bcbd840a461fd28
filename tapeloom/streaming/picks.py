"""Streaming job that scores feature rows with a saved model and publishes the daily picks."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.ml.estimators import with_score
from tapeloom.operators.picks import PICKS_PER_DAY, daily_messages, likeliest_movers
from tapeloom.operators.signals import FEATURES
from tapeloom.sources.store import read_table, replace_partitions
from tapeloom.streaming.inbox import Inbox
from tapeloom.workspace import cached

FEATURE_SCHEMA = ", ".join(
    ["symbol string", "trade_date date", *(f"{name} double" for name in FEATURES)]
)
PICK_SCHEMA = "trade_date date, pick_rank int, symbol string, probability double"
_CANDIDATE_SCHEMA = (
    "trade_date date, symbol string, probability double, batch_id bigint"
)


def start_picks(
    spark: SparkSession,
    inbox: Inbox,
    model_path: str,
    output: str,
    top_n: int = PICKS_PER_DAY,
) -> StreamingQuery:
    """Start a query that maintains ``<output>/picks`` and ``<output>/messages``, partitioned by date.

    A day may span micro-batches. Each batch writes its top rows per date to a candidates table, from which the affected
    dates are then re-ranked. Both steps overwrite their partitions, so replaying a batch is idempotent.
    """
    model = PipelineModel.load(model_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = with_score(model, batch_df, "probability").select(
            "trade_date", "symbol", "probability"
        )
        candidates_path = f"{output}/candidates"
        with cached(
            likeliest_movers(scored, top_n)
            .drop("pick_rank")
            .withColumn("batch_id", F.lit(batch_id))
        ) as top_df:
            replace_partitions(
                top_df, candidates_path, ["trade_date", "batch_id"], one_file_each=True
            )
            paths = [
                f"{candidates_path}/trade_date={day}"
                for (day,) in top_df.select("trade_date").distinct().collect()
            ]
        if not paths:
            return
        candidates = (
            batch_df.sparkSession.read.schema(_CANDIDATE_SCHEMA)
            .option("basePath", candidates_path)
            .parquet(*paths)
        )
        with cached(
            likeliest_movers(candidates.drop("batch_id").distinct(), top_n)
        ) as picks:
            messages = daily_messages(picks, ["trade_date"], ["pick_rank"])
            for name, table in {"picks": picks, "messages": messages}.items():
                replace_partitions(
                    table, f"{output}/{name}", ["trade_date"], one_file_each=True
                )

    return inbox.start(
        inbox.read(spark, FEATURE_SCHEMA).writeStream.foreachBatch(process_batch),
        output,
        "picks",
    )


def read_picks(spark: SparkSession, output: str) -> DataFrame:
    """Read the current picks table."""
    return read_table(spark, f"{output}/picks", PICK_SCHEMA)
