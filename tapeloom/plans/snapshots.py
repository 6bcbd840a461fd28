"""Factor snapshot loaders and helpers shared by the factor jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.numeric import all_finite
from tapeloom.functions.vectors import is_nonempty_finite
from tapeloom.sources.tables import load

FACTORS = ["f_value", "f_growth", "f_quality", "f_momentum", "f_size", "f_leverage"]

# Factors used to cluster companies and measure their similarity.
STYLE_FACTORS = FACTORS[:3]
N_EXPOSURES = 16

# Models are trained on snapshots before this date and evaluated on the rest.
TEST_START = date(2020, 1, 1)


def load_snapshots(
    spark: SparkSession, data_dir: str, finite_cols: Sequence[str] = ()
) -> DataFrame:
    """Load the snapshots in which all of ``finite_cols`` are finite."""
    return load(spark, data_dir, "factor_snapshots").filter(all_finite(finite_cols))


def load_factor_points(
    spark: SparkSession, data_dir: str, factors: Sequence[str] = STYLE_FACTORS
) -> DataFrame:
    """Load snapshots whose ``factors`` are all finite, adding ``id`` and the factor vector ``point``."""
    return load_snapshots(spark, data_dir, factors).withColumns(
        {"id": F.col("snapshot_id"), "point": F.array(*factors)}
    )


def load_exposure_points(
    spark: SparkSession, data_dir: str, finite_cols: Sequence[str] = ()
) -> DataFrame:
    """Load snapshots with a full set of finite risk exposures, adding ``id`` and the exposure vector ``point``."""
    df = load_snapshots(spark, data_dir, finite_cols).filter(
        (F.size("exposures") == N_EXPOSURES) & is_nonempty_finite("exposures")
    )
    return df.withColumns({"id": F.col("snapshot_id"), "point": F.col("exposures")})


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into train and test sets at ``TEST_START``."""
    return df.filter(F.col("as_of") < TEST_START), df.filter(
        F.col("as_of") >= TEST_START
    )
