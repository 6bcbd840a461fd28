"""What happens when there is nothing to learn from: a fit or a job fails, and a report has no rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tapeloom.workspace import create_local_dataframe

log = logging.getLogger(__name__)

Report = Callable[..., DataFrame]


class TooFewRows(ValueError):
    """A model was given fewer rows than it needs."""


def count_training_rows(rows: DataFrame, at_least: int = 1) -> int:
    """The number of rows that a model is about to be fitted on."""
    n_rows = rows.count()
    if n_rows < at_least:
        raise TooFewRows(
            f"there are {n_rows} rows to fit on, and at least {at_least} are needed"
        )
    return n_rows


def empty_if_unfittable(schema: str) -> Callable[[Report], Report]:
    """Make a report warn and give an empty table with this schema when its model has too few rows."""

    def decorate(report: Report) -> Report:
        @wraps(report)
        def guarded(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
            try:
                return report(spark, *args, **kwargs)
            except TooFewRows as shortage:
                log.warning("%s is empty: %s", report.__name__, shortage)
                return create_local_dataframe(spark, [], schema)

        return guarded

    return decorate
