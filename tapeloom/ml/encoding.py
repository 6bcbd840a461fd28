"""Ordinal encoding, one-hot and multi-hot encoding, and class weights for categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from tapeloom.functions.text import ordinal_encode, recode
from tapeloom.operators.reshape import MAX_LEVELS
from tapeloom.workspace import (
    collect_bounded,
    write_small_table,
    create_local_dataframe,
)


@dataclass(frozen=True)
class Encoder:
    """Encode string, array or map columns by their sorted levels. Unseen levels fail unless ``ignore_unseen``."""

    levels: Mapping[str, Sequence[str]]
    ignore_unseen: bool = False

    SCHEMA = "column string, levels array<string>"

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Encoder:
        """Collect the distinct non-null levels of all columns in one pass.

        Each level becomes a vector entry, so the columns must have low cardinality.
        """

        def to_level_array(name: str) -> Column:
            to_array = {ArrayType: F.col, MapType: F.map_keys}.get(
                type(df.schema[name].dataType), F.array
            )
            return to_array(name).alias(name)

        unpivoted = df.select(*map(to_level_array, columns)).unpivot(
            [], list(columns), "column", "held"
        )
        levels_df = (
            unpivoted.select("column", F.explode("held").alias("level"))
            .dropna()
            .distinct()
        )
        pairs = sorted(collect_bounded(levels_df, MAX_LEVELS, "levels"))
        return cls(
            {
                name: [level for column, level in pairs if column == name]
                for name in columns
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the level lists as a new Parquet table."""
        write_small_table(
            create_local_dataframe(spark, self.levels.items(), self.SCHEMA), path
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, ignore_unseen: bool = False
    ) -> Encoder:
        """Load an encoder written by :meth:`save`."""
        return cls(
            dict(spark.read.schema(cls.SCHEMA).parquet(path).collect()), ignore_unseen
        )

    def code(self, name: str) -> Column:
        """Encode a column as its zero-based level index, preserving nulls."""
        return self._checked(
            name, F.array(name), ordinal_encode(name, self.levels[name])
        )

    def one_hot(
        self, name: str, drop_first: bool = False, mark_null: bool = False
    ) -> Column:
        """One-hot encode a column. Nulls encode as all zeros unless ``mark_null`` appends a null indicator."""
        levels = _string_array_literal(
            [*self.levels[name][drop_first:], *[None] * mark_null]
        )
        return self._checked(
            name,
            F.array(name),
            F.transform(levels, lambda x: x.eqNullSafe(F.col(name)).cast("int")),
        )

    def multi_hot(self, name: str) -> Column:
        """Multi-hot encode an array column, with a 0/1 indicator for each level."""
        flags = F.transform(
            _string_array_literal(self.levels[name]),
            lambda x: F.when(F.array_contains(name, x), 1).otherwise(0),
        )
        return self._checked(name, F.col(name), flags)

    def map_values(self, name: str) -> Column:
        """Vectorise a map column into one value per level, filling missing values with 0."""
        values = F.transform(
            _string_array_literal(self.levels[name]),
            lambda x: F.coalesce(F.try_element_at(name, x), F.lit(0.0)),
        )
        return self._checked(name, F.map_keys(name), values)

    def _checked(self, name: str, row_levels: Column, encoded: Column) -> Column:
        if self.ignore_unseen:
            return encoded
        unseen = F.array_except(
            row_levels, _string_array_literal([*self.levels[name], None])
        )
        error_message = F.concat(
            F.lit(f"unseen level in column {name}: "), F.array_join(unseen, ", ")
        )
        return F.when(F.size(unseen) > 0, F.raise_error(error_message)).otherwise(
            encoded
        )


def _string_array_literal(values: Sequence[str | None]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def balanced_class_weight(
    train_df: DataFrame, label_col: str, n_classes: int = 2
) -> Column:
    """Return row weights that give each class equal total weight in ``train_df``. Unseen labels get null."""
    counts = dict(
        collect_bounded(
            train_df.dropna(subset=label_col).groupBy(label_col).count(),
            n_classes,
            "classes",
        )
    )
    return recode(
        label_col,
        {
            level: sum(counts.values()) / (n_classes * count)
            for level, count in counts.items()
        },
    )
