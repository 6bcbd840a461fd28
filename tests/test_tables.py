"""Tests for joins, upserts, cleaning, reshaping and resampling on small synthetic tables."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tapeloom.functions.calendars import US_BANK_CALENDAR
from tapeloom.operators import cleaning, joins, resample, reshape
from tapeloom.operators.statistics import KERNELS, kernel_density
from tapeloom.workspace import collect_bounded
from tests.support import assert_same_rows, column


@pytest.fixture
def sides(table):
    schema = "key string, x double"
    return table([("a", 1.0), (None, None), ("b", 3.0)], schema), table(
        [("a", None), (None, 20.0), ("c", 30.0)], schema
    )


def test_merge_uses_null_safe_join_keys(sides):
    merged_df = joins.merge(*sides, ["key"], "full", indicator="origin")
    assert merged_df.columns == ["key", "x_left", "x_right", "origin"]
    expected = [
        ("a", 1.0, None, "both"),
        (None, None, 20.0, "both"),
        ("b", 3.0, None, "left"),
        ("c", None, 30.0, "right"),
    ]
    assert_same_rows(merged_df, expected)
    assert_same_rows(
        joins.merge(*sides, ["key"], "right").select("key"), [("a",), (None,), ("c",)]
    )


def test_patch_without_overwrite_or_insert_only_fills_nulls(sides, table):
    updates_df = table([("a", 9.0), (None, 9.0), ("c", 9.0)], "key string, x double")
    patched_df = joins.patch_table(
        sides[0], updates_df, ["key"], overwrite=False, insert=False
    )
    assert_same_rows(
        patched_df, [("a", 1.0, "kept"), (None, 9.0, "updated"), ("b", 3.0, "kept")]
    )


def test_cells_are_compared_before_type_widening(table):
    old_df, new_df = (
        table([("a", 1.0, 2**60 + delta)], "key string, x double, n bigint")
        for delta in (0, 1)
    )
    assert column(
        joins.differing_cells(old_df, new_df, ["key"], ["x", "n"]), "field", "key"
    ) == ["n"]
    assert joins.differing_cells(old_df, old_df, ["key"], ["x", "n"]).isEmpty()


def test_compare_sets_flags_membership_in_each_input(sides):
    actual = joins.compare_sets(*(df.select("key") for df in sides))
    assert_same_rows(
        actual,
        [("a", True, True), (None, True, True), ("b", True, False), ("c", False, True)],
    )


def test_invalid_cast_raises_with_column_name_or_coerces_to_null(table):
    df = table([(0, "1.5"), (1, None), (2, "Close")], "id int, x string")
    assert column(cleaning.cast_columns(df, {"x": "double"}, coerce=True), "x") == [
        1.5,
        None,
        None,
    ]
    assert cleaning.column_names(df, kind=NumericType) == ["id"]
    with pytest.raises(Exception, match="cannot read 'Close' in column x"):
        cleaning.cast_columns(df, {"x": "double"}).collect()


def test_pivot_rejects_duplicate_keys(table):
    df = table([(1, "a", None), (1, "a", None)], "id int, level string, x double")
    with pytest.raises(Exception, match="two rows have the same level"):
        reshape.to_wide(df, ["id"], "level", ["a"], "x").select("id").collect()


def test_dummies_can_drop_first_level_and_flag_nulls(sides):
    dummies_df = reshape.with_dummies(
        sides[0].select("key"), "key", drop_first=True, mark_null=True
    )
    assert dummies_df.columns == ["key", "key_b", "key_null"]
    assert_same_rows(dummies_df, [("a", 0, 0), (None, 0, 1), ("b", 1, 0)])


def test_time_spine_can_skip_weekends_and_holidays(table):
    endpoints_df = table(
        [("a", date(2019, 7, 3)), ("a", date(2019, 7, 8))], "key string, day date"
    )
    spine_df = resample.time_spine(
        endpoints_df, ["key"], "day", timedelta(days=1), US_BANK_CALENDAR
    )
    assert [day.day for day in column(spine_df, "day", "day")] == [3, 5, 8]


def test_missing_months_are_filled_with_defaults(table):
    monthly_df = table(
        [("a", date(2019, 11, 1), 5, 1.5), ("a", date(2020, 1, 1), 7, 2.5)],
        "key string, month date, n int, x double",
    )
    filled_df = resample.fill_empty_buckets(
        monthly_df, ["key"], "month", F.expr("INTERVAL 1 MONTH"), {"n": 0}
    )
    assert_same_rows(
        filled_df,
        [*map(tuple, monthly_df.collect()), ("a", date(2019, 12, 1), 0, None)],
    )


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 10 levels"):
        collect_bounded(spark.range(11), 10, "levels")


@pytest.mark.parametrize("kernel", KERNELS)
def test_kernel_density_integrates_to_one(table, kernel):
    df = table(
        [("a", 0.0), ("a", 1.0), ("a", None), ("flat", 1.0), ("flat", 1.0)],
        "key string, x double",
    )
    density_df = kernel_density(df, ["key"], "x", 0.01, -1000, 1000, kernel)
    assert_same_rows(
        density_df.groupBy("key").agg(F.sum("density") * 0.01), [("a", 1.0)], atol=0.01
    )
