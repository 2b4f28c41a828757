"""Tests for distributed row numbers, running totals and cut points against pure-Python results."""

import math
import random
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.frames import create_small_dataframe
from holdfast.operators.quantiles import exact_cut_points
from holdfast.operators.ranking import (
    ntile_boundaries,
    with_row_number,
    with_running_totals,
)
from tests.compare import assert_rows_equal


@pytest.fixture(params=[1, 7, 40], ids="{} ranges".format)
def ranged_session(spark, request):
    """Return a session with a fixed number of shuffle partitions.

    AQE coalescing is disabled because it would merge these small partitions into one.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    return session


def test_row_numbers_are_consecutive_across_partitions_with_many_ties(ranged_session):
    rng = random.Random(2)
    rows = [(n, rng.choice([0.5, 0.5, None, rng.random()])) for n in range(300)]
    df = create_small_dataframe(ranged_session, rows, "id int, score double")
    numbered_df, count = with_row_number(
        df, [F.desc_nulls_last("score"), "id"], "place"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert count == 300
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )


@pytest.mark.parametrize("within", [[], ["team"]], ids=["whole table", "by group"])
def test_running_totals_include_ties_and_reset_per_group(ranged_session, within):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["big", "big", "big", None, f"t{n}"]),
            rng.randrange(60),
            Decimal(n - 99) / 8,
        )
        for n in range(200)
    ]
    df = create_small_dataframe(
        ranged_session, rows, "team string, step int, amount decimal(18,6)"
    )

    def compute_expected_row(team, step, amount):
        group = [row for row in rows if not within or row[0] == team]
        running_total = sum(row[2] for row in group if row[1] <= step)
        return team, step, amount, running_total, sum(row[2] for row in group)

    totals = with_running_totals(df, ["step"], ["amount"], within)
    assert_rows_equal(totals, [compute_expected_row(*row) for row in rows])


def test_ntile_assigns_remainder_to_first_buckets():
    assert ntile_boundaries(13, 5) == [3, 6, 9, 11, 13]
    assert ntile_boundaries(2, 5) == [1, 2, 2, 2, 2]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.integers(-3, 3) | st.integers(1 - 10**18, 10**18 - 1),
        max_size=80,
    )
)
@example([])
@example([5] * 40)
@example([10**18 - 1 - n**9 for n in range(40)])
def test_cut_points_are_exact_order_statistics(spark, millionths):
    values = [None if n is None else Decimal(n).scaleb(-6) for n in millionths]
    df = create_small_dataframe(
        spark, [(value,) for value in values], "v decimal(18,6)"
    )
    non_null_values = [value for value in values if value is not None]

    def compute_expected_cut_points(sorted_values):
        return [
            sorted_values[math.ceil(k * len(sorted_values) / 7) - 1]
            for k in range(1, 8)
            if sorted_values
        ]

    assert exact_cut_points(df, {"up": "v", "down": "-v"}, 7) == {
        "up": compute_expected_cut_points(sorted(non_null_values)),
        "down": compute_expected_cut_points(
            sorted(-value for value in non_null_values)
        ),
    }
