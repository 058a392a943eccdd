from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendloom.operators import rollups
from tests.conftest import EDGE_CASE_LABELS
from tests.support import rows

NAN = float("nan")


def test_missing_amounts_count_as_rows_and_sum_to_zero(table):
    df = table("k int, x double", (1, None), (1, NAN), (2, 5.0), (2, 5.0), (None, 9.0))
    assert rows(rollups.group_count_sum(df, "k", "x")) == [(1, 2, 0.0), (2, 2, 10.0)]
    assert rows(rollups.count_by_key(df, "k")) == [(1, 2), (2, 2)]


def test_mean_skips_missing_values_and_string_columns(table):
    values = [(1, 10.0), (1, None), (1, NAN), (1, 40.0), (2, None)]
    df = table("k int, x double, s string", *((*row, "a") for row in values))
    assert rows(rollups.group_mean(df, "k")) == [(1, 25.0), (2, None)]


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        ([(-1, 10.0), (-2, 40.0)], (-4 / 3, 20.0)),
        ([(-1, 10.0), (-2, None)], (-4 / 3, None)),
        ([(-1, 10.0), (-2, NAN)], (-4 / 3, None)),
        ([(-1, 10.0), (0, 40.0)], (None, None)),
        ([(-10, 1.0), (-10, 1.0), (-10, 1.0), (5, 2.0), (10, 3.0)], (None, None)),
    ],
    ids=["plain", "null", "nan", "month zero", "weights cancel"],
)
def test_recency_weighted_mean(table, history, expected):
    df = table("k int, month int, x double", *((1, *row) for row in history))
    assert rows(rollups.recency_weighted_mean(df, "k", "month")) == [(1, *expected)]


def test_latest_per_key_returns_full_row_and_breaks_ties_by_lowest_ordinal(table):
    df = table(
        "k int, month int, ord bigint, status string, x double",
        (1, -1, 2, "x", 1.0),
        (1, -1, -(2**63), None, NAN),
        (1, -2, 0, "z", 3.0),
        (1, None, -5, "undated", 4.0),
    )
    latest_df = rollups.latest_per_key(df.repartition(3), "k", "month", ["ord"])
    assert rows(latest_df) == [(1, -1, -(2**63), None, None)]


def test_mode_counts_nulls_as_the_null_label(table):
    labels = [(1, "b"), (1, "a"), (1, "b"), (1, "a"), (2, "A"), (2, None), (2, "NULL")]
    modes_df = rollups.group_mode(table("k int, s string", *labels), "k")
    assert rows(modes_df) == [(1, "a"), (2, "NULL")]


@settings(max_examples=8)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), *[st.sampled_from(EDGE_CASE_LABELS)] * 2),
        max_size=40,
    )
)
def test_mode_matches_reference_implementation(table, data):
    def compute_mode(key, column):
        counts = Counter(
            "NULL" if r[column] is None else r[column] for r in data if r[0] == key
        )
        return min(counts, key=lambda label: (-counts[label], label))

    modes_df = rollups.group_mode(
        table("k int, a string, b string", *data).repartition(3), "k"
    )
    keys = sorted({row[0] for row in data})
    assert rows(modes_df) == [
        (key, compute_mode(key, 1), compute_mode(key, 2)) for key in keys
    ]
