"""Test the physical plan properties that determine whether jobs scale to large datasets."""

import re

import pytest

from lendloom.plans.applicants import applicant_features
from lendloom.plans.schemas import SOURCE_TABLES
from lendloom.queries import preprocessing, rollups, sampling
from lendloom.sources.tables import read_tables
from tests.support import physical_plan


@pytest.fixture
def plan(like_a_cluster):
    return physical_plan


def count(operator, plan_text):
    return len(re.findall(rf"^\(\d+\) {operator}", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "query", [rollups.group_mean, rollups.recency_weighted_mean, rollups.latest_per_key]
)
def test_rollups_use_partial_aggregation_and_single_shuffle(
    spark, rough_dir, plan, query
):
    plan_text = plan(query(spark, rough_dir))
    assert count("Exchange", plan_text) == 1 and "partial_" in plan_text
    assert "IsNotNull(sk_id_curr)" in plan_text


def test_rollup_prunes_unused_columns(spark, rough_dir, plan):
    plan_text = plan(rollups.group_count_sum(spark, rough_dir))
    assert "ReadSchema: struct<sk_id_curr:bigint,amt_credit:double>" in plan_text


def test_wide_table_joins_rollups_without_extra_shuffles(spark, rough_dir, plan):
    plan_text = plan(
        applicant_features(read_tables(spark, rough_dir, SOURCE_TABLES)).frame
    )
    # Shuffles: history tables (5), modes (2), bridge join (4), keys (1), applications (1).
    assert count("Exchange", plan_text) == 13
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Broadcast|Window|collect_list", plan_text
    )


@pytest.mark.parametrize(
    "query",
    [
        sampling.train_val_test_split,
        preprocessing.label_encode,
        preprocessing.standard_scale,
    ],
)
def test_fitted_transforms_do_not_shuffle(spark, rough_dir, plan, query):
    assert "Exchange" not in plan(query(spark, rough_dir))
