from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lendloom.operators.rollups import roll_up
from lendloom.plans import applicants
from lendloom.plans.schemas import APPLICATIONS, IDS, NEW_APPLICATIONS, SOURCE_TABLES
from lendloom.plans.training_table import build_training_table
from lendloom.sources.tables import read_tables
from lendloom.stages.catalog import KINDS, read_catalogs
from tests.support import assert_same_table, data_dir, physical_plan, rows


@pytest.fixture(scope="module")
def tables(spark, rough_dir):
    return read_tables(spark, rough_dir, [*SOURCE_TABLES, NEW_APPLICATIONS])


def test_join_fan_out_fails_the_job(tables, tmp_path):
    history_features = applicants.build_history_features(tables)
    ids_df = tables[APPLICATIONS].select("sk_id_curr")
    duplicated_features = replace(
        history_features, frame=ids_df.union(ids_df), columns=[]
    )
    with pytest.raises(ValueError, match="turned 100 applicants into 200"):
        duplicated_features.attach_to(tables[APPLICATIONS]).write(
            str(tmp_path / "wide")
        )


def test_stage_shapes_identify_stage_that_duplicates_a_key(tables, monkeypatch):
    bureau_applicants_df = tables[APPLICATIONS].join(
        tables["bureau"], "sk_id_curr", "left_semi"
    )
    (duplicated_id,) = bureau_applicants_df.select("sk_id_curr").first()

    def roll_up_with_duplicate(history_df, key, aggregates):
        aggregated_df = roll_up(history_df, key, aggregates)
        duplicate_df = aggregated_df.filter(F.col(key) == duplicated_id)
        return (
            aggregated_df.union(duplicate_df)
            if history_df is tables["bureau"]
            else aggregated_df
        )

    monkeypatch.setattr(applicants, "roll_up", roll_up_with_duplicate)
    shapes = applicants.applicant_features(tables, traced=True).stage_shapes().collect()
    assert [shape.n_rows for shape in shapes] == [100] * 4 + [101] * 5
    assert shapes[4].stage_name == "bureau_means"


def test_stage_shapes_plan_includes_every_join(tables, like_a_cluster):
    plan = physical_plan(
        applicants.applicant_features(tables, traced=True).stage_shapes()
    )
    assert plan.count("Join type: LeftOuter") == 8


def test_applications_with_duplicate_ids_each_get_history_features(tables):
    row_ord_expr = F.expr("explode(sequence(1, IF(target = 2, 60, 1)))")
    duplicated_df = tables[APPLICATIONS].withColumn("row_ord", row_ord_expr)
    history_features = applicants.build_history_features(
        {**tables, APPLICATIONS: duplicated_df}
    )
    salted_df, unsalted_df = (
        history_features.attach_to(duplicated_df, unique).frame
        for unique in (False, True)
    )
    assert_same_table(salted_df.toArrow(), unsalted_df.toArrow())
    assert salted_df.count() == 159


def test_filtering_history_to_new_applicants_preserves_features(tables):
    unfiltered = applicants.applicant_features(
        {**tables, APPLICATIONS: tables[NEW_APPLICATIONS]}
    )
    filtered = applicants.build_new_applicant_features(tables)
    assert_same_table(filtered.frame.toArrow(), unfiltered.frame.toArrow())


def test_literal_matrix_has_expected_200_columns(spark, tmp_path):
    source_tables = read_tables(spark, data_dir("sf0.01"), SOURCE_TABLES)
    training_table = build_training_table(source_tables, str(tmp_path), literal=True)
    feature_kinds = read_catalogs(
        spark, *(f"{tmp_path}/catalog/{kind}" for kind in KINDS)
    )
    features_df, labels_df = (
        spark.read.parquet(f"{tmp_path}/{n}") for n in ("features", "labels")
    )
    assert features_df.columns == ["sk_id_curr", *feature_kinds]
    assert rows(features_df) == rows(training_table.matrix.drop("target"))
    assert rows(labels_df) == rows(training_table.packed().drop("features"))
    assert "Exchange" not in physical_plan(training_table.packed())
    assert (len(feature_kinds), list(feature_kinds.values()).count("categorical")) == (
        200,
        36,
    )
    group_starts = {
        120: "loan_income_ratio",
        123: "prev_app_count",
        125: "amt_annuity_pavg",
        142: "name_contract_type_bavg",
        158: "sk_id_prev_ccavg",
        170: "name_contract_status_ccavg",
        171: "days_credit",
        183: "status",
        184: "cnt_instalment",
        189: "sk_id_prev_iavg",
        196: "sk_id_curr_cnt_bureau",
    }
    assert {index: list(feature_kinds)[index] for index in group_starts} == group_starts
    assert spark.read.parquet(f"{tmp_path}/metadata").columns == list(IDS)
    dropped_columns = dict(
        rows(spark.read.parquet(f"{tmp_path}/reports/dropped_columns"))
    )
    assert len(dropped_columns) == 4 and dropped_columns["months_balance_b_b"] > 0.8
