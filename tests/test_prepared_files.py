"""Test converting archives to training files (declared or inferred schemas) and model training."""

from collections import Counter

import pytest

from lendloom.model.recipe import TrainingConfig
from lendloom.operators.sampling import split_sizes
from lendloom.plans.prepared_files import (
    prepare_from_inferred_columns,
    prepare_training_files,
)
from lendloom.plans.schemas import FileNames
from lendloom.plans.training import train_from_archives
from lendloom.sources.tables import read_table
from tests.support import assert_same_table, data_dir, physical_plan, rows

# Synthetic archive members with a few of the declared columns and some undeclared ones.
MEMBERS = {
    "application_train.csv": "SK_ID_CURR,TARGET,AMT_CREDIT,AMT_INCOME_TOTAL,AMT_ANNUITY,"
    "Pet.Name,N\n1,0,1,1,1,cat,1\n2,1,1,1,1,dog,3\nx,1,1,1,1,eel,word\n",
    "previous_application.csv": "SK_ID_CURR,SK_ID_PREV,AMT_CREDIT,N\n1,1,1,2\n1,2,1,4\n",
    "credit_card_balance.csv": "SK_ID_CURR,MONTHS_BALANCE,Reason\n1,-2,old\n1,-1,new\n2,-1,5\n",
    "bureau.csv": "SK_ID_CURR,SK_ID_BUREAU,NOTE\n1,7,a\n",
    "bureau_balance.csv": "SK_ID_BUREAU,MONTHS_BALANCE,N,STATUS\n7,-1,9,C\n",
    "POS_CASH_balance.csv": "SK_ID_CURR,MONTHS_BALANCE,CNT_INSTALMENT,CNT_INSTALMENT_FUTURE,"
    "SK_DPD,SK_DPD_DEF,Spare Part\n",
    "installments_payments.csv": "SK_ID_CURR,Annuity Length\n2,6\n",
}


@pytest.fixture(scope="module")
def archives(spark):
    return read_table(spark, data_dir("sf0.01"), "source_archives")


@pytest.fixture(scope="module")
def declared(archives, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("declared"))
    return output_dir, prepare_training_files(archives, output_dir)


def test_packed_result_matches_written_files_without_shuffle(spark, declared):
    output_dir, prepared = declared
    features, labels = (
        rows(spark.read.csv(f"{output_dir}/{name}", header=True, inferSchema=True))
        for name in ("features", "labels")
    )
    result = rows(prepared.packed())
    assert labels == [row[:-1] for row in result]
    assert features == [
        (*row[:3], *(x for x in row[-1] if x is not None)) for row in result
    ]
    assert "Exchange" not in physical_plan(prepared.packed())


def test_inferred_and_declared_schemas_produce_same_matrix(
    archives, declared, tmp_path
):
    inferred = prepare_from_inferred_columns(archives, str(tmp_path))
    assert_same_table(inferred.cells().toArrow(), declared[1].cells().toArrow())


def test_pipeline_trains_on_prepared_rows_with_truncated_codes(
    archives, declared, tmp_path
):
    names = FileNames("x", "y", "numbers", "codes")
    run = train_from_archives(
        archives, str(tmp_path), TrainingConfig(max_epochs=1), names
    )
    scored = sorted(run.scores_with_features().collect())
    assert Counter(row.split for row in scored) == split_sizes(len(scored))
    assert all((tmp_path / "prepared" / name).is_dir() for name in names)
    rules = declared[1].preprocessing.rules
    for row, (*keys, _, label, features) in zip(
        scored, rows(declared[1].packed()), strict=True
    ):
        non_null = (
            (rule.treatment, x) for rule, x in zip(rules, features) if x is not None
        )
        assert row.features == pytest.approx(
            [x if t == "standard" else int(x) for t, x in non_null]
        )
        assert (list(row[:3]), row.target) == (keys, label) and 0 < row.probability < 1
