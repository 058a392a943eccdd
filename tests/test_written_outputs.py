"""Test the side outputs that queries write and the cleanup of their temporary files."""

from pathlib import Path

from lendloom.queries import preprocessing, profiling, sampling
from lendloom.sources.csv_files import read_csv_export
from lendloom.sources.files import get_shared_folder
from lendloom.sources.tables import read_table
from tests.support import assert_same_table, data_dir, rows


def test_split_exports_full_test_set_rows(spark, outputs):
    folder = data_dir("sf0.001")
    applications_df = read_table(spark, folder, "application_train")
    test_df = sampling.train_val_test_split(spark, folder).filter("split = 'test'")
    written_df = read_csv_export(
        spark, f"{outputs('split')}/test", applications_df.schema
    )
    expected_df = applications_df.join(test_df, "sk_id_curr", "left_semi")
    columns = ["sk_id_curr", "target", "amt_credit", "code_gender"]
    assert rows(written_df.select(columns)) == rows(expected_df.select(columns))


def test_dense_tables_keep_all_rows_and_drop_sparse_columns(spark, rough_dir, outputs):
    report = preprocessing.drop_sparse_columns(spark, rough_dir).collect()
    for name in {row.table_name for row in report}:
        sparse_cols = [
            r.column_name for r in report if r.table_name == name and r.null_ratio > 0.8
        ]
        source_df = read_table(spark, rough_dir, name)
        written_df = read_table(spark, str(outputs("dense-tables")), name)
        assert (written_df.columns, written_df.count()) == (
            source_df.drop(*sparse_cols).columns,
            source_df.count(),
        )


def test_one_hot_label_writes_features_unchanged(spark, rough_dir, outputs):
    preprocessing.one_hot_label(spark, rough_dir)
    expected_df = read_table(spark, rough_dir, "application_train").drop("target")
    written_df = spark.read.parquet(f"{outputs('one-hot')}/features")
    assert_same_table(written_df.toArrow(), expected_df.toArrow())


def test_validation_persists_only_failing_rows(spark, rough_dir):
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.glob("lendloom/*"))
    profiling.validate_source_tables(spark, rough_dir).collect()
    assert len(set(shared_dir.glob("lendloom/*")) - existing_paths) == 1
