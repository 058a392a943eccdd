import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from lendloom.model.recipe import TrainingConfig
from lendloom.plans import exports
from lendloom.plans.schemas import FileNames
from lendloom.plans.training import train_from_exports
from lendloom.sources import folders
from tests import by_hand
from tests.support import data_dir, rows

FILES_SCHEMA = "export_id bigint, file_name string, file_text string"


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def handed_over(folder):
    """Return each file's parsed header and records, keyed by export ID and then file name."""
    parsed_exports = {}
    for row in pq.read_table(f"{folder}/export_files.parquet").to_pylist():
        parsed_exports.setdefault(row["export_id"], {})[row["file_name"]] = (
            by_hand.parse_csv(row["file_text"])
        )
    return parsed_exports


@pytest.fixture(scope="module")
def loaded_by_hand(handed_over):
    def parse_numeric_records(header, records):
        column_names = [name.replace(" ", "_").lower() for name in header]
        return [
            dict(zip(column_names, map(by_hand.number, record))) for record in records
        ]

    def truncate_to_int(value):
        return None if value is None else int(value)

    expected = []
    for export_id, files in handed_over.items():
        labels = dict(
            enumerate(parse_numeric_records(*files.get("labels.csv", ([], []))))
        )
        for i, record in enumerate(parse_numeric_records(*files["features.csv"])):
            codes = (
                truncate_to_int(record.get(name))
                for name in exports.CATEGORICAL_FEATURES
            )
            values = (record.get(name) for name in exports.CONTINUOUS_FEATURES)
            expected.append(
                (
                    export_id,
                    i,
                    *codes,
                    *values,
                    truncate_to_int(labels.get(i, {}).get("1")),
                )
            )
    return sorted(expected)


def test_joins_labels_by_position_when_row_counts_differ(table):
    files_df = table(
        FILES_SCHEMA,
        (1, "features.csv", ",My Code,X\n0,0.75,abc\n1,-1.5\n2,1,2,surplus\n"),
        (1, "labels.csv", "Unnamed: 0,0,1\n0,0.0,1.0\n1,1.0,NA\n"),
        (2, "features.csv", "x\n5\n"),
        (2, "labels.csv", "1\n0\n1\n1\n"),
    )
    assert rows(exports.load_training_files(files_df, ["x"], ["my_code"])) == [
        (1, 0, 0, None, 1),
        (1, 1, -1, None, None),
        (1, 2, 1, 2.0, None),
        (2, 0, None, 5.0, 0),
    ]


@pytest.mark.parametrize(
    "text", ["a b,A_B\n1,2\n", "a b,A_B"], ids=["records", "header only"]
)
def test_load_fails_on_column_name_collision(table, text):
    files_df = table(FILES_SCHEMA, (4, "features.csv", text))
    with pytest.raises(
        SparkRuntimeException, match="collide in features.csv of export 4"
    ):
        exports.load_training_files(files_df).count()


def test_validates_incomplete_exports(table):
    files_df = table(
        FILES_SCHEMA,
        (1, "features.csv", ",A B,,C\n0,1,2,3\n"),
        (1, "labels.csv", "0,1\n1,0\n"),
        (1, "continuous.csv", "feature,column_index\nA_B,0\nC,1\nC,1\n"),
        (2, "features.csv", "A,B,C\n"),
        (2, "categorical.csv", "column_index,feature\n-1,A\n1.0,B\n2,c\n9,D\n,\n"),
        (3, "readme.txt", "nothing"),
    )
    assert rows(exports.validate_training_files(files_df)) == [
        (1, 1, 1, 0, 0, True),
        (2, 0, 0, 5, 1, False),
        (3, 0, 0, 0, 0, False),
    ]


def test_catalog_features_exclude_label_column(table):
    files_df = table(
        FILES_SCHEMA,
        (1, "continuous.csv", "feature\nX\nTARGET\nBOTH\n"),
        (2, "categorical.csv", "feature\nBOTH\nBOTH\n"),
    )
    assert exports.get_catalog_features(files_df) == (["both", "x"], ["both"])


def test_feature_named_unnamed_is_not_treated_as_index_column(table):
    files_df = table(
        FILES_SCHEMA,
        (1, "features.csv", "A,Unnamed: 1,C\n1,2,3\n"),
        (1, "labels.csv", "0,1\n1,0\n"),
        (1, "continuous.csv", "feature,column_index\nA,0\nUnnamed:_1,1\nC,2\n"),
    )
    assert rows(exports.validate_training_files(files_df)) == [(1, 1, 1, 0, 0, True)]


def test_training_accepts_custom_file_names_and_feature_in_both_catalogs(
    spark, table, tmp_path
):
    file_names = FileNames("x.csv", "y.csv", "numbers.csv", "codes.csv")
    contents = [
        "BOTH\n" + "2.75\n" * 11,
        "0,1\n" + "1,0\n" * 10,
        *["feature\nBOTH\n"] * 2,
    ]
    files_df = table(FILES_SCHEMA, *((1, *file) for file in zip(file_names, contents)))
    result = train_from_exports(
        files_df, str(tmp_path), TrainingConfig(max_epochs=1), names=file_names
    )
    assert list(result.model.inputs.scalings) == ["both"]
    assert result.model.inputs.vocabulary.listed == {"both": ["2"]}
    assert result.model.inputs.encode(result.rows).first()[-2:] == ([2.0], [0])
    assert rows(spark.read.parquet(f"{tmp_path}/unlabelled")) == [(1, 10)]


@pytest.mark.parametrize("n_records", [1, 300_000])
def test_replaces_invalid_utf8_byte_regardless_of_file_size(spark, tmp_path, n_records):
    # Synthetic test data: the last record is encoded as Latin-1, not UTF-8.
    (tmp_path / "features.csv").write_bytes(
        b"X\n" + b"plain\n" * n_records + b"caf\xe9\n"
    )
    blocks_df = exports.read_file_blocks(
        folders.read_export_folder(spark, str(tmp_path)), "features.csv"
    )
    assert (
        blocks_df.selectExpr("max_by(records, first_row)").first()[0][-1] == "caf\ufffd"
    )


def test_reads_export_folder_files_in_chunks(spark, tmp_path):
    (tmp_path / "features.csv").write_text(
        "X\n" + "".join(f"{i}\n" for i in range(200_000))
    )
    (tmp_path / "labels.csv").write_text("0,1\n0,1\n1,0\n")
    files_df = folders.read_export_folder(spark, str(tmp_path))
    assert rows(exports.validate_training_files(files_df)) == [
        (0, 200_000, 2, 0, 1, False)
    ]
    loaded_df = exports.load_training_files(files_df, ["x"], [])
    assert loaded_df.filter("x = row_ord").count() == 200_000
    assert rows(loaded_df.filter("target IS NOT NULL")) == [
        (0, 0, 0.0, 1),
        (0, 1, 1.0, 0),
    ]
