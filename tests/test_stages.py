import pytest
from pyspark.ml import Pipeline, PipelineModel

from lendloom.operators import joins
from lendloom.stages import vocabulary
from lendloom.stages.catalog import (
    export_catalogs,
    infer_feature_catalog,
    read_catalogs,
)
from lendloom.stages.encoding import LabelEncoder, LabelEncoderModel
from lendloom.stages.preprocessor import Preprocessor, PreprocessorModel
from lendloom.stages.scaling import MinMaxScaler, ScalerModel, StandardScaler
from lendloom.stages.sparse import SparseColumnDropper
from lendloom.stages.vocabulary import Vocabulary
from tests.conftest import EDGE_CASE_LABELS
from tests.support import rows


def test_label_encoder_sorts_by_code_point_and_maps_unseen_labels_to_next_index(table):
    encoder = LabelEncoder().fit(table("s string", ("b",), (None,), ("A",), ("Z",)))
    new_df = table("i int, s string", *enumerate(["b", "NULL", "A", "Z", "a"]))
    assert [code for _, code in rows(encoder.transform(new_df))] == [3, 1, 0, 2, 4]


def test_integer_categories_are_ordered_by_value(table):
    vocab = Vocabulary.fit(table("hour int", (10,), (None,), (9,), (-1,)), ["hour"])
    assert vocab.listed == {"hour": ["-1", "9", "10", "NULL"]}
    result_df = vocabulary.vocabulary_lookup(
        table("k int, hour int", (1, 10), (2, 3)), ["k"], vocab
    )
    assert rows(result_df) == [(1, "hour", "10", 2, 4), (2, "hour", "3", -1, 4)]


@pytest.mark.parametrize(
    ("listed", "broadcast"),
    [(10_000, 1 << 20), (50, 1 << 20), (50, 0)],
    ids=["listed", "stored and broadcast", "stored and salted"],
)
def test_large_vocabulary_codes_match_across_lookup_strategies(
    table, tmp_path, monkeypatch, like_a_cluster, listed, broadcast
):
    monkeypatch.setattr(vocabulary, "MAX_LISTED", listed)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast)
    labels = [*EDGE_CASE_LABELS[1:], *map(str, range(300)), *["common"] * 150]
    data = [(i, "xy"[i % 2], label) for i, label in enumerate([*labels, "unseen"])]
    df = table("i int, brief string, long string", *data)
    LabelEncoder().fit(df.filter("long <> 'unseen'")).save(str(tmp_path))
    encoded_df = LabelEncoderModel.load(str(tmp_path)).transform(df)
    ordered_labels = [*sorted(set(labels)), "unseen"]
    assert rows(encoded_df) == [
        (i, i % 2, ordered_labels.index(label)) for i, _, label in data
    ]


def test_standard_scaler_uses_population_stddev(table):
    df = table("x double, constant double", (None, 0.1), (1.0, 0.1), (2.0, 0.1))
    scaler = StandardScaler(df.columns).fit(df)
    varying, constant = zip(*rows(scaler.transform(df)))
    assert varying == pytest.approx((-1.224745, 0, 1.224745))
    assert constant == (0, 0, 0)
    assert rows(scaler.transform(table("x double, constant double", (1.0, 2.1)))) == [
        (0.0, 2.0)
    ]


def test_minmax_scaler_does_not_clip_values_outside_fitted_range(table):
    df = table("x int, constant int", (0, 5), (1, 5), (2, 5))
    scaler = MinMaxScaler(df.columns).fit(df)
    assert rows(scaler.transform(df)) == [(0, 0), (0.5, 0), (1, 0)]
    assert rows(scaler.transform(table("x int, constant int", (4, 3)))) == [(2, -2)]
    centred_scaler = MinMaxScaler(df.columns, -1, 1).fit(df)
    assert rows(centred_scaler.transform(df)) == [(-1, -1), (0, -1), (1, -1)]


@pytest.fixture
def patchy(spark):
    return spark.range(10).selectExpr(
        "id",
        "IF(id < 2, 1D, NULL) AS four_fifths",
        "IF(id < 1, 1D, double('NaN')) AS more",
        "IF(id < 1, 'a', NULL) AS text",
        "int(id % 3) AS hour",
    )


def test_drops_only_numeric_columns_over_80_percent_missing(spark, patchy):
    dropper = SparseColumnDropper().fit(patchy)
    assert dropper.transform(patchy).columns == ["id", "four_fifths", "text", "hour"]
    assert ("more", 0.9, True, None) in rows(dropper.report(spark))


def test_preprocessor_matches_pipeline_of_individual_stages(patchy, tmp_path):
    stages = [
        LabelEncoder(),
        SparseColumnDropper(),
        MinMaxScaler(["text", "hour"]),
        StandardScaler(["four_fifths"]),
    ]
    Pipeline(stages=stages).fit(patchy).save(str(tmp_path / "chain"))
    Preprocessor(passthrough=["id"], categorical=["hour"]).fit(patchy).save(
        str(tmp_path / "fused")
    )
    pipeline_df = PipelineModel.load(str(tmp_path / "chain")).transform(patchy)
    fused_df = PreprocessorModel.load(str(tmp_path / "fused")).transform(patchy)
    assert (fused_df.columns, rows(fused_df)) == (
        pipeline_df.columns,
        rows(pipeline_df),
    )


def test_inferred_catalog_matches_fitted_catalog(spark, patchy, tmp_path):
    catalog_df = infer_feature_catalog(patchy.drop("id"), declared=["hour"])
    assert rows(catalog_df) == rows(
        Preprocessor(["id"], ["hour"]).fit(patchy).catalog(spark)
    )
    paths = f"{tmp_path}/continuous", f"{tmp_path}/categorical"
    export_catalogs(catalog_df, *paths)
    assert list(read_catalogs(spark, *paths).items()) == [
        ("four_fifths", "continuous"),
        ("text", "categorical"),
        ("hour", "categorical"),
    ]


def test_transform_rejects_missing_fitted_column(patchy):
    with pytest.raises(ValueError, match="four_fifths"):
        Preprocessor(["id"]).fit(patchy).transform(patchy.drop("four_fifths"))


def test_save_overwrites_state_and_load_rejects_invalid_saves(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    LabelEncoderModel(Vocabulary.of({"old": ["a"]})).save(path)
    LabelEncoderModel(Vocabulary.of({"new": ["b"]})).save(path)
    assert LabelEncoderModel.load(path).vocabulary.listed == {"new": ["b"]}
    with pytest.raises(ValueError, match="holds a"):
        ScalerModel.load(path)
    monkeypatch.delattr(Vocabulary, "save")
    with pytest.raises(AttributeError):
        LabelEncoderModel(Vocabulary.of({"newer": ["c"]})).save(path)
    with pytest.raises(ValueError, match="did not finish"):
        LabelEncoderModel.load(path)
