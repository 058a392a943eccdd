import pyarrow.parquet as pq

from lendloom.cli import main
from lendloom.model.network import NetworkModel
from lendloom.plans.default_risk import DefaultRiskModel
from tests.support import data_dir, rows


def unpack(table_name, target_dir):
    """Write the files stored in a Parquet table to one subdirectory per delivery or export ID."""
    for row in pq.read_table(f"{data_dir('sf0.001')}/{table_name}.parquet").to_pylist():
        batch_id, file_name, content = row.values()
        path = target_dir / str(batch_id) / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(target_dir)


def test_prepare_and_train_from_archives(spark, tmp_path):
    input_dir = unpack("source_archives", tmp_path / "inbox")
    prepared_dir = str(tmp_path / "prepared")
    main(["prepare", input_dir, prepared_dir])
    labels = rows(spark.read.csv(f"{prepared_dir}/labels", header=True))
    main(["prepare", input_dir, prepared_dir, "--infer-columns"])
    assert rows(spark.read.csv(f"{prepared_dir}/labels", header=True)) == labels
    shapes_df = spark.read.parquet(f"{prepared_dir}/reports/stage_shapes")
    assert ("counts", len(labels), 208) in rows(shapes_df)

    main(["train", prepared_dir, f"{tmp_path}/run", "--max-epochs", "2"])
    model = NetworkModel.load(f"{tmp_path}/run/model")
    assert (len(model.shape.embeddings), model.history[-1].epoch) == (36, 2)


def test_check_and_train_from_exports(spark, tmp_path):
    input_dir = unpack("export_files", tmp_path / "inbox")
    main(["check-exports", input_dir, f"{tmp_path}/run"])
    main(["train-exports", input_dir, f"{tmp_path}/run", "--max-epochs", "2"])
    (report,) = spark.read.parquet(f"{tmp_path}/run/export_report").collect()
    n_test_rows = spark.read.csv(f"{tmp_path}/run/test", header=True).count()
    last_epoch_history = (
        spark.read.parquet(f"{tmp_path}/run/history").filter("epoch = 2").collect()
    )
    assert (
        n_test_rows + sum(entry.n_rows for entry in last_epoch_history)
        == report.n_labels
    )


def test_check_fit_and_score_from_tables(spark, rough_dir, tmp_path, capsys):
    main(["check-tables", rough_dir, f"{tmp_path}/run"])
    assert "bad_label" in capsys.readouterr().out
    main(["fit", rough_dir, f"{tmp_path}/run", "--max-epochs", "1"])
    assert "auc" in capsys.readouterr().out
    inputs = DefaultRiskModel.load(f"{tmp_path}/run/model").network.inputs
    assert (
        "amt_credit" in inputs.scalings
        and "rate_interest_primary" not in inputs.scalings
    )
    assert "NO_HISTORY" in inputs.vocabulary.listed["name_portfolio"]
    main(["score", rough_dir, f"{tmp_path}/run", "--model", f"{tmp_path}/run/model"])
    assert (
        spark.read.parquet(f"{tmp_path}/run/new_scores")
        .filter("probability > 0")
        .count()
        == 16
    )
