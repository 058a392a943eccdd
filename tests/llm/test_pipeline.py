from collections import Counter

import pytest

import corpus_pipeline
from lendloom.llm.piece_codec import decode_pieces
from lendloom.llm.queries import PIECE_MODEL, tokenizer_file
from lendloom.sources.tables import materialize
from tests.support import data_dir, rows


def run_stages(spark, docs, input_dir):
    """Run the pipeline and return the input and each stage's materialized output by name."""
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, input_dir), name)
    return results


@pytest.fixture(scope="module")
def stages(spark, stored):
    return run_stages(spark, stored("documents"), data_dir("sf0.01"))


def test_filters_drop_bad_documents_and_keep_clean_ones(stages, stored):
    def retention_rate(before, after, condition):
        labels = stored("labels").filter(condition)
        n_in, n_out = (
            stages[name].join(labels, "doc_id").count() for name in (before, after)
        )
        return n_out / n_in

    assert retention_rate("input", "quality", "quality = 0") < 0.1
    assert retention_rate("input", "quality", "quality = 1") > 0.98
    assert retention_rate("quality", "toxicity", "toxic = 1") < 0.1
    assert retention_rate("quality", "toxicity", "toxic = 0") > 0.98


def test_removes_duplicates_and_upsamples_remaining_documents(stages):
    unique = rows(stages["near_duplicates"])
    mixed = Counter(rows(stages["mix"]))
    assert set(mixed) <= set(unique) < set(rows(stages["toxicity"]))
    assert len({row[1] for row in unique}) == len(unique) and set(mixed.values()) == {
        1,
        2,
    }
    n_words = [
        sum(len(row[1].split()) for row in docs) for docs in (unique, mixed.elements())
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.02)


def test_tokens_decode_to_mix_stage_texts(stages):
    decoded = decode_pieces(stages["tokenize"], tokenizer_file(PIECE_MODEL))
    assert rows(decoded.select("doc_id", "text")) == rows(
        stages["mix"].select("doc_id", "text")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, odd_docs, name, stage):
    result = stage(spark, odd_docs, data_dir("sf0.001"))
    if name == "tokenize":
        assert rows(result.select("doc_id")) == rows(odd_docs.select("doc_id"))
    else:
        assert result.dtypes == odd_docs.dtypes and set(rows(result)) <= set(
            rows(odd_docs)
        )


def test_pipeline_handles_empty_tables(spark, stored, tmp_path):
    for name in ("documents", "labels"):
        stored(name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.collect()) == (
        ["doc_id", "source", "ids", "n_tokens"],
        [],
    )
