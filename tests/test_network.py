import math

import pytest

from lendloom.model import embeddings, tables
from lendloom.model.network import NetworkModel
from lendloom.model.recipe import TrainingConfig
from lendloom.operators import joins
from tests.support import rows

# The embedding precedes the continuous feature in the input vector; row order here is arbitrary.
INPUTS = [
    ("x", "", "continuous", 2, 1.0, 2.0, []),
    ("colour", "red", "categorical", 0, 0.0, 1.0, [1.0, 2.0]),
    ("colour", "NULL", "categorical", 0, 0.0, 1.0, [-1.0, 0.5]),
]
UNITS = [
    (2, 0, [2.0], -1.0, 1.0, 0.0, 0.0, 1.0),
    (1, 0, [0.1, 0.2, 0.3], 0.4, 1.5, 0.25, 0.5, 0.04),
]
VECTORS = {1: [1.0, 2.0, 2.0], 2: [-1.0, 0.5, -0.5], 3: [0.0, 0.0, -0.5]}


@pytest.fixture
def applicants(table):
    data = [(1, 5.0, "red"), (2, None, None), (3, float("nan"), "Red")]
    return table("k int, x double, colour string", *data)


@pytest.fixture
def load(table):
    def build_model(inputs=INPUTS, units=UNITS, config=TrainingConfig()):
        model_tables = table(tables.INPUTS_SCHEMA, *inputs), table(
            tables.UNITS_SCHEMA, *units
        )
        return NetworkModel.from_tables(*model_tables, config)

    return build_model


def compute_expected_probability(vector):
    hidden = 1 / (
        1 + math.exp(-(0.4 + sum(w * v for w, v in zip([0.1, 0.2, 0.3], vector))))
    )
    return 1 / (1 + math.exp(1 - 2 * (1.5 * (hidden - 0.5) / math.sqrt(0.041) + 0.25)))


def test_scores_use_slot_order_before_and_after_save_and_load(
    load, applicants, tmp_path
):
    load().save(str(tmp_path))
    for model in (load(), NetworkModel.load(str(tmp_path))):
        for row in model.transform(applicants).collect():
            assert row.probability == pytest.approx(
                compute_expected_probability(VECTORS[row.k]), rel=1e-12
            )
            assert row.prediction == (row.probability > 0.5)


@pytest.mark.parametrize("x", [1e16, 1e20, 1e300])
def test_large_finite_inputs_match_reference_formula(load, table, x):
    inputs = [
        (name, "", "continuous", slot, 0.0, 1.0, []) for slot, name in enumerate("abc")
    ]
    scored_df = load(inputs).transform(
        table("a double, b double, c double", (-9 * x, 0.0, x))
    )
    assert scored_df.first().probability == pytest.approx(
        compute_expected_probability([-900, 0, 100]), rel=1e-12
    )


def test_extreme_inputs_produce_valid_probabilities(load, table):
    df = table(
        "x double, colour string", (1e308, "red"), (-math.inf, "red"), (math.inf, "")
    )
    assert all(0 <= row.probability <= 1 for row in load().transform(df).collect())


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_input_vectors_have_zeros_for_unknown_categories(
    table, applicants, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    inputs_df = table(tables.INPUTS_SCHEMA, *INPUTS)
    assert (
        dict(embeddings.assemble_features(applicants, ["k"], inputs_df).collect())
        == VECTORS
    )
    assert rows(embeddings.embedding_lookup(applicants, ["k"], inputs_df)) == [
        (key, "colour", key != 3, vector[:2]) for key, vector in VECTORS.items()
    ]


@pytest.mark.parametrize(
    ("inputs", "units", "complaint"),
    [
        (INPUTS[:1], UNITS, "should start at slot 0"),
        (INPUTS[1:], UNITS, "must have 2 weights"),
        (
            [*INPUTS, ("colour", "blue", "categorical", 0, 0.0, 1.0, [1.0])],
            UNITS,
            "disagree",
        ),
        ([*INPUTS, INPUTS[1]], UNITS, "repeats a category"),
        (INPUTS, [*UNITS, (2, 1, *UNITS[0][2:])], "one unit"),
        (INPUTS, [(2, 3, *UNITS[0][2:]), UNITS[1]], "not numbered from 0"),
        (INPUTS, [(2, 0, [None], *UNITS[0][3:]), UNITS[1]], "missing or infinite"),
    ],
)
def test_rejects_inconsistent_model_tables(load, inputs, units, complaint):
    with pytest.raises(ValueError, match=complaint):
        load(inputs, units)


def test_rejects_model_too_large_to_broadcast(load):
    with pytest.raises(ValueError, match="exceeds"):
        load(config=TrainingConfig(max_values=10))


def test_transform_rejects_missing_feature_column(load, applicants):
    with pytest.raises(ValueError, match="colour"):
        load().transform(applicants.drop("colour"))
