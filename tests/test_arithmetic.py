import numpy as np
import pytest

from lendloom.model import arithmetic
from lendloom.model.arithmetic import InputBatch, NetworkShape
from lendloom.model.recipe import TrainingConfig, early_stopping


@pytest.mark.parametrize("activation", sorted(arithmetic.ACTIVATIONS))
@pytest.mark.parametrize(
    "hidden", [(5, 4, 3), ()], ids=["three layers", "no hidden layer"]
)
def test_gradient_matches_finite_differences(activation, hidden):
    config = TrainingConfig(
        hidden=hidden, dropout=(0.4, 0.2, 0.0)[: len(hidden)], activation=activation
    )
    shape = NetworkShape(2, ((3, 3), (4, 2)), (*hidden, 1))
    rng = np.random.default_rng(0)
    initial_params = shape.initial_values(1) + rng.normal(0, 0.1, shape.size)
    batch = InputBatch(
        rng.normal(size=(9, 2)), rng.integers(-1, 3, (9, 2)), rng.random(9) < 0.4
    )

    def compute_loss_and_gradient(params):
        weights = shape.unpack(params.copy())
        gradient = np.zeros(shape.size)
        dropout_rng = np.random.default_rng(5)
        p = arithmetic.backpropagate(
            weights, shape.unpack(gradient), config, batch, dropout_rng
        )
        loss = -np.log(np.where(batch.labels, p, 1 - p)).mean()
        return loss + config.l2 * arithmetic.sum_squared_weights(weights), gradient

    numerical_gradient = [
        (
            compute_loss_and_gradient(initial_params + step)[0]
            - compute_loss_and_gradient(initial_params - step)[0]
        )
        / 2e-6
        for step in np.eye(shape.size) * 1e-6
    ]
    np.testing.assert_allclose(
        compute_loss_and_gradient(initial_params)[1], numerical_gradient, atol=1e-7
    )


def test_adam_step_size_equals_learning_rate_for_constant_gradient():
    state = np.zeros((3, 3))
    for step in range(1, 11):
        arithmetic.adam_step(state, np.array([5.0, -0.1, 0.0]), step, 0.01)
    np.testing.assert_allclose(state[0], [-0.1, 0.1, 0.0], rtol=1e-4)


def test_initial_weights_are_within_expected_ranges():
    shape = NetworkShape(20, ((64, 64),), (80, 1))
    (embedding,), (layer, _) = shape.unpack(shape.initial_values(3))
    assert 0.24 < np.abs(embedding).max() <= 2 / 8
    assert np.abs(layer.kernel).max() == pytest.approx(np.sqrt(6 / (84 + 80)), rel=0.01)
    assert (
        (layer.gamma == 1).all()
        and (layer.moving_variance == 1).all()
        and not layer.bias.any()
    )


def test_early_stopping_accumulates_small_improvements_before_updating_best_loss():
    losses = [1.0, 0.995, 0.992, 0.985, 0.984, 0.983, 0.982, 0.981, 0.980, 0.1]
    decisions = early_stopping(losses, TrainingConfig())
    assert [d.epochs_waited for d in decisions] == [0, 1, 2, 0, 1, 2, 3, 4, 5]
    assert [d.epoch for d in decisions if d.is_last] == [9]
    assert decisions[-1].best_loss == 0.985


def test_training_stops_at_max_epochs():
    assert len(early_stopping(range(100, 0, -1), TrainingConfig())) == 50


@pytest.mark.parametrize(
    "fault", [{"hidden": (3,)}, {"activation": "step"}, {"batch_size": 0}]
)
def test_rejects_invalid_training_config(fault):
    with pytest.raises(ValueError):
        TrainingConfig(**fault)
