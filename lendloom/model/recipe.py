"""Training configuration and early stopping."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class TrainingConfig:
    """Layer, loss, optimizer and early stopping settings. Defaults match the default-risk network.

    Each hidden layer is a dense layer followed by activation, batch normalization and dropout.
    ``l2`` is the regularization strength for the kernels of the first two layers. Embedding width
    equals the vocabulary size, capped at ``max_embedding_width``.

    ``shards`` is the number of parallel training tasks; use one per core for large jobs. It affects
    the trained model, which is otherwise independent of the cluster. Every task holds the whole
    network, so networks exceeding ``max_values`` are rejected. Allow about 100 bytes of task memory
    per value.
    """

    hidden: tuple[int, ...] = (80, 80, 40)
    dropout: tuple[float, ...] = (0.4, 0.2, 0.0)
    activation: str = "sigmoid"
    l2: float = 0.01
    learning_rate: float = 0.0001
    batch_size: int = 250
    max_epochs: int = 50
    min_delta: float = 0.01
    patience: int = 5
    max_embedding_width: int | None = None
    shards: int = 4
    max_values: int = 20_000_000
    seed: int = 42

    def __post_init__(self) -> None:
        object.__setattr__(self, "hidden", tuple(self.hidden))
        object.__setattr__(self, "dropout", tuple(self.dropout))
        if len(self.dropout) != len(self.hidden):
            raise ValueError("give one dropout rate per hidden layer")
        if not all(0 <= rate < 1 for rate in self.dropout):
            raise ValueError("dropout rates must lie in [0, 1)")
        if self.activation not in ("sigmoid", "relu", "tanh"):
            raise ValueError(f"unknown activation {self.activation!r}")
        if min(self.batch_size, self.max_epochs, self.patience, self.shards) < 1:
            raise ValueError(
                "batch_size, max_epochs, patience and shards must be positive"
            )


class EarlyStoppingDecision(NamedTuple):
    """The result of the early stopping check for one epoch."""

    epoch: int
    val_loss: float
    improved: bool
    best_loss: float
    epochs_waited: int
    is_last: bool


def early_stopping(
    val_losses: Iterable[float], recipe: TrainingConfig
) -> list[EarlyStoppingDecision]:
    """Apply early stopping to per-epoch validation losses, starting at epoch 1.

    The best loss is updated only on an improvement greater than ``min_delta``, so several small
    improvements can accumulate to pass the threshold. The check is stateless: a restarted run
    recomputes its decisions from the history.
    """
    decisions = []
    best_loss = math.inf
    epochs_waited = 0
    for epoch, loss in enumerate(val_losses, start=1):
        improved = loss < best_loss - recipe.min_delta
        best_loss, epochs_waited = (
            (loss, 0) if improved else (best_loss, epochs_waited + 1)
        )
        should_stop = epochs_waited >= recipe.patience or epoch >= recipe.max_epochs
        decisions.append(
            EarlyStoppingDecision(
                epoch, loss, improved, best_loss, epochs_waited, should_stop
            )
        )
        if should_stop:
            break
    return decisions
