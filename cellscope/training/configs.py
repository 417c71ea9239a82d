"""Training configurations from the ``model_configs`` table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Label column and number of classes of each task.
TASKS = {"cellType": ("cell_type", 4), "isCancerous": ("is_cancerous", 2)}


@dataclass(frozen=True)
class TrainConfig:
    config_id: int
    task: str
    label_col: str
    n_classes: int
    patience: int
    max_epochs: int

    @property
    def classes(self) -> list[int]:
        return list(range(self.n_classes))


def load_config(configs: DataFrame, config_id: int) -> TrainConfig:
    """The configuration row ``config_id``.

    Only plain dense configurations can be trained: one that asks for convolutions, an L2 penalty,
    dropout or a search raises a ValueError. The learning rate is not used, since L-BFGS finds its
    own step lengths.
    """
    row = configs.where(F.col("config_id") == config_id).first()
    if row is None:
        raise ValueError(f"configuration {config_id} not found")
    if row.body != "mlp" or row.l2 or row.dropout or row.learning_rate is None:
        raise ValueError(f"configuration {config_id} is not a plain dense network")
    label_col, n_classes = TASKS[row.task]
    return TrainConfig(config_id, row.task, label_col, n_classes, int(row.patience), int(row.max_epochs))
