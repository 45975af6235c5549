"""Models for Python workers."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Send ``model`` once to every worker, with the code of its classes; tasks call the result to get it.

    Pass models of bounded size only."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    unpacked: list[Model] = []

    def get() -> Model:
        if not unpacked:
            unpacked.append(cloudpickle.loads(sent.value))
        return unpacked[0]

    return get
