"""Delay classes, their display names and prediction confidence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the three delay classes, by class index.
CLASS_NAMES = ["ON_TIME", "DELAY_RISK", "CANCELLED"]

# Descriptions of the three delay classes, by class index.
CLASS_DESCRIPTIONS = ["on time/early", "1-30 min delay", ">30 min delay"]

CLASSES = [0, 1, 2]


def delay_label(dep_delay: Column) -> Column:
    """0 when not late, 1 up to and including 30 minutes late, 2 beyond; NULL or NaN stays NULL."""
    d = dep_delay.cast("double")
    return (
        F.when(d.isNull() | F.isnan(d), F.lit(None).cast("int"))
        .when(d <= 0, 0)
        .when(d <= 30, 1)
        .otherwise(2)
    )


def class_name(prediction: Column, names: list[str] | None = None) -> Column:
    names = names or CLASS_NAMES
    expr = F.when(prediction.cast("int") == 0, names[0])
    for idx, name in enumerate(names[1:], start=1):
        expr = expr.when(prediction.cast("int") == idx, name)
    return expr


def confidence(probabilities: Column, prediction: Column) -> Column:
    """Probability of the predicted class from an array of class probabilities."""
    return F.get(probabilities, prediction.cast("int"))
