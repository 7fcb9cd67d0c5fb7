"""Deterministic train/holdout split for model training and evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

TRAIN = "train"
HELD_OUT = "held_out"
HOLDOUT_MODULUS = 5


def subset(row_id: Column, is_labelled: Column, unlabelled_subset: str) -> Column:
    """Assign labelled rows to ``train`` or ``held_out`` by id, so all versions of a row get the same subset."""
    labelled_subset = when(row_id % HOLDOUT_MODULUS == 0, HELD_OUT).otherwise(TRAIN)
    return when(is_labelled, labelled_subset).otherwise(unlabelled_subset)
