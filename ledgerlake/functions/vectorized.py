"""Caller-supplied Python logic applied to columns in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def vectorized(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a Series -> Series function as a pandas UDF with an explicit
    return type.  Rows travel in Arrow batches, not one by one; prefer
    built-in functions whenever they can express the logic."""
    return F.pandas_udf(fn, return_type)
