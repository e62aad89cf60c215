"""Predicates that can be pushed down to Parquet to skip files and row groups."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, in a balanced tree so that thousands don't overflow the stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])
