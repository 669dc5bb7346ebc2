"""Missing-value handling. The catalog represents missing values as null and, in floating-point columns, also as NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from tunelake.functions import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so `max` would otherwise return it."""
    return nanvl(value, lit(None))


def finite(value: ColumnOrName) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def clip(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def normalize_missing(field: StructField) -> Column:
    """Return the field's column, with NaN replaced by null if it has a floating-point type."""
    can_be_nan = isinstance(field.dataType, (DoubleType, FloatType))
    return nan_to_null(field.name) if can_be_nan else col(field.name)


def is_missing(field: StructField) -> Column:
    """Check whether the column is null or NaN. Strings such as '' and 'NaN' don't count as missing."""
    return normalize_missing(field).isNull()
