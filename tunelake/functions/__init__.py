"""Column expressions composed from Spark's built-in functions so that they run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning expressions unchanged."""
    return col(value) if isinstance(value, str) else value
