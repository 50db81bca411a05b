"""Column expressions: each function maps columns to a column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column
