"""Column expressions for times, file names, dump lines, titles and CSV text."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column from a column or its name, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column
