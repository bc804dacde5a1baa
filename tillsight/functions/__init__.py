"""Column expressions that run entirely in the JVM and are independent of session settings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, transform

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once however often it is used."""
    return transform(array(expr), lambda x: func(x))[0]
