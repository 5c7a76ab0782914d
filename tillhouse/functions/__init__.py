"""Column expressions. All are composed of built-in Spark functions and run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that it can contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating the value only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
