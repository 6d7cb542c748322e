"""Column expressions that run entirely in the JVM.

Building a large expression takes hundreds of Py4J calls. Columns are immutable, so large expressions are cached.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator so that Spark cannot inline it into downstream filters or expressions."""
    return F.explode(F.array(value))


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")
