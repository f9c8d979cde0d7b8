"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. Return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return reduce(operator.add, list(columns) or [lit(0)])


def first_matching_label(
    conditions: Mapping[Any, Column], default: Any = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, lit(label))
    for label, condition in remaining:
        case_expr = case_expr.when(condition, lit(label))
    return case_expr.otherwise(default)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions in order, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def as_rows(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator expression that emits one row per record. Fields may be columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
