"""Validate written output by reading it back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from granary.operators.quality import missing_cells, count_duplicate_rows


class ReconciliationError(RuntimeError):
    """Raised when written output does not match what the job expected."""


def reconcile(
    output_df: DataFrame,
    expected_rows: int,
    required: Sequence[str] = (),
    key: Sequence[str] = (),
    allow_empty: bool = False,
) -> None:
    """Raise unless the output has the expected row count, the required columns and a unique key.

    Empty output fails unless ``allow_empty`` is set. Every value is read, so malformed records also fail the check.
    """
    if missing_columns := [
        column for column in (*required, *key) if column not in output_df.columns
    ]:
        raise ReconciliationError(
            f"The output lacks the columns {', '.join(missing_columns)}"
        )
    duplicate_count_expr = count_duplicate_rows(*key) if key else lit(0)
    row_count, duplicate_count, _ = output_df.agg(
        count("*"), duplicate_count_expr, missing_cells(*output_df.columns)
    ).first()
    if row_count != expected_rows:
        raise ReconciliationError(
            f"The output has {row_count} rows, but {expected_rows} were written"
        )
    if duplicate_count:
        raise ReconciliationError(
            f"{duplicate_count} rows of the output repeat a value of {', '.join(key)}"
        )
    if not row_count and not allow_empty:
        raise ReconciliationError("The output is empty")
