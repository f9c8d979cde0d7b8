"""Incremental extraction based on a stored high-water mark (bookmark)."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, struct, when

from granary.functions.dates import in_window
from granary.operators.dedup import first_per_key
from granary.session import small_table
from granary.sinks.merge import compact
from granary.sinks.output import Output
from granary.sinks.reconcile import ReconciliationError, reconcile
from granary.sources.fallible import SOURCE_ERRORS

RUN_SCHEMA = """
    source_name string, run_no int, rows_taken bigint, old_bookmark timestamp_ntz, new_bookmark timestamp_ntz,
    error string"""

RUN_ERRORS = (*SOURCE_ERRORS, ReconciliationError)


@dataclass(frozen=True)
class Run:
    """One extraction attempt. A failed attempt has an ``error``, no row count and an unchanged bookmark."""

    source_name: str
    run_no: int | None = 0
    rows_taken: int | None = 0
    old_bookmark: datetime | None = None
    new_bookmark: datetime | None = None
    error: str | None = None


def error_summary(error: Exception) -> str:
    """Return the first line of the error message, using the underlying Java exception if there is one."""
    cause = getattr(error, "java_exception", None)
    return (str(error) if cause is None else cause.toString()).strip().partition("\n")[
        0
    ] or type(error).__name__


class RunLog:
    """The run history of one source, including failures. The last successful run holds the bookmark.

    A run is logged only after its rows are written. If it is interrupted in between, nothing is logged and the next
    run reuses the same run number and bookmark.
    """

    def __init__(self, output: Output, name: str) -> None:
        self.name = name
        self.log = output.table(f"bookmarks/{name}")
        self.last_success = Run(name)
        self._last_run_no = 0
        if self.log.exists():
            latest_success = max_by(struct("*"), when(isnull("error"), col("run_no")))
            success_row, self._last_run_no = (
                self.log.read().agg(latest_success, F.max("run_no")).first()
            )
            self.last_success = Run(*success_row) if success_row else Run(name)

    @property
    def bookmark(self) -> datetime | None:
        """The high-water mark of the last successful run."""
        return self.last_success.new_bookmark

    def outcomes(self) -> DataFrame:
        """Return one row per run, preferring the successful attempt over failed ones."""
        return first_per_key(self.log.read(), ["run_no"], ["error"])

    @contextmanager
    def attempt(self, run_no: int | None = None) -> Iterator[int]:
        """Yield the run number (the next one by default) and log the run if it fails. Failed runs can be retried."""
        run_no = run_no or self._last_run_no + 1
        if run_no <= self.last_success.run_no:
            raise ValueError(
                f"{self.name} has already done run {self.last_success.run_no}"
            )
        try:
            yield run_no
        except RUN_ERRORS as error:
            self._append(
                Run(
                    self.name,
                    run_no,
                    None,
                    self.bookmark,
                    self.bookmark,
                    error_summary(error),
                )
            )
            raise

    def succeed(
        self, run_no: int, row_count: int, new_bookmark: datetime | None
    ) -> Run:
        """Log a successful run after its rows are written, updating the bookmark if a new one is given."""
        run = Run(
            self.name, run_no, row_count, self.bookmark, new_bookmark or self.bookmark
        )
        self._append(run)
        self.last_success = run
        return run

    def _append(self, run: Run) -> None:
        compact(
            self.log,
            self.log.append(small_table(self.log.spark, [astuple(run)], RUN_SCHEMA)),
        )
        self._last_run_no = max(self._last_run_no, run.run_no)


class BookmarkedSource(RunLog):
    """An incrementally extracted source. The bookmark is the maximum extracted timestamp, not wall-clock time.

    A bookmark alone misses late-arriving rows timestamped at or before it, e.g. from a long-running transaction. With
    ``look_back``, each run rereads that interval before the bookmark and also writes any rows missing from the landing
    table, preserving duplicate counts (``EXCEPT ALL``). In that case the time column is always written.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        time_column: str,
        look_back: timedelta = timedelta(),
    ) -> None:
        if look_back < timedelta():
            raise ValueError("A look-back cannot be negative")
        super().__init__(output, name)
        self.time_column = time_column
        self.look_back = look_back
        self.landing = output.table(f"landed_{name}", "run_no")

    @property
    def horizon(self) -> datetime | None:
        """The exclusive lower timestamp bound for the next run: the bookmark minus the look-back."""
        return self.bookmark and self.bookmark - min(
            self.look_back, self.bookmark - datetime.min
        )

    def is_new(self) -> Column:
        """Build a predicate for rows strictly after the bookmark. Matches all rows if there is no bookmark yet."""
        return in_window(self.time_column, self.bookmark, None, closed="neither")

    def _late_rows(self, df: DataFrame) -> DataFrame:
        """Return rows in the look-back window that have not landed. Skips runs whose bookmark precedes the window."""
        overlapping_runs = self.log.read().filter(
            in_window("new_bookmark", self.horizon, None, closed="neither")
        )
        landed_df = self.landing.read(
            range(
                overlapping_runs.agg(F.min("run_no")).first()[0],
                self.last_success.run_no + 1,
            )
        )
        if missing_columns := [
            name for name in df.columns if name not in landed_df.columns
        ]:
            raise ValueError(
                f"{self.name} cannot look back, because it was landed without {', '.join(missing_columns)}"
            )
        in_look_back = in_window(
            self.time_column, self.horizon, self.bookmark, closed="right"
        )
        return df.filter(in_look_back).exceptAll(
            landed_df.filter(in_look_back).select(df.columns)
        )

    def _due_rows(self, df: DataFrame) -> DataFrame:
        new_df = df.filter(self.is_new())
        return (
            new_df
            if self.horizon == self.bookmark
            else new_df.union(self._late_rows(df))
        )

    def extract(
        self,
        run_no: int,
        df: DataFrame,
        columns: Sequence[str] = ("*",),
        read_back: bool = False,
    ) -> Run:
        """Write the selected columns of new rows to the landing table, then advance the bookmark.

        Call this inside :meth:`attempt`. Rows left by incomplete runs are deleted, since this run extracts them again.
        """
        incomplete_runs = {
            int(name)
            for name in self.landing.partitions()
            if int(name) > self.last_success.run_no
        }
        if incomplete_runs - {run_no}:
            self.landing.replace_partitions(self.landing.read([]), incomplete_runs)
        if self.look_back and "*" not in columns:
            columns = list(dict.fromkeys([*columns, self.time_column]))
            df = df.select(columns)
        observation = Observation()
        max_time_expr = (
            F.max(self.time_column).cast("timestamp_ntz").cast("string").alias("latest")
        )
        load = self.landing.write_partition(
            self._due_rows(df).observe(observation, max_time_expr).select(*columns),
            run_no,
        )
        if read_back:
            reconcile(self.landing.read([run_no]), load.rows, allow_empty=True)
        max_time = observation.get["latest"] if load.rows else None
        bookmark = max_time and max(
            datetime.fromisoformat(max_time), self.bookmark or datetime.min
        )
        return self.succeed(run_no, load.rows, bookmark)
