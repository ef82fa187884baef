"""Incremental ingestion: detect the source lines that a store has not processed yet.

For each file date, the store keeps a fingerprint of the file names, sizes and modification times,
and a hash of each applied line. Days with an unchanged fingerprint are skipped. If the fingerprint
has changed, line counts per hash are compared with the stored ones, so only the added lines are
applied, regardless of which file contains them. Days may arrive in any order, and a day remains in
the store even if all of its files are deleted.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.sources.folder import DataFolder
from trailsift.storage.scratch import materialize
from trailsift.storage.store import Batch, PartitionSpec, Store, Table

APPLIED_LINES = Table(
    "applied_lines",
    "file_date date, line_hash bigint",
    parts=PartitionSpec("file_date", "year(file_date)"),
)

UpdateFn = Callable[[Batch, DataFrame], object]

_PARTLY_APPLIED = "partly applied"


class IncrementalSource:
    """A snapshot of a source that tracks which lines have not been applied to a store."""

    def __init__(self, store: Store, data: DataFolder, source: str):
        self._store, self._source = store, source
        # Fingerprint before reading, so a file arriving in between causes its day to be rechecked.
        self._stamps = data.day_stamps(source)
        self.lines = data.raw(source)

    def open_days(self) -> list[date]:
        """Return the days with new or modified files, in ascending order."""
        checkpoints = self._store.marks()
        return sorted(
            day
            for day, fingerprint in self._stamps.items()
            if checkpoints.get(str(day)) != fingerprint
        )

    def of_days(self, days: Sequence[date]) -> DataFrame:
        """Return all lines for ``days``. Files for other days are pruned from the scan."""
        return self.lines.filter(_file_date_in(days))

    def close(self, batch: Batch, days: Iterable[date]) -> None:
        """Mark the current contents of ``days`` as fully processed by the batch."""
        batch.marks.update({str(day): self._stamps[day] for day in days})

    def apply(
        self, batch_prefix: str, days: Sequence[date], update_fn: UpdateFn
    ) -> None:
        """Pass the unprocessed lines of ``days`` to ``update_fn`` in a single batch.

        The batch ID starts with ``batch_prefix``. Raises if previously applied lines are missing
        from a day, since they cannot be rolled back.
        """
        if not days:
            return
        checkpoints = self._store.marks()
        known_days = [day for day in days if str(day) in checkpoints]
        new_lines = self.of_days([day for day in days if str(day) not in checkpoints])
        if known_days:
            new_lines = new_lines.unionByName(self._added_lines(known_days))
        has_new_data = len(known_days) < len(days) or not new_lines.isEmpty()

        def process_batch(batch: Batch) -> None:
            if has_new_data:
                _record_and_update(batch, new_lines, update_fn)
            self.close(batch, days)

        self._store.apply(
            self._store.new_batch_id(batch_prefix if has_new_data else "unchanged"),
            process_batch,
        )

    def start_with(self, condition: Column, update_fn: UpdateFn) -> None:
        """Initialize the store from lines matching ``condition``; no-op if already initialized."""
        if self._store.last_batch_id():
            return
        by_day = self.lines.groupBy("file_date")
        day_coverage = by_day.agg(F.bool_or(condition), F.bool_and(condition)).collect()

        def process_batch(batch: Batch) -> None:
            _record_and_update(batch, self.lines.filter(condition), update_fn)
            batch.marks.update(
                {
                    str(day): _PARTLY_APPLIED
                    for day, any_match, _ in day_coverage
                    if any_match
                }
            )
            self.close(
                batch,
                (
                    day
                    for day, _, all_match in day_coverage
                    if all_match and day in self._stamps
                ),
            )

        self._store.apply("start", process_batch)

    def _added_lines(self, days: Sequence[date]) -> DataFrame:
        """Return the lines added to ``days`` since they were last applied, including duplicates."""
        applied = self._store.read(APPLIED_LINES).filter(_file_date_in(days))
        current = self.of_days(days).select(
            "file_date", _line_hash(self.lines), F.struct("*").alias("row")
        )
        deltas = materialize(
            current.unionByName(applied, allowMissingColumns=True)
            .groupBy("line_hash", "file_date")
            .agg(
                F.max("row").alias("row"),
                (2 * F.count("row") - F.count("*")).alias("gain"),
            )
            .filter("gain != 0")
        )
        day, negative_delta = (
            deltas.filter("gain < 0").agg(F.min("file_date"), F.sum("gain")).first()
        )
        if negative_delta:
            raise ValueError(
                f"{-negative_delta} applied lines of {self._source}, filed from {day} on, have been "
                "changed or removed; restore them or build a new store"
            )
        return deltas.select("row", F.explode(F.sequence(F.lit(1), "gain"))).select(
            "row.*"
        )


def _record_and_update(batch: Batch, lines: DataFrame, update_fn: UpdateFn) -> None:
    batch.append(APPLIED_LINES, lines.select("file_date", _line_hash(lines)))
    update_fn(batch, lines)


def _line_hash(lines: DataFrame) -> Column:
    return F.xxhash64(*lines.columns).alias("line_hash")


def _file_date_in(days: Sequence[date]) -> Column:
    if not days:
        return F.lit(False)
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.col("file_date").between(min(days), max(days)) & F.expr(
        f"file_date IN ({date_literals})"
    )
