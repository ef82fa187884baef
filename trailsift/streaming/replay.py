"""Replay archived lines to a streaming job in ``file_date`` order."""

from collections.abc import Iterator

from pyspark.sql import functions as F

from trailsift.sources.folder import DataFolder
from trailsift.storage.scratch import new_scratch_path


def replay_in_batches(
    archive: DataFolder, source: str, num_batches: int = 3
) -> Iterator[DataFolder]:
    """Copy a source's lines to a new ``DataFolder`` in batches of ascending ``file_date``.

    Yields the ``DataFolder`` after each batch. ``num_batches`` is capped at the number of distinct
    dates, but there is always at least one batch.
    """
    landing_dir = DataFolder(archive.spark, new_scratch_path(archive.spark))
    table_path = f"{landing_dir.path}/{source}.parquet"
    lines = archive.lines(source)
    days = sorted(
        row[0] for row in archive.raw(source).select("file_date").distinct().collect()
    )
    num_batches = max(1, min(num_batches, len(days)))
    for i in range(num_batches):
        batch_days = days[
            i * len(days) // num_batches : (i + 1) * len(days) // num_batches
        ]
        in_batch = (
            F.col("file_date").between(batch_days[0], batch_days[-1])
            if batch_days
            else F.lit(False)
        )
        lines.filter(in_batch).write.mode("append").parquet(table_path)
        yield landing_dir
