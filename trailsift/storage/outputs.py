"""Writers for the tables, reports and lists that jobs publish."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.functions.text import escape_field
from trailsift.storage import files
from trailsift.storage.scratch import new_scratch_path


class OutputFolder:
    """A job's output directory, with one subdirectory named after each dataset.

    Rewriting a dataset overwrites it without affecting the others. Data with a ``cohort`` column
    is partitioned as ``<name>/cohort=<year>``, and only some partitions are overwritten: the given
    ``cohort``, or otherwise the cohorts present in the data or in the job's ``loaded`` input.
    If ``path`` is omitted, datasets are written to scratch space.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        cohort: int | None = None,
        loaded: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark)
        self.cohort = cohort
        self._loaded = loaded

    def path_of(self, name: str) -> str:
        """Return the path of the dataset ``name``."""
        return f"{self.path}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a scan of the rows just written."""
        cohorts = self._save(name, df, "parquet")
        stored_df = self._scan(name, df)
        return (
            stored_df.filter(F.col("cohort").isin(cohorts))
            if "cohort" in df.columns
            else stored_df
        )

    def write_days(self, name: str, df: DataFrame, loaded: DataFrame) -> DataFrame:
        """Overwrite the date partitions present in ``loaded`` and return the full Parquet table.

        Both DataFrames must have a ``file_date`` column. A loaded date with no rows in ``df`` is
        truncated, so reloading a corrected log file also clears its lines from the quarantine.
        """
        path = self.path_of(name)
        existing_days = set(files.list_names(self.spark, path))
        reloaded_days = (
            existing_days & _collect_day_partitions(loaded) if existing_days else set()
        )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("file_date").parquet(path)
        stale_days = (
            reloaded_days - _collect_day_partitions(df) if reloaded_days else set()
        )
        for partition in stale_days:
            df.drop("file_date").limit(0).write.mode("overwrite").parquet(
                f"{path}/{partition}"
            )
        return self._scan(name, df)

    def write_tsv(
        self,
        name: str,
        df: DataFrame,
        fields: Sequence[str] | None = None,
        order: Sequence[Column | str] = (),
    ) -> list[int]:
        """Write ``fields`` (default: all columns except ``cohort``) as tab-separated lines.

        With ``order``, the output is range partitioned, so the part files read in name order form
        one sorted report. Doubles keep full precision and nulls become empty fields. Returns the
        cohorts written.
        """
        cohort_cols = self._cohort_column(df)
        fields = fields or [column for column in df.columns if column != "cohort"]
        if order:
            df = df.orderBy(*cohort_cols, *order)
        return self._save(
            name, df.select(*cohort_cols, _format_tsv_line(df, fields)), "text"
        )

    def write_ranked_lists(
        self, name: str, df: DataFrame, group_col: str, order: str, value_col: str
    ) -> None:
        """Write each group's values to its own directory, one per line, sorted by ``order``.

        A long list spans several part files, so no task has to hold an entire group.
        """
        partition_cols = [*self._cohort_column(df), group_col]
        # File count dominates the cost, so partitions must not be coalesced by data size.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = df.repartitionByRange(num_partitions, *partition_cols, order)
        lines = partitioned_df.sortWithinPartitions(*partition_cols, order).select(
            *partition_cols, _format_tsv_line(df, [value_col])
        )
        self._save(name, lines, "text", [group_col])

    @staticmethod
    def _cohort_column(df: DataFrame) -> list[str]:
        return ["cohort"] if "cohort" in df.columns else []

    def _save(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        subpartition_cols: Sequence[str] = (),
    ) -> list[int]:
        """Write a dataset and return the cohorts that were overwritten."""
        path = self.path_of(name)
        cohort_cols = self._cohort_column(df)

        def overwrite(
            output_df: DataFrame, target_dir: str, partition_cols: Sequence[str]
        ) -> None:
            writer = output_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*partition_cols).format(file_format).save(target_dir)

        if not cohort_cols or (self.cohort is None and not self._stored_cohorts(path)):
            overwrite(df, path, [*cohort_cols, *subpartition_cols])
            return self._stored_cohorts(path) if cohort_cols else []
        # Overwrite each cohort separately, since dynamic overwrite would leave stale partitions.
        years = self._cohorts_at_hand(df) if self.cohort is None else [self.cohort]
        for year in years:
            cohort_df = df.filter(F.col("cohort") == year).drop("cohort")
            overwrite(cohort_df, f"{path}/cohort={year}", subpartition_cols)
        return years

    def _stored_cohorts(self, path: str) -> list[int]:
        names = files.list_names(self.spark, path)
        return [
            int(name.removeprefix("cohort="))
            for name in names
            if name.startswith("cohort=")
        ]

    def _cohorts_at_hand(self, df: DataFrame) -> list[int]:
        years = df.select("cohort")
        if self._loaded:
            years = years.union(self._loaded().select("cohort"))
        return [year for (year,) in years.distinct().collect()]

    def _scan(self, name: str, template_df: DataFrame) -> DataFrame:
        return (
            self.spark.read.schema(template_df.schema)
            .parquet(self.path_of(name))
            .select(template_df.columns)
        )


def _format_tsv_line(df: DataFrame, fields: Sequence[str]) -> Column:
    dtypes = dict(df.dtypes)
    string_cols = (
        (
            escape_field(F.col(name))
            if dtypes[name] == "string"
            else F.col(name).cast("string")
        )
        for name in fields
    )
    return F.concat_ws(
        "\t", *(F.coalesce(col, F.lit("")) for col in string_cols)
    ).alias("value")


def _collect_day_partitions(df: DataFrame) -> set[str]:
    """Collect the ``file_date`` partition directory names, at most one per calendar day."""
    return {
        f"file_date={row.file_date}"
        for row in df.select("file_date").distinct().collect()
    }
