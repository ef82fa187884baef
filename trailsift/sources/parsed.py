"""Parse results: typed rows, and rejected records with a rejection reason."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ParseResult:
    """All raw records with their parsed values and a rejection ``reason`` (null if accepted)."""

    records: DataFrame
    raw: DataFrame
    typed_columns: Sequence[Column | str]

    @property
    def raw_columns(self) -> list[str]:
        """The column names of the raw input."""
        return self.raw.columns

    @property
    def accepted(self) -> DataFrame:
        """The valid records as typed rows."""
        return self.records.filter(F.col("reason").isNull()).select(*self.typed_columns)

    @property
    def rejected(self) -> DataFrame:
        """The invalid records in raw form, each with its rejection ``reason``."""
        return self.records.filter(F.col("reason").isNotNull()).select(
            *self.raw_columns, "reason"
        )


def validate_records(
    raw: DataFrame,
    records: DataFrame,
    reject_conditions: Mapping[str, Column],
    typed_columns: Sequence[Column | str],
) -> ParseResult:
    """Tag each row of ``records``, which extends ``raw``, with its first rejection reason."""
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in reject_conditions.items())
    )
    return ParseResult(records.withColumn("reason", reason), raw, typed_columns)
