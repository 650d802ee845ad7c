"""Parse and validate comma-separated files of user id, business id and stars."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import parse_finite_number
from starcast.operators.columns import with_columns_once
from starcast.sources import outcomes


def split_fields(line: Column) -> Column:
    """Trim spaces and tabs from a line and split it on every comma, even inside quotes."""
    return F.split(F.btrim(line, F.lit(" \t")), ",")


@dataclass(frozen=True)
class PairFile:
    """A file whose first three fields are user, business and stars. Extra fields are ignored.

    Spark's CSV reader is unsuitable because it keeps repeated headers, interprets quotes and
    cannot distinguish a missing label from a malformed line.
    """

    name: str
    table: str
    label_required: bool

    columns: ClassVar[tuple[str, ...]] = ("user_id", "business_id", "stars")

    def parse(self, lines: DataFrame, header: str | None) -> DataFrame:
        """Parse `raw_line`, adding `outcome` and the typed `columns`.

        `header` is the file's first line. Any identical line is also treated as a header.
        """
        fields = F.col("_fields")
        user_id, business_id, stars = (
            F.nullif(F.get(fields, index), F.lit("")) for index in range(3)
        )
        with_fields = with_columns_once(
            lines, {"_fields": split_fields(F.col("raw_line"))}
        )
        typed_columns = {
            "user_id": user_id,
            "business_id": business_id,
            "stars": parse_finite_number(stars),
        }
        missing_label_outcome = (
            outcomes.MISSING_LABEL if self.label_required else outcomes.LOADED
        )
        outcome = (
            F.when(F.col("raw_line") == F.lit(header), outcomes.HEADER)
            .when(fields == F.array(F.lit("")), outcomes.BLANK)
            .when(F.isnull("user_id") | F.isnull("business_id"), outcomes.MISSING_ID)
            .when(stars.isNull(), missing_label_outcome)
            .when(F.isnull("stars"), outcomes.BAD_NUMBER)
            .otherwise(outcomes.LOADED)
        )
        typed = with_columns_once(with_fields, typed_columns)
        return typed.select(*lines.columns, outcome.alias("outcome"), *self.columns)
