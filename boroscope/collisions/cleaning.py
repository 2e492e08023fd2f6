"""Validate, parse and deduplicate collision records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, year

from boroscope.functions.parsing import parse_date, parse_integer, parse_double
from boroscope.functions.text import is_known_borough, title_case
from boroscope.operators.cleaning import FieldCheck, Cleaner, TypedField
from boroscope.operators.columns import quoted_col
from boroscope.operators.dedupe import drop_duplicate_rows
from boroscope.sources.feeds import COLLISIONS


class CollisionCleaner(Cleaner):
    """Keeps each collision's latest version that has a valid date and a known borough.

    All source columns are preserved; ``persons_injured``, ``persons_killed``, ``year`` and
    ``month`` are added.
    """

    feed_name = COLLISIONS.name
    key = COLLISIONS.key
    typed = {
        "crash_date": TypedField("crash_date", parse_date),
        "latitude": TypedField("latitude", parse_double),
        "longitude": TypedField("longitude", parse_double),
        "number_of_persons_injured": TypedField("persons_injured", parse_integer),
        "number_of_persons_killed": TypedField("persons_killed", parse_integer),
    }
    mandatory = ("borough", *typed)
    checks = (
        FieldCheck("crash_date"),
        FieldCheck("borough", is_known_borough, "unknown"),
    )
    borough_field = "borough"

    def borough(self, raw_borough: Column) -> Column:
        return title_case(raw_borough)

    def features(self) -> dict[str, Column]:
        return {"year": year("crash_date"), "month": month("crash_date")}

    def clean(
        self, raw_df: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the cleaned table, deduplicating on whole parsed rows if the key is absent."""
        if self.key in self.conform(raw_df).columns:
            return super().clean(raw_df, passthrough_cols)
        return drop_duplicate_rows(self.versions(raw_df, passthrough_cols))

    def identity(self, columns: Sequence[str]) -> list[Column]:
        if self.key in columns:
            return super().identity(columns)
        parsed_cols = {
            "borough": self.borough(col("borough")),
            **self.read(*self.typed),
        }
        return [parsed_cols.get(name, quoted_col(name)) for name in columns]


COLLISION_CLEANER = CollisionCleaner()
