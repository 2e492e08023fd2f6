"""Cleaning steps shared by all feeds: conform, validate, deduplicate, derive."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from boroscope.operators.columns import (
    SchemaError,
    quoted_col,
    named_struct,
    normalise_column_names,
    require_columns,
    select_available_columns,
    with_non_null_columns,
)
from boroscope.operators.dedupe import drop_duplicate_rows, get_latest_per_key


@dataclass(frozen=True)
class TypedField:
    """The output column name and parser for a raw field."""

    column: str
    read: Callable[[Column], Column]


@dataclass(frozen=True)
class FieldCheck:
    """A validation rule: the raw field must be non-null, be parseable and satisfy ``allows``."""

    field: str
    allows: Callable[[Column], Column] = isnotnull
    reason: str = "invalid"


class Cleaner(ABC):
    """Base class for a feed's cleaning rules, which the data quality audits also use.

    Deduplication keeps the latest valid row per ``key``. If the feed has no key, only exact
    duplicates are dropped. ``kept`` lists the raw columns to retain (all by default).
    """

    feed_name: str
    key: str | None = None
    mandatory: Sequence[str]
    kept: Sequence[str] | None = None
    typed: Mapping[str, TypedField]
    checks: Sequence[FieldCheck]
    borough_field: str

    @abstractmethod
    def borough(self, raw: Column) -> Column:
        """Normalise a raw borough value."""

    def features(self) -> dict[str, Column]:
        """Return the feature columns derived from the typed columns."""
        return {}

    def clean(self, raw_df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Run all cleaning steps. ``extra_columns`` lists additional raw columns to retain."""
        return self.derive(self.deduplicate(self.validate(raw_df, extra_columns)))

    def versions(
        self, raw_df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Clean the rows without deduplicating. Stateless, so it is safe for streaming."""
        return self.derive(self.validate(raw_df, extra_columns))

    def conform(self, raw_df: DataFrame) -> DataFrame:
        """Normalise column names, and raise ``SchemaError`` if a mandatory column is missing."""
        normalised_df = normalise_column_names(raw_df)
        require_columns(normalised_df, self.mandatory, self.feed_name)
        return normalised_df

    def require_checked_fields(self, raw_df: DataFrame) -> None:
        """Reject non-empty input in which a checked field is in the schema but always null."""
        fields = [check.field for check in self.checks]
        total, *counts = self.conform(raw_df).agg(*map(F.count, ["*", *fields])).first()
        if missing := [
            field for field, count in zip(fields, counts) if total and not count
        ]:
            raise SchemaError(
                f"{self.feed_name} lacks mandatory columns: {', '.join(missing)}"
            )

    def validate(
        self, raw_df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the checked fields and keep rows that pass every check, including duplicates."""
        df = self.conform(raw_df)
        require_columns(df, extra_columns, self.feed_name)
        if self.kept is not None:
            selected_columns = list(dict.fromkeys([*self.kept, *extra_columns]))
            df = select_available_columns(df, selected_columns, self.feed_name)
        checked_fields = [
            check.field for check in self.checks if check.field in self.typed
        ]
        df = with_non_null_columns(df, **self.read(*checked_fields))
        for check in self.checks:
            name = (
                self.typed[check.field].column
                if check.field in checked_fields
                else check.field
            )
            df = df.filter(check.allows(col(name)))
        return df

    def deduplicate(self, valid_df: DataFrame) -> DataFrame:
        """Remove duplicates from the output of ``validate``."""
        return (
            get_latest_per_key(valid_df, self.key)
            if self.key
            else drop_duplicate_rows(valid_df)
        )

    def derive(self, valid_df: DataFrame) -> DataFrame:
        """Add derived columns to validated rows. Runs last to avoid shuffling those columns."""
        checked_fields = {check.field for check in self.checks}
        unchecked_fields = (
            field for field in self.typed if field not in checked_fields
        )
        return valid_df.withColumns(self.read(*unchecked_fields)).withColumns(
            self._derived
        )

    def read(self, *fields: str) -> dict[str, Column]:
        """Return the parsing expressions for the given raw fields, keyed by output column."""
        return {self.typed[field].column: self.value_of(field) for field in fields}

    def value_of(self, field: str) -> Column:
        """Return a field's parsed value, or the raw column if it has no parser."""
        return self._values[field] if field in self.typed else col(field)

    def identity(self, columns: Sequence[str]) -> list[Column]:
        """Return the deduplication key for conformed rows with the given ``columns``."""
        if self.key:
            return [col(self.key)]
        return [
            quoted_col(name)
            for name in columns
            if self.kept is None or name in self.kept
        ]

    def first_failure(self) -> Column:
        """Return a conformed row's first failed check, or null if the row is valid.

        The result is a struct of ``field_name``, ``raw_value`` and ``reason``.
        """
        failures = []
        for check in self.checks:
            raw_value = col(check.field).cast("string")
            value = self.value_of(check.field)
            reason = (
                when(raw_value.isNull(), "missing")
                .when(value.isNull(), "unreadable")
                .otherwise(check.reason)
            )
            failure = named_struct(
                field_name=check.field, raw_value=raw_value, reason=reason
            )
            failures.append(when(~check.allows(value).eqNullSafe(True), failure))
        return coalesce(*failures)

    # Cached because building these expressions takes hundreds of JVM calls.
    @cached_property
    def _values(self) -> dict[str, Column]:
        return {field: spec.read(col(field)) for field, spec in self.typed.items()}

    @cached_property
    def _derived(self) -> dict[str, Column]:
        return {"borough": self.borough(col(self.borough_field)), **self.features()}
