"""Name normalization, including the borough normalization rule for each feed.

The three borough rules differ, and published figures depend on the differences:

===============  =================  =============  =============
raw value        requests           traffic        collisions
===============  =================  =============  =============
``brooklyn``     Brooklyn           Brooklyn       Brooklyn
``STATEN IS``    Staten Island      Staten Is      Staten Is
``' QUEENS '``   ``' Queens '``     Queens         row dropped
``Unspecified``  Unspecified        Unspecified    row dropped
null             row dropped        null           row dropped
===============  =================  =============  =============

Analyses that combine feeds pass the cleaned names through ``canonicalize_borough``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    map_from_arrays,
    regexp_replace,
    substring,
    trim,
    try_element_at,
    upper,
    when,
)

# Maps the uppercase borough spellings found in the feeds to their canonical names.
BOROUGH_ALIASES = {
    "MANHATTAN": "Manhattan",
    "BROOKLYN": "Brooklyn",
    "QUEENS": "Queens",
    "BRONX": "Bronx",
    "STATEN ISLAND": "Staten Island",
    "STATEN IS": "Staten Island",
}


def normalize_name(name: Column | str) -> Column:
    """Trim, collapse repeated spaces and uppercase a name; return null if the result is empty."""
    trimmed = trim(name)
    collapsed = when(trimmed.contains("  "), regexp_replace(trimmed, " +", " "))
    return upper(collapsed.when(trimmed != "", trimmed))


def title_case(name: Column | str) -> Column:
    """Trim a name and convert it to title case."""
    return initcap(trim(name))


def normalize_zip_code(zip_code: Column | str) -> Column:
    """Trim a ZIP code and keep its first five characters, dropping any ZIP+4 extension."""
    return substring(trim(zip_code), 1, 5)


def is_known_borough(name: Column | str) -> Column:
    """Check whether the name is a known borough alias, ignoring case but without trimming."""
    return upper(name).isin(*BOROUGH_ALIASES)


def expand_borough_name(name: Column | str) -> Column:
    """Map a known alias to its canonical borough name; title-case other values without trimming."""
    alias_map = map_from_arrays(
        lit([*BOROUGH_ALIASES]), lit([*BOROUGH_ALIASES.values()])
    )
    return coalesce(try_element_at(alias_map, upper(name)), initcap(name))


def canonicalize_borough(borough: Column | str) -> Column:
    """Convert a cleaned borough name to the canonical form used as a join key across feeds."""
    trimmed = trim(borough)
    return when(trimmed == "Staten Is", "Staten Island").otherwise(trimmed)
