"""Parse the city's asset register, which includes retired assets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from boroscope.functions.parsing import parse_date, parse_double
from boroscope.functions.text import normalize_name


def parse_assets(raw_assets: DataFrame) -> DataFrame:
    """Return ``asset_id``, normalized ``kind``, and parsed coordinates and service dates."""
    return raw_assets.select(
        "asset_id",
        normalize_name("kind").alias("kind"),
        *(parse_double(col(name)).alias(name) for name in ("latitude", "longitude")),
        *(
            parse_date(col(name)).alias(name)
            for name in ("installed_date", "retired_date")
        ),
    )


def is_in_service(day: Column) -> Column:
    """Check whether an asset is installed and not retired on ``day``. Null dates are unbounded."""
    is_out_of_service = (day < col("installed_date")) | (day >= col("retired_date"))
    return ~is_out_of_service.eqNullSafe(True)
