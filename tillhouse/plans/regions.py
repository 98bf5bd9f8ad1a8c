"""The country-to-sales-region mapping, stored as a lookup table in the warehouse's raw layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import literal_rows
from tillhouse.schemas import STORED_TABLES
from tillhouse.sources.files import Location
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

Regions = Mapping[str, str]

# Used when no mapping has been stored. Unlisted countries have no region.
DEFAULT_REGIONS = {
    **dict.fromkeys(("FR", "ES", "DE", "IT", "NL", "BE", "GB"), "EU"),
    **dict.fromkeys(("US", "CA"), "AMER"),
    "AU": "APAC",
}

# The mapping is inlined into the query plan, so it must stay small.
MAX_COUNTRIES = 10_000

_TABLE = "country_regions.parquet"
_SCHEMA = STORED_TABLES["ref/country_region_map"]


def region_table(spark: SparkSession, regions: Regions) -> DataFrame:
    """Convert `regions` to a DataFrame with `country` and `region` columns."""
    return literal_rows(spark, regions.items(), _SCHEMA)


def store_regions(warehouse: Warehouse, regions: Regions) -> DataFrame:
    """Overwrite the mapping used by future refreshes. Call `refresh_regions` to apply it immediately."""
    return warehouse.replace(f"raw/{_TABLE}", region_table(warehouse.spark, regions))


def stored_regions(*source_folders: Location) -> Regions:
    """Load the mapping from the first source folder that has one, falling back to the default."""
    location = next(
        (folder / _TABLE for folder in source_folders if (folder / _TABLE).exists()),
        None,
    )
    if location is None:
        return DEFAULT_REGIONS
    pairs = read_table(location, _SCHEMA).dropna().distinct().take(MAX_COUNTRIES + 1)
    if len(pairs) > min(len(dict(pairs)), MAX_COUNTRIES):
        raise ValueError(
            f"{location.path} must give one region each to at most {MAX_COUNTRIES} countries"
        )
    return dict(pairs)
