"""Meter locations: coordinates, addresses, and the outage counts included in the address data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct

from meterlake.functions.geo import is_valid_position

# Address files are often concatenated, which leaves header rows with this ID in the data.
HEADER_ID = "ID"
OUTAGE_THRESHOLD = 34
UNKNOWN_TOWN = "(unknown)"


def positions(geo: DataFrame) -> DataFrame:
    """Return one valid position per meter, choosing the lowest latitude and then the lowest longitude."""
    return (
        geo.filter(is_valid_position(col("lat"), col("lon")))
        .groupBy("meter_id")
        .agg(F.min(struct("lat", "lon")).alias("position"))
        .select("meter_id", "position.*")
    )


def filter_valid_sites(addresses: DataFrame) -> DataFrame:
    """Drop embedded header rows and rows with a null meter ID."""
    return addresses.filter(col("meter_id") != HEADER_ID)


def with_town(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add a ``town`` column, deduplicating addresses to one town per meter before the join."""
    towns = (
        filter_valid_sites(addresses)
        .groupBy("meter_id")
        .agg(F.min("municipality").alias("town"))
    )
    return df.join(towns, "meter_id", "left").fillna(UNKNOWN_TOWN, ["town"])


def compute_outage_totals(
    addresses: DataFrame, threshold: int = OUTAGE_THRESHOLD
) -> DataFrame:
    """Return a single row with the total monthly outages and the count of the address rows above ``threshold``."""
    return addresses.filter(col("monthly_outages") > threshold).agg(
        F.sum("monthly_outages").alias("total_outages"),
        count("*").alias("impacted_meters"),
    )


def get_outage_points(addresses: DataFrame) -> DataFrame:
    """Return the coordinates and monthly outage counts for the outage map."""
    return filter_valid_sites(addresses).select("lat", "lon", "monthly_outages")


def get_outage_locations(addresses: DataFrame) -> DataFrame:
    """Return distinct formatted addresses with their monthly outages. A street or city with a missing part is null."""
    return (
        filter_valid_sites(addresses)
        .select(
            "meter_id",
            concat("streetnumber", lit(" "), "streetname").alias("street"),
            concat("municipalitysubdivision", lit(", "), "municipality").alias("city"),
            col("countrysubdivision").alias("state"),
            col("postalcode").alias("zip"),
            col("monthly_outages").alias("outages"),
        )
        .distinct()
    )
