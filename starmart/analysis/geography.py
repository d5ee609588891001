"""Spatial proximity and graph connectivity analyses of zip codes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    dense_rank,
    expr,
    floor,
    get,
    getbit,
    isnotnull,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.missing import is_valid_text
from starmart.operators.aggregate import sum_or_zero
from starmart.operators.combine import with_group_totals
from starmart.operators.components import connected_components, with_component
from starmart.operators.spatial import COORDINATES, join_within_radius
from starmart.plans.places import (
    count_by_zip,
    broadcast_zip_lookup,
    join_city_and_state,
)
from starmart.plans.stages import Stages
from starmart.runtime import materialize


def impute_income_from_nearest_zip(
    zipcodes: DataFrame, census: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Return each zip's median income, imputing nulls from the nearest zip that has a value.

    Donor zips must be within ``radius_km``. Distances are rounded to whole metres, and ties are
    broken by the smallest zip code.
    """
    zips = zipcodes.join(
        broadcast_zip_lookup(census.select("zip_code", "median_income")),
        "zip_code",
        "left",
    )
    has_income = isnotnull("median_income")
    donor_struct = struct(col("zip_code").alias("donor_zip"), "median_income")
    donors = (
        zips.filter(has_income)
        .groupBy(*COORDINATES)
        .agg(F.min(donor_struct).alias("donor"))
    )
    zips_missing_income = zips.filter(~has_income).select("zip_code", *COORDINATES)
    distance_m = F.round(col("distance_km") * 1000).alias("metres")
    nearest_donors = (
        join_within_radius(zips_missing_income, donors, radius_km)
        .groupBy("zip_code")
        .agg(F.min(struct(distance_m, "donor")).alias("nearest"))
    )
    self_match = struct(lit(0.0).alias("metres"), donor_struct.alias("donor"))
    return (
        zips.join(broadcast_zip_lookup(nearest_donors), "zip_code", "left")
        .withColumn("chosen", when(has_income, self_match).otherwise(col("nearest")))
        .select(
            "zip_code",
            "chosen.donor.median_income",
            "chosen.donor.donor_zip",
            (col("chosen.metres") / 1000).alias("distance_km"),
        )
    )


def _with_site_id(zipcodes: DataFrame) -> DataFrame:
    """Add a ``site`` id per distinct coordinate pair, consecutive within each one-degree tile."""
    tile_hash = F.hash(*[floor(name) for name in COORDINATES]).cast("bigint")
    index_in_tile = (
        dense_rank().over(Window.partitionBy(tile_hash).orderBy(*COORDINATES)) - 1
    )
    geocoded_zips = zipcodes.dropna(subset=COORDINATES)
    return geocoded_zips.select(
        "zip_code",
        *COORDINATES,
        (shiftleft(tile_hash, 30) + index_in_tile).alias("site")
    )


def _bitmap_word_index() -> Column:
    return shiftright("site", 6).alias("word")


def _bitmap_bit_mask() -> Column:
    return expr("shiftleft(1L, CAST(site & 63 AS INT))")


def aggregate_neighbourhood_activity(
    zipcodes: DataFrame, installs: DataFrame, radius_km: float = 25
) -> DataFrame:
    """Count zips, install reports and exact distinct installers within ``radius_km`` of each zip.

    Joining each zip's installers to all of its neighbours would fan out the largest table dozens
    of times. Instead, a site's neighbours are encoded as a bitmap of a few 64-bit words, one bit
    per site. A bitwise OR over an installer's sites gives the deduplicated set of sites in range.
    The set bits are then counted per word and bit position before joining back to the zips.
    """
    zips = materialize(count_by_zip(installs, _with_site_id(zipcodes), "install_rows"))
    sites = zips.groupBy("site", *COORDINATES).agg(
        count("*").alias("nearby_zips"), F.sum("install_rows").alias("install_rows")
    )
    origins = sites.withColumnRenamed("site", "origin")
    neighbour_bitmaps = materialize(
        join_within_radius(origins, sites.select("site", *COORDINATES), radius_km)
        .groupBy("origin", "nearby_zips", "install_rows", _bitmap_word_index())
        .agg(bit_or(_bitmap_bit_mask()).alias("reached"))
    )
    installer_bitmaps = (
        join_city_and_state(
            installs.filter(is_valid_text(col("installer_name"))), zips, ["site"]
        )
        .select("installer_name", col("site").alias("origin"))
        .distinct()
        .join(neighbour_bitmaps, "origin")
        .groupBy("installer_name", "word")
        .agg(bit_or("reached").alias("reached"))
    )
    counts_by_bit = array([F.sum(getbit("reached", lit(bit))) for bit in range(64)])
    counts_by_word = installer_bitmaps.groupBy("word").agg(
        counts_by_bit.alias("installers")
    )
    site_lookup = broadcast_zip_lookup(
        zips.select("zip_code", "site", _bitmap_word_index())
    )
    count_cols = ("nearby_zips", "install_rows")
    installer_count = get("installers", col("site").bitwiseAND(63).cast("int"))
    return (
        neighbour_bitmaps.join(site_lookup, "word")
        .filter(col("reached").bitwiseAND(_bitmap_bit_mask()) != 0)
        .groupBy("zip_code", "site", "word")
        .agg(*[sum_or_zero(name).alias(name) for name in count_cols])
        .join(counts_by_word, "word", "left")
        .select(
            "zip_code", *count_cols, zeroifnull(installer_count).alias("installers")
        )
    )


def find_high_adoption_zips(
    zipcodes: DataFrame, census: DataFrame, installs: DataFrame, factor: float = 2
) -> DataFrame:
    """Find geocoded zips with at least ``factor`` times the national adoption rate.

    The adoption rate is the number of installs per owner-occupied home.
    """
    homes = col("owner_occupied_housing_units")
    install_rows = col("install_rows")
    geocoded_zips = zipcodes.dropna(subset=COORDINATES)
    zips_with_homes = join_city_and_state(
        census.filter(homes > 0).select("zip_code", homes), geocoded_zips, COORDINATES
    )
    eligible_zips = materialize(count_by_zip(installs, zips_with_homes, "install_rows"))
    national_totals = eligible_zips.agg(
        struct(F.sum(install_rows).alias("rows"), F.sum(homes).alias("homes"))
    )
    # Cross-multiply so that rounding error cannot exclude a zip exactly at the threshold.
    is_high_adoption = (install_rows > 0) & (
        install_rows * col("nation.homes") >= factor * col("nation.rows") * homes
    )
    high_adoption_zips = eligible_zips.withColumn(
        "nation", national_totals.scalar()
    ).filter(is_high_adoption)
    return high_adoption_zips.select("zip_code", *COORDINATES, install_rows)


def cluster_hotspots(high_adoption_zips: DataFrame, radius_km: float = 15) -> DataFrame:
    """Cluster high-adoption zips into connected components, linking zips within ``radius_km``."""
    site_id = F.min("zip_code").over(Window.partitionBy(*COORDINATES))
    zips = materialize(high_adoption_zips.withColumn("site", site_id))
    sites = zips.filter(col("site") == col("zip_code")).select("site", *COORDINATES)
    pairs = join_within_radius(
        sites, sites.withColumnRenamed("site", "neighbour"), radius_km
    )
    edges = pairs.filter(col("site") < col("neighbour")).select("site", "neighbour")
    clustered_zips = with_component(zips, "site", edges).select(
        "zip_code", "install_rows", "component"
    )
    return with_group_totals(
        clustered_zips,
        ["component"],
        F.min("zip_code").alias("hotspot_zip"),
        count("*").alias("hotspot_zips"),
        F.sum("install_rows").alias("hotspot_install_rows"),
    ).drop("component")


def build_service_regions(bridge: DataFrame) -> DataFrame:
    """Build service regions as the connected components of zips that share a utility.

    Each utility's zips are linked only to its smallest zip (the hub). The graph therefore has only
    zip nodes, and no more edges than the bridge table has distinct pairs. Each utility has at most
    one row per zip, which bounds the size of its window partition.
    """
    zip_utility_pairs = (
        bridge.dropna(subset="eiaid").select("zip_code", "eiaid").distinct()
    )
    hub = F.min("zip_code").over(Window.partitionBy("eiaid")).alias("hub")
    edges = materialize(
        zip_utility_pairs.select("zip_code", hub).groupBy("zip_code", "hub").count()
    )
    components = connected_components(edges.drop("count")).withColumnRenamed(
        "node", "zip_code"
    )
    # A hub's self-loop occurs once per utility with that hub, so each utility is counted once.
    hubs = edges.filter(col("zip_code") == col("hub")).drop("hub")
    return with_group_totals(
        components.join(broadcast_zip_lookup(hubs), "zip_code", "left"),
        ["component"],
        F.min("zip_code").alias("region_zip"),
        count("*").alias("region_zips"),
        F.sum("count").alias("region_utilities"),
    ).drop("component", "count")


def fill_income_from_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median income per valid zip, imputing nulls from the nearest zip within 50 km."""
    stages = Stages.open(spark, data_dir)
    return impute_income_from_nearest_zip(stages.zipcodes, stages.census)


def nearby_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installs and distinct installers within a 25 km radius of each zip."""
    stages = Stages.open(spark, data_dir)
    return aggregate_neighbourhood_activity(stages.zipcodes, stages.installs)


def solar_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas where solar adoption is at least twice the national rate."""
    stages = Stages.open(spark, data_dir)
    return cluster_hotspots(
        find_high_adoption_zips(stages.zipcodes, stages.census, stages.installs)
    )


def utility_service_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zips into regions connected by shared utilities, where bills are interdependent."""
    return build_service_regions(Stages.open(spark, data_dir).bridge)
