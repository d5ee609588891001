"""Installer competition by market: saturation, concentration, growth and territory overlap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lag,
    posexplode,
    size,
    sort_array,
    struct,
)

from starmart.functions.missing import is_valid_text, nullify_text_sentinel
from starmart.operators.aggregate import mode_from_counts
from starmart.operators.combine import join_null_safe
from starmart.operators.duplicates import count_row_occurrences
from starmart.operators.ranking import (
    descending_order,
    restrict_to_top_k,
    top_k,
    top_k_per_group,
)
from starmart.plans.installs import is_residential
from starmart.plans.places import broadcast_zip_lookup
from starmart.plans.reports import RANKING_LENGTH, rank_cities_by_installs
from starmart.plans.stages import Stages
from starmart.runtime import materialize
from starmart.schemas import CITY_KEY


def count_installs_by_installer(installs: DataFrame, *market_cols: str) -> DataFrame:
    """Count ``install_rows`` per market and installer, excluding missing installer names.

    The analyses in this module start from these counts to mitigate skew: a hot city or installer
    key is pre-aggregated and distributed across tasks before any grouping on that key alone.
    """
    valid_installs = installs.filter(is_valid_text(col("installer_name")))
    return count_row_occurrences(
        valid_installs.select(*market_cols, "installer_name"), "install_rows"
    )


def _with_install_year(installs: DataFrame) -> DataFrame:
    dated_installs = installs.dropna(subset="installation_date")
    return dated_installs.withColumn("install_year", F.year("installation_date"))


def rank_cities_by_saturation(
    cities: DataFrame, located_installs: DataFrame
) -> DataFrame:
    """Re-rank the top cities by the ratio of reported to potential installs, lowest first."""
    installer_counts = count_row_occurrences(
        located_installs.select(*CITY_KEY, "installer_name"), "install_rows"
    )
    city_counts = installer_counts.groupBy(*CITY_KEY).agg(
        F.sum("install_rows").alias("install_rows"),
        count(nullify_text_sentinel(col("installer_name"))).alias("installers"),
    )
    saturation = (
        cities.select(*CITY_KEY, "potential_installs")
        .join(city_counts, list(CITY_KEY), "left")
        .fillna(0, ["install_rows", "installers"])
        .withColumn("saturation", col("install_rows") / col("potential_installs"))
    )
    sort_order = [asc("saturation"), *descending_order("potential_installs", *CITY_KEY)]
    return top_k(saturation, RANKING_LENGTH, sort_order, "competition_rank")


def compute_city_concentration(located_installs: DataFrame) -> DataFrame:
    """Compute each city's top installer and Herfindahl-Hirschman index (sum of squared shares)."""
    install_rows = col("install_rows")
    total_rows = F.sum("install_rows")
    return (
        count_installs_by_installer(located_installs, *CITY_KEY)
        .groupBy(*CITY_KEY)
        .agg(
            total_rows.alias("install_rows"),
            count("*").alias("installers"),
            mode_from_counts(col("installer_name"), install_rows).alias(
                "top_installer"
            ),
            (F.max(install_rows) / total_rows).alias("top_share"),
            (F.sum(F.pow(install_rows, 2)) / F.pow(total_rows, 2)).alias(
                "concentration"
            ),
        )
    )


def compute_city_installer_growth(located_installs: DataFrame) -> DataFrame:
    """Count active, new and retained installers per city and install year."""
    year = col("install_year")
    installer_window = Window.partitionBy(*CITY_KEY, "installer_name").orderBy(year)
    prev_year_window = Window.partitionBy(*CITY_KEY).orderBy(year).rangeBetween(-1, -1)
    return (
        count_installs_by_installer(
            _with_install_year(located_installs), *CITY_KEY, "install_year"
        )
        .withColumn("last_seen", lag(year).over(installer_window))
        .groupBy(*CITY_KEY, year)
        .agg(
            F.sum("install_rows").alias("install_rows"),
            count("*").alias("active_installers"),
            count_if(isnull("last_seen")).alias("new_installers"),
            count_if(col("last_seen") == year - 1).alias("retained_installers"),
        )
        .withColumn(
            "previous_active", F.max("active_installers").over(prev_year_window)
        )
        .fillna(0, "previous_active")
    )


def rank_state_installers(located_installs: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` residential installers per state and year, with their market shares."""
    market_cols = ["state_name", "install_year"]
    counts = count_installs_by_installer(
        _with_install_year(located_installs.filter(is_residential())), *market_cols
    )
    market_totals = counts.groupBy(market_cols).agg(
        F.sum("install_rows").alias("market_rows")
    )
    top_installers = top_k_per_group(
        counts, market_cols, k, descending_order("install_rows", "installer_name")
    )
    share = col("install_rows") / col("market_rows")
    return join_null_safe(top_installers, market_totals, market_cols).select(
        *market_cols,
        "rank",
        "installer_name",
        "install_rows",
        share.alias("market_share")
    )


def find_territory_overlaps(
    installs: DataFrame, min_share_pct: int = 5, min_shared_zips: int = 2
) -> DataFrame:
    """Find installer pairs with at least ``min_shared_zips`` zips in both of their territories.

    An installer's territory is the zips where it has at least ``min_share_pct`` percent market
    share. At 5%, at most 20 installers qualify per zip, which caps the fan-out at 190 pairs per
    zip regardless of the number of installers and reports.
    """
    counts = count_installs_by_installer(installs, "zip_code")
    zip_totals = counts.groupBy("zip_code").agg(F.sum("install_rows").alias("zip_rows"))
    installers_by_zip = (
        counts.join(broadcast_zip_lookup(zip_totals), "zip_code")
        .filter(col("install_rows") * 100 >= col("zip_rows") * min_share_pct)
        .withColumn("zips", count("*").over(Window.partitionBy("installer_name")))
        .filter(col("zips") >= min_shared_zips)
        .groupBy("zip_code")
        .agg(
            sort_array(collect_list(struct("installer_name", "zips"))).alias("holders")
        )
    )
    remaining_installers = F.slice("holders", col("place") + 2, size("holders"))
    pairs = (
        installers_by_zip.select("holders", posexplode("holders").alias("place", "a"))
        .select("a", explode(remaining_installers).alias("b"))
        .select(
            col("a.installer_name").alias("installer_a"),
            col("b.installer_name").alias("installer_b"),
            col("a.zips").alias("zips_a"),
            col("b.zips").alias("zips_b"),
        )
    )
    shared_zips = col("shared_zips")
    return (
        count_row_occurrences(pairs, "shared_zips")
        .filter(shared_zips >= min_shared_zips)
        .withColumn(
            "overlap", shared_zips / (col("zips_a") + col("zips_b") - shared_zips)
        )
    )


def least_competition_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cities with the most potential installs by market saturation, lowest first."""
    stages = Stages.open(spark, data_dir)
    ranking = rank_cities_by_installs(stages.rooftops, stages.zipcodes)
    cities = materialize(
        ranking.dropna(subset=CITY_KEY).filter(col("potential_installs") > 0)
    )
    filtered_stages = stages.within(
        restrict_to_top_k(stages.zipcodes, cities, CITY_KEY)
    )
    return rank_cities_by_saturation(cities, filtered_stages.located_installs)


def installer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute installer market concentration for each city."""
    return compute_city_concentration(Stages.open(spark, data_dir).located_installs)


def competition_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure competition growth as active, new and retained installers per city and year."""
    return compute_city_installer_growth(Stages.open(spark, data_dir).located_installs)


def top_installers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five residential installers per state and year, with their market shares."""
    return rank_state_installers(Stages.open(spark, data_dir).located_installs)


def installer_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find installer pairs with overlapping territories, scored by Jaccard similarity."""
    return find_territory_overlaps(Stages.open(spark, data_dir).installs)
