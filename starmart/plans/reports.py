"""Market reports that identify the best sales regions for solar installers.

The report functions take fact rows. ``write_reports`` runs them on the loaded star schema, while
the standalone queries process only the sources and zips that their report needs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
)

from starmart.functions.text import city_label
from starmart.operators.aggregate import group_mode, group_modes
from starmart.operators.clean import exclude_sentinel, keep_valid_keys
from starmart.operators.combine import union_all
from starmart.operators.ranking import (
    align_to_ranking,
    descending_order,
    restrict_to_top_k,
    top_k,
)
from starmart.plans.build import load_directly
from starmart.plans.fact import merge_fact
from starmart.plans.installs import (
    PRIMARY_MANUFACTURER,
    clean_reports,
    primary_manufacturers,
)
from starmart.plans.places import (
    filter_by_zips,
    broadcast_zip_lookup,
    rooftop_totals,
    join_city_and_state,
)
from starmart.plans.stages import Stages
from starmart.runtime import materialize, scratch_folder
from starmart.schemas import CITY_KEY
from starmart.storage.folders import VersionedFolder, write_parquet
from starmart.storage.warehouse import Warehouse

RANKING_LENGTH = 100
TOP_CITIES = 10

# Maps each report name to its measure column.
REPORT_MEASURES = {
    "top_zips_by_installs": "potential",
    "top_cities_by_installs": "potential_installs",
    "bill_in_top_cities": "average_bill",
    "top_cities_by_kw": "solar_potential",
    "income_in_top_cities": "average_median_income",
    "manufacturer_in_top_cities": None,
}

MARKETS_BY_OWNERSHIP_SQL = """
SELECT z.state_name,
       u.ownership,
       count(*) AS fact_rows,
       sum(m.potential_installs) AS potential_installs,
       avg(m.average_yearly_electric_bill) AS average_bill,
       count(DISTINCT nullif(i.installer_primary_module_manufacturer, '-9999')) AS manufacturers
FROM solar_metrics AS m
JOIN zipcodes AS z USING (zip_code)
JOIN utility AS u USING (zip_code)
LEFT JOIN installer AS i ON i.installer_id = m.primary_installer_id
WHERE m.median_income >= :min_income
GROUP BY z.state_name, u.ownership
"""


def _rank_by_sum(
    df: DataFrame, keys: tuple[str, ...], measure: str, output_col: str
) -> DataFrame:
    totals = (
        df.filter(isnotnull(measure))
        .groupBy(*keys)
        .agg(F.sum(measure).alias(output_col))
    )
    return top_k(totals, RANKING_LENGTH, descending_order(output_col, *keys))


def rank_zips_by_installs(fact: DataFrame) -> DataFrame:
    """Return the top zips ranked by potential installs."""
    return _rank_by_sum(fact, ("zip_code",), "potential_installs", "potential")


def rank_cities_by_installs(fact: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Return the top cities ranked by potential installs."""
    fact_with_city = join_city_and_state(fact, zipcodes)
    return _rank_by_sum(
        fact_with_city, CITY_KEY, "potential_installs", "potential_installs"
    )


def rank_cities_by_capacity(fact: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Return the top cities ranked by the sum (not the mean) of their zips' median kW per roof."""
    return _rank_by_sum(
        join_city_and_state(fact, zipcodes), CITY_KEY, "kw_median", "solar_potential"
    )


def top_cities(ranking: DataFrame) -> DataFrame:
    """Filter the city ranking to the top cities covered by the detail reports."""
    return ranking.filter(col("rank") <= TOP_CITIES)


def _join_cities_with_weight(
    fact: DataFrame, zipcodes: DataFrame
) -> tuple[DataFrame, Column]:
    """Join city and state onto ``fact`` and return the result with a row weight expression.

    The weight is the number of fact rows that each row represents. It is 1 unless ``fact`` has one
    row per zip and ``zipcodes`` provides a ``fact_rows`` column.
    """
    if "fact_rows" in zipcodes.columns:
        return join_city_and_state(fact, zipcodes, [*CITY_KEY, "fact_rows"]), col(
            "fact_rows"
        )
    return join_city_and_state(fact, zipcodes), lit(1)


def _city_means(
    fact: DataFrame, zipcodes: DataFrame, measure: str, output_col: str
) -> DataFrame:
    joined, weight = _join_cities_with_weight(fact.filter(isnotnull(measure)), zipcodes)
    return joined.groupBy(*CITY_KEY).agg(
        (F.sum(col(measure) * weight) / F.sum(weight)).alias(output_col)
    )


def city_bills(fact: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Compute the unweighted mean yearly bill over the fact rows of each city in ``zipcodes``."""
    return _city_means(fact, zipcodes, "average_yearly_electric_bill", "average_bill")


def city_incomes(fact: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Rank the cities in ``zipcodes`` by the unweighted mean of their zips' median incomes."""
    means = _city_means(fact, zipcodes, "median_income", "average_median_income")
    order = descending_order("average_median_income", *CITY_KEY)
    return top_k(means, RANKING_LENGTH, order, "income_rank")


def city_manufacturers(zip_manufacturers: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Return the most frequent module manufacturer for each city in ``zipcodes``.

    ``zip_manufacturers`` holds, for each fact row, the primary manufacturer of that zip's primary
    installer.
    """
    known = exclude_sentinel(zip_manufacturers, PRIMARY_MANUFACTURER).dropna(
        subset=PRIMARY_MANUFACTURER
    )
    joined, weight = _join_cities_with_weight(known, zipcodes)
    modes = group_mode(joined, CITY_KEY, PRIMARY_MANUFACTURER, "winner", weight)
    return modes.select(
        *CITY_KEY,
        city_label().alias("city_label"),
        col("winner").alias("module_manufacturer"),
    )


def write_reports(warehouse: Warehouse, folder: str) -> dict[str, DataFrame]:
    """Build all six reports from the loaded star schema, write them as Parquet and return them."""
    spark = warehouse.spark
    fact, zipcodes, installer = map(
        warehouse.table, ("solar_metrics", "zipcodes", "installer")
    )
    zip_manufacturers = fact.join(
        installer, col("primary_installer_id") == col("installer_id")
    )
    with VersionedFolder(spark, folder).commit() as path:
        rankings = write_parquet(
            spark,
            path,
            top_zips_by_installs=rank_zips_by_installs(fact),
            top_cities_by_installs=rank_cities_by_installs(fact, zipcodes),
            top_cities_by_kw=rank_cities_by_capacity(fact, zipcodes),
        )
        top_city_zips = restrict_to_top_k(
            zipcodes, top_cities(rankings["top_cities_by_installs"]), CITY_KEY
        )
        details = write_parquet(
            spark,
            path,
            bill_in_top_cities=city_bills(fact, top_city_zips),
            income_in_top_cities=city_incomes(fact, top_city_zips),
            manufacturer_in_top_cities=city_manufacturers(
                zip_manufacturers, top_city_zips
            ),
        )
    return rankings | details


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the six reports into one table of rank, label and value for charting."""
    city_ranks = reports["top_cities_by_installs"].select("rank", *CITY_KEY)

    def build_chart_rows(name: str, measure: str | None) -> DataFrame:
        df = reports[name]
        ranked = df if "rank" in df.columns else df.join(city_ranks, list(CITY_KEY))
        return ranked.select(
            lit(name).alias("report"),
            "rank",
            (col("zip_code") if "zip_code" in df.columns else city_label()).alias(
                "label"
            ),
            (
                col(measure).cast("double").alias("value")
                if measure
                else "module_manufacturer"
            ),
        )

    return union_all(build_chart_rows(*report) for report in REPORT_MEASURES.items())


def _get_rooftop_totals(stages: Stages) -> DataFrame:
    return rooftop_totals(stages.sources["raw_rooftops"])


def _get_top_city_zips(stages: Stages) -> DataFrame:
    """Return the zips of the top cities, each with its city and ``fact_rows`` count.

    Zip codes have five digits, which bounds the size of the list collected per city.
    """
    zip_struct = struct("zip_code", greatest("fact_rows", lit(1)).alias("fact_rows"))
    cities = (
        stages.zipcodes.join(_get_rooftop_totals(stages), "zip_code", "left")
        .groupBy(*CITY_KEY)
        .agg(
            F.sum("potential_installs").alias("potential"),
            collect_list(zip_struct).alias("zips"),
        )
        .dropna(subset="potential")
        .orderBy(descending_order("potential", *CITY_KEY))
        .limit(TOP_CITIES)
    )
    return cities.dropna(subset=CITY_KEY).select(*CITY_KEY, inline("zips"))


def _restrict_to_top_cities(stages: Stages) -> Stages:
    """Return stages restricted to the zips of the top cities.

    The zips are materialized once, then used to filter the large sources at scan time, before any
    shuffle.
    """
    return stages.within(materialize(_get_top_city_zips(stages)))


def top_zips_by_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 zips with the most potential solar installs."""
    stages = Stages.open(spark, data_dir)
    return rank_zips_by_installs(
        filter_by_zips(_get_rooftop_totals(stages), stages.zipcodes)
    )


def top_cities_by_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 cities with the most potential solar installs, as target sales markets."""
    stages = Stages.open(spark, data_dir)
    return rank_cities_by_installs(_get_rooftop_totals(stages), stages.zipcodes)


def top_cities_by_kw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 cities with the largest sum of their zips' median rooftop capacity."""
    stages = Stages.open(spark, data_dir)
    return rank_cities_by_capacity(_get_rooftop_totals(stages), stages.zipcodes)


def bill_in_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean yearly electricity bill for the top ten cities by potential installs."""
    top_city_stages = _restrict_to_top_cities(Stages.open(spark, data_dir))
    return city_bills(merge_fact([top_city_stages.bills]), top_city_stages.zipcodes)


def income_in_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of per-zip median incomes for the top ten cities by potential installs."""
    stages = Stages.open(spark, data_dir)
    census = stages.sources["raw_census"].withColumnRenamed("geo_id", "zip_code")
    return city_incomes(census, _get_top_city_zips(stages))


def manufacturer_in_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the module manufacturer most used by the primary installers in each top-ten city."""
    stages = Stages.open(spark, data_dir)
    top_city_stages = _restrict_to_top_cities(stages)
    primary_installers = materialize(
        group_modes(top_city_stages.installs, ["zip_code"], ["installer_name"])
    )
    raw_reports = keep_valid_keys(
        stages.sources["raw_installs"],
        broadcast_zip_lookup(primary_installers),
        "installer_name",
    )
    cleaned_reports = clean_reports(raw_reports, stages.zipcodes, replace_markers=False)
    zip_manufacturers = primary_manufacturers(cleaned_reports).join(
        broadcast_zip_lookup(primary_installers), "installer_name"
    )
    return city_manufacturers(zip_manufacturers, top_city_stages.zipcodes)


def top_city_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities in rank order, with their mean bill and income."""
    stages = Stages.open(spark, data_dir)
    top_city_stages = _restrict_to_top_cities(stages)
    bills = city_bills(merge_fact([top_city_stages.bills]), top_city_stages.zipcodes)
    incomes = city_incomes(top_city_stages.census, top_city_stages.zipcodes)
    cities = top_cities(
        rank_cities_by_installs(_get_rooftop_totals(stages), stages.zipcodes)
    )
    labelled = cities.select(
        "rank", *CITY_KEY, city_label().alias("city_label"), "potential_installs"
    )
    return align_to_ranking(labelled, [bills, incomes.drop("income_rank")], CITY_KEY)


def market_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the star schema, write all six reports to ``folder``, and return them as one table."""
    warehouse = load_directly(spark, data_dir)
    return stack_reports(
        write_reports(warehouse, folder or scratch_folder(spark, "reports"))
    )


def sql_over_star(
    spark: SparkSession,
    data_dir: str,
    sql: str = MARKETS_BY_OWNERSHIP_SQL,
    parameters: dict | None = None,
) -> DataFrame:
    """Load the star schema and run a SQL query on it.

    The default query summarizes higher-income markets by state and utility ownership.
    """
    parameters = {"min_income": 50_000} if parameters is None else parameters
    return load_directly(spark, data_dir).sql(sql, parameters)
