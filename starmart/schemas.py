"""Schemas for the source tables and the star schema, with a comment on every column."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()

# Cities need a composite key because the same name can occur in several states.
CITY_KEY = ("city_name", "state_name")
MANUFACTURER_COLUMNS = (
    "module_manufacturer_1",
    "module_manufacturer_2",
    "module_manufacturer_3",
)
SALES_MEASURES = ("res_revenue_kusd", "res_sales_mwh", "res_customers")


def _build_schema(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": desc})
            for name, dtype, desc in columns
        ]
    )


RAW_ZIPCODES = _build_schema(
    (
        "zipcode",
        STRING,
        "Zip code of one to five digits, leading zeros dropped; unique",
    ),
    ("city", STRING, "City name"),
    ("state", STRING, "State code"),
    ("lat", DOUBLE, "Latitude in degrees"),
    ("lng", DOUBLE, "Longitude in degrees"),
    ("decommissioned", BooleanType(), "Whether the zip is out of use"),
)

RAW_INSTALLS = _build_schema(
    (
        "report_id",
        BIGINT,
        "Number given on receipt; rows that share it are exact copies",
    ),
    (
        "system_id",
        BIGINT,
        "Installed system; a correction is a new report on the same system",
    ),
    ("reported_at", TimestampType(), "When the report was sent"),
    ("installation_date", DateType(), "When the system was installed"),
    ("zip_code", STRING, "Zip code as typed"),
    ("installer_name", STRING, "Installer as typed"),
    ("module_manufacturer_1", STRING, "First panel maker"),
    ("module_manufacturer_2", STRING, "Second panel maker"),
    ("module_manufacturer_3", STRING, "Third panel maker"),
    ("module_model", STRING, "Panel model of the first maker"),
    ("module_efficiency", DOUBLE, "Efficiency of that panel, as a fraction"),
    ("battery_system", INT, "1 with a battery, 0 without"),
    ("feedin_tariff", DOUBLE, "Yearly feed-in payment in dollars"),
    ("feedin_tariff_years", INT, "Duration of the feed-in payment"),
    ("customer_segment", STRING, "Kind of customer; RES is residential"),
    ("self_installed", INT, "1 if the owner installed the system, else 0"),
    ("system_size_kw", DOUBLE, "Capacity in kW"),
    ("installed_price", DOUBLE, "Price in dollars"),
)

RAW_UTILITY_SALES = _build_schema(
    ("utility_number", BIGINT, "Utility, which may file many lines"),
    ("utility_name", STRING, "Utility name as filed"),
    ("service_type", STRING, "Bundled, Delivery or Energy"),
    ("state", STRING, "State that the line covers"),
    ("ownership", STRING, "Kind of owner"),
    ("res_revenue_kusd", STRING, "Residential revenue in thousand dollars, as text"),
    ("res_sales_mwh", STRING, "Residential sales in MWh, as text"),
    ("res_customers", STRING, "Residential customers, as text"),
)

RAW_UTILITY_ZIPS = _build_schema(
    ("zip", STRING, "Served zip, leading zeros dropped"),
    ("eiaid", BIGINT, "Number of the serving utility"),
    ("res_rate", DOUBLE, "Published residential rate in dollars per kWh"),
    ("source_file", STRING, "List that the row came from"),
)

RAW_CENSUS = _build_schema(
    ("geo_id", STRING, "Zip code with leading zeros; unique"),
    ("total_pop", DOUBLE, "Residents"),
    ("median_age", DOUBLE, "Median age in years"),
    ("median_income", DOUBLE, "Median household income in dollars a year"),
    ("housing_units", DOUBLE, "Homes"),
    ("occupied_housing_units", DOUBLE, "Homes that are lived in"),
    ("owner_occupied_housing_units", DOUBLE, "Homes that their owners live in"),
    ("dwellings_1_units_detached", DOUBLE, "Detached single homes"),
    ("dwellings_1_units_attached", DOUBLE, "Attached single homes"),
    ("dwellings_2_units", DOUBLE, "Homes in buildings of two"),
    ("dwellings_3_to_4_units", DOUBLE, "Homes in buildings of three or four"),
    ("bachelors_degree_2", DOUBLE, "Graduates"),
    (
        "different_house_year_ago_different_city",
        DOUBLE,
        "Movers from another city in a year",
    ),
    ("different_house_year_ago_same_city", DOUBLE, "Movers within the city in a year"),
)

RAW_ROOFTOPS = _build_schema(
    ("region_name", STRING, "Zip code; a few repeat"),
    ("percent_covered", DOUBLE, "Share of the zip whose roofs were assessed, 0 to 100"),
    ("percent_qualified", DOUBLE, "Share of assessed roofs that are fit for panels"),
    ("number_of_panels_total", BIGINT, "Panels that would fit"),
    ("kw_median", DOUBLE, "Median possible kW per roof"),
    ("count_qualified", BIGINT, "Roofs that are fit for panels"),
    ("existing_installs_count", BIGINT, "Roofs that have panels"),
)

SOURCE_TABLES = {
    "raw_zipcodes": RAW_ZIPCODES,
    "raw_installs": RAW_INSTALLS,
    "raw_utility_sales": RAW_UTILITY_SALES,
    "raw_utility_zips": RAW_UTILITY_ZIPS,
    "raw_census": RAW_CENSUS,
    "raw_rooftops": RAW_ROOFTOPS,
}

# raw_utility_sales has no zip column; it is joined to zips through the utility lookup table.
ZIP_COLUMNS = {
    "raw_zipcodes": "zipcode",
    "raw_installs": "zip_code",
    "raw_utility_zips": "zip",
    "raw_census": "geo_id",
    "raw_rooftops": "region_name",
}

DELIVERED_FILES = _build_schema(
    ("file_name", STRING, "Name of the file; unique within a delivery"),
    ("file_bytes", BinaryType(), "Whole content of the file"),
)

SOLAR_METRICS = _build_schema(
    ("id", BIGINT, "Row identity, given at load time"),
    ("zip_code", STRING, "Five-digit zip; key into zipcodes and utility"),
    (
        "percent_qualified_bldgs",
        DOUBLE,
        "Share of assessed roofs that are fit for panels",
    ),
    ("number_potential_panels", BIGINT, "Panels that would fit"),
    ("kw_median", DOUBLE, "Median possible kW per roof"),
    ("potential_installs", BIGINT, "Fit roofs minus roofs that have panels"),
    ("median_income", DOUBLE, "Median household income in dollars a year"),
    ("median_age", DOUBLE, "Median age in years"),
    ("occupied_housing_units", BIGINT, "Homes that are lived in"),
    ("owner_occupied_housing_units", BIGINT, "Homes that their owners live in"),
    ("family_homes", BIGINT, "Homes in buildings of up to four"),
    ("collegiates", BIGINT, "Graduates"),
    ("moved_recently", BIGINT, "People who moved within a year"),
    ("average_yearly_electric_bill", DOUBLE, "Dollars a year per residential customer"),
    ("average_yearly_kwh_used", DOUBLE, "kWh a year per residential customer"),
    ("primary_installer_id", BIGINT, "Most frequent installer; key into installer"),
    ("battery_system_fraction", DOUBLE, "Share of install reports with a battery"),
    ("mean_annual_feedin_tariff", DOUBLE, "Mean yearly feed-in payment in dollars"),
)

ZIPCODES = _build_schema(
    ("zip_code", STRING, "Five-digit zip that is in use"),
    ("city_name", STRING, "City name"),
    ("state_name", STRING, "State code"),
    ("latitude", DOUBLE, "Latitude in degrees"),
    ("longitude", DOUBLE, "Longitude in degrees"),
)

UTILITY = _build_schema(
    ("zip_code", STRING, "Five-digit zip"),
    ("utility_name", STRING, "Most frequent utility name in the zip"),
    ("ownership", STRING, "Most frequent kind of owner in the zip"),
    ("service_type", STRING, "Most frequent service type in the zip"),
)

INSTALLER = _build_schema(
    ("installer_id", BIGINT, "Position of the name in code point order, from 0"),
    ("installer_name", STRING, "Installer as typed"),
    (
        "installer_primary_module_manufacturer",
        STRING,
        "Panel maker that the installer uses most",
    ),
)

# The first column of each table is its primary key.
STAR_TABLES = {
    "solar_metrics": SOLAR_METRICS,
    "zipcodes": ZIPCODES,
    "utility": UTILITY,
    "installer": INSTALLER,
}

IDENTITY_COLUMN = "id"


def staged_schema(table: str) -> StructType:
    """Return the staging schema for a star table: all columns except the identity column."""
    return StructType(
        [field for field in STAR_TABLES[table] if field.name != IDENTITY_COLUMN]
    )
