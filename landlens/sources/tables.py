"""Readers for the listing, request and district tables.

Tables are read by column name, so the order of columns in the files does not
matter. Parquet is the default format; a comma-separated export is read as
text so that no value is silently coerced on the way in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The seven columns a listings table must have, in the order errors name them.
REQUIRED_LISTING_COLUMNS = (
    "area_m2",
    "frontage_m",
    "road_width_m",
    "district",
    "district_code",
    "price_million_vnd",
    "price_per_m2_million",
)

# The raw listing columns, in table order.
LISTING_COLUMNS = (
    "listing_id",
    "source_file",
    "scraped_at",
    "posted_at",
    "title",
    "property_type",
    "area_m2",
    "frontage_m",
    "road_width_m",
    "district",
    "district_code",
    "price_million_vnd",
    "price_per_m2_million",
)

REQUEST_COLUMNS = (
    "request_id",
    "session_id",
    "ts",
    "area_m2",
    "frontage_m",
    "road_width_m",
    "district",
    "algorithm",
)


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; names all of them in order."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__("listings table is missing columns: " + ", ".join(self.missing))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_listings_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a folder of comma-separated listing exports, every value as text.

    Columns bind by each file's own header, so their order may differ between
    files; a column that a file lacks is null there. ``multi_line`` allows quoted
    line breaks but makes each file a single split, so it is off unless the
    export needs it.
    """
    parts = csv_by_header(spark, path, multi_line)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def csv_by_header(spark: SparkSession, path: str, multi_line: bool = False) -> list[DataFrame]:
    """One table for each distinct header line among the files of ``path``.

    The first lines are found in one pass over the text; only they and the
    names of the files reach the driver.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").withColumn("at", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    reader = spark.read.options(header=True, inferSchema=False, multiLine=multi_line, escape='"')
    return [reader.csv(group["files"]) for group in groups]


def missing_required_columns(df: DataFrame, required=REQUIRED_LISTING_COLUMNS) -> list[tuple[int, str]]:
    """(1-based position, name) of every required column absent from ``df``."""
    present = set(df.columns)
    return [(i + 1, c) for i, c in enumerate(required) if c not in present]


def require_columns(df: DataFrame, required=REQUIRED_LISTING_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise one error naming every missing column."""
    missing = missing_required_columns(df, required)
    if missing:
        raise MissingColumnsError([name for _, name in missing])
    return df


def missing_columns_report(spark: SparkSession, df: DataFrame, required=REQUIRED_LISTING_COLUMNS) -> DataFrame:
    """The required columns absent from ``df`` as rows (position, column)."""
    rows = missing_required_columns(df, required)
    return spark.createDataFrame(rows, "position int, column string")


def scan_listings(df: DataFrame) -> DataFrame:
    """Select the listing columns by name; extra columns pass through after them.

    Values are left exactly as delivered: no trimming, case change or
    normalisation. Missing optional columns are simply absent.
    """
    known = [c for c in LISTING_COLUMNS if c in df.columns]
    extra = [c for c in df.columns if c not in LISTING_COLUMNS]
    return df.select(*known, *extra)


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_listings(read_table(spark, data_dir, "listings"))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def load_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_dimension(read_table(spark, data_dir, "districts"))


def district_dimension(districts: DataFrame) -> DataFrame:
    """The district table as (district_code int, district, label).

    It is a small fixed dimension; callers broadcast it after a size check.
    Reports that list districts order them by code themselves.
    """
    return districts.select(
        F.col("district_code").cast("int").alias("district_code"),
        F.col("district").cast("string").alias("district"),
        F.col("label").cast("string").alias("label"),
    )
