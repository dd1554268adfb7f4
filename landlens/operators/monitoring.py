"""Monitors of the listing feed and the request log.

They show how prices of the same parcel move, how fresh the training input is,
which district spellings the exact-name rules leave out, and how far requests
lie outside what the models have seen. Each is built from partial aggregates,
so busy districts and often-captured listings cost one row per map task.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landlens.operators.cleaning import CLEAN_LISTINGS_SQL, COERCE_NUMERIC_SQL, LABEL
from landlens.operators.requests import VALIDATE_REQUESTS_SQL
from landlens.operators.ranking import TRAIN_TEST_SPLIT_SQL

STALE_DAYS = 90
SIZE_FEATURES = ("area_m2", "frontage_m", "road_width_m")

# Precomposed Latin letters whose base is an ASCII letter, and those bases.
_ACCENTED = [c for c in map(chr, range(0xC0, 0x1F00)) if unicodedata.normalize("NFD", c)[0] != c and unicodedata.normalize("NFD", c)[0].isascii()]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]


def listing_recaptures(parsed: DataFrame) -> DataFrame:
    """Listings captured at two or more times, with their first and latest unit price.

    ``parsed`` has numbers as doubles; rows without a finite unit price do not
    count. Of several prices at one time the lowest is taken.
    """
    priced = parsed.where(F.col(LABEL).isNotNull() & (F.abs(LABEL) < F.lit(float("inf"))))
    captures = priced.groupBy("listing_id", "scraped_at").agg(F.min(LABEL).alias("price"))
    seconds = F.expr("cast(cast(last_scraped_at - first_scraped_at as interval second) as decimal(18, 6))").cast("double")
    return captures.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
        F.min_by("price", "scraped_at").alias("first_price_per_m2"),
        F.max_by("price", "scraped_at").alias("last_price_per_m2"),
    ).where("captures > 1").withColumn("days_between", seconds / F.lit(86400.0))


def stale_listing_share(clean: DataFrame, days: int = STALE_DAYS) -> DataFrame:
    """Per district text, the share of listings posted more than ``days`` days before capture."""
    stale = F.col("scraped_at") - F.col("posted_at") > F.make_dt_interval(F.lit(days))
    return clean.groupBy("district").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(stale).alias("stale"), F.count_if(F.col("posted_at").isNull()).alias("undated"),
    ).withColumn("stale_share", F.col("stale") / F.col("listings"))


def folded_name(text: Column | str) -> Column:
    """Text without outer white space, accents and letter case."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    plain = F.translate(trimmed, "".join(_ACCENTED), "".join(_PLAIN))
    return F.lower(F.regexp_replace(plain, r"\p{M}+", ""))


def district_name_variants(listings: DataFrame, clean: DataFrame, checked: DataFrame, districts: DataFrame) -> DataFrame:
    """Spellings that equal a district name only after folding, with the rows they have and lose.

    ``checked`` holds distinct requests with their raw district and error.
    Texts are counted first, so each is folded once.
    """
    kept = clean.groupBy(F.col("district").alias("variant")).agg(F.count(F.lit(1)).alias("left_out"))
    listed = listings.groupBy(F.col("district").alias("variant")).agg(F.count(F.lit(1)).alias("total")).join(kept, "variant", "left")
    asked = checked.groupBy(F.col("district").alias("variant")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("error") == "unknown_district").alias("left_out"))
    texts = listed.select(F.lit("listings").alias("source"), "variant", "total", F.coalesce("left_out", F.lit(0)).alias("left_out")).unionByName(
        asked.select(F.lit("requests").alias("source"), "variant", "total", "left_out"))
    names = districts.select("district", folded_name("district").alias("folded"))
    found = texts.withColumn("folded", folded_name("variant")).join(names, "folded").where("variant <> district")
    return found.select("source", "variant", "district", "total", "left_out")


def price_trend_by_district(clean: DataFrame, districts: DataFrame) -> DataFrame:
    """Median unit price per calendar month and known district, and its change from the month before.

    Equal prices are counted first; the median is read off running counts, a
    sort that can spill, so no group has to fit into memory.
    """
    known = clean.join(districts.select("district"), "district", "left_semi")
    month = F.trunc(F.col("scraped_at").cast("date"), "month").alias("month")
    counted = known.groupBy(month, "district", F.col(LABEL).alias("price")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("month", "district")
    totals = counted.groupBy("month", "district").agg(F.sum("n").alias("listings"))
    running = counted.withColumn("upto", F.sum("n").over(group.orderBy("price"))).join(totals, ["month", "district"])
    middle = [F.min(F.when(F.col("upto") >= F.floor((F.col("listings") + more) / 2), F.col("price"))) for more in (1, 2)]
    medians = running.groupBy("month", "district", "listings").agg(((middle[0] + middle[1]) / 2).alias("median_price_per_m2"))
    before = medians.select(F.add_months("month", 1).alias("month"), "district", F.col("median_price_per_m2").alias("before"))
    change = F.when(F.col("before") != 0, F.col("median_price_per_m2") / F.col("before") - 1)
    return medians.join(before, ["month", "district"], "left").select(
        "month", "district", "listings", "median_price_per_m2", change.alias("change"))


def requests_outside_training(valid: DataFrame, train: DataFrame) -> DataFrame:
    """Per size feature, how many valid requests lie below or above every training row."""
    seen = train.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in SIZE_FEATURES for f in (F.min, F.max)]).first()
    counts = [F.count(F.lit(1)).alias("requests")]
    for c in SIZE_FEATURES:
        counts += [F.count_if(F.col(c) < seen[f"min_{c}"]).alias(f"below_{c}"), F.count_if(F.col(c) > seen[f"max_{c}"]).alias(f"above_{c}")]
    rows = [F.struct(
        F.lit(c).alias("feature"), F.lit(seen[f"min_{c}"]).alias("train_min"), F.lit(seen[f"max_{c}"]).alias("train_max"),
        F.col("requests"), F.col(f"below_{c}").alias("below"), F.col(f"above_{c}").alias("above")) for c in SIZE_FEATURES]
    return valid.agg(*counts).select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect) over views listings, requests and districts.
# ---------------------------------------------------------------------------

LISTING_RECAPTURES_SQL = f"""
WITH captures AS (
  SELECT listing_id, scraped_at, min({LABEL}) AS price FROM ({COERCE_NUMERIC_SQL})
  WHERE {LABEL} IS NOT NULL AND isfinite({LABEL}) GROUP BY ALL)
SELECT listing_id, count(*) AS captures, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at,
  arg_min(price, scraped_at) AS first_price_per_m2, arg_max(price, scraped_at) AS last_price_per_m2,
  date_diff('microsecond', min(scraped_at), max(scraped_at)) / 86400e6 AS days_between
FROM captures GROUP BY listing_id HAVING count(*) > 1
"""

STALE_LISTING_SHARE_SQL = f"""
SELECT district, count(*) AS listings, count(*) FILTER (date_diff('microsecond', posted_at, scraped_at) > {STALE_DAYS} * 86400000000) AS stale,
  count(*) FILTER (posted_at IS NULL) AS undated, stale / listings AS stale_share
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY district
"""

PRICE_TREND_BY_DISTRICT_SQL = f"""
WITH medians AS (
  SELECT date_trunc('month', scraped_at)::DATE AS month, district, count(*) AS listings, median({LABEL}) AS median_price_per_m2
  FROM ({CLEAN_LISTINGS_SQL}) WHERE district IN (SELECT district FROM districts) GROUP BY ALL)
SELECT m.*, m.median_price_per_m2 / nullif(b.median_price_per_m2, 0) - 1 AS change
FROM medians m LEFT JOIN medians b ON b.district = m.district AND b.month + INTERVAL 1 MONTH = m.month
"""

REQUESTS_OUTSIDE_TRAINING_SQL = f"""
WITH valid AS (SELECT * FROM ({VALIDATE_REQUESTS_SQL}) WHERE error IS NULL),
train AS (
  SELECT * FROM ({CLEAN_LISTINGS_SQL}) WHERE (listing_id, scraped_at) IN (
    SELECT (listing_id, scraped_at) FROM ({TRAIN_TEST_SPLIT_SQL}) WHERE split = 'train'))
""" + " UNION ALL ".join(f"""
SELECT '{c}' AS feature, lo AS train_min, hi AS train_max, count(*) AS requests, count(*) FILTER ({c} < lo) AS below, count(*) FILTER ({c} > hi) AS above
FROM valid, (SELECT min({c}) AS lo, max({c}) AS hi FROM train) GROUP BY ALL
""" for c in SIZE_FEATURES)
