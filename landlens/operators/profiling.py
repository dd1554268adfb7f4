"""District statistics and correlations over the clean listings.

Every statistic is one grouped aggregate with partial (map-side) aggregation,
so the shuffle carries one small row per group and partition, however skewed
the districts are.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.functions.columns import round_even
from landlens.operators.cleaning import FEATURES, LABEL

CORRELATION_COLUMNS = (*FEATURES, LABEL)
#: What the report calls the correlated columns, in their order.
CORRELATION_LABELS = ("Diện tích", "Mặt tiền", "Đường", "Khu vực", "Đơn giá")


def district_stats(clean: DataFrame) -> DataFrame:
    """Count, mean unit price and mean area per exact district text, unrounded."""
    return clean.groupBy("district").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(LABEL).alias("avg_price_per_m2"),
        F.avg("area_m2").alias("avg_area_m2"),
    )


def count_by_district(clean: DataFrame) -> DataFrame:
    return clean.groupBy("district").agg(F.count(F.lit(1)).alias("listings"))


def avg_price_by_district(clean: DataFrame) -> DataFrame:
    return clean.groupBy("district").agg(round_even(F.avg(LABEL), 2).alias("avg_price_per_m2"))


def avg_area_by_district(clean: DataFrame) -> DataFrame:
    return clean.groupBy("district").agg(round_even(F.avg("area_m2"), 2).alias("avg_area_m2"))


def district_report(clean: DataFrame, districts: DataFrame) -> DataFrame:
    """Seven rows in code order: label, count, mean unit price and mean area.

    The district names join exactly; unknown names are left out and a district
    without listings reports zeros.
    """
    stats = district_stats(clean)
    return (
        districts.join(stats, "district", "left")
        .select(
            "district_code",
            "district",
            "label",
            F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
            F.coalesce(round_even("avg_price_per_m2", 2), F.lit(0.0)).alias("avg_price_per_m2"),
            F.coalesce(round_even("avg_area_m2", 2), F.lit(0.0)).alias("avg_area_m2"),
        )
        .orderBy("district_code")
    )


def correlation_cells(clean: DataFrame, columns=CORRELATION_COLUMNS, digits: int | None = 3) -> DataFrame:
    """Pearson r of every ordered column pair as rows (x, y, v).

    Population covariance over the product of population standard deviations,
    all from one aggregate. A constant column correlates as 0, itself included.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    aggs = [F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]
    aggs += [F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs]
    stats = clean.agg(*aggs)

    def cell(i: int, j: int):
        a, b = min(i, j), max(i, j)
        denom = F.col(f"s{i}") * F.col(f"s{j}")
        v = F.when(denom > 0, F.col(f"c{a}_{b}") / denom)
        v = F.coalesce(v, F.lit(0.0))
        if digits is not None:
            v = round_even(v, digits) + F.lit(0.0)
        return F.struct(F.lit(columns[i]).alias("x"), F.lit(columns[j]).alias("y"), v.alias("v"))

    cells = [cell(i, j) for j in range(len(columns)) for i in range(len(columns))]
    return stats.select(F.inline(F.array(*cells)))


def correlation_pivot(cells: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """The cells as a grid: one row per y, one column per x; absent cells are 0."""
    grid = cells.groupBy("y").pivot("x", list(columns)).agg(F.first("v"))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("y"))
    return grid.fillna(0.0, subset=list(columns)).orderBy(order).select("y", *columns)


def correlation_heatmap(cells: DataFrame) -> DataFrame:
    """The cells with display labels and 1-based positions, as the report draws them."""
    columns, labels = (F.array(*map(F.lit, names)) for names in (CORRELATION_COLUMNS, CORRELATION_LABELS))
    placed = cells.select(F.array_position(columns, F.col("y")).cast("int").alias("row_no"), F.array_position(columns, F.col("x")).cast("int").alias("col_no"), "v")
    return placed.select("row_no", "col_no", F.element_at(labels, F.col("col_no")).alias("x"), F.element_at(labels, F.col("row_no")).alias("y"), "v")


# ---------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect) over views listings and districts.
# ---------------------------------------------------------------------------


def _clean_sql() -> str:
    from landlens.operators.cleaning import CLEAN_LISTINGS_SQL

    return CLEAN_LISTINGS_SQL


COUNT_BY_DISTRICT_SQL = f"SELECT district, count(*) AS listings FROM ({_clean_sql()}) GROUP BY district"

AVG_PRICE_BY_DISTRICT_SQL = f"""
SELECT district, round_even(avg(price_per_m2_million) * 100, 0) / 100 AS avg_price_per_m2
FROM ({_clean_sql()}) GROUP BY district
"""

AVG_AREA_BY_DISTRICT_SQL = f"""
SELECT district, round_even(avg(area_m2) * 100, 0) / 100 AS avg_area_m2
FROM ({_clean_sql()}) GROUP BY district
"""

DISTRICT_REPORT_SQL = f"""
WITH s AS (SELECT district, count(*) AS n, avg(price_per_m2_million) AS p, avg(area_m2) AS a
           FROM ({_clean_sql()}) GROUP BY district)
SELECT d.district_code, d.district, d.label, coalesce(s.n, 0) AS listings,
       coalesce(round_even(s.p * 100, 0) / 100, 0.0) AS avg_price_per_m2,
       coalesce(round_even(s.a * 100, 0) / 100, 0.0) AS avg_area_m2
FROM districts d LEFT JOIN s ON d.district = s.district
ORDER BY d.district_code
"""


def _correlation_sql() -> str:
    cols = list(CORRELATION_COLUMNS)
    parts = []
    for y in cols:
        for x in cols:
            v = (
                f"CASE WHEN stddev_pop({x}) * stddev_pop({y}) > 0 "
                f"THEN covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) ELSE 0 END"
            )
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, round_even(({v}) * 1000, 0) / 1000 + 0.0 AS v FROM clean")
    return f"WITH clean AS ({_clean_sql()})\n" + "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()

CORRELATION_PIVOT_SQL = f"""
WITH cells AS ({CORRELATION_MATRIX_SQL})
SELECT y,
  coalesce(max(v) FILTER (WHERE x = 'area_m2'), 0) AS area_m2,
  coalesce(max(v) FILTER (WHERE x = 'frontage_m'), 0) AS frontage_m,
  coalesce(max(v) FILTER (WHERE x = 'road_width_m'), 0) AS road_width_m,
  coalesce(max(v) FILTER (WHERE x = 'district_code'), 0) AS district_code,
  coalesce(max(v) FILTER (WHERE x = 'price_per_m2_million'), 0) AS price_per_m2_million
FROM cells GROUP BY y
"""

DISTRICT_DIMENSION_SQL = "SELECT district_code, district, label FROM districts ORDER BY district_code"
