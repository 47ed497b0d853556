"""Weekly retail sales: cleaning raw weekly figures, shares, and before/after impact.

Input: ``weekly_sales``, one row per store figure of a (week, region,
platform, segment, customer type) group, with the week as 'd/M/yy' text.
``clean_weekly`` types and enriches it in one projection that fuses with
the scan; every report aggregates with map-side combining, and the
before/after reports read only the weeks they compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import (
    parse_day_month_year,
    pct_change,
    round_ratio,
    truncating_div,
    weekday_name,
)
from bizlens.operators import before_after, pivot_share, window_totals
from bizlens.operators.regression import least_squares_effect
from bizlens.sources import output_path, read_table, replace_table

CHANGE_DATE = dt.date(2020, 6, 15)
CHANGE_YEAR = 2020
# ISO week ranges compared around the change (week 25).
FOUR_BEFORE, FOUR_AFTER = (21, 24), (25, 28)
TWELVE_BEFORE = (13, 24)
TWELVE_AFTER_AS_REPORTED = (25, 37)  # thirteen weeks, as the legacy definition compares
TWELVE_AFTER = (25, 36)

# Age band by the last character of the segment code.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
# Demographic by the first character of the segment code.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}


def _lookup(key: Column, table: dict[str, str], default: str) -> Column:
    out = None
    for k, v in table.items():
        out = F.when(key == k, v) if out is None else out.when(key == k, v)
    return out.otherwise(default)


def clean_weekly(raw: DataFrame) -> DataFrame:
    """Typed, enriched weekly rows: calendar fields, age band, demographic, average ticket."""
    d = parse_day_month_year("week_date")
    seg = F.col("segment")
    return raw.select(
        d.alias("week_date"),
        F.weekofyear(d).alias("week_number"),
        F.month(d).alias("month_number"),
        F.year(d).alias("year_number"),
        "region", "platform", "segment", "customer_type",
        _lookup(F.substring(seg, -1, 1), AGE_BANDS, "unknown").alias("age_band"),
        "transactions", "sales",
        _lookup(F.substring(seg, 1, 1), DEMOGRAPHICS, "Unknown").alias("demographic"),
        round_ratio("sales", "transactions", 2).alias("avg_transaction"),
    )


def _weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_weekly(read_table(spark, data_dir, "weekly_sales"))


def sales_clean_weekly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned weekly table, written partitioned by year; a rerun replaces it whole."""
    path = output_path(spark, "sales_clean_weekly", out_dir)
    return replace_table(_weekly(spark, data_dir), path, partition_by=["year_number"])


def sales_week_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weekday names of the week dates."""
    return _weekly(spark, data_dir).select(weekday_name("week_date").alias("week_day")).distinct()


def sales_missing_weeks(spark: SparkSession, data_dir: str, lo: int = 1, hi: int = 52) -> DataFrame:
    """Week numbers in [lo, hi] present in no year; ``week_number`` is always NULL."""
    present = _weekly(spark, data_dir).select(F.col("week_number").alias("numbers")).distinct()
    series = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("numbers"))
    missing = series.join(present, "numbers", "left_anti")
    return missing.select("numbers", F.lit(None).cast("int").alias("week_number"))


def sales_yearly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per year."""
    return _weekly(spark, data_dir).groupBy("year_number").agg(
        F.sum("transactions").cast("bigint").alias("transactions")
    )


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per region over all time."""
    return _weekly(spark, data_dir).groupBy("region").agg(F.sum("sales").cast("bigint").alias("sales"))


def sales_platform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per platform."""
    return _weekly(spark, data_dir).groupBy("platform").agg(
        F.sum("transactions").cast("bigint").alias("transactions")
    )


def sales_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of sales per platform, 2 dp (NULL when a platform is absent)."""
    return pivot_share(
        _weekly(spark, data_dir), ["year_number", "month_number"], "platform",
        {"Shopify": "shopify_sales_pct", "Retail": "retail_sales_pct"}, "sales",
    )


def sales_demographic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly share of sales per demographic, 2 dp."""
    return pivot_share(
        _weekly(spark, data_dir), ["year_number"], "demographic",
        {"Families": "families_sales_pct", "Couples": "couples_sales_pct", "Unknown": "unknown_sales_pct"},
        "sales",
    )


def sales_retail_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail sales per (age band, demographic) as a share of all sales on every platform."""
    weekly = _weekly(spark, data_dir)
    retail = weekly.where(F.col("platform") == "Retail").groupBy("age_band", "demographic").agg(
        F.sum("sales").cast("bigint").alias("retail_sales")
    )
    total = weekly.agg(F.sum("sales")).scalar()
    return retail.select(
        "age_band", "demographic", "retail_sales",
        round_ratio("retail_sales", total, 2, factor=100).alias("pct"),
    )


def sales_avg_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, platform): mean of row averages (0 dp) and sales over transactions (truncated)."""
    rows = _weekly(spark, data_dir).select(
        "year_number", "platform", "sales", "transactions",
        (F.col("avg_transaction") * 100).cast("bigint").alias("_cents"),
    )
    return rows.groupBy("year_number", "platform").agg(
        round_ratio(F.sum("_cents"), F.count("_cents") * 100, 0).alias("avg_transaction_by_row"),
        truncating_div(F.sum("sales"), F.sum("transactions")).alias("avg_transaction_by_group"),
    )


def sales_baseline_week(spark: SparkSession, data_dir: str, change_date: dt.date = CHANGE_DATE) -> DataFrame:
    """ISO week number of rows dated on the change date."""
    rows = _weekly(spark, data_dir).where(F.col("week_date") == F.lit(change_date))
    return rows.select(F.col("week_number").alias("week")).distinct()


def _year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return _weekly(spark, data_dir).where(F.col("year_number") == year)


def sales_totals_4w(spark: SparkSession, data_dir: str, year: int = CHANGE_YEAR) -> DataFrame:
    """Sales in the four weeks before and from the change."""
    weeks = F.col("week_number")
    rows = _year(spark, data_dir, year).where(weeks.between(*FOUR_BEFORE) | weeks.between(*FOUR_AFTER))
    t = window_totals(rows, "week_number", "sales", FOUR_BEFORE, FOUR_AFTER, every_group=True)
    return t.select(
        F.col("before_total").alias("before_changes"), F.col("after_total").alias("after_changes")
    )


def _pct(before: str, after: str) -> Column:
    return pct_change(before, after).alias("pct_change")


def _one_row_impact(
    spark: SparkSession, data_dir: str, year: int, before: tuple[int, int], after: tuple[int, int]
) -> DataFrame:
    rows = _year(spark, data_dir, year).where(
        F.col("week_number").between(*before) | F.col("week_number").between(*after)
    )
    t = window_totals(rows, "week_number", "sales", before, after, every_group=True)
    return t.select(
        (F.col("after_total") - F.col("before_total")).cast("bigint").alias("sales_diff"),
        _pct("before_total", "after_total"),
    )


def _measurable(impact: DataFrame) -> DataFrame:
    """Leaves ``sales_diff`` out where there were no sales to compare with, as ``pct_change`` is."""
    return impact.withColumn("sales_diff", F.when(F.col("pct_change").isNotNull(), F.col("sales_diff")))


def sales_impact_4w(spark: SparkSession, data_dir: str, year: int = CHANGE_YEAR) -> DataFrame:
    """Change between the four weeks before and after the change."""
    return _measurable(_one_row_impact(spark, data_dir, year, FOUR_BEFORE, FOUR_AFTER))


def sales_impact_12w(spark: SparkSession, data_dir: str, year: int = CHANGE_YEAR) -> DataFrame:
    """Change between weeks 13-24 and 25-37 (the legacy definition's uneven windows)."""
    return _one_row_impact(spark, data_dir, year, TWELVE_BEFORE, TWELVE_AFTER_AS_REPORTED)


def sales_impact_12w_fixed(spark: SparkSession, data_dir: str, year: int = CHANGE_YEAR) -> DataFrame:
    """Change between twelve weeks before (13-24) and twelve weeks from (25-36) the change."""
    return _one_row_impact(spark, data_dir, year, TWELVE_BEFORE, TWELVE_AFTER)


def sales_impact_4w_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-week comparison for every year present, on the same week numbers."""
    impact = before_after(
        _weekly(spark, data_dir), "week_number", "sales", FOUR_BEFORE, FOUR_AFTER,
        by=["year_number"], every_group=True,
    )
    return _measurable(impact)


def sales_impact_12w_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve-week comparison (weeks 13-24 against 25-37) for every year present."""
    return before_after(
        _weekly(spark, data_dir), "week_number", "sales", TWELVE_BEFORE, TWELVE_AFTER_AS_REPORTED,
        by=["year_number"], every_group=True,
    )


def _impact_by(spark: SparkSession, data_dir: str, by: str, year: int) -> DataFrame:
    return before_after(
        _year(spark, data_dir, year), "week_number", "sales", TWELVE_BEFORE, TWELVE_AFTER_AS_REPORTED,
        by=[by],
    )


def sales_impact_by_region(spark: SparkSession, data_dir: str, year: int = CHANGE_YEAR) -> DataFrame:
    """Twelve-week change per region."""
    return _impact_by(spark, data_dir, "region", year)


def sales_impact_by_platform(spark: SparkSession, data_dir: str, year: int = CHANGE_YEAR) -> DataFrame:
    """Twelve-week change per platform."""
    return _impact_by(spark, data_dir, "platform", year)


def sales_impact_by_age_band(spark: SparkSession, data_dir: str, year: int = CHANGE_YEAR) -> DataFrame:
    """Twelve-week change per age band."""
    return _impact_by(spark, data_dir, "age_band", year)


def sales_impact_by_demographic(spark: SparkSession, data_dir: str, year: int = CHANGE_YEAR) -> DataFrame:
    """Twelve-week change per demographic."""
    return _impact_by(spark, data_dir, "demographic", year)


def sales_impact_by_customer_type(spark: SparkSession, data_dir: str, year: int = CHANGE_YEAR) -> DataFrame:
    """Twelve-week change per customer type."""
    return _impact_by(spark, data_dir, "customer_type", year)


def sales_by_region_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per region and calendar month."""
    return _weekly(spark, data_dir).groupBy("region", "year_number", "month_number").agg(
        F.sum("sales").cast("bigint").alias("sales")
    )


def sales_retail_contribution_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail sales per (age band, demographic) as a share of retail sales only, 2 dp."""
    retail = _weekly(spark, data_dir).where(F.col("platform") == "Retail")
    per = retail.groupBy("age_band", "demographic").agg(F.sum("sales").cast("bigint").alias("retail_sales"))
    total = retail.agg(F.sum("sales")).scalar()
    return per.select(
        "age_band", "demographic", "retail_sales", round_ratio("retail_sales", total, 2, factor=100).alias("pct")
    )


def sales_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, sales and mean sale at every level of region, platform and customer type.

    One row per combination at each of the eight levels, down from the grand
    total; columns that a level doesn't split by are null.
    """
    levels = ["region", "platform", "customer_type"]
    sums = [F.sum("transactions").alias("transactions"), F.sum("sales").alias("sales")]
    finest = read_table(spark, data_dir, "weekly_sales").groupBy(*levels).agg(*sums)  # few rows are left to repeat by level
    return finest.cube(*levels).agg(*sums).select(*levels, "transactions", "sales", round_ratio("sales", "transactions", 2).alias("avg_transaction"))


def sales_change_effect(
    spark: SparkSession, data_dir: str, weeks: tuple[int, int] = (TWELVE_BEFORE[0], TWELVE_AFTER[1]), change_week: int = TWELVE_AFTER[0]
) -> DataFrame:
    """What the business change did to each region's weekly sales, apart from the year and the season.

    Least squares of a region's total sales in an ISO week on a level for the
    year, one for the week number and the effect, which holds in the year of the change from
    ``change_week`` on. Both results are null where the observations don't determine the effect.
    """
    region_weeks = (
        _weekly(spark, data_dir)
        .where(F.col("week_number").between(*weeks) & F.col("year_number").between(CHANGE_YEAR - 2, CHANGE_YEAR))
        .groupBy("region", "year_number", "week_number")
        .agg(F.sum("sales").alias("sales"))
    )
    year = F.col("year_number")
    changed = (year == CHANGE_YEAR) & (F.col("week_number") >= change_week)
    fitted = least_squares_effect(
        region_weeks.withColumns({"last_year": year == CHANGE_YEAR - 1, "this_year": year == CHANGE_YEAR, "changed": changed}),
        "region", "week_number", ["last_year", "this_year"], "changed", "sales",
    )
    base = F.col("treated_mean") - F.col("effect")
    return fitted.select("region", F.col("observations").alias("weeks"), "effect", F.when(base != 0, 100 * F.col("effect") / base).alias("effect_pct"))
