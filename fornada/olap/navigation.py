"""OLAP cube navigation: member listing, slice, dice, drill-down and roll-up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fornada import model
from fornada.functions.money import cents_to_euros, sum_sales_cents, round_cents
from fornada.functions.periods import GRAINS, period_label, period_start
from fornada.model import ALL_TIME, DateRange
from fornada.olap.cube import (
    LEVELS,
    Cube,
    aggregate_totals,
    facts_by_cube,
    validate_levels,
)
from fornada.olap.reports import by_period, rank_report_rows, total_sales
from fornada.operators.frames import union_with_label
from fornada.operators.numbering import (
    number_rows,
    number_within_groups,
    window_row_number,
)
from fornada.plans.star import Star
from fornada.storage.scratch import stage

Member = tuple[str, str | int]

SLICE_LEVELS = ("store", "product", "customer", "document_type", "year")
ROLL_UP_GRAINS = ("day", "month", "year")
PAGE_SIZE = 100


def list_members(star: Star, levels: Sequence[str] = SLICE_LEVELS) -> DataFrame:
    """Return the distinct members of each level, including those without sales.

    `sort_no` orders periods chronologically and names by code point.
    """
    validate_levels(*levels)

    def get_members(level: str) -> DataFrame:
        if level in GRAINS:
            start = period_start(col("sale_date"), level)
            dimension = star.dimension(model.DATES)
            member = period_label(start, level)
        else:
            start = lit(None).cast("date")
            dimension = star.dimension(LEVELS[level].table)
            member = LEVELS[level].member
        return dimension.select(member.alias("member"), start.alias("start"))

    all_members = union_with_label(
        {level: get_members(level) for level in levels}, "level_name"
    )
    members = all_members.dropna(subset=["member"]).distinct()
    return number_within_groups(
        members, ["level_name"], ["start", "member"], "sort_no"
    ).drop("start")


def monthly_sales_for_members(cube: Cube, *members: Member) -> DataFrame:
    """Return monthly sales for one (level, member) slice, or a dice across different levels."""
    return by_period(_filter_cube(cube, members), "month").select(
        "sort_no", "period", "total_sales"
    )


def monthly_sales_by_dice(
    cube: Cube, dices: Mapping[str, Sequence[Member]]
) -> DataFrame:
    """Compute `monthly_sales_for_members` for each named dice in one pass over the facts."""
    cubes = {name: _filter_cube(cube, members) for name, members in dices.items()}
    month = period_start(col("sale_date"), "month").alias("month")
    totals = (
        facts_by_cube(cubes, "dice_name")
        .groupBy("dice_name", month)
        .agg(sum_sales_cents())
    )
    return totals.select(
        "dice_name",
        window_row_number("month", within=["dice_name"]).alias("sort_no"),
        period_label(col("month"), "month").alias("period"),
        total_sales(),
    )


def drill_down(cube: Cube, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Aggregate sales per period at each grain in one pass over the facts."""
    return roll_up_time(cube, grains).drop("grand_total")


def roll_up_time(cube: Cube, grains: Sequence[str] = ROLL_UP_GRAINS) -> DataFrame:
    """Return the `drill_down` result with the date range's `grand_total` on every row."""
    grand_total_cents = F.sum("cents").over(Window.partitionBy("level_name"))
    return _period_totals(cube, grains).select(
        "level_name",
        window_row_number("start", within=["level_name"]).alias("sort_no"),
        "period",
        total_sales(),
        cents_to_euros(grand_total_cents).alias("grand_total"),
    )


def summarize_periods(cube: Cube, grains: Sequence[str] = ROLL_UP_GRAINS) -> DataFrame:
    """Return total sales, average sales per period and the best period for each grain.

    The average excludes periods without sales. Ties for the best period go to the earliest.
    """
    total = cents_to_euros(F.sum("cents"))
    best = F.min(
        struct((-cents_to_euros("cents")).alias("lower_is_better"), "start", "period")
    )
    return (
        _period_totals(cube, grains)
        .groupBy(col("level_name").alias("granularity"))
        .agg(
            total.alias("total_sales"),
            count("*").alias("num_periods"),
            (total / count("*")).alias("avg_period_sales"),
            F.max(cents_to_euros("cents")).alias("best_sales"),
            best["period"].alias("best_period"),
        )
    )


def earliest_periods(
    cube: Cube, grain: str = "day", limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of a sales series, with the page total as `shown_total`."""
    page_total_cents = F.sum(round_cents(col("cents"))).over(Window.partitionBy())
    return rank_report_rows(
        cube.totals(grain).orderBy(grain).limit(limit),
        [grain],
        period_label(col(grain), grain).alias("period"),
        total_sales(),
        cents_to_euros(page_total_cents).alias("shown_total"),
    )


def roll_up_to_material(cube: Cube) -> DataFrame:
    """Return sales, number of products sold and share of sales per material, largest first.

    Materials are free text, so their cardinality is not assumed to be low.
    """
    materials = (
        cube.per_row("material")
        .groupBy(LEVELS["material"].member.alias("category"))
        .agg(
            round_cents(F.sum("cents")).alias("cents"), count("*").alias("num_products")
        )
    )
    ranked = number_rows(materials, [desc("cents"), "category"], "sort_no")
    share = try_divide("cents", ranked.agg(F.sum("cents")).scalar()).alias("share")
    return ranked.select(
        col("sort_no").cast("int"), "category", total_sales(), "num_products", share
    )


def roll_up_to_location(cube: Cube) -> DataFrame:
    """Return sales and the number of stores with sales per location, largest first."""
    locations = (
        cube.per_row("location")
        .groupBy("location")
        .agg(F.sum("cents").alias("cents"), count("*").alias("num_stores"))
    )
    order_by = [total_sales().desc(), "location"]
    return rank_report_rows(
        locations, order_by, "location", total_sales(), "num_stores"
    )


def date_id_ranges(star: Star, ranges: Mapping[str, DateRange]) -> DataFrame:
    """Return each named range's min and max date id (null if none) and the fact count between them.

    A full load assigns date ids in calendar order, so tools can filter facts by id range. An
    incremental load with a late-arriving date breaks that order, in which case this raises
    ValueError.
    """
    line_counts = star.sales().groupBy("sale_date").count()
    dates = stage(
        star.dimension(model.DATES).join(line_counts, "sale_date", "left"), "days"
    )
    is_out_of_order = col("id") > lead("id").over(Window.orderBy("sale_date"))
    if row := dates.withColumn("falls", is_out_of_order).filter("falls").first():
        raise ValueError(
            f"date ids are out of order at {row['sale_date']}; filter by sale_date"
        )

    def summarize_range(name: str, min_id: int | None, max_id: int | None) -> Column:
        lines_in_range = when(col("id").between(min_id, max_id), col("count"))
        return struct(
            lit(name).alias("range_name"),
            lit(min_id).cast("bigint").alias("min_date_id"),
            lit(max_id).cast("bigint").alias("max_date_id"),
            zeroifnull(F.sum(lines_in_range)).alias("num_lines"),
        )

    ids_per_range = [
        when(days.holds(col("sale_date")), col("id")) for days in ranges.values()
    ]
    bounds = dates.agg(
        *(struct(F.min(ids), F.max(ids)) for ids in ids_per_range)
    ).first()
    range_summaries = array(
        *(summarize_range(name, *ids) for name, ids in zip(ranges, bounds))
    )
    return dates.agg(range_summaries.alias("ranges")).select(inline("ranges"))


def resolve_date_range(star: Star, days: DateRange) -> DateRange:
    """Return `days`, or `ALL_TIME` if the mart has no date in that range, to avoid blank pages."""
    matching_dates = star.dimension(model.DATES).filter(days.holds(col("sale_date")))
    return ALL_TIME if matching_dates.isEmpty() else days


def _filter_cube(cube: Cube, members: Sequence[Member]) -> Cube:
    validate_levels(*(level for level, _ in members))
    for level, member in members:
        cube = cube.keep(level, member)
    return cube


def _period_totals(cube: Cube, grains: Sequence[str]) -> DataFrame:
    """Aggregate daily totals by `level_name`, period `start` and `period` label."""
    validate_levels(*grains)
    day = col("day")
    periods = [
        struct(
            lit(grain).alias("level_name"),
            period_start(day, grain).alias("start"),
            period_label(day, grain).alias("period"),
        )
        for grain in grains
    ]
    daily_totals = cube.totals("day").select(
        inline(array(*periods)), "cents", "num_lines"
    )
    return aggregate_totals(
        daily_totals.repartition("level_name"), "level_name", "start", "period"
    )
