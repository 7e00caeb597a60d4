"""The sales cube and the levels that facts can be grouped and filtered by.

Facts are always pre-aggregated by their foreign keys before joining the dimensions. This shuffles
one row per key instead of one per line, and reduces skew from best-selling products.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from fornada import model
from fornada.functions.money import sum_sales_cents
from fornada.functions.periods import GRAINS, period_label, period_start
from fornada.model import ALL_TIME, STORE_IDS, DateRange
from fornada.operators.frames import all_of, any_of, sum_columns
from fornada.operators.joins import lookup_join
from fornada.plans.star import Star

# Member filters with up to this many keys are pushed down as an IN list; larger ones use a join.
MAX_LISTED_KEYS = 1_000


@dataclass(frozen=True)
class Level:
    """A dimension attribute. The fact table's `fact_key` joins to `key` in `table`."""

    table: str
    fact_key: str
    key: str
    attribute: str = "name"
    if_null: str | None = None

    @property
    def member(self) -> Column:
        return coalesce(self.attribute, lit(self.if_null))


LEVELS = {
    "store": Level(model.STORES_TABLE, "store_id", "id"),
    "location": Level(model.STORES_TABLE, "store_id", "id", "location"),
    "document_type": Level(model.DOCUMENT_TYPES_TABLE, "document_type_id", "id"),
    "product": Level(model.PRODUCTS, "sku", "sku"),
    "material": Level(model.PRODUCTS, "sku", "sku", "material", model.UNSPECIFIED),
    "customer": Level(model.CUSTOMERS, "nif", "nif"),
}
LEVEL_NAMES = (*LEVELS, *GRAINS)


def validate_levels(*levels: str) -> None:
    """Raise `ValueError` for unknown or duplicate levels."""
    if unknown := [level for level in levels if level not in LEVEL_NAMES]:
        raise ValueError(f"unknown levels {unknown}; choose from {LEVEL_NAMES}")
    if len(set(levels)) < len(levels):
        raise ValueError(f"levels must differ, but got {levels}")


@dataclass(frozen=True)
class Cube:
    """The facts of a star schema, filtered by date range, stores and dimension members."""

    star: Star
    days: DateRange = ALL_TIME
    stores: tuple[int, ...] = STORE_IDS
    members: tuple[tuple[str, str], ...] = ()

    def keep(self, level: str, member: str | int) -> Cube:
        """Filter to one member by exact name or period label. Members sharing a name are combined."""
        validate_levels(level)
        if level == "year" and re.fullmatch("[1-9][0-9]{0,3}", str(member)):
            return replace(self, days=self.days & DateRange.calendar_year(int(member)))
        if level in ("store", "location"):
            store_ids = {
                key for key, _ in self._keys_of(level, [str(member)]).collect()
            }
            return replace(
                self, stores=tuple(store for store in self.stores if store in store_ids)
            )
        return replace(self, members=(*self.members, (level, str(member))))

    def facts(self) -> DataFrame:
        facts = self.star.sales(self.days, self.stores)
        for level, member in self.members:
            facts, predicates = self._with_tests(facts, level, [member])
            facts = facts.filter(predicates[member]).drop(level)
        return facts

    def totals(self, *levels: str) -> DataFrame:
        """Aggregate `cents` and `num_lines` for each combination of members that has facts.

        Each level becomes a column of the same name. Periods are represented by their start date.
        """
        partial = self.partial_totals(*levels)
        return (
            partial
            if set(levels) <= set(GRAINS)
            else aggregate_totals(partial, *levels)
        )

    def partial_totals(self, *levels: str) -> DataFrame:
        """Like `totals`, but without merging members that share a name. For callers that regroup."""
        validate_levels(*levels)
        periods = [
            period_start(col("sale_date"), g).alias(g) for g in levels if g in GRAINS
        ]
        dimension_levels = {name: LEVELS[name] for name in levels if name in LEVELS}
        keys = dict.fromkeys(level.fact_key for level in dimension_levels.values())
        totals = self.facts().groupBy(*keys, *periods).agg(*_measures())
        for name, level in dimension_levels.items():
            members = self._rows_of(level).select(
                level.fact_key, level.member.alias(name)
            )
            if level.table in model.STATIC_TABLES:
                members = broadcast(members)
            totals = totals.join(members, level.fact_key)
        return totals.drop(*keys)

    def per_row(self, level: str) -> DataFrame:
        """Return the level's dimension rows that have facts, with `cents` and `num_lines`."""
        key = LEVELS[level].fact_key
        totals = self.facts().groupBy(key).agg(*_measures())
        return totals.join(self._rows_of(LEVELS[level]), key)

    def _rows_of(self, level: Level) -> DataFrame:
        return self.star.dimension(level.table).withColumnRenamed(
            level.key, level.fact_key
        )

    def _keys_of(self, name: str, members: Sequence[str]) -> DataFrame:
        level = LEVELS[name]
        rows = self._rows_of(level).filter(level.member.isin(list(members)))
        return rows.select(level.fact_key, level.member.alias(name))

    def _with_tests(
        self, facts: DataFrame, name: str, members: Sequence[str]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return the facts, joined to the level's dimension if needed, and a predicate per member."""
        if name in GRAINS:
            return facts, {
                m: period_label(col("sale_date"), name) == m for m in members
            }
        key = LEVELS[name].fact_key
        member_keys = self._keys_of(name, members)
        key_rows = member_keys.take(MAX_LISTED_KEYS + 1)
        if len(key_rows) <= MAX_LISTED_KEYS:
            return facts, {
                m: col(key).isin([k for k, label in key_rows if label == m])
                for m in members
            }
        joined = lookup_join(
            facts.drop(name), member_keys, [key], spread_by=["order_ref", "line_ref"]
        )
        return joined, {member: col(name) == member for member in members}


def facts_by_cube(cubes: Mapping[str, Cube], label_column: str) -> DataFrame:
    """Return the facts of several cubes over one star schema, with the cube name in `label_column`.

    The fact table is scanned once, as is each dimension used to filter the cubes.
    """
    starts, ends = zip(*((cube.days.start, cube.days.end) for cube in cubes.values()))
    date_range = DateRange(
        min(starts) if all(starts) else None, max(ends) if all(ends) else None
    )
    stores = tuple(
        store for store in STORE_IDS if any(store in c.stores for c in cubes.values())
    )
    bounding_cube = Cube(next(iter(cubes.values())).star, date_range, stores)

    facts, predicates = bounding_cube.facts(), {}
    selected_members = sorted(
        {member for cube in cubes.values() for member in cube.members}
    )
    for level, members in groupby(selected_members, itemgetter(0)):
        facts, predicates[level] = bounding_cube._with_tests(
            facts, level, [name for _, name in members]
        )

    def build_predicate(cube: Cube) -> Column:
        in_stores = col("store_id").isin(list(cube.stores))
        member_predicates = (
            predicates[level][member] for level, member in cube.members
        )
        return all_of(
            [in_stores, cube.days.holds(col("sale_date")), *member_predicates]
        )

    labels = array(*(when(build_predicate(cube), name) for name, cube in cubes.items()))
    filtered = facts.filter(any_of(map(build_predicate, cubes.values())))
    return filtered.withColumn(label_column, explode(labels)).dropna(
        subset=label_column
    )


def aggregate_totals(totals: DataFrame, *group_by: Column | str) -> DataFrame:
    """Roll up totals to a coarser grain."""
    return totals.groupBy(*group_by).agg(*sum_columns("cents", "num_lines"))


def _measures() -> list[Column]:
    return [sum_sales_cents(), count("*").alias("num_lines")]
