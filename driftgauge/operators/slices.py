"""Greedy search for the customer slice in which a variable's changes are concentrated."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from driftgauge.functions.shares import widen_count
from driftgauge.operators.unpivot import cells
from driftgauge.sources.metadata import collect_metadata


class SliceStep(NamedTuple):
    """A ``slot = category`` condition added for a target, with the counts of the resulting slice."""

    target: int
    number: int
    slot: int
    category: str
    customers: int
    changed: int


@dataclass
class _SliceSearch:
    target: int
    all_changed: int
    gain: int = 0
    conditions: dict[int, str] = field(default_factory=dict)

    def holds_customer(self) -> Column:
        predicates = [
            col("values")[slot] == category
            for slot, category in self.conditions.items()
        ]
        return reduce(and_, predicates, lit(True))


def greedy_slice_search(
    customers_df: DataFrame, total_rows: int, targets: dict[int, int], max_steps: int
) -> Iterator[SliceStep]:
    """For each target, repeatedly add the condition with the highest gain until the gain stops improving.

    ``customers_df`` has ``total_rows`` rows, with categories in ``values`` and slots in ``changed``.
    ``targets`` maps a slot to its change count. A slice's gain is its observed changes minus those
    expected at the overall rate. Each pass over the customers advances all targets by one step.
    """
    searches = [
        _SliceSearch(slot, change_count) for slot, change_count in targets.items()
    ]
    for step in range(1, max_steps + 1):
        improved_searches = []
        for search, best in zip(
            searches, _find_best_conditions(customers_df, total_rows, searches)
        ):
            if -best.loss > search.gain:
                search.gain = -best.loss
                search.conditions[best.slot] = best.category
                improved_searches.append(search)
                yield SliceStep(
                    search.target,
                    step,
                    best.slot,
                    best.category,
                    best.size,
                    best.changed,
                )
        searches = improved_searches


def _find_best_conditions(
    customers_df: DataFrame, total_rows: int, searches: list[_SliceSearch]
) -> list[Row]:
    """Return the best next condition for each search: ``loss, slot, category, size, changed``.

    ``loss`` is the negated gain times ``total_rows``, an integer, so that ties are exact. Ties are
    broken by lowest slot and category.
    """
    if not searches:
        return []
    # One flag per search: whether its target changed, or null outside its slice.
    change_flags = {
        f"mark_{index}": when(
            search.holds_customer(), array_contains("changed", search.target)
        )
        for index, search in enumerate(searches)
    }
    flagged_df = customers_df.filter(
        reduce(or_, [search.holds_customer() for search in searches])
    ).withColumns(change_flags)
    counts = [
        struct(count(flag).alias("size"), count_if(flag).alias("changed"))
        for flag in change_flags
    ]
    total_changed = lit([search.all_changed for search in searches])[col("search")]
    loss = widen_count("size") * widen_count(total_changed) - widen_count(
        "changed"
    ) * widen_count(lit(total_rows))
    best_conditions_df = (
        cells(flagged_df, "values", *change_flags)
        .groupBy("slot", col("value").alias("category"))
        .agg(array(counts).alias("counts"))
        .select("slot", "category", posexplode("counts").alias("search", "counted"))
        .select("*", "counted.*")
        .groupBy("search")
        .agg(F.min(struct(loss.alias("loss"), "slot", "category", "size", "changed")))
    )
    return [condition for _, condition in sorted(collect_metadata(best_conditions_df))]
