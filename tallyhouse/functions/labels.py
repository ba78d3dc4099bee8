"""Build label expressions from rule tables, so business rules can be declared as data next to their table."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import ColumnOrName, as_column


def first_match(rules: Iterable[tuple[Any, Column]], otherwise: Any = None) -> Column:
    """Return the label of the first matching `(label, condition)` rule. A null condition does not match."""
    (label, condition), *remaining_rules = rules
    result = F.when(condition, label)
    for label, condition in remaining_rules:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def bucket_at_most(
    value: ColumnOrName, upper_bounds: Mapping[str, Any], otherwise: Any
) -> Column:
    """Return the first label for which `value <= bound`."""
    value = as_column(value)
    return first_match(
        ((label, value <= bound) for label, bound in upper_bounds.items()), otherwise
    )


def bucket_at_least(
    value: ColumnOrName, lower_bounds: Mapping[str, Any], otherwise: Any
) -> Column:
    """Return the first label for which `value >= bound`."""
    value = as_column(value)
    return first_match(
        ((label, value >= bound) for label, bound in lower_bounds.items()), otherwise
    )


def bucket_above(
    value: ColumnOrName, lower_bounds: Mapping[str, Any], otherwise: Any
) -> Column:
    """Return the first label for which `value > bound`."""
    value = as_column(value)
    return first_match(
        ((label, value > bound) for label, bound in lower_bounds.items()), otherwise
    )


def decode(
    code: ColumnOrName, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Look up a code in `mapping`, defaulting to `otherwise`."""
    code = as_column(code)
    return first_match(
        ((value, code == key) for key, value in mapping.items()), otherwise
    )


def describe_code(code: ColumnOrName, descriptions: Mapping[str, str]) -> Column:
    """Map a code to its description. Unmapped codes pass through, and null becomes `Unknown`."""
    return decode(code, descriptions, otherwise=F.coalesce(code, F.lit("Unknown")))


def highest_priority_label(label: ColumnOrName, ranking: Sequence[str]) -> Column:
    """Aggregate: return the group's first label in `ranking` order rather than alphabetical order."""
    return decode(F.min(label_rank(label, ranking)), dict(enumerate(ranking, start=1)))


def label_rank(label: ColumnOrName, ranking: Sequence[str]) -> Column:
    """Return a label's 1-based position in `ranking`. Unlisted labels and nulls rank last."""
    return decode(
        label,
        {name: rank for rank, name in enumerate(ranking, start=1)},
        len(ranking) + 1,
    )
