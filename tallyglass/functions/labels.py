"""Helpers for the label sets of metric series.

Labels are stored as an unordered map. Jobs convert them to an array of entries sorted by name,
which can be grouped, joined and compared. The string form is for display only: values may contain
commas and `=`, so two different label sets can format to the same string.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyglass.functions import ColumnOrName, to_column


def sorted_label_entries(labels: ColumnOrName) -> Column:
    """Convert a label map to an array of entries sorted by name."""
    return sort_array(map_entries(labels))


def format_labels(entries: ColumnOrName) -> Column:
    """Format sorted label entries as `name=value,name=value`."""
    pairs = transform(
        entries, lambda entry: concat(entry["key"], lit("="), entry["value"])
    )
    return array_join(pairs, ",")


def labels_from_columns(names: Sequence[str]) -> Column:
    """Build a label map from the named columns, skipping nulls."""
    entries = [
        when(isnotnull(name), array(_label_entry(name, col(name)))).otherwise(array())
        for name in names
    ]
    return map_from_entries(concat(*entries))


def drop_labels(labels: ColumnOrName, names: Iterable[str]) -> Column:
    """Return the sorted entries of a label map, excluding the given names."""
    entries = sorted_label_entries(labels)
    for name in names:
        entries = array_remove(
            entries, _label_entry(name, try_element_at(labels, lit(name)))
        )
    return entries


def add_labels(entries: ColumnOrName, new_labels: Mapping[str, Column]) -> Column:
    """Build a label map from `entries` and `new_labels`, whose names must not already exist."""
    new_entries = array(
        *(_label_entry(name, value) for name, value in new_labels.items())
    )
    return map_from_entries(concat(entries, new_entries))


def render_legend(template: ColumnOrName, entries: ColumnOrName) -> Column:
    """Replace each `{name}` placeholder with its label value, or an empty string if missing."""
    labels = map_from_entries(entries)
    parts = transform(
        split(to_column(template), "[{}]"),
        lambda part, index: when(index % 2 == 0, part).otherwise(
            try_element_at(labels, part)
        ),
    )
    return array_join(parts, "")


def _label_entry(name: str, value: Column) -> Column:
    return struct(lit(name).alias("key"), value.alias("value"))
