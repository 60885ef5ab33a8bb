"""Pivot and unpivot between long-format tables and wide panels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.columns import (
    long_array_literal,
    all_not_null,
    quoted,
    string_array_literal,
)
from macropanel.functions.numbers import has_value
from macropanel.operators.partitions import repartition_by_row_count
from macropanel.storage.scratch import stage_to_parquet

# Maximum labels for a single code-generated aggregation, with one slot per label in every group.
_MAX_INLINE_LABELS = 40


class TooManyLabels(ValueError):
    """A panel would have more columns than ``spark.sql.pivotMaxValues`` allows."""


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    column_mapping: Mapping[str, str] | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per label, containing the mean of ``value``.

    Rows with a null key, null label or missing value are dropped first, so no output row is empty.
    ``column_mapping`` maps the labels to keep to their column names. If omitted, every distinct
    label gets a column, in code point order. ``weight_col`` holds each row's frequency weight.
    """
    if column_mapping is None:
        return pivot_cells(
            stage_to_parquet(mean_by_label(df, keys, label_col, weight_col)),
            keys,
            label_col,
        )
    filtered_df = _drop_incomplete_rows(df, keys, label_col).filter(
        F.col(label_col).isin(list(column_mapping))
    )
    return align_series(filtered_df, keys, label_col, column_mapping, weight_col)


def mean_by_label(
    df: DataFrame, keys: Sequence[str], label_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return the cells of ``pivot_mean`` in long format, as ``(*keys, label_col, value)``."""
    mean = F.expr(_weighted_mean_sql("value", weight_col)).alias("value")
    return (
        repartition_by_row_count(
            _drop_incomplete_rows(df, keys, label_col), [*keys, label_col]
        )
        .groupBy(*keys, label_col)
        .agg(mean)
    )


def pivot_cells(cells_df: DataFrame, keys: Sequence[str], label_col: str) -> DataFrame:
    """Pivot to one column of means per label.

    ``cells_df`` must not contain nulls, and should be materialised because it is read repeatedly.
    """
    return align_series(
        repartition_by_row_count(cells_df, keys),
        keys,
        label_col,
        get_label_columns(cells_df, label_col, keys),
    )


def get_label_columns(
    df: DataFrame, label_col: str, keys: Sequence[str]
) -> dict[str, str]:
    """Map each distinct label to its column name, in code point order."""
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    label_rows = df.select(label_col).distinct().orderBy(label_col).take(limit + 1)
    if len(label_rows) > limit:
        raise TooManyLabels(
            f"{label_col} has more than spark.sql.pivotMaxValues = {limit} values"
        )
    return make_unique_column_names([label for (label,) in label_rows], keys)


def rename_panel_columns(
    panel_df: DataFrame, keys: Sequence[str], column_mapping: Mapping[str, str]
) -> DataFrame:
    """Rename columns by position, storing the label as metadata where it differs from the name."""
    panel_df = panel_df.toDF(*keys, *column_mapping.values())
    for label, name in column_mapping.items():
        if name != label:
            labelled_col = F.col(quoted(name)).alias(name, metadata={"label": label})
            panel_df = panel_df.withColumn(name, labelled_col)
    return panel_df


def align_series(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    column_mapping: Mapping[str, str],
    weight_col: str | None = None,
) -> DataFrame:
    """Pivot labelled series into columns of means, keeping every key even if it has no values."""
    validate_column_names([*keys, *column_mapping.values()])
    if not column_mapping:
        return df.select(*keys).distinct()

    slots = range(1, len(column_mapping) + 1)
    indexed_df = df.withColumn(
        "_slot",
        F.array_position(string_array_literal(column_mapping), F.col(label_col)),
    )
    if len(column_mapping) <= _MAX_INLINE_LABELS:
        means = [
            F.expr(_weighted_mean_sql(f"if(_slot = {slot}, value, NULL)", weight_col))
            for slot in slots
        ]
        panel_df = indexed_df.groupBy(*keys).agg(*means)
    else:
        # Keep each group sparse during aggregation, and expand to full width only on output.
        sparse_cells_sql = (
            "sort_array(collect_list(struct(_slot, value)) FILTER (WHERE _slot > 0))"
        )
        slot_delta_sql = "int(cell._slot - coalesce(get(_cells, i - 1)._slot, 0))"
        # array_insert pads with nulls when inserting past the end of an array.
        dense_row_sql = f"flatten(transform(_cells, (cell, i) -> array_insert(array(), {slot_delta_sql}, cell.value)))"
        panel_df = (
            indexed_df.groupBy(*keys, "_slot")
            .agg(F.expr(_weighted_mean_sql("value", weight_col)).alias("value"))
            .groupBy(*keys)
            .agg(F.expr(sparse_cells_sql).alias("_cells"))
            .withColumn("_row", F.expr(dense_row_sql))
            .select(*keys, *(F.expr(f"get(_row, {slot - 1})") for slot in slots))
        )
    return rename_panel_columns(panel_df, keys, column_mapping)


def panel_cells(panel_df: DataFrame, keys: Sequence[str], label_col: str) -> DataFrame:
    """Invert ``pivot_mean``, returning one ``(*keys, label_col, value)`` row per non-null cell."""
    labels, values = _labels_and_values(panel_df, keys, "double")
    key_columns = [quoted(key) for key in keys]
    row_values = F.col("_values")
    slots = long_array_literal(range(len(labels))).cast("array<int>")
    cells = F.transform(
        F.filter(slots, lambda slot: row_values[slot].isNotNull()),
        lambda slot: F.struct(
            string_array_literal(labels)[slot].alias(label_col),
            row_values[slot].alias("value"),
        ),
    )
    return panel_df.select(*key_columns, values.alias("_values")).select(
        *key_columns, F.inline(cells)
    )


def unpivot(
    wide_df: DataFrame, keys: Sequence[str], label_col: str, value_type: str = "double"
) -> DataFrame:
    """Return one ``(*keys, label_col, value)`` row per row and non-key column, including nulls.

    Unlike ``DataFrame.unpivot``, this supports mixed column types, arbitrary column names and
    inputs with no value columns.
    """
    labels, values = _labels_and_values(wide_df, keys, value_type)
    key_columns = [quoted(key) for key in keys]
    return wide_df.select(
        *key_columns, F.posexplode(values).alias("_slot", "value")
    ).select(
        *key_columns,
        string_array_literal(labels)[F.col("_slot")].alias(label_col),
        "value",
    )


def validate_column_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if names collide ignoring case, as Spark and Parquet readers do."""
    seen = {}
    for name in names:
        if name.casefold() in seen:
            raise ValueError(f"column {name!r} collides with {seen[name.casefold()]!r}")
        seen[name.casefold()] = name


def make_unique_column_names(
    labels: Sequence[str], keys: Sequence[str]
) -> dict[str, str]:
    """Map labels to unique column names, appending underscores to empty or colliding names."""
    used_names = {"", *(key.casefold() for key in keys)}
    column_mapping = {}
    for label in labels:
        name = label
        while name.casefold() in used_names:
            name += "_"
        used_names.add(name.casefold())
        column_mapping[label] = name
    return column_mapping


def _labels_and_values(
    wide_df: DataFrame, keys: Sequence[str], value_type: str
) -> tuple[list[str], Column]:
    fields = [field for field in wide_df.schema if field.name not in keys]
    labels = [field.metadata.get("label", field.name) for field in fields]
    values_sql = ", ".join(
        f"CAST({quoted(field.name)} AS {value_type})" for field in fields
    )
    return labels, F.expr(f"CAST(array({values_sql}) AS array<{value_type}>)")


def _drop_incomplete_rows(
    df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    return df.filter(all_not_null(*keys, label_col) & has_value("value"))


def _weighted_mean_sql(value_sql: str, weight_col: str | None) -> str:
    if weight_col is None:
        return f"avg({value_sql})"
    return f"sum({value_sql} * {weight_col}) / sum(if({value_sql} IS NULL, NULL, {weight_col}))"
