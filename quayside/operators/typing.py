"""Bind parsed CSV fields to a declared layout.

Declared columns bind by position (``ordinal``); headers are not
authoritative. A missing field is null, extra fields are dropped, an empty
field is null. An ``int`` column takes a field only when it is an optional
sign and digits that fit in 32 bits, with no spaces; anything else is null.
Strings are kept exactly as parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer field: optional sign, ASCII digits, nothing else.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# Names that lineage stamping owns; a payload column of either name is replaced.
LINEAGE_COLUMNS = ("snapshot", "identifier")
SPARK_TYPES = {"int": T.IntegerType(), "string": T.StringType()}


def non_empty(field: Column) -> Column:
    return F.when(field != F.lit(""), field)


def as_int(field: Column) -> Column:
    """The field as a 32-bit integer, or null."""
    v = non_empty(field)
    return F.when(v.rlike(INT_PATTERN), v.try_cast("int"))


def is_bad_int(field: Column) -> Column:
    """True for a non-empty field that is not a valid 32-bit integer."""
    v = non_empty(field)
    return v.isNotNull() & as_int(v).isNull()


def typed(field: Column, column_type: str) -> Column:
    if column_type == "int":
        return as_int(field)
    return non_empty(field)


def layout_columns(layouts: DataFrame, dataset: str) -> list[tuple[int, str, str]]:
    """``(ordinal, column_name, column_type)`` of one dataset, in order.

    Layouts are a small fixed catalog (a few columns per dataset), so the
    rows of one dataset are brought to the driver to build its projection.
    """
    rows = (
        layouts.where(F.col("dataset") == dataset)
        .select("ordinal", "column_name", "column_type")
        .distinct()
        .orderBy("ordinal")
        .collect()
    )
    return [(r.ordinal, r.column_name, r.column_type) for r in rows]


def layouts_for(layouts: DataFrame, datasets) -> dict[str, list[tuple[int, str, str]]]:
    """``layout_columns`` of several datasets, fetched in one small job."""
    wanted = sorted(set(datasets))
    out: dict[str, list[tuple[int, str, str]]] = {d: [] for d in wanted}
    if not wanted:
        return out
    rows = (
        layouts.where(F.col("dataset").isin(*wanted))
        .select("dataset", "ordinal", "column_name", "column_type")
        .distinct()
        .collect()
    )
    for r in sorted(rows, key=lambda r: (r.dataset, r.ordinal)):
        out[r.dataset].append((r.ordinal, r.column_name, r.column_type))
    return out


def payload_columns(layout: list[tuple[int, str, str]]) -> list[tuple[int, str, str]]:
    """Declared columns kept in curated output: lineage names (any case) are replaced."""
    return [c for c in layout if c[1].lower() not in LINEAGE_COLUMNS]


def project_fields(layout: list[tuple[int, str, str]], fields: str = "fields") -> list[Column]:
    """Typed columns of a layout taken by position from an array of field values."""
    return [
        typed(F.try_element_at(F.col(fields), F.lit(ordinal)), ctype).alias(name)
        for ordinal, name, ctype in layout
    ]


def curated_schema(layout: list[tuple[int, str, str]]) -> T.StructType:
    """Schema of a curated root: declared payload columns, then string partition columns."""
    fields = [T.StructField(name, SPARK_TYPES.get(ctype, T.StringType())) for _, name, ctype in payload_columns(layout)]
    return T.StructType(fields + [T.StructField(c, T.StringType()) for c in LINEAGE_COLUMNS])


def record_problem(fields: str = "fields") -> Column:
    """Why a record doesn't fit its layout, null if it does: ``field_count`` or ``bad_int``.

    Needs the layout's ``column_count`` and ``int_ordinals`` beside the fields."""
    bad_int = F.exists("int_ordinals", lambda o: is_bad_int(F.try_element_at(F.col(fields), o)))
    return F.when(F.size(fields) != F.col("column_count"), F.lit("field_count")).when(bad_int, F.lit("bad_int"))


def layout_summary(layouts: DataFrame) -> DataFrame:
    """Per dataset: ``column_count`` and ``int_ordinals`` (positions of int columns)."""
    distinct = layouts.select("dataset", "ordinal", "column_name", "column_type").distinct()
    return distinct.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("int").alias("column_count"),
        F.sort_array(F.collect_list(F.when(F.col("column_type") == "int", F.col("ordinal")))).alias("int_ordinals"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("ordinal", "column_name"))), lambda x: x["column_name"]
        ).alias("column_names"),
    )
