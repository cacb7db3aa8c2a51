"""Column expressions on object keys, names and snapshot labels.

All key tests are literal and byte-exact (``startswith`` and ``==``), never
``LIKE``: the ``_`` in ``__cdc`` would be a wildcard there. Spark compares
strings as UTF-8 bytes, so ordering by a key column is ordering by bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Root under which uploads are registered; registry prefixes and marker keys omit it.
INCOMING_ROOT = "incoming/"
# Directory suffix that marks change-data-capture files of a table.
CDC_SUFFIX = "__cdc"
# Name prefixes of layouts (input datasets) and curated tables.
LAYOUT_PREFIX = "incoming__"
CURATED_TABLE_PREFIX = "springboard__"
# Root of curated output, and the suffix of each output directory.
OUTPUT_ROOT = "output/"
OUTPUT_SUFFIX = ".parquet"
# Snapshot label format used in partition paths, e.g. 20240109110000.
SNAPSHOT_LABEL_FORMAT = "yyyyMMddHHmmss"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(key: Column | str) -> Column:
    """Text after the last ``/``; the whole key when it has none."""
    return F.substring_index(col_of(key), "/", -1)


def is_hidden_name(key: Column | str) -> Column:
    """True when the base name starts with ``_`` or ``.``.

    Spark's file listings skip such names, so a directory scan never sees them.
    """
    name = base_name(key)
    return name.startswith("_") | name.startswith(".")


def snapshot_label(ts: Column | str) -> Column:
    """Partition label of a snapshot timestamp: ``yyyyMMddHHmmss``, no zone shift."""
    return F.date_format(col_of(ts), SNAPSHOT_LABEL_FORMAT)


def full_key_prefix(prefix: Column | str) -> Column:
    """Key prefix of a table's full-load files: ``incoming/{prefix}/``."""
    return F.concat(F.lit(INCOMING_ROOT), col_of(prefix), F.lit("/"))


def cdc_key_prefix(prefix: Column | str) -> Column:
    """Key prefix of a table's change files: ``incoming/{prefix}__cdc/``."""
    return F.concat(F.lit(INCOMING_ROOT), col_of(prefix), F.lit(CDC_SUFFIX + "/"))


def is_cdc_key(key: Column | str, prefix: Column | str) -> Column:
    """True when ``key`` lies under the table's change directory (case-sensitive)."""
    return col_of(key).startswith(cdc_key_prefix(prefix))


def marker_object_key(marker_key: Column | str) -> Column:
    """Full key of a table's snapshot marker."""
    return F.concat(F.lit(INCOMING_ROOT), col_of(marker_key))


def dataset_name(name: Column | str, is_cdc: Column | str) -> Column:
    """Declared layout of a load: ``incoming__{name}``, plus ``__cdc`` for changes."""
    return F.concat(
        F.lit(LAYOUT_PREFIX),
        col_of(name),
        F.when(col_of(is_cdc), F.lit(CDC_SUFFIX)).otherwise(F.lit("")),
    )


def output_root(prefix: Column | str, is_cdc: Column | str) -> Column:
    """Curated root of a load: ``output/{prefix}``, plus ``__cdc``, plus ``.parquet``."""
    return F.concat(
        F.lit(OUTPUT_ROOT),
        col_of(prefix),
        F.when(col_of(is_cdc), F.lit(CDC_SUFFIX)).otherwise(F.lit("")),
        F.lit(OUTPUT_SUFFIX),
    )


def curated_table_name(name: Column | str, is_cdc: Column | str) -> Column:
    """Catalog name of a curated table: ``springboard__{name}``, plus ``__cdc``."""
    return F.concat(
        F.lit(CURATED_TABLE_PREFIX),
        col_of(name),
        F.when(col_of(is_cdc), F.lit(CDC_SUFFIX)).otherwise(F.lit("")),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, fractions kept."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(1_000_000.0)
