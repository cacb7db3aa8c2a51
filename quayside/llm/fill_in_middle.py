"""Fill-in-the-middle: rearrange texts so that a model learns to write a missing middle.

A text is cut into units, each a word with the white space before it, and two points
between units part it into prefix, middle and suffix. The suffix is then placed before
the middle, with a marker before each part. A half of the texts stays plain.

Texts are handled as Arrow columns: a batch becomes one list of units, every unit gets its
place within its text, and each part is the units of one range of places joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 16 << 20

_MARKER = "<[PSM]>"
# No byte of a UTF-8 text is 0xff, so it can mark the places between units.
_BREAK = b"\xff"
_UNIT_END = rb"([^ \t-\r])([ \t-\r])"


def _units(texts: pa.Array) -> pa.Array:
    """Each text's units, which are the whole text again when joined; an empty text has none."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), _UNIT_END, rb"\1" + _BREAK + rb"\2")
    return pc.split_pattern(pc.if_else(pc.equal(pc.binary_length(marked), 0), None, marked), _BREAK)


def _joined(units: pa.Array, parents: pa.Array, role: pa.Array, rows: int) -> pa.Array:
    """For each text, its units for which ``role`` holds, as one string."""
    kept = parents.filter(role)
    ends = pc.cumulative_sum(_counts(kept, rows))
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), ends])
    parts = pa.LargeListArray.from_arrays(offsets, units.filter(role))
    return pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())


def _counts(parents: pa.Array, rows: int) -> pa.Array:
    """How often each row number occurs."""
    return pa.array(np.bincount(parents.to_numpy(zero_copy_only=False), minlength=rows))


def _rearranged(texts: pa.Array, draws: list[pa.Array], rate: int, suffix_first: int) -> pa.StructArray:
    """``n, form, prefix_chars, middle_chars, text`` of each text."""
    rows, lists = len(texts), _units(texts)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).cast(pa.int64())
    n = pc.fill_null(pc.list_value_length(lists), 0).cast(pa.int64())
    starts = pc.subtract(pc.cumulative_sum(n), n)
    place = pc.subtract(pa.array(np.arange(len(units))), starts.take(parents))
    cuts = [_remainder(draw, pc.add(n, 1)) for draw in draws[:2]]
    first, second = pc.min_element_wise(*cuts).take(parents), pc.max_element_wise(*cuts).take(parents)
    before, after = pc.less(place, first), pc.greater_equal(place, second)
    prefix, suffix = _joined(units, parents, before, rows), _joined(units, parents, after, rows)
    middle = _joined(units, parents, pc.invert(pc.or_(before, after)), rows)

    hundred = pa.scalar(100, pa.int64())
    plain = pc.or_(pc.match_substring_regex(texts, _MARKER), pc.equal(n, 0))
    plain = pc.or_(plain, pc.greater_equal(_remainder(draws[2], hundred), rate))
    spm = pc.less(_remainder(draws[3], hundred), suffix_first)
    p, s, m, nothing = (pa.scalar(word, pa.large_string()) for word in (PREFIX, SUFFIX, MIDDLE, ""))
    text = pc.if_else(
        spm,
        pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing),
    )
    form = pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm"))
    lengths = [pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    columns = [n, form, *lengths, pc.if_else(plain, texts, text).cast(pa.string())]
    return pa.StructArray.from_arrays(columns, ["n", "form", "prefix_chars", "middle_chars", "text"])


def _remainder(value: pa.Array, divisor: pa.Array | pa.Scalar) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, divisor), divisor))


def _blocks(texts: pa.Array) -> Iterator[slice]:
    """Consecutive rows of about ``BLOCK_BYTES`` each, or one longer text alone."""
    start = size = 0
    for row, length in enumerate(pc.binary_length(texts).to_pylist()):
        if size and size + length > BLOCK_BYTES:
            yield slice(start, row)
            start, size = row, 0
        size += length
    yield slice(start, len(texts))


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, any other columns) with rearranged texts.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of these with
    the suffix before the prefix (``spm``), the others with the prefix first (``psm``).
    All choices follow from ``seed`` and ``doc_id``. New columns: ``n`` (units), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null where plain); columns that have these names
    already are replaced.

    A null text counts as empty. Empty texts, and those that hold a marker, stay plain.
    Rows that repeat a ``doc_id`` get the same draws, and so do all rows without one.
    """

    @F.arrow_udf("struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,text:string>")
    def rearrange(texts: pa.Array, h1: pa.Array, h2: pa.Array, h3: pa.Array, h4: pa.Array) -> pa.Array:
        texts, draws = texts.cast(pa.large_string()), [h1, h2, h3, h4]
        done = [_rearranged(texts[at], [draw[at] for draw in draws], rate, suffix_first) for at in _blocks(texts)]
        return pa.concat_arrays(done)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    new = ["n", "form", "prefix_chars", "middle_chars"]
    packed = docs.drop(*new).select(F.struct("*").alias("row"))
    found = packed.withColumn("found", rearrange(F.coalesce("row.text", F.lit("")), *draws))
    return found.select(F.col("row").withField("text", F.col("found.text")).alias("row"), "found").select(
        "row.*", *[f"found.{name}" for name in new]
    )


def original_text(text: Column, form: Column) -> Column:
    """The text as it was before ``fill_in_middle``, from the rearranged one and its form."""
    parts = F.split(text, _MARKER)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(text)
    )
