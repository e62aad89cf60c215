"""Column expressions shared by several operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)


def pack_columns(
    df: DataFrame, output_cols: list[str], **working_cols: Column
) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``working_cols`` alongside it.

    This prevents name collisions between the caller's columns and an operator's. Input columns
    listed in ``output_cols`` are dropped, so that ``unpack_columns`` replaces them.
    """
    # Materialized struct keys have nullable fields. Without matching types, a join would cast its
    # key, causing an extra shuffle for the next step on the same key.
    dtypes = (
        field.dataType
        for field in df.select(*working_cols.values()).schema.toNullable()
    )
    aliased_cols = [
        column.cast(dtype).alias(name)
        for (name, column), dtype in zip(working_cols.items(), dtypes)
    ]
    return df.drop(*output_cols).select(struct("*").alias("row"), *aliased_cols)


def unpack_columns(df: DataFrame, *output_cols: Column | str) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and append ``output_cols``."""
    # In a single projection, an output expression could wrongly resolve to an unpacked column.
    computed = df.select("row", *output_cols)
    return computed.select("row.*", *computed.columns[1:])


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def valid_text(text: Column | str) -> Column:
    """Make text safe to decode in Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def text_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def content_hash(content: Column) -> Column:
    """Return the content's SHA-256 hash truncated to 128 bits, for use as a join key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def concat_bytes(parts: Column) -> Column:
    """Concatenate an array of binary values. The casts leave the underlying bytes unchanged."""
    return array_join(transform(parts, lambda part: part.cast("string")), "").cast(
        "binary"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan under an associative function, e.g. a cumulative sum.

    Doubling the stride on each pass takes O(n log n) steps; appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, given as structs that begin with ``start`` and ``end``.

    The result is sorted, and each merged span takes its other fields from the first span in it.
    """

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def mark_group_start(span: Column, i: Column) -> Column:
            return when(span["start"] > coalesce(get(max_ends, i - 1), lit(-1)), i)

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(group_start: Column, i: Column) -> Column:
                next_group_start = coalesce(
                    get(group_starts, i + 1), size(sorted_spans)
                )
                return sorted_spans[group_start].withField(
                    "end", max_ends[next_group_start - 1]
                )

            return transform(group_starts, merge_group)

        return let(
            F.filter(
                transform(sorted_spans, mark_group_start), lambda i: i.isNotNull()
            ),
            merge_groups,
        )

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda ends: merge(sorted_spans, ends),
        ),
    )


def slices_between_spans(data: Column, spans: Column, width: int = 1) -> Column:
    """Return the n + 1 slices of a binary value that lie outside n sorted, disjoint spans.

    Span offsets are in units of ``width`` bytes.
    """

    def extract_slices(buffer: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], (length(buffer) / width).cast("int")),
            lambda start, end: substring(
                buffer, start * width + 1, (end - start) * width
            ),
        )

    return let(data, extract_slices)
