"""Parallel record extraction for CSV files of any size, including files with multiline quoted fields.

Spark's built-in reader processes a multiline file in one task and silently consumes everything after an unclosed
quote. This module reads files as lines instead. A line's quote state depends on all preceding lines, so each input
split computes its end state for both possible start states. The actual start states are derived from those results.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from tillhouse.functions import csv_text
from tillhouse.storage.scratch import materialize

_SPLIT_KEY = ["file", "split"]


def extract_records(
    text_df: DataFrame, line_breaks_in_fields: bool = True
) -> DataFrame:
    """Return ``file``, ``position`` and ``text`` for each non-empty record in files read as LF-delimited lines.

    Reading fails on an unclosed quote. Data is only shuffled if a field contains a line break;
    ``line_breaks_in_fields=False`` skips the check for multiline fields.
    """
    lines_df = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        struct(col("_metadata.file_block_start"), monotonically_increasing_id()).alias(
            "position"
        ),
        col("value").alias("text"),
    )
    text = col("text")
    if line_breaks_in_fields and not lines_df.filter(_ends_in_quotes(text)).isEmpty():
        lines_df = _join_multiline_records(lines_df)
    else:
        text = when(_ends_in_quotes(text), _raise_unclosed_quote()).otherwise(text)
    text_without_cr = when(
        text.endswith("\r"), left("text", length("text") - 1)
    ).otherwise(col("text"))
    return lines_df.filter(~col("text").isin("", "\r")).select(
        "file", "position", text_without_cr.alias("text")
    )


def _ends_in_quotes(text: Column) -> Column:
    return text.contains('"') & ~csv_text.quotes_close(text)


def _raise_unclosed_quote() -> Column:
    return raise_error(format_string("a quote is never closed in %s", "file"))


def _compute_quote_state(
    end_if_outside: Column,
    end_if_inside: Column,
    starts_in_quotes: bool,
    window: WindowSpec,
) -> Column:
    """Return whether a quote is open after each row, given its end state when starting outside or inside quotes.

    Each row either resets the state regardless of earlier rows, preserves it, or toggles it.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggle_parity = (
        count_if(end_if_outside & ~end_if_inside).over(running_window) % 2 == 1
    )
    last_reset = last(
        when(end_if_outside == end_if_inside, end_if_outside != toggle_parity),
        ignorenulls=True,
    ).over(running_window)
    return coalesce(last_reset, lit(starts_in_quotes)) != toggle_parity


def _join_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble multiline records by appending each line that starts inside quotes to the previous line."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("position")
    file_window = Window.partitionBy("file").orderBy("split")
    text, position = col("text"), col("position")
    end_states = _ends_in_quotes(text), _ends_in_quotes(concat(lit('"'), text))

    def get_line_state(starts_in_quotes: bool) -> Column:
        """Return each line's final quote state and record start within the split, given the split's start state."""
        quote_open = _compute_quote_state(*end_states, starts_in_quotes, split_window)
        starts_record = ~lag(quote_open, default=starts_in_quotes).over(split_window)
        return struct(
            quote_open.alias("open"),
            F.max(when(starts_record, position)).over(split_window).alias("record"),
        )

    lines_df = materialize(
        lines_df.withColumns(
            {"outside": get_line_state(False), "inside": get_line_state(True)}
        )
    )
    resolved_state = when(col("starts_inside"), col("inside")).otherwise(col("outside"))
    splits_df = (
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(*(max_by(name, "position").alias(name) for name in ("outside", "inside")))
        .withColumn(
            "ends_inside",
            _compute_quote_state(
                col("outside.open"), col("inside.open"), False, file_window
            ),
        )
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
        .withColumn(
            "carried",
            F.max(resolved_state["record"]).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "unclosed", col("ends_inside") & lead("split").over(file_window).isNull()
        )
    )
    start_state_or_error = (
        when(col("unclosed"), _raise_unclosed_quote())
        .otherwise(col("starts_inside"))
        .alias("starts_inside")
    )
    resolved_df = lines_df.join(
        materialize(splits_df.select(*_SPLIT_KEY, start_state_or_error, "carried")),
        _SPLIT_KEY,
    ).withColumns(
        {
            "record": coalesce(resolved_state["record"], "carried"),
            "open": resolved_state["open"],
        }
    )
    is_single_line = (col("record") == position) & ~col("open")
    record_text = array_join(
        array_sort(collect_list(struct("position", "text")))["text"], "\n"
    )
    multiline_df = (
        resolved_df.filter(~is_single_line)
        .groupBy("file", col("record").alias("start"))
        .agg(record_text)
    )
    return (
        resolved_df.filter(is_single_line)
        .select("file", "position", "text")
        .union(multiline_df)
    )
