"""Reassemble CSV records with multiline quoted fields without reading any file sequentially.

A line starts either inside or outside quotes. Most lines preserve that quote state. The rest either toggle it or
reset it to a fixed value, regardless of the starting state. A line's state therefore follows from the most recent
reset and the number of toggles since, both of which are running aggregates.

The task that reads a block can thus resolve the state everywhere except at the block boundaries, and merges the
records in between. It emits *fragments* (merged records or single lines), grouped into *segments* identified by
the `stretch` column. A segment is either one unresolved line (`unsettled`), whose quoting depends on adjacent
lines, or a run of fragments that preserves the state. Only one row per segment is then sorted across blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from gradedesk.functions.csv_fields import (
    closes_quote,
    has_unescaped_quote,
    has_unclosed_quote,
    reopens_quote,
)
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.operators.ordering import add_row_number, add_preceding_state
from gradedesk.workspace import materialize_checkpoint

_LINE_KEY = ["file_id", "line_no"]
_BYTES_JOINED_AT_ONCE = 32 * 1024**2
_FRAGMENT_SCHEMA = """
    stretch long, serial long, place long, unsettled boolean, line_text binary,
    summary struct<path: string, block: long, lines: long, records: long, opens: boolean>
"""


def _classify_lines(scanned: DataFrame) -> DataFrame:
    """Add quote-state flags and a `serial` that is consecutive within each block, and cast the text to binary."""
    text = col("line_text")
    opens = col("opens")
    closes = col("closes")
    return scanned.withColumns(
        {"opens": has_unclosed_quote(text), "closes": closes_quote(text)}
    ).withColumns(
        {
            "serial": monotonically_increasing_id(),
            "turns": opens | closes | has_unescaped_quote(text),
            "stays_open": when(closes, reopens_quote(text)).otherwise(opens),
            "filled": ~text.isin("", "\r"),
            "line_text": text.cast("binary"),
        }
    )


def merge_lines_within_blocks(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the fragments and segments of `scanned(path, block, line_text)`, which must not have been shuffled.

    Each fragment has the `serial` of its first line and, if non-empty, its index (`place`) within its segment.
    A segment's id (`stretch`) is its first serial. Each segment has `lines` and `records` counts, and an `opens`
    flag that is true if any of its lines opens a quote.
    """

    # Nested so that they are serialized by value and run on executors that don't have this library installed.
    def build_fragments(lines: pa.RecordBatch) -> pa.RecordBatch:
        columns = "serial", "turns", "opens", "closes", "stays_open", "filled"
        serial, is_transition, opens, closes, stays_open, non_empty = (
            np.asarray(lines[name]) for name in columns
        )
        row_idx = np.arange(len(lines))
        last_reset_idx = np.maximum.accumulate(
            np.where(is_transition & (opens == stays_open), row_idx, -1)
        )
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        ends_in_quotes = (
            opens[last_reset_idx] ^ toggle_parity[last_reset_idx] ^ toggle_parity
        )
        record_ends = np.flatnonzero((last_reset_idx >= 0) & ~ends_in_quotes)
        resolved = (row_idx > record_ends.min(initial=len(row_idx))) & (
            row_idx <= record_ends.max(initial=-1)
        )
        next_transition_closes = np.append(closes[is_transition], False)[
            np.cumsum(is_transition) - is_transition
        ]
        offsets = np.flatnonzero(
            ~(resolved & np.roll(ends_in_quotes, 1) & next_transition_closes)
        )
        fragment_lines = pa.ListArray.from_arrays(
            np.append(offsets, len(row_idx)), lines["line_text"]
        )

        unresolved = is_transition & ~resolved
        # The first line may be a header, so it gets its own segment.
        is_segment_start = unresolved | np.roll(unresolved, 1) | (row_idx < 2)
        segment_starts = np.flatnonzero(is_segment_start)
        segment_idx = np.cumsum(is_segment_start)[offsets] - 1
        record_counts = np.bincount(
            segment_idx[non_empty[offsets]], minlength=len(segment_starts)
        )
        position = (
            np.cumsum(non_empty[offsets])
            - 1
            - (np.cumsum(record_counts) - record_counts)[segment_idx]
        )
        summaries = {
            "path": lines["path"].take(segment_starts),
            "block": lines["block"].take(segment_starts),
            "lines": np.diff(segment_starts, append=len(row_idx)),
            "records": record_counts,
            "opens": np.logical_or.reduceat(opens, segment_starts),
        }
        return pa.record_batch(
            {
                "stretch": serial[segment_starts][segment_idx],
                "serial": serial[offsets],
                "place": pa.array(position, mask=~non_empty[offsets]),
                "unsettled": unresolved[offsets],
                "line_text": pc.binary_join(
                    fragment_lines, pa.scalar(b"\n", fragment_lines.type.value_type)
                ),
                "summary": pa.record_batch(summaries)
                .to_struct_array()
                .take(pa.array(segment_idx, mask=~is_segment_start[offsets])),
            }
        )

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        current_block = None
        buffered_bytes = 0
        for batch in batches:
            block_ends = np.union1d(
                *(pc.run_end_encode(batch[name]).run_ends for name in ("path", "block"))
            )
            for start, end in zip([0, *block_ends], block_ends):
                block = batch["path"][start].as_py(), batch["block"][start].as_py()
                if buffer and (
                    block != current_block or buffered_bytes >= _BYTES_JOINED_AT_ONCE
                ):
                    yield build_fragments(pa.concat_batches(buffer))
                    buffer, buffered_bytes = [], 0
                buffer.append(batch[start:end])
                current_block = block
                buffered_bytes = buffered_bytes + buffer[-1].nbytes
        if buffer:
            yield build_fragments(pa.concat_batches(buffer))

    fragments = (
        _classify_lines(scanned)
        .mapInArrow(merge_batches, _FRAGMENT_SCHEMA)
        .withColumn("line_text", col("line_text").cast("string"))
    )
    fragments = materialize_checkpoint(fragments)
    unresolved_text = (
        when(col("unsettled"), col("line_text")).otherwise("").alias("line_text")
    )
    segments = fragments.filter(isnotnull("summary")).select(
        "stretch", "unsettled", unresolved_text, "summary.*"
    )
    return fragments.drop("summary", "unsettled"), materialize_checkpoint(segments)


def _find_continuation_lines(lines: DataFrame) -> DataFrame:
    """Return the keys of lines that continue the previous line. An improperly closed quote ends with its line."""
    text = col("line_text")
    line_no = col("line_no")
    state_if_outside = has_unclosed_quote(text)
    state_if_inside = when(
        closes_quote(text) & (line_no > 1), reopens_quote(text)
    ).otherwise(state_if_outside)
    transitions = lines.filter(has_unescaped_quote(text) | (line_no == 1)).select(
        *_LINE_KEY,
        closes_quote(text).alias("closes"),
        when(state_if_inside == state_if_outside, state_if_outside.cast("int")).alias(
            "fixed_state"
        ),
        (state_if_outside & ~state_if_inside).cast("int").alias("flips"),
    )
    numbered = materialize_checkpoint(
        add_row_number(
            materialize_checkpoint(transitions),
            "flips_before",
            _LINE_KEY,
            weight="flips",
        )
    )
    state_columns = {
        "anchor": col("fixed_state") - col("flips_before"),
        "last_turn": line_no,
    }
    starts_in_quotes = pmod(col("anchor") + col("flips_before"), lit(2)) == 1
    return (
        add_preceding_state(numbered, ["file_id"], ["line_no"], latest=state_columns)
        .filter(starts_in_quotes & col("closes"))
        .select(
            "file_id", explode(sequence(col("last_turn") + 1, line_no)).alias("line_no")
        )
    )


def _assign_record_numbers(segments: DataFrame) -> DataFrame:
    """Add a `continues` flag and `first_record`, the number of the record each segment continues or starts with."""
    segments = segments.withColumn("line_no", col("stretch") + col("line_shift"))
    flagged = segments.join(
        _find_continuation_lines(segments).withColumn("continues", lit(True)),
        _LINE_KEY,
        "left",
    )
    flagged = flagged.fillna(False, ["continues"]).drop("path", "line_text")
    is_header = col("line_no") == 1
    new_record_count = (
        when(col("continues"), 0)
        .when(is_header & col("spans"), 1)
        .otherwise(col("records"))
    )
    numbered = add_row_number(
        materialize_checkpoint(flagged.withColumn("records", new_record_count)),
        "earlier",
        _LINE_KEY,
        weight="records",
    )
    numbered = materialize_checkpoint(numbered)
    headers = MaterializedAggregate(
        numbered.filter(is_header).select("file_id", col("earlier").alias("header")),
        ["file_id"],
    )
    first_record = col("earlier") - col("header") - col("continues").cast("int")
    return headers.attach_to(numbered, spread_by=["line_no"]).withColumn(
        "first_record", first_record
    )


def merge_lines_across_blocks(fragments: DataFrame, segments: DataFrame) -> DataFrame:
    """Merge `fragments`, which still include their carriage returns, into complete records.

    `segments` must also have `file_id`, `line_shift` (the offset from serials to line numbers) and `spans` (whether
    the file has multiline records). Empty lines between records are dropped from such files. Each record gets the
    `line_no` of its first line and a `record_no` that starts at 0 for the header.
    """

    def get_segment_fragments(selected_segments: DataFrame) -> DataFrame:
        segment_offsets = MaterializedAggregate(
            selected_segments.select(
                "stretch", "file_id", "line_shift", "first_record", "spans"
            ),
            ["stretch"],
        )
        joined = segment_offsets.attach_to(fragments, spread_by=["serial"])
        return joined.withColumn("line_no", col("serial") + col("line_shift"))

    numbered = _assign_record_numbers(segments)
    is_partial = col("unsettled") | col("continues")
    text = array_join(
        sort_array(collect_list(struct("line_no", "line_text")))["line_text"], "\n"
    )
    by_record = get_segment_fragments(numbered.filter(is_partial)).groupBy(
        "file_id", col("first_record").alias("record_no")
    )
    merged_records = materialize_checkpoint(
        by_record.agg(F.min("line_no").alias("line_no"), text.alias("line_text"))
    )

    record_no = when(col("spans") & (col("line_no") == 1), 0).otherwise(
        col("first_record") + col("place")
    )
    complete_records = get_segment_fragments(numbered.filter(~is_partial)).withColumn(
        "record_no", record_no
    )
    filtered_records = complete_records.filter(isnotnull("record_no") | ~col("spans"))
    return filtered_records.select(*_LINE_KEY, "record_no", "line_text").unionByName(
        merged_records
    )
