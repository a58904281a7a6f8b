"""Read CSV files of any size by splitting them into parts that can be parsed independently.

A line break ends a record only outside quotes, which depends on all preceding text. Lines are
therefore read in parallel and grouped into chunks ("pieces"). Each piece's final quote state is
computed for both initial states, and propagating those states through the file gives the safe
split points. A file no larger than one piece is read whole.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from deskhouse.operators.frames import union_all
from deskhouse.operators.joins import lookup_join
from deskhouse.sources.csv_extracts import (
    cannot_close_quotes,
    ends_inside_quotes,
    first_record,
    is_valid_header,
    screen_csv,
)
from deskhouse.storage.listing import find_empty_files, read_files, source_file
from deskhouse.storage.scratch import materialize

LINES_PER_CHUNK = 1000

_TYPICAL_LINE_BYTES = 256
_BYTE_ORDER_MARK_BYTES = 3


def screen_csv_files(
    spark: SparkSession, uris: Sequence[str], lines_per_piece: int = LINES_PER_CHUNK
) -> DataFrame:
    """Apply `screen_csv` to files, adding ``source_file``. Splitting does not affect the result."""
    files_df = read_files(spark, uris, "binaryFile")
    is_small = (
        files_df.metadataColumn("_metadata")["file_size"]
        <= lines_per_piece * _TYPICAL_LINE_BYTES
    )
    contents = [
        files_df.filter(is_small).select(
            source_file(files_df), col("content").cast("string")
        ),
        find_empty_files(files_df, uris).withColumn("content", lit("")),
    ]
    if large_uris := [
        uri
        for [uri] in files_df.filter(~is_small).select(source_file(files_df)).collect()
    ]:
        contents.append(_parts(spark, large_uris, lines_per_piece))
    return screen_csv(union_all(contents))


def _parts(spark: SparkSession, uris: Sequence[str], lines_per_piece: int) -> DataFrame:
    pieces = materialize(
        _pieces(read_files(spark, uris, "text", lineSep="\n"), lines_per_piece)
    )
    assigned_pieces = lookup_join(
        pieces,
        materialize(_assign_part_numbers(pieces)),
        ["source_file", "piece"],
        "inner",
    )
    parts = (
        assigned_pieces.withColumn(
            "text", left("text", length("text") - col("added_line_ends"))
        )
        .groupBy("source_file", "part")
        .agg(_concat_ordered_text(order_by="piece"))
    )
    return _with_headers(parts)


def _pieces(lines: DataFrame, lines_per_piece: int) -> DataFrame:
    line_id = col("line")
    numbered_lines = lines.select(
        source_file(lines),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        concat("value", lit("\n")).alias("text"),
    )
    piece_key = struct("block", line_id - line_id % lines_per_piece).alias("piece")
    return numbered_lines.groupBy("source_file", "file_size", piece_key).agg(
        _concat_ordered_text(order_by="line")
    )


def _concat_ordered_text(order_by: str) -> Column:
    """Return an aggregate that concatenates a group's ``text`` values, sorted by ``order_by``."""
    sorted_texts = sort_array(collect_list(struct(order_by, "text")))
    return array_join(sorted_texts["text"], "").alias("text")


def _assign_part_numbers(pieces: DataFrame) -> DataFrame:
    """Assign a zero-based ``part`` number to each piece.

    A part ends with the first piece that ends on a record boundary. Pieces after an unclosed quote
    cannot affect validation, so they are dropped instead of being collected into a single value.
    """
    text = col("text")
    from_outside = col("from_outside")
    quote_states = pieces.select(
        "source_file",
        "file_size",
        "piece",
        octet_length(text).alias("bytes"),
        ends_inside_quotes(text).alias("from_outside"),
        ends_inside_quotes(concat(lit('"'), text)).alias("from_inside"),
        cannot_close_quotes(text).alias("is_inert"),
        (first_record(text) != "").alias("has_record"),
    )
    # A piece whose final quote state is the same for both initial states is a sync point. Each
    # following piece, up to the next sync point, either preserves the state or toggles it.
    file_window = Window.partitionBy("source_file").orderBy("piece")
    reverse_window = Window.partitionBy("source_file").orderBy(desc("piece"))
    sync_window = Window.partitionBy("source_file", "settled").orderBy("piece")
    sync_group = count_if(from_outside == col("from_inside")).over(file_window)
    ends_part = col("ends_outside") & col("has_record")
    # A newline was appended to every line, adding one byte if the file had no trailing newline.
    extra_bytes = F.sum("bytes").over(file_window) - col("file_size")
    is_last = lead("piece").over(file_window).isNull()
    part_columns = {
        "part": count_if(ends_part).over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "is_lost": ~col("ends_outside") & bool_and("is_inert").over(reverse_window),
        "added_line_ends": (
            is_last & extra_bytes.isin(1, 1 - _BYTE_ORDER_MARK_BYTES)
        ).cast("int"),
    }
    return (
        quote_states.withColumn("settled", sync_group)
        .withColumn("ends_outside", count_if(from_outside).over(sync_window) % 2 == 0)
        .withColumns(part_columns)
        .filter(~col("is_lost"))
        .select("source_file", "piece", "part", "added_line_ends")
    )


def _with_headers(parts: DataFrame) -> DataFrame:
    """Return each part as ``content`` with a header. Rejected files keep only their first part."""
    is_first, text = col("part") == 0, col("text")
    headers = parts.filter(is_first).select(
        "source_file", first_record(text).alias("header")
    )
    valid_headers = materialize(headers.filter(is_valid_header(col("header"))))
    content = when(is_first, text).otherwise(concat("header", lit("\r\n"), text))
    with_header = lookup_join(parts, valid_headers, "source_file").filter(
        is_first | col("header").isNotNull()
    )
    return with_header.select("source_file", content.alias("content"))
