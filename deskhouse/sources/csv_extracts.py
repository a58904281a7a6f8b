"""Parse CSV extracts whose free-text fields contain commas, quotes and line breaks.

Spark's CSV reader applies one header to all files, normalizes line endings in quoted fields and
guesses at malformed quoting. These extracts need per-file headers, unmodified text and exact
reporting of bad records, so they are parsed with regular expressions instead, still in the JVM.
All quantifiers are possessive, so matching takes linear time and constant stack for any field size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode_outer,
    format_string,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from deskhouse.domain import REQUIRED_HEADERS
from deskhouse.sources.headers import (
    header_error,
    header_positions,
    missing_headers,
    extract_columns,
)
from deskhouse.sources.landing import IS_WHOLE_FILE, REASON, REJECTED_TEXT

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'"{_INSIDE_QUOTES}"'
_VALID_FIELD = rf'(?:{_QUOTED_FIELD}|[^",]*+)'
_VALID_RECORD = rf"^{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
# Matches any field, valid or malformed. Only a leading quote escapes commas and line breaks, so a
# stray quote corrupts one record rather than the rest of the file.
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\uFEFF)?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_ALL_QUOTES_CLOSED = rf'\A(?:(?:{_QUOTED_FIELD}|(?!"))[^,\n]*+[,\n])*+\z'


def screen_csv(extracts: DataFrame) -> DataFrame:
    """Parse and validate CSV for the landing zone: one row per record or per rejected file.

    Each ``content`` value in ``extracts`` is a whole file; other columns are kept as lineage. An
    unclosed quote turns the rest of the file into one record, whose first line is quarantined.
    """
    record = col("record")
    has_unclosed_quote = ends_inside_quotes(concat(record, lit("\n")))
    rejected_text = when(
        has_unclosed_quote, substring_index(record, "\n", 1)
    ).otherwise(record)
    lineage = _lineage_columns(extracts)
    records = _parse_records(extracts).filter(col("record").isNotNull())
    reason = coalesce("file_fault", "record_fault")
    validated = records.withColumn(REASON, reason).withColumn(
        "fields", when(reason.isNull(), col("fields"))
    )
    return validated.select(
        *lineage,
        *extract_columns(col("fields"), col("positions")),
        REASON,
        when(col(REASON).isNotNull(), rejected_text).alias(REJECTED_TEXT),
        col("file_fault").isNotNull().alias(IS_WHOLE_FILE),
    )


def validate_csv_structure(extracts: DataFrame) -> DataFrame:
    """Report each file's header validity and its counts of valid and malformed records.

    The columns other than ``content`` must uniquely identify a file.
    """
    is_accepted = col("accepted")
    is_malformed = col("record_fault").isNotNull()
    return (
        _parse_records(extracts)
        .withColumn("accepted", col("file_fault").isNull())
        .withColumn(
            "extra_headers", when(is_accepted, col("width") - len(REQUIRED_HEADERS))
        )
        .groupBy(
            *_lineage_columns(extracts), "accepted", "missing_headers", "extra_headers"
        )
        .agg(
            when(is_accepted, count("record") - count_if(is_malformed)).alias(
                "good_records"
            ),
            when(is_accepted, count_if(is_malformed)).alias("bad_records"),
        )
    )


def first_record(text: Column) -> Column:
    """Return the first non-blank record, or an empty string if there is none."""
    return regexp_extract(text, rf"\A(?:\r?\n)*+{_RECORD}", 1)


def ends_inside_quotes(lines: Column) -> Column:
    """Check whether complete lines starting at a record boundary end inside a quoted field."""
    return ~lines.rlike(_ALL_QUOTES_CLOSED)


def cannot_close_quotes(text: Column) -> Column:
    """Check whether a quoted field opened before the text is still open after it."""
    return text.rlike(rf"\A{_INSIDE_QUOTES}\z")


def is_valid_header(record: Column) -> Column:
    return exists(
        array(_split_fields(record)), lambda header: header_error(header).isNull()
    )


def _lineage_columns(extracts: DataFrame) -> list[str]:
    return [name for name in extracts.columns if name != "content"]


def _parse_records(extracts: DataFrame) -> DataFrame:
    """Return one row per data record with its ``fields`` and its file's header metadata.

    A rejected file produces one row containing its header line. A file with no data records
    produces one row with a null ``record``.
    """
    records = col("records")
    header = col("header")
    record = col("record")
    header_line = coalesce(get(records, 0), lit(""))
    with_header = (
        extracts.withColumn(
            "records", array_remove(regexp_extract_all("content", lit(_RECORD)), "")
        )
        .withColumn("header", _split_fields(header_line))
        .select(
            *_lineage_columns(extracts),
            records,
            header_error(header).alias("file_fault"),
            size(missing_headers(header)).alias("missing_headers"),
            size(header).alias("width"),
            header_positions(header).alias("positions"),
        )
    )
    body = when(col("file_fault").isNull(), F.slice(records, 2, size(records)))
    exploded = with_header.withColumn(
        "record", explode_outer(body.otherwise(array(header_line)))
    )
    # Only record splitting needs one task per file. Rebalance before the costlier field parsing.
    rebalanced = (
        exploded.drop("records")
        .hint("rebalance")
        .withColumn("fields", _split_fields(record))
    )

    field_count = array_size("fields")
    record_error = when(
        record.contains('"') & ~record.rlike(_VALID_RECORD), "broken quoting"
    ).when(
        field_count != col("width"),
        format_string("%d fields instead of %d", field_count, "width"),
    )
    return rebalanced.withColumn("record_fault", record_error)


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    unquoted = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(raw: Column) -> Column:
    is_quoted = raw.startswith('"') & raw.rlike(rf"^{_QUOTED_FIELD}\z")
    unescaped = replace(substr(raw, lit(2), length(raw) - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).otherwise(raw)
