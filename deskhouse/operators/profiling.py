"""Data profiling for text columns. Each profile takes one scan, regardless of column count."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    desc,
    length,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from deskhouse.functions.numbers import percent, safe_divide, sum_or_zero
from deskhouse.functions.rows import explode_rows, quoted, text_digest
from deskhouse.operators.frames import constant_rows, union_all
from deskhouse.operators.joins import lookup_join
from deskhouse.operators.ordering import with_row_number
from deskhouse.storage.scratch import materialize

# Placeholder that some exports write for an empty cell.
MISSING_TEXT = "nan"


def is_missing(value: Column) -> Column:
    return value.isNull() | (value == MISSING_TEXT)


def profile_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of missing values per column."""
    missing_counts = [count_if(is_missing(col(quoted(name)))) for name in columns]
    return missing_rates_from_totals(
        df.agg(count("*"), array(*missing_counts)), columns
    )


def missing_rates_from_totals(totals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the `profile_missing_values` result from precomputed totals.

    ``totals`` is a single row holding the row count and an array of per-column missing counts.
    """
    counts = totals.toDF("total_rows", "missing")
    per_column = explode_rows(
        {"column_name": name, "missing_rows": col("missing")[index]}
        for index, name in enumerate(columns)
    )
    return counts.select(per_column, "total_rows").withColumn(
        "missing_pct", percent(col("missing_rows"), col("total_rows"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` per ``column_name`` and ``raw_value``, including nulls."""
    return (
        _unpivot_columns(df, columns)
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `value_counts` with a ``frequency_rank``, where 1 is the most frequent value."""
    return with_frequency_rank(value_counts(df, columns))


def with_frequency_rank(counts: DataFrame) -> DataFrame:
    order_by = [desc("row_count"), "raw_value"]
    ranked = with_row_number(counts, "frequency_rank", order_by, ["column_name"])
    return ranked.withColumn("frequency_rank", col("frequency_rank").cast("int"))


def compute_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count per column, counting null as a value."""
    return cardinalities_from_counts(value_counts(df, columns), columns)


def cardinalities_from_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the `compute_cardinalities` result from precomputed `value_counts`."""
    return (
        _with_placeholder_rows(counts, columns)
        .groupBy("column_name")
        .agg(count("row_count").alias("distinct_values"))
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find case, whitespace, accent and Unicode-form variants of a more frequent value.

    If spellings are equally frequent, the one that sorts first is treated as canonical.
    """
    normalized = trim(regexp_replace("raw_value", r"(?U)\s+", " "))
    counts = materialize(value_counts(df, columns).dropna()).withColumn(
        "meaning", collate(normalized, "UNICODE_CI_AI")
    )
    canonical = F.min(struct(-col("row_count"), "raw_value", "row_count"))
    variant_groups = (
        counts.groupBy("column_name", "meaning")
        .agg(count("*").alias("spellings"), canonical.alias("usual"))
        .filter(col("spellings") > 1)
    )
    return (
        counts.join(variant_groups, ["column_name", "meaning"])
        .filter(col("raw_value") != col("usual.raw_value"))
        .select(
            "column_name",
            "raw_value",
            "row_count",
            col("usual.raw_value").alias("usual_value"),
            col("usual.row_count").alias("usual_rows"),
        )
    )


def profile_text_columns(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    expected_groups: Sequence[str],
) -> DataFrame:
    """Return the data type, non-null count and character count per column and expected group."""
    totals = df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        array(*[count(quoted(name)) for name in columns]).alias("filled"),
        array(*[F.sum(length(quoted(name))) for name in columns]).alias("chars"),
    )
    per_column = explode_rows(
        {
            "column_name": name,
            "data_type": df.schema[name].dataType.simpleString(),
            "row_count": col("row_count"),
            "filled_rows": col("filled")[index],
            "total_chars": col("chars")[index],
        }
        for index, name in enumerate(columns)
    )
    expected = constant_rows(
        df.sparkSession, [{group_col: group} for group in expected_groups]
    )
    return (
        expected.join(totals, group_col, "left").select(group_col, per_column).fillna(0)
    )


def count_cast_failures(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Count each column's non-null values that parse to null, and report the most frequent one."""
    cells = df.select(
        explode_rows(
            {
                "column_name": name,
                "filled": df[quoted(name)].isNotNull(),
                "lost": when(parse(df[quoted(name)]).isNull(), df[quoted(name)]),
            }
            for name, parse in parsers.items()
        )
    )
    counts = (
        cells.filter("filled")
        .groupBy("column_name", "lost")
        .agg(count("*").alias("rows"))
    )
    is_failure = col("lost").isNotNull()
    non_null_rows = sum_or_zero("rows")
    failed_rows = sum_or_zero(when(is_failure, col("rows")))
    most_frequent_failure = F.min(when(is_failure, struct(-col("rows"), "lost")))[
        "lost"
    ]
    return (
        _with_placeholder_rows(counts, list(parsers))
        .groupBy("column_name")
        .agg(
            non_null_rows.alias("filled_rows"),
            failed_rows.alias("lost_rows"),
            percent(failed_rows, non_null_rows).alias("lost_pct"),
            most_frequent_failure.alias("commonest_lost"),
        )
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the key values that occur in more than one row."""
    return df.groupBy(key).count().filter(col("count") > 1).select(key)


def summarize_duplicates(
    df: DataFrame, key: str, source_col: str, content_cols: Sequence[str]
) -> DataFrame:
    """Count the rows, distinct sources and distinct content versions of each duplicate key.

    Only rows with duplicate keys are compared, and digests are shuffled instead of the full text.
    """
    duplicates = materialize(find_duplicate_keys(df, key))
    # Use an inner join: Spark would push a semi join below the digest and shuffle the full text.
    digests = df.select(key, source_col, text_digest(content_cols).alias("_content"))
    return count_versions(
        lookup_join(digests, duplicates, key, "inner"), key, source_col, "_content"
    )


def count_versions(
    df: DataFrame,
    key: str,
    source_col: str,
    digest_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Count rows, sources and versions per key. Rows are weighted by ``weight_col``, if given."""
    return df.groupBy(key).agg(
        (F.sum(weight_col) if weight_col else count("*")).alias("row_count"),
        count_distinct(source_col).alias("file_count"),
        count_distinct(digest_col).alias("version_count"),
    )


def flag_agreement_aggregates(flag: Column, rule: Column) -> dict[str, Column]:
    """Return aggregates that validate a recorded flag against its rule, in both directions.

    Checking only that flagged rows satisfy the rule would miss false negatives.
    """
    return {
        "flagged_not_eligible": count_if(flag & ~rule),
        "eligible_not_flagged": count_if(~flag & rule),
        "agreeing": count_if(flag == rule),
        "undecided": count_if((flag == rule).isNull()),
    }


def compute_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each column's distribution drift between ``old_df`` and ``new_df``.

    ``distance`` is the total variation distance of the two distributions: 0 if they are equal,
    1 if they share no value, null if either table is empty.
    """
    old_total = lit(old_df.count())
    new_total = lit(new_df.count())
    cells = union_all(
        _unpivot_columns(df, columns).withColumn("is_new", lit(is_new))
        for df, is_new in [(old_df, False), (new_df, True)]
    )
    counts = cells.groupBy("column_name", "raw_value").agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    value = col("raw_value")
    old_count = col("old")
    new_count = col("new")
    missing = is_missing(value)
    frequency_diff = F.abs(
        safe_divide(old_count, old_total) - safe_divide(new_count, new_total)
    )
    return (
        _with_placeholder_rows(counts, columns)
        .groupBy("column_name")
        .agg(
            percent(sum_or_zero(when(missing, old_count)), old_total).alias(
                "old_missing_pct"
            ),
            percent(sum_or_zero(when(missing, new_count)), new_total).alias(
                "new_missing_pct"
            ),
            count(when(old_count == 0, value)).alias("added_values"),
            count(when(new_count == 0, value)).alias("absent_values"),
            (F.sum(frequency_diff) / 2).alias("distance"),
        )
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "raw_value"
    )


def _with_placeholder_rows(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls per column, so that a column with nothing to count is still reported."""
    placeholders = constant_rows(
        counts.sparkSession, [{"column_name": name} for name in columns]
    )
    return union_all([counts, placeholders])
