"""Build and publish the bronze data exploration report in three scans.

One scan computes value counts and another finds the min and max of the raw opening timestamp string.
Only the last reads every column: it computes all additive metrics and retains the few rows needed
for the detail tables. Every report table is derived from those three results.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    getbit,
    least,
    lit,
    sequence,
    sha2,
    shiftleft,
    struct,
    unhex,
    when,
)

from deskhouse.concurrency import run_concurrently
from deskhouse.domain import SOURCE_COLUMNS, STABLE_PERIOD, STANDARD_RULES, ServiceRules
from deskhouse.functions.numbers import sum_or_zero
from deskhouse.functions.rows import alias_columns
from deskhouse.functions.times import month_label
from deskhouse.operators import profiling
from deskhouse.operators.joins import lookup_join, mark_candidates
from deskhouse.plans.silver import with_typed_columns
from deskhouse.quality import exploration
from deskhouse.quality.exploration import (
    DIMENSION_CANDIDATES,
    FREQUENCY_COLUMNS,
    LAST_LOW_VOLUME_MONTH,
)
from deskhouse.storage.catalog import Layer
from deskhouse.storage.scratch import materialize

_REPLICATION_CHUNK_SIZE = 1000


def exploration_table_name(name: str) -> str:
    return f"exploration_{name}"


def publish_exploration(
    layer: Layer,
    raw_df: DataFrame,
    rules: ServiceRules = STANDARD_RULES,
    stable_from: date = STABLE_PERIOD.first,
) -> DataFrame:
    """Write the headline summary and all supporting tables, and return the summary."""

    def publish(tables: dict[str, DataFrame]) -> None:
        layer.replace_all(
            {exploration_table_name(name): df for name, df in tables.items()}
        )

    def publish_totals(metrics_df: DataFrame) -> None:
        totals_df = materialize(_totals(metrics_df))
        publish(
            {
                "headline": _build_summary(totals_df, min_max_df, duplicate_keys_df),
                **_build_aggregate_tables(totals_df, stable_from),
            }
        )

    def publish_metrics() -> None:
        metrics_df = materialize(_tallies(raw_df, duplicate_keys_df, rules))
        run_concurrently(
            spark,
            lambda: publish(_build_detail_tables(metrics_df, duplicate_keys_df)),
            lambda: publish_totals(metrics_df),
        )

    spark = layer.spark
    all_counts_df = profiling.value_counts(
        raw_df, [*FREQUENCY_COLUMNS, *DIMENSION_CANDIDATES, "numero"]
    )
    # Compute string min/max separately: in the grouped aggregation it would make Spark sort all rows.
    min_max_exprs = {"first_text": F.min("aberto"), "last_text": F.max("aberto")}
    value_counts_df, min_max_df = run_concurrently(
        spark,
        lambda: materialize(
            all_counts_df.filter("column_name != 'numero' OR row_count > 1")
        ),
        lambda: materialize(raw_df.agg(*alias_columns(min_max_exprs))),
    )
    keys_df = value_counts_df.filter("column_name = 'numero'").select(
        col("raw_value").alias("numero")
    )
    duplicate_keys_df = materialize(keys_df)
    run_concurrently(
        spark, lambda: publish(_build_value_tables(value_counts_df)), publish_metrics
    )
    return layer.read(exploration_table_name("headline"))


def _tallies(
    raw_df: DataFrame, duplicate_keys_df: DataFrame, rules: ServiceRules
) -> DataFrame:
    """Aggregate additive metrics by month, opener, violation flag and missing-column bitmask.

    Candidate rows for the detail tables are also grouped by the ``listed`` struct, so each is
    aggregated only with its exact duplicates.
    """
    raw_columns = {f"_raw_{name}": col(name) for name in SOURCE_COLUMNS}
    flagged_df = mark_candidates(
        raw_df.withColumns(raw_columns), duplicate_keys_df, "numero", "may_repeat"
    )
    checked_df = exploration.with_duration_check(with_typed_columns(flagged_df, rules))
    duration_columns = (
        "duracao_segundos",
        "duracao_recalculada",
        "diff_segundos",
        "is_mismatch",
    )
    detail_struct = struct(
        "numero",
        "source_file",
        _row_hash(raw_columns).alias("digest"),
        *duration_columns,
    )
    grouping_exprs = {
        "missing_bits": _null_bitmask(raw_columns),
        "listed": when(col("may_repeat") | col("is_mismatch"), detail_struct),
    }
    return checked_df.groupBy(
        exploration.opening_month(),
        "aberto_por",
        "kpi_violado",
        *alias_columns(grouping_exprs),
    ).agg(*alias_columns(_metric_aggregates()))


def _row_hash(columns: Collection[str]) -> Column:
    """Return a SHA-256 row hash, using invalid UTF-8 bytes as the separator and null sentinel.

    `text_digest` would make the scan's generated method too large for the JVM to compile.
    """
    separator, null_sentinel = (
        lit(marker).cast("string") for marker in (b"\xff\0\xff", b"\xfe\0\xfe")
    )
    concatenated = call_function(
        "array_join", array(*columns), separator, null_sentinel
    )
    return unhex(sha2(concatenated, 256))


def _null_bitmask(columns: Collection[str]) -> Column:
    bitmask = lit(0)
    for index, name in enumerate(columns):
        bitmask = bitmask.bitwiseOR(
            shiftleft(profiling.is_missing(col(name)).cast("int"), index)
        )
    return bitmask


def _metric_aggregates() -> dict[str, Column]:
    return {
        **exploration.volume_aggregates(),
        **exploration.kpi_rule_aggregates(),
        "produto_nulo": count_if(col("_raw_produto").isNull()),
        "mismatches": count_if("is_mismatch"),
        "suspects": count_if("duracao_suspeita"),
    }


def _totals(metrics_df: DataFrame) -> DataFrame:
    """Roll up metrics and missing-value counts by month, opener and violation flag."""
    missing_counts = [
        sum_or_zero(col("total") * getbit("missing_bits", lit(index)))
        for index in range(len(SOURCE_COLUMNS))
    ]
    grouped = metrics_df.groupBy("ano_mes", "aberto_por", "kpi_violado")
    return grouped.agg(
        *map(_sum_metric, _metric_aggregates()), array(*missing_counts).alias("missing")
    )


def _sum_metric(metric: str, name: str | None = None) -> Column:
    return sum_or_zero(metric).alias(name or metric)


def _build_summary(
    totals_df: DataFrame, min_max_df: DataFrame, duplicate_keys_df: DataFrame
) -> DataFrame:
    return totals_df.agg(
        _sum_metric("total", "total_rows"),
        *[min_max_df.select(name).scalar().alias(name) for name in min_max_df.columns],
        duplicate_keys_df.agg(count("*")).scalar().alias("duplicate_numbers"),
        _sum_metric("monitoring", "monitoring_rows"),
        _sum_metric("produto_nulo", "missing_product_rows"),
        _sum_metric("kpi", "kpi_rows"),
        _sum_metric("flagged_not_eligible"),
        _sum_metric("eligible_not_flagged"),
        _sum_metric("mismatches", "duration_mismatches"),
        _sum_metric("suspects", "suspect_durations"),
    )


def _build_aggregate_tables(
    totals_df: DataFrame, stable_from: date
) -> dict[str, DataFrame]:
    missing_counts = [
        sum_or_zero(col("missing")[index]) for index in range(len(SOURCE_COLUMNS))
    ]
    overall_df = totals_df.agg(_sum_metric("total"), array(*missing_counts))
    by_month = totals_df.groupBy("ano_mes")
    by_flag = totals_df.filter("suspects > 0").groupBy("kpi_violado")
    outlier_counts_df = by_flag.agg(_sum_metric("suspects", "row_count"))
    volumes_df = by_month.agg(*map(_sum_metric, exploration.volume_aggregates()))
    kpi_rule_df = by_month.agg(
        _sum_metric("total", "row_count"),
        *map(_sum_metric, exploration.kpi_rule_aggregates()),
    )
    return {
        "null_share": profiling.missing_rates_from_totals(overall_df, SOURCE_COLUMNS),
        "missing_products": totals_df.groupBy("aberto_por").agg(
            _sum_metric("total"), _sum_metric("produto_nulo")
        ),
        "extreme_durations": exploration.with_total_outliers(outlier_counts_df),
        "monthly_volumes": exploration.unpivot_volume_series(
            volumes_df, LAST_LOW_VOLUME_MONTH, stable_from
        ),
        "kpi_rule": kpi_rule_df.withColumn("ano_mes", month_label(col("ano_mes"))),
    }


def _build_value_tables(value_counts_df: DataFrame) -> dict[str, DataFrame]:
    frequencies_df, dimension_counts_df = (
        value_counts_df.filter(col("column_name").isin(*column_names))
        for column_names in (FREQUENCY_COLUMNS, DIMENSION_CANDIDATES)
    )
    return {
        "frequencies": profiling.with_frequency_rank(frequencies_df),
        "cardinalities": profiling.cardinalities_from_counts(
            dimension_counts_df, DIMENSION_CANDIDATES
        ),
    }


def _build_detail_tables(
    metrics_df: DataFrame, duplicate_keys_df: DataFrame
) -> dict[str, DataFrame]:
    details_df = metrics_df.filter(col("listed").isNotNull()).select(
        "listed.*", "total"
    )
    duplicates_df = lookup_join(details_df, duplicate_keys_df, "numero", "inner")
    version_counts_df = profiling.count_versions(
        duplicates_df, "numero", "source_file", "digest", "total"
    )
    return {
        "duplicate_numbers": version_counts_df,
        "duration_mismatches": exploration.select_duration_mismatches(
            _replicate_rows(details_df)
        ),
    }


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each row ``total`` times, exploding in chunks to avoid large arrays."""
    chunk_starts = sequence(lit(1), "total", lit(_REPLICATION_CHUNK_SIZE))
    copy_indices = sequence(
        "start", least(col("start") + _REPLICATION_CHUNK_SIZE - 1, "total")
    )
    return df.withColumn("start", explode(chunk_starts)).withColumn(
        "copy", explode(copy_indices)
    )
