"""The five dimensions of the star schema.

Subcategory and configuration item stay in the fact table because of their high cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from deskhouse.domain import HISTORY, Period
from deskhouse.functions.rows import explode_rows
from deskhouse.functions.times import date_key
from deskhouse.operators.calendar import day_attributes, build_date_range
from deskhouse.operators.frames import union_all
from deskhouse.operators.joins import lookup_join, not_matching
from deskhouse.operators.ordering import with_row_number

DATE_TABLE = "dim_data"
PRIORITY_TABLE = "dim_prioridade"

# Dimension tables by table name.
Dimensions = Mapping[str, DataFrame]


@dataclass(frozen=True)
class MemberDimension:
    """A dimension that assigns a surrogate key to each distinct value of one silver column.

    Attributes:
        details: additional columns that form part of a member's natural key.
    """

    name: str
    column: str
    details: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_sk"


PRODUCT = MemberDimension("produto", "produto")
CATEGORY = MemberDimension("categoria", "categoria")
TEAM = MemberDimension("equipe", "grupo_designado")
MEMBER_DIMENSIONS = (PRODUCT, CATEGORY, TEAM)
# Priorities are published without a surrogate key, but are found in the same scan as the members.
_PRIORITY = MemberDimension(
    "prioridade", "prioridade_desc", ("prioridade_num", "sla_segundos")
)


def build_dimensions(
    silver: DataFrame, calendar: Period = HISTORY, existing: Dimensions | None = None
) -> Dimensions:
    """Build the five dimensions. Members of the ``existing`` dimensions keep their keys."""
    if any(dim.table in (existing or {}) for dim in MEMBER_DIMENSIONS):
        members = extend_member_dimensions(existing, silver)
        priorities = silver
    else:
        members = dict(build_member_dimensions(silver, [*MEMBER_DIMENSIONS, _PRIORITY]))
        priorities = members.pop(_PRIORITY.table)
    return {
        DATE_TABLE: build_date_dimension(silver.sparkSession, calendar),
        **members,
        PRIORITY_TABLE: build_priority_dimension(priorities),
    }


def build_date_dimension(spark: SparkSession, calendar: Period = HISTORY) -> DataFrame:
    day = col("data")
    columns = {"data_sk": date_key(day), **day_attributes(day)}
    return (
        build_date_range(spark, calendar, "data")
        .withColumns(columns)
        .drop("semana_do_ano")
    )


def build_priority_dimension(silver: DataFrame) -> DataFrame:
    """Return each priority with its SLA. A number appears once per spelling of its label."""
    return silver.select("prioridade_num", "prioridade_desc", "sla_segundos").distinct()


def build_member_dimensions(
    silver: DataFrame, specs: Sequence[MemberDimension] = MEMBER_DIMENSIONS
) -> Dimensions:
    """Build the member dimensions in one scan, with surrogate keys 1 to n in sorted order."""
    return _split_by_dimension(
        _assign_surrogate_keys(unpivot_members(silver, specs).distinct()), specs
    )


def extend_member_dimensions(dimensions: Dimensions, silver: DataFrame) -> Dimensions:
    """Append the new members in ``silver``, assigning keys after each dimension's maximum key.

    Existing keys never change, whereas a rebuild renumbers every member that sorts after a new one.
    """
    existing = union_member_dimensions(dimensions)
    new_members = not_matching(
        unpivot_members(silver).distinct(), existing, ["dimension", "member"]
    )
    max_keys = existing.groupBy("dimension").agg(F.max("member_sk").alias("last_key"))
    inserts = lookup_join(
        _assign_surrogate_keys(new_members), max_keys, "dimension"
    ).withColumn("member_sk", col("member_sk") + coalesce("last_key", lit(0)))
    return _split_by_dimension(union_all([existing, inserts]), MEMBER_DIMENSIONS)


def unpivot_members(
    silver: DataFrame,
    specs: Sequence[MemberDimension] = MEMBER_DIMENSIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and dimension, with ``dimension`` and ``member`` columns.

    The ``keep`` columns are passed through. A dimension's detail columns are null in the rows of
    other dimensions.
    """
    members = explode_rows(
        {"dimension": dim.name, "member": col(dim.column)} for dim in specs
    )
    details = {
        name: when(col("dimension") == dim.name, col(name))
        for dim in specs
        for name in dim.details
    }
    return silver.select(members, *details, *keep).withColumns(details)


def union_member_dimensions(dimensions: Dimensions) -> DataFrame:
    """Union the member dimensions into one table of ``dimension``, ``member_sk`` and ``member``."""
    return union_all(
        dimensions[dim.table].select(
            lit(dim.name).alias("dimension"),
            col(dim.key).alias("member_sk"),
            col(dim.column).alias("member"),
        )
        for dim in MEMBER_DIMENSIONS
        if dim.table in dimensions
    )


def build_config_item_keys(incidents: DataFrame) -> DataFrame:
    """Assign consecutive sorted keys to configuration items, whose count grows with the data."""
    items = incidents.groupBy("item_configuracao").agg(count("*").alias("row_count"))
    keyed = with_row_number(items, "item_sk", ["item_configuracao"])
    return keyed.select("item_sk", "item_configuracao", "row_count")


def _assign_surrogate_keys(members: DataFrame) -> DataFrame:
    order_by = members.drop("dimension").columns
    return with_row_number(members, "member_sk", order_by, within=["dimension"])


def _split_by_dimension(
    members: DataFrame, specs: Sequence[MemberDimension]
) -> Dimensions:
    return {
        dim.table: members.filter(col("dimension") == dim.name).select(
            col("member_sk").cast("int").alias(dim.key),
            col("member").alias(dim.column),
            *dim.details,
        )
        for dim in specs
    }
