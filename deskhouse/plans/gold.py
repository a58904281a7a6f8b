"""Gold layer: publish the star schema, checking referential integrity before the daily fact."""

from pyspark.sql import DataFrame

from deskhouse.domain import HISTORY, Period
from deskhouse.operators.integrity import check_foreign_keys, require_integrity
from deskhouse.plans.dimensions import (
    DATE_TABLE,
    MEMBER_DIMENSIONS,
    PRIORITY_TABLE,
    PRODUCT,
    Dimensions,
    build_dimensions,
)
from deskhouse.plans.facts import daily_fact, build_incident_fact
from deskhouse.storage.catalog import Layer

FACT_TABLE = "fato_incidentes"
DAILY_FACT_TABLE = "fato_incidentes_diario"

# Foreign key of the incident fact -> the dimension table it references.
FOREIGN_KEYS = {
    "data_sk": DATE_TABLE,
    **{dim.key: dim.table for dim in MEMBER_DIMENSIONS},
    "prioridade_num": PRIORITY_TABLE,
}
# Dashboards slice by date and product, so they would silently omit rows orphaned on these keys.
BLOCKING_KEYS = ("data_sk", PRODUCT.key)
GOLD_TABLES = (*FOREIGN_KEYS.values(), FACT_TABLE, DAILY_FACT_TABLE)


def check_star_schema(
    fact: DataFrame, dimensions: Dimensions, blocking: tuple[str, ...] = BLOCKING_KEYS
) -> DataFrame:
    """Report the orphans on each of the fact's five foreign keys, for `require_integrity`."""
    targets = {key: dimensions[table] for key, table in FOREIGN_KEYS.items()}
    return check_foreign_keys(fact, targets, blocking)


def read_dimensions(layer: Layer) -> Dimensions:
    """Read the dimension tables that exist in the layer."""
    return {
        table: layer.read(table) for table in FOREIGN_KEYS.values() if layer.has(table)
    }


def build_gold(
    layer: Layer,
    silver: DataFrame,
    calendar: Period = HISTORY,
    stable_keys: bool = False,
    totals: DataFrame | None = None,
) -> None:
    """Overwrite the dimensions, the incident fact and, if integrity checks pass, the daily fact.

    Args:
        stable_keys: extend the stored member dimensions instead of reassigning their keys.
        totals: precomputed `aggregate_daily_totals` of ``silver``, if available.

    Raises:
        IntegrityError: the stored fact has orphans on a blocking key. No daily fact remains.
    """
    dimensions = build_dimensions(
        silver, calendar, read_dimensions(layer) if stable_keys else None
    )
    # Surrogate keys may change, which would leave the old daily fact referencing the wrong members.
    layer.withdraw(DAILY_FACT_TABLE)
    stored_dims = layer.replace_all(dimensions)
    fact = layer.replace(
        FACT_TABLE, build_incident_fact(silver, stored_dims), day="data_sk"
    )
    require_integrity(check_star_schema(fact, stored_dims))
    layer.replace(DAILY_FACT_TABLE, daily_fact(silver, stored_dims, totals))
