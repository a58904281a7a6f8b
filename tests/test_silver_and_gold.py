"""Edge cases in the silver and gold transformations, each tested on a few rows."""

from datetime import date, timedelta

import pytest

from deskhouse.domain import HISTORY, UNCLASSIFIED, ServiceRules
from deskhouse.operators.integrity import IntegrityError
from deskhouse.plans import dimensions, facts, gold
from deskhouse.plans.silver import (
    build_calendar_table,
    split_valid_and_quarantined,
    build_silver_incidents,
)
from tests.builders import deliveries, make_incident
from tests.comparison import assert_rows, collect_records


def build_silver_df(spark, *rows):
    return build_silver_incidents(deliveries(spark, rows))


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, {"entrou_kpi_flag_calculada": True, "kpi_regra_divergente": False}),
        ({"entrou_kpi": "NAO"}, {"kpi_regra_divergente": True}),
        (
            {"entrou_kpi": None},
            {"entrou_kpi_flag_fonte": None, "kpi_regra_divergente": None},
        ),
        ({"status": None}, {"entrou_kpi_flag_calculada": None}),
        (
            {"status": None, "prioridade": "4-Baixa"},
            {"entrou_kpi_flag_calculada": False},
        ),
        (
            {"incidente_pai": "nan"},
            {"tem_incidente_pai": True, "kpi_regra_divergente": True},
        ),
        ({"prioridade": "7-Nova"}, {"sla_segundos": None, "duracao_suspeita": None}),
        ({"duracao": "432000"}, {"duracao_suspeita": False}),
        ({"duracao": "432001", "kpi_violado": "SIM"}, {"duracao_suspeita": True}),
        (
            {"produto": None, "categoria": "nan"},
            {"produto": UNCLASSIFIED, "categoria": "nan"},
        ),
    ],
)
def test_flags_and_defaults(spark, changes, expected):
    assert collect_records(
        build_silver_df(spark, make_incident(**changes)).select(*expected)
    ) == [expected]


def test_custom_service_rules_change_flags(spark):
    rules = ServiceRules(sla_hours={3: 1}, kpi_priorities=(1,), suspect_factor=2)
    silver_df = build_silver_incidents(
        deliveries(spark, [make_incident(duracao="7201")]), rules
    )
    flags_df = silver_df.select(
        "sla_segundos", "entrou_kpi_flag_calculada", "duracao_suspeita"
    )
    assert_rows(flags_df, [(3600, False, True)])


def test_calendar_and_date_dimension_match_python_datetime(spark):
    weekday_names = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]

    def get_date_parts(day: date) -> tuple:
        weekday_parts = (
            day.isoweekday() % 7 + 1,
            weekday_names[day.weekday()],
            day.weekday() >= 5,
        )
        return day.year, day.month, day.day, (day.month + 2) // 3, *weekday_parts

    days = [HISTORY.first + timedelta(days=offset) for offset in range(1095)]
    assert_rows(
        build_calendar_table(spark),
        [(day, *get_date_parts(day), day.isocalendar().week) for day in days],
    )
    expected_dimension_rows = [
        (day, int(f"{day:%Y%m%d}"), *get_date_parts(day)) for day in days
    ]
    assert_rows(dimensions.build_date_dimension(spark), expected_dimension_rows)


def test_null_team_has_surrogate_key_but_fact_foreign_key_is_null(spark):
    silver_df = build_silver_df(
        spark, make_incident("INC1"), make_incident("INC2", grupo_designado=None)
    )
    dimension_dfs = dimensions.build_member_dimensions(silver_df)
    assert_rows(dimension_dfs[dimensions.TEAM.table], [(1, None), (2, "Desk")])
    fact_df = facts.build_incident_fact(silver_df, dimension_dfs)
    assert_rows(
        fact_df.select("numero_incidente", "equipe_sk"), [("INC1", 2), ("INC2", None)]
    )


def test_priority_dimension_lists_all_variants_without_consuming_surrogate_keys(
    spark, as_if_large
):
    # The malformed priorities are synthetic test data.
    priority_variants = [
        "3-Média",
        "3-Média",
        "3-media",
        "2-Média",
        "7",
        "Alta",
        "",
        None,
    ]
    silver_df = build_silver_df(
        spark, *[make_incident(prioridade=priority) for priority in priority_variants]
    )
    dimension_dfs = dimensions.build_dimensions(silver_df)
    rows_with_sla = [(3, "Média", 43200), (3, "media", 43200), (2, "Média", 14400)]
    rows_without_sla = [(7, "", None), (None, "", None), (None, None, None)]
    assert_rows(
        dimension_dfs[dimensions.PRIORITY_TABLE], rows_with_sla + rows_without_sla
    )
    assert_rows(dimension_dfs[dimensions.PRODUCT.table], [(1, "Mail")])


def test_valid_rows_have_no_orphaned_foreign_keys(spark):
    invalid_overrides = [
        {"aberto": "NaT"},
        {"aberto": "2022-01-01 00:00:00"},
        {"grupo_designado": None},
    ]
    rows = [
        make_incident(),
        make_incident(prioridade="Alta"),
        *[make_incident(**fields) for fields in invalid_overrides],
    ]
    valid_df, _ = split_valid_and_quarantined(deliveries(spark, rows))
    silver_df = build_silver_incidents(valid_df)
    dimension_dfs = dimensions.build_dimensions(silver_df)
    checks_df = gold.check_star_schema(
        facts.build_incident_fact(silver_df, dimension_dfs), dimension_dfs
    )
    assert_rows(checks_df.select("fact_rows", "passed"), [(1, True)] * 5)


def test_rebuild_optionally_preserves_keys_and_drops_daily_fact_on_integrity_error(
    spark, layer
):
    new_incident = make_incident("INC2", produto="Backup")
    gold.build_gold(layer, build_silver_df(spark, make_incident()))
    gold.build_gold(layer, build_silver_df(spark, new_incident), stable_keys=True)
    assert_rows(layer.read(dimensions.PRODUCT.table), [(1, "Mail"), (2, "Backup")])
    assert_rows(layer.read(gold.DAILY_FACT_TABLE), [(20250303, 2, 1, 3, 1, 0, 3600.0)])

    with pytest.raises(IntegrityError, match="1 on data_sk"):
        gold.build_gold(
            layer, build_silver_df(spark, new_incident, make_incident(aberto=None))
        )
    assert_rows(layer.read(dimensions.PRODUCT.table), [(1, "Backup"), (2, "Mail")])
    assert not layer.has(gold.DAILY_FACT_TABLE)
