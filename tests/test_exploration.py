"""Test the published exploration tables against manually calculated values."""

import re
from datetime import datetime

from pyspark.sql.functions import udf

from deskhouse.domain import SOURCE_COLUMNS, STANDARD_RULES
from deskhouse.quality import queries, report
from deskhouse.quality.findings import update_findings
from deskhouse.quality.report import exploration_table_name, publish_exploration
from deskhouse.storage.scratch import materialize
from tests.builders import deliveries, make_incident, settings, write_archive
from tests.comparison import assert_rows

NULL_RESOLUTION_FIELDS = {"resolvido": None, "encerrado": None, "duracao": None}
ALERT_FIELDS = {
    "aberto_por": "Monitoramento",
    "produto": None,
    "prioridade": "4-Baixa",
    **NULL_RESOLUTION_FIELDS,
}
LATER_LINEAGE = {"source_file": "april", "landed_at": datetime(2025, 5, 1)}
ROWS = [
    make_incident("INC1"),
    make_incident("INC1", duracao="500000", **LATER_LINEAGE),
    make_incident(
        "INC2", aberto="2025-09-01 00:00:00", entrou_kpi="NAO", **ALERT_FIELDS
    ),
    make_incident(
        "INC3", aberto="2024-12-31 23:59:59", categoria="nan", **ALERT_FIELDS
    ),
]


def test_builds_all_exploration_tables_in_three_scans(spark, layer):
    rows_read = spark.sparkContext.accumulator(0)
    count_read_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    publish_exploration(layer, deliveries(spark, ROWS).filter(count_read_udf()))
    assert rows_read.value == 3 * len(ROWS)

    all_null_columns = "subcategoria codigo_fechamento descricao_resumida solucao incidente_pai".split()
    null_counts = dict.fromkeys(all_null_columns, 4) | dict.fromkeys(
        ["produto", *NULL_RESOLUTION_FIELDS], 2
    )
    null_counts = dict.fromkeys(SOURCE_COLUMNS, 0) | null_counts | {"categoria": 1}
    constant_columns = (
        "subcategoria",
        "grupo_designado",
        "item_configuracao",
        "codigo_fechamento",
    )
    expected = {
        "headline": [
            (4, "2024-12-31 23:59:59", "2025-09-01 00:00:00", 1, 2, 2, 3, 1, 0, 1, 1)
        ],
        "null_share": [
            (name, count, 4, 25.0 * count) for name, count in null_counts.items()
        ],
        "frequencies": [
            ("prioridade", "3-Média", 2, 1),
            ("prioridade", "4-Baixa", 2, 2),
            ("status", "Encerrado", 4, 1),
        ],
        "missing_products": [("Manual", 2, 0), ("Monitoramento", 2, 2)],
        "cardinalities": [
            ("produto", 2),
            ("categoria", 2),
            *[(name, 1) for name in constant_columns],
        ],
        "extreme_durations": [("NAO", 1, 1)],
        "monthly_volumes": [
            ("kpi_ramp", "2024-12", 1),
            ("kpi", "2025-03", 2),
            ("total", "2025-09", 1),
            ("monitoring", "2025-09", 1),
        ],
        "kpi_rule": [
            ("2024-12", 1, 1, 0, 0, 0),
            ("2025-03", 2, 0, 0, 2, 0),
            ("2025-09", 1, 0, 0, 1, 0),
        ],
        "duplicate_numbers": [("INC1", 2, 2, 2)],
        "duration_mismatches": [("INC1", "april", 500_000, 3600, 496_400)],
    }
    for name, rows in expected.items():
        assert_rows(layer.read(exploration_table_name(name)), rows)


def test_free_text_is_read_once(spark, layer):
    rows_read = spark.sparkContext.accumulator(0)
    count_read_udf = udf(
        lambda text: rows_read.add(1) or text, "string"
    ).asNondeterministic()
    publish_exploration(
        layer, deliveries(spark, ROWS).withColumn("solucao", count_read_udf("solucao"))
    )
    assert rows_read.value == len(ROWS)


def test_all_column_scan_avoids_sort_and_fits_jit_method_limit(spark, capsys):
    raw_df = materialize(deliveries(spark, ROWS))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        report._tallies(raw_df, raw_df.select("numero"), STANDARD_RULES).explain(
            "codegen"
        )
    plan = capsys.readouterr().out
    assert "Sort [" not in plan
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


def test_reports_include_all_duplicates_and_versions(spark, layer, as_if_large):
    text_pairs = [("a:b", "c"), ("a", "b:c"), ("a", None), ("a", ""), (None, "a")]
    rows = [make_incident("INC1", duracao="1")] * 2001 + [
        make_incident(None),
        make_incident(None),
    ]
    rows += [
        make_incident("INC2", descricao_resumida=summary, solucao=solution)
        for summary, solution in text_pairs
    ]
    rows += [
        make_incident("INC3", duracao=str(-(2**63))),
        make_incident("INC4", duracao="3660"),
    ]
    publish_exploration(layer, deliveries(spark, rows))
    duplicates_df = layer.read(exploration_table_name("duplicate_numbers"))
    assert_rows(duplicates_df, [("INC1", 2001, 1, 1), ("INC2", 5, 1, 5)])
    mismatches_df = layer.read(exploration_table_name("duration_mismatches"))[
        "numero", "diff_segundos"
    ]
    assert_rows(mismatches_df, [("INC1", 3599)] * 2001 + [("INC3", None)])


def test_only_a_newer_delivery_clears_or_raises_a_finding(spark, layer):
    history = [make_incident(f"INC{number}", duracao="1") for number in (1, 2)] + [
        make_incident("INC3")
    ]
    updates = [
        make_incident("INC1", **LATER_LINEAGE),
        make_incident("INC2", source_file="old", landed_at=datetime(2025, 3, 4)),
        make_incident("INC3", entrou_kpi="NAO", **LATER_LINEAGE),
    ]
    expected = [
        ("INC1", "duration_mismatch", "cleared"),
        ("INC2", "duration_mismatch", "open"),
        ("INC3", "eligible_not_flagged", "new"),
    ]
    update_findings(layer, deliveries(spark, history))
    for _ in range(2):
        findings_df = update_findings(layer, deliveries(spark, history + updates))
        assert_rows(findings_df.select("numero", "finding", "finding_state"), expected)


def test_spelling_variants_map_to_most_frequent_spelling(spark, tmp_path):
    rows = [make_incident(produto=name) for name in ("Mail", "Mail", "MAIL ", "Web")]
    archive = write_archive(tmp_path, {"incidents": rows})
    variants_df = queries.profile_spelling_variants(spark, archive)
    assert_rows(variants_df, [("produto", "MAIL ", 1, "Mail", 2)])
