"""Column names, domain constants and business rules for service desk extracts."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column

# Extract columns: normalized name -> source header in the ticketing system.
REQUIRED_HEADERS = {
    "numero": "Número",
    "prioridade": "Prioridade",
    "produto": "Produto",
    "categoria": "Categoria",
    "subcategoria": "Subcategoria",
    "grupo_designado": "Grupo designado",
    "item_configuracao": "Item de configuração",
    "aberto": "Aberto",
    "resolvido": "Resolvido",
    "encerrado": "Encerrado",
    "duracao": "Duração",
    "codigo_fechamento": "Código de fechamento",
    "descricao_resumida": "Descrição resumida",
    "solucao": "Solução",
    "aberto_por": "Aberto por",
    "incidente_pai": "Incidente Pai",
    "status": "Status",
    "entrou_kpi": "Entrou para KPI?",
    "kpi_violado": "KPI Violado?",
}
OPTIONAL_HEADERS = {"canal": "Canal"}
KNOWN_HEADERS = REQUIRED_HEADERS | OPTIONAL_HEADERS
SOURCE_COLUMNS = tuple(REQUIRED_HEADERS)

# Every row records its landing time and source file. When an incident is delivered more than once,
# deduplication keeps the record that sorts last by these columns.
DELIVERY_ORDER = ("landed_at", "source_file")

# Values with a business meaning, spelled as in the extracts.
YES = "SIM"
NO = "NAO"
OPENED_BY_MONITORING = "Monitoramento"
STATUS_NO_INTERVENTION = "Sem Intervenção"

# Placeholder for a missing product or category in silver and downstream layers.
UNCLASSIFIED = "NAO_CLASSIFICADO"

# Maximum gap between incidents on the same configuration item to treat them as a single fault.
BURST_GAP_SECONDS = 1800


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"a period cannot end on {self.last}, before {self.first}")

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def contains(self, date_col: Column) -> Column:
        return date_col.between(self.first, self.last)


@dataclass(frozen=True)
class ServiceRules:
    """The service desk's SLA and KPI rules.

    Attributes:
        sla_hours: SLA limit in hours for each priority.
        kpi_priorities: priorities eligible for the KPI.
        suspect_factor: a duration above this multiple of the SLA likely means a forgotten ticket.
    """

    sla_hours: Mapping[int, int] = field(
        default_factory=lambda: {1: 4, 2: 4, 3: 12, 4: 24, 5: 96}, hash=False
    )
    kpi_priorities: tuple[int, ...] = (1, 2, 3)
    suspect_factor: int = 10


STANDARD_RULES = ServiceRules()

# The default calendar range, and the subrange after the ticketing system was fully adopted.
HISTORY = Period(date(2023, 1, 2), date(2025, 12, 31))
STABLE_PERIOD = Period(date(2025, 1, 1), HISTORY.last)
# The calendar range including the first month of incremental extracts.
EXTENDED_HISTORY = Period(HISTORY.first, date(2026, 1, 31))
