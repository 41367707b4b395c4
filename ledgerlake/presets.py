"""Declarative business rules for Brazilian listed-company filings.

Operators take these values as default arguments, so the company selection, accounting
identities and tolerances can be overridden without changing operator code.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from ledgerlake.dictionaries import (
    BALANCE_SHEET_LABELS,
    CASH_FLOW_LABELS,
    INCOME_LABELS,
)

# Published datasets: annual statements, quarterly statements, the yearly disclosure form and the
# company registry. The first three come as one ZIP per year, the registry as one CSV snapshot.
ANNUAL_DATASET = "dfp"
QUARTERLY_DATASET = "itr"
REGISTRY_DATASET = "cad"
DATASETS = (ANNUAL_DATASET, QUARTERLY_DATASET, "fre", REGISTRY_DATASET)
FIRST_YEAR = 2010

# Raw input tables for curation.
RAW_LAYER = "layer_01_bronze"
REGISTRY_TABLE = "cad_cia_aberta"
ANNUAL_TABLES = (
    "dfp_cia_aberta_bpa_con",
    "dfp_cia_aberta_bpp_con",
    "dfp_cia_aberta_dre_con",
    "dfp_cia_aberta_dra_con",
    "dfp_cia_aberta_dmpl_con",
    "dfp_cia_aberta_dfc_mi_con",
    "dfp_cia_aberta_dva_con",
)
BALANCE_TABLES = ANNUAL_TABLES[:2]

# Curated tables other than the three statements.
CURATED_LAYER = "layer_02_silver"
COMPANIES_TABLE = "n0_empresas_selecionadas"
CONSOLIDATED_TABLE = "n0_dfp_cia_aberta"
QUARTERLY_TABLE = "n0_itr_cia_aberta"
FIGURES_TABLE = "n2_company_figures"
HISTORY_TABLE = "n2_account_history"

# Prefix of the log message that marks an archive as fully loaded.
FINISHED_MESSAGE = "Processamento do arquivo finalizado"

# Each filing reports the current fiscal year and the prior year as a comparative.
CURRENT_EXERCISE = "ÚLTIMO"
PRIOR_EXERCISE = "PENÚLTIMO"

# Changes in equity repeat each account per equity column; this ILIKE pattern finds the grand total.
EQUITY_TABLES = ("dfp_cia_aberta_dmpl_con", "itr_cia_aberta_dmpl_con")
EQUITY_TOTAL_PATTERN = "Patrim%nio%L%quido%Consolidado"

# Substring of the upper-cased currency unit -> multiplier. Per-share accounts are never scaled.
SCALE_FACTORS = {"MIL": 1000}
PER_SHARE_PREFIX = "3.99"

# Substring of the upper-cased statement title -> statement type. The first match wins.
TITLE_PHRASES = {
    "BALANÇO PATRIMONIAL": "BP",
    "MUTAÇÕES DO PATRIMÔNIO": "DMPL",
    "RESULTADO ABRANGENTE": "DRA",
    "VALOR ADICIONADO": "DVA",
    "FLUXO DE CAIXA": "DFC",
    "DEMONSTRAÇÃO DO RESULTADO": "DRE",
}
UNKNOWN_STATEMENT = "VALIDAR"
UNCURATED_STATEMENTS = ("DRA", "DMPL", "DVA")

# Fast path for the titles found on nearly all lines. Affects only classification performance.
USUAL_TITLES = (
    "DF Consolidado - Balanço Patrimonial Ativo",
    "DF Consolidado - Balanço Patrimonial Passivo",
    "DF Consolidado - Demonstração do Resultado",
    "DF Consolidado - Demonstração de Resultado Abrangente",
    "DF Consolidado - Demonstração das Mutações do Patrimônio Líquido",
    "DF Consolidado - Demonstração do Fluxo de Caixa (Método Indireto)",
    "DF Consolidado - Demonstração de Valor Adicionado",
)

# Status values for the accounting identity checks.
BALANCED = "BALANCEADO"
UNBALANCED = "DESEQUILIBRADO"
CONSISTENT = "CONSISTENTE"
INCONSISTENT = "INCONSISTENTE"
NO_DATA = "SEM_DADOS"
NOT_APPLICABLE = "NAO_APLICAVEL"


@dataclass(frozen=True)
class RegistryRule:
    """A predicate on one registry column: equality (``equals``) or NOT LIKE (``unlike``)."""

    column: str
    reason: str
    equals: str | None = None
    unlike: str | None = None

    def __post_init__(self) -> None:
        if (self.equals is None) == (self.unlike is None):
            raise ValueError("A rule takes exactly one of 'equals' and 'unlike'.")

    def __str__(self) -> str:
        if self.equals is not None:
            return f"{self.column} = '{self.equals}'"
        return f"{self.column} NOT LIKE '{self.unlike}'"


# Company selection rules, in the order they appear in the funnel report.
LISTING_RULES = (
    RegistryRule(
        "sit", equals="ATIVO", reason="The registration is cancelled or suspended"
    ),
    RegistryRule(
        "tp_merc", equals="BOLSA", reason="The company is not traded on the exchange"
    ),
    RegistryRule(
        "sit_emissor", equals="FASE OPERACIONAL", reason="The issuer is not operating"
    ),
)
SECTOR_RULES = (
    RegistryRule(
        "setor_ativ",
        unlike="%Emp. Adm. Part%",
        reason="Holdings report their investees' income",
    ),
    RegistryRule(
        "setor_ativ", unlike="%Banc%", reason="Banks use their own chart of accounts"
    ),
    RegistryRule(
        "setor_ativ",
        unlike="%Segurad%",
        reason="Insurers report premiums and claims, not sales",
    ),
    RegistryRule(
        "setor_ativ",
        unlike="%Financeira%",
        reason="Lenders hold loans, not operating assets",
    ),
    RegistryRule(
        "setor_ativ",
        unlike="%Securitiz%",
        reason="Securitisers only pass receivables through",
    ),
)
REAL_ESTATE_RULE = RegistryRule(
    "setor_ativ", unlike="%Adm.%Imóv%", reason="The company manages property"
)
UNIVERSE_RULES = (*LISTING_RULES, *SECTOR_RULES)
ELIGIBILITY_RULES = (*UNIVERSE_RULES, REAL_ESTATE_RULE)


@dataclass(frozen=True)
class IdentityTerm:
    """A signed term of an accounting identity: the account ``code`` or its direct children.

    A filing that is missing a ``required`` term can't be checked. Missing optional terms count as 0.
    """

    name: str
    code: str
    sign: int = 1
    children: bool = False
    required: bool = True


@dataclass(frozen=True)
class AccountingIdentity:
    """Terms whose signed sum must stay below ``tolerance``, with the pass and fail statuses."""

    terms: tuple[IdentityTerm, ...]
    holds: str = CONSISTENT
    breaks: str = INCONSISTENT
    tolerance: int = 2


@dataclass(frozen=True)
class StatementConfig:
    """Curation settings specific to one statement type."""

    kind: str
    table: str
    labels: Mapping[str, str]
    identity: AccountingIdentity
    repairs_parents: bool = False
    keeps_reported_marker: bool = True


BALANCE_SHEET = StatementConfig(
    kind="BP",
    table="n1_bp",
    labels=BALANCE_SHEET_LABELS,
    identity=AccountingIdentity(
        terms=(
            IdentityTerm("ativo", "1", children=True),
            IdentityTerm("passivo", "2", sign=-1, children=True),
        ),
        holds=BALANCED,
        breaks=UNBALANCED,
    ),
    repairs_parents=True,
    keeps_reported_marker=False,
)
INCOME_STATEMENT = StatementConfig(
    kind="DRE",
    table="n1_dre",
    labels=INCOME_LABELS,
    identity=AccountingIdentity(
        terms=(
            IdentityTerm("receita", "3.01"),
            IdentityTerm("custo", "3.02"),
            IdentityTerm("lucro_bruto", "3.03", sign=-1),
        )
    ),
)
CASH_FLOW = StatementConfig(
    kind="DFC",
    table="n1_dfc",
    labels=CASH_FLOW_LABELS,
    identity=AccountingIdentity(
        terms=(
            IdentityTerm("fco", "6.01"),
            IdentityTerm("fci", "6.02"),
            IdentityTerm("fcf", "6.03"),
            IdentityTerm("variacao", "6.05", sign=-1),
        )
    ),
)
STATEMENTS = (BALANCE_SHEET, INCOME_STATEMENT, CASH_FLOW)


class VersionOrder(StrEnum):
    """Sort order for filing versions. Text order is lexicographic, so 9 ranks above 10."""

    NUMERIC = "numeric"
    TEXT = "text"


class ParentRepair(StrEnum):
    """Whether an incorrect parent total is replaced in the affected filing or in all filings."""

    PER_FILING = "per_filing"
    TABLE_WIDE = "table_wide"


class LabelScope(StrEnum):
    """Whether hierarchy level labels are looked up across all companies or within each filing."""

    GLOBAL = "global"
    FILING = "filing"


@dataclass(frozen=True)
class CurationOptions:
    """Options that control the curated output.

    Without ``dedupe_registry``, a company's lines fan out to one copy per registry row. With
    ``strict``, a malformed date or amount fails consolidation instead of only being quarantined.
    """

    version_order: VersionOrder = VersionOrder.NUMERIC
    parent_repair: ParentRepair = ParentRepair.PER_FILING
    label_scope: LabelScope = LabelScope.GLOBAL
    dedupe_registry: bool = True
    strict: bool = False


DEFAULT_OPTIONS = CurationOptions()

# For reconciling with tables that were built under the older, lossy rules.
LEGACY_OPTIONS = CurationOptions(
    version_order=VersionOrder.TEXT,
    parent_repair=ParentRepair.TABLE_WIDE,
    dedupe_registry=False,
)
