"""Accounting audits on curated statements, and the review lists derived from them.

Statuses are computed from exact sums; amounts are rounded to cents only for the output.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    when,
)

from ledgerlake.frames import join_lookup, filter_by_keys, union_by_name
from ledgerlake.functions.amounts import (
    difference,
    abs_difference,
    null_to_zero,
    percent,
    round_to_cents,
    narrow_precision,
)
from ledgerlake.operators.hierarchy import parent_child_pairs
from ledgerlake.operators.ranking import asc_nulls_last, sum_over_group, with_row_number
from ledgerlake.schemas import (
    AMOUNT,
    CODE,
    COMPANY,
    COMPANY_NAME,
    DATE,
    LABEL,
    NAMED_PERIOD_KEY,
    PERIOD_KEY,
    REBUILT,
)

# Standard account codes that the audits compare.
TOTAL_ASSETS = "1"
TOTAL_LIABILITIES = "2"
CASH = "1.01.01"
SHORT_TERM_INVESTMENTS = "1.01.02"
CASH_FLOWS = ("6.01", "6.02", "6.03", "6.04")
CASH_CHANGE = "6.05"
OPENING_CASH = "6.05.01"
CLOSING_CASH = "6.05.02"
MAIN_CASH_FLOW_CODES = (*CASH_FLOWS, CASH_CHANGE, OPENING_CASH, CLOSING_CASH)

# Statuses of the balance, cascade and cash-flow audits.
OK = "OK"
OUT_OF_BALANCE = "DESBALANCEADO"
ALL_ZERO = "ZERADO"
EXCHANGE_EFFECT = "Efeito Cambial (6.04 implícito)"
DIVERGES = "DIVERGE"

# Cash reconciliation diagnoses, in evaluation order.
NO_BALANCE_SHEET = "SEM BP"
CASH_MATCHES = "Idêntico a 1.01.01"
CASH_EQUIVALENTS = "CPC 03 válido (CDB/LFT em 1.01.02)"
RESTRICTED_CASH = "Caixa restrito no BP"
HELD_FOR_SALE = "CPC 31/IFRS 5 (grupos a venda)"
REBUILT_ABOVE_CEILING = "DFC supera teto — dado RECONSTRUÍDO"
UNEXPLAINED = "Verificar"

# Statuses that reject a table, and informational ones that only explain a difference.
FAILURES = (OUT_OF_BALANCE, DIVERGES, REBUILT_ABOVE_CEILING)
CASH_EXPLANATIONS = (CASH_EQUIVALENTS, HELD_FOR_SALE, RESTRICTED_CASH)

# Coverage statuses, indicating which statements contain a period.
ONLY_BALANCE_SHEET = "Só no BP (sem DRE)"
ONLY_INCOME = "Só na DRE (sem BP)"
IN_BOTH = "Presentes em ambos"


def sum_accounts(*codes: str) -> Column:
    """Return an aggregate that sums the amounts for ``codes``, or null if there are none."""
    return F.sum(when(col(CODE).isin(*codes), col(AMOUNT)))


def audit_root_balance(
    balance: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Compare total assets with total liabilities and equity. A missing root counts as 0."""
    totals = balance.groupBy(*NAMED_PERIOD_KEY).agg(
        null_to_zero(sum_accounts(TOTAL_ASSETS)).alias("assets"),
        null_to_zero(sum_accounts(TOTAL_LIABILITIES)).alias("liabilities"),
    )
    imbalance = difference(col("assets"), col("liabilities"))
    return totals.select(
        *NAMED_PERIOD_KEY,
        round_to_cents(col("assets")).alias("total_ativo"),
        round_to_cents(col("liabilities")).alias("total_passivo"),
        round_to_cents(imbalance).alias("diferenca"),
        when(F.abs(imbalance) <= tolerance, OK)
        .otherwise(OUT_OF_BALANCE)
        .alias("status_equacao"),
    )


def audit_cascade(income: DataFrame, tolerance: int = 1000) -> DataFrame:
    """Validate each row of ``parent_child_pairs``; a pair with a null amount is out of balance."""
    within_tolerance = abs_difference(col("vl_pai"), col("soma_filhos")) <= tolerance
    status = when(within_tolerance, OK).otherwise(OUT_OF_BALANCE)
    return parent_child_pairs(income).withColumn("status_par", status)


def summarize_vertical_integrity(income: DataFrame, tolerance: int = 1000) -> DataFrame:
    """Count the parent accounts that do and don't match the sum of their children."""
    keys = ["status_par", "pai_reconstruido"]
    pairs = audit_cascade(income, tolerance)
    return pairs.groupBy(keys).agg(count("*").alias("qtd")).orderBy(keys)


def audit_cashflow_identity(
    cash_flow: DataFrame, tolerance: int = 1, exchange_percent: int = 1
) -> DataFrame:
    """Compare the sum of the four cash flows with the reported change in cash.

    Filers often omit a small exchange-rate effect from its own line, so a difference of up to
    ``exchange_percent`` of the change is accepted, unless curation rebuilt one of the amounts.
    """
    totals = (
        cash_flow.filter(col(CODE).isin(*CASH_FLOWS, CASH_CHANGE))
        .groupBy(*NAMED_PERIOD_KEY)
        .agg(
            null_to_zero(sum_accounts(*CASH_FLOWS)).alias("flows"),
            null_to_zero(sum_accounts(CASH_CHANGE)).alias("change"),
            bool_or(REBUILT).alias("reconstruido"),
        )
    )
    flows, change = col("flows"), col("change")
    abs_diff = narrow_precision(abs_difference(flows, change))
    within_exchange_tolerance = (
        abs_diff * 100 <= narrow_precision(F.abs(change)) * exchange_percent
    )
    status = (
        when((flows == 0) & (change == 0), ALL_ZERO)
        .when(abs_diff <= tolerance, OK)
        .when(~col("reconstruido") & within_exchange_tolerance, EXCHANGE_EFFECT)
        .otherwise(DIVERGES)
    )
    return totals.select(
        *NAMED_PERIOD_KEY,
        round_to_cents(flows).alias("soma_fluxos"),
        round_to_cents(change).alias("variacao_caixa"),
        round_to_cents(difference(flows, change)).alias("diferenca"),
        "reconstruido",
        status.alias("status_identidade"),
    )


def reconcile_cash(
    cash_flow: DataFrame, balance: DataFrame, tolerance: int = 1000
) -> DataFrame:
    """Classify the difference between closing cash and the cash on the balance sheet.

    Closing cash may exclude restricted cash and may include short-term investments, so its ceiling
    is cash plus those investments. An amount above the ceiling is attributed to businesses held
    for sale if it is as reported, and to a curation error if it was rebuilt.
    """
    closing_cash = (
        cash_flow.filter(col(CODE) == CLOSING_CASH)
        .groupBy(*NAMED_PERIOD_KEY)
        .agg(F.sum(AMOUNT).alias("closing"), bool_or(REBUILT).alias("dfc_reconstruido"))
    )
    zero_if_invested = F.max(when(col(CODE) == SHORT_TERM_INVESTMENTS, 0))
    liquid_assets = (
        balance.filter(col(CODE).isin(CASH, SHORT_TERM_INVESTMENTS))
        .groupBy(*PERIOD_KEY)
        .agg(
            narrow_precision(coalesce(sum_accounts(CASH), zero_if_invested)).alias(
                "cash"
            ),
            narrow_precision(sum_accounts(SHORT_TERM_INVESTMENTS)).alias("investments"),
        )
    )
    closing = col("closing")
    cash = col("cash")
    is_rebuilt = col("dfc_reconstruido")
    investments = null_to_zero(col("investments"))
    ceiling = cash + investments
    above_ceiling = closing > ceiling + tolerance
    diagnosis = (
        when(cash.isNull(), NO_BALANCE_SHEET)
        .when(abs_difference(closing, cash) <= tolerance, CASH_MATCHES)
        .when((closing > cash) & ~above_ceiling, CASH_EQUIVALENTS)
        .when(closing < cash - tolerance, RESTRICTED_CASH)
        .when(above_ceiling & ~is_rebuilt, HELD_FOR_SALE)
        .when(above_ceiling & is_rebuilt, REBUILT_ABOVE_CEILING)
        .otherwise(UNEXPLAINED)
    )
    # Force a sort-merge join, not a broadcast: both sides hold every period, even in small files.
    return join_lookup(closing_cash, liquid_assets.hint("merge"), PERIOD_KEY).select(
        *NAMED_PERIOD_KEY,
        round_to_cents(closing).alias("dfc_6_05_02"),
        round_to_cents(cash).alias("bp_1_01_01"),
        round_to_cents(investments).alias("bp_1_01_02"),
        round_to_cents(ceiling).alias("bp_teto_cpc03"),
        is_rebuilt,
        diagnosis.alias("diagnostico"),
    )


def period_coverage(balance: DataFrame, income: DataFrame) -> DataFrame:
    """Return every period in either statement, with its coverage status in ``situacao``."""
    tagged_periods = union_by_name(
        lines.select(*PERIOD_KEY, lit(is_balance).alias("is_balance"))
        for lines, is_balance in ((balance, True), (income, False))
    )
    status = (
        when(bool_and("is_balance"), ONLY_BALANCE_SHEET)
        .when(bool_or("is_balance"), IN_BOTH)
        .otherwise(ONLY_INCOME)
    )
    return tagged_periods.groupBy(*PERIOD_KEY).agg(status.alias("situacao"))


def summarize_period_coverage(balance: DataFrame, income: DataFrame) -> DataFrame:
    """Count the periods for each of the three coverage statuses, including zero counts."""
    statuses = [ONLY_BALANCE_SHEET, ONLY_INCOME, IN_BOTH]
    counts = array([count_if(col("situacao") == status) for status in statuses])
    counts_by_status = period_coverage(balance, income).agg(
        map_from_arrays(lit(statuses), counts).alias("tally")
    )
    return counts_by_status.select(explode("tally").alias("situacao", "qtd_pares"))


def count_audit_statuses(statuses_by_audit: Mapping[str, DataFrame]) -> DataFrame:
    """Compute status counts and percentages, given a single-column DataFrame per audit name."""
    statuses = union_by_name(
        status_df.toDF("verdict").withColumn("audit", lit(audit_name))
        for audit_name, status_df in statuses_by_audit.items()
    )
    counts = statuses.groupBy("audit", "verdict").agg(count("*").alias("n"))
    return counts.withColumn("pct", percent(col("n"), sum_over_group("n", "audit")))


def count_all_audit_statuses(
    root_audit: DataFrame,
    cascade: DataFrame,
    cash_audit: DataFrame,
    reconciliation: DataFrame,
) -> DataFrame:
    """Apply ``count_audit_statuses`` to the four accounting audits."""
    return count_audit_statuses(
        {
            "root_balance_audit": root_audit.select("status_equacao"),
            "vertical_integrity": cascade.select("status_par"),
            "cashflow_identity": cash_audit.select("status_identidade"),
            "cash_reconciliation": reconciliation.select("diagnostico"),
        }
    )


def audit_findings(
    root_audit: DataFrame, cash_audit: DataFrame, reconciliation: DataFrame
) -> DataFrame:
    """Return each period's failures and explained differences, with severity and signed gap."""

    def to_findings(
        audit: DataFrame, audit_name: str, status_col: str, gap: Column
    ) -> DataFrame:
        columns = {"audit": lit(audit_name), "verdict": col(status_col), "gap": gap}
        return audit.withColumns(columns).select(*NAMED_PERIOD_KEY, *columns)

    cash_gap = round_to_cents(difference(col("dfc_6_05_02"), col("bp_1_01_01")))
    audit_results = union_by_name(
        [
            to_findings(
                root_audit, "root_balance_audit", "status_equacao", col("diferenca")
            ),
            to_findings(
                cash_audit, "cashflow_identity", "status_identidade", col("diferenca")
            ),
            to_findings(reconciliation, "cash_reconciliation", "diagnostico", cash_gap),
        ]
    )
    status = col("verdict")
    severity = (
        when(status.isin(*FAILURES), "failure").otherwise("info").alias("severity")
    )
    findings = audit_results.filter(
        status.isin(*FAILURES, EXCHANGE_EFFECT, *CASH_EXPLANATIONS)
    )
    return findings.select("audit", *NAMED_PERIOD_KEY, "verdict", severity, "gap")


def worst_gaps(
    root_audit: DataFrame, cash_audit: DataFrame, limit: int = 20
) -> DataFrame:
    """Rank the top ``limit`` balance sheet mismatches and all cash-flow ones by absolute gap."""
    order_by = [F.abs("diferenca").desc(), *asc_nulls_last(*PERIOD_KEY, COMPANY_NAME)]
    columns = [*NAMED_PERIOD_KEY, "diferenca"]
    unbalanced = root_audit.filter(col("status_equacao") == OUT_OF_BALANCE).select(
        lit("bp_unbalanced").alias("list_name"), *columns
    )
    status = col("status_identidade")
    cash_gaps = cash_audit.filter(status.isin(DIVERGES, EXCHANGE_EFFECT)).select(
        when(status == DIVERGES, "dfc_diverge")
        .otherwise("dfc_exchange")
        .alias("list_name"),
        *columns,
    )
    discrepancies = union_by_name(
        [unbalanced.orderBy(order_by).limit(limit), cash_gaps]
    )
    return with_row_number(discrepancies, "list_name", order_by).select(
        "list_name", "place", *columns
    )


def triage_reconciliation(reconciliation: DataFrame, limit: int = 10) -> DataFrame:
    """Return all curation errors (priority 0) and the ``limit`` largest held-for-sale cases (1)."""
    columns = [*NAMED_PERIOD_KEY, "dfc_6_05_02", "bp_1_01_01", "bp_teto_cpc03", "gap"]
    diagnosis = col("diagnostico")
    priority = when(diagnosis == REBUILT_ABOVE_CEILING, 0).when(
        diagnosis == HELD_FOR_SALE, 1
    )
    gap = round_to_cents(abs_difference(col("dfc_6_05_02"), col("bp_1_01_01")))
    cases = reconciliation.withColumns({"priority": priority, "gap": gap})
    ranked = with_row_number(
        cases.filter(priority.isNotNull()).select("priority", *columns),
        "priority",
        [desc("gap"), *asc_nulls_last(*PERIOD_KEY, COMPANY_NAME)],
    )
    top_cases = ranked.filter((col("priority") == 0) | (col("place") <= limit))
    return top_cases.select("priority", "place", *columns)


def lookup_filing_accounts(
    lines: DataFrame,
    company: str,
    date: str,
    codes: Sequence[str] = MAIN_CASH_FLOW_CODES,
) -> DataFrame:
    """Look up accounts for one company and date. All three filters are pushed down to Parquet."""
    return _select_account_details(
        lines.filter((col(COMPANY) == company) & (col(DATE) == date)), codes
    )


def lookup_period_accounts(
    lines: DataFrame, periods: DataFrame, codes: Sequence[str] = MAIN_CASH_FLOW_CODES
) -> DataFrame:
    """Like ``lookup_filing_accounts``, but for every company and date in ``periods``."""
    return _select_account_details(filter_by_keys(lines, periods, PERIOD_KEY), codes)


def _select_account_details(lines: DataFrame, codes: Sequence[str]) -> DataFrame:
    return (
        lines.filter(col(CODE).isin(*codes))
        .select(
            *PERIOD_KEY,
            CODE,
            LABEL,
            round_to_cents(col(AMOUNT)).alias("valor"),
            REBUILT,
        )
        .orderBy(*PERIOD_KEY, CODE)
    )
