"""Select the latest filing versions and track changes across restatements.

A company restates a period by filing it again under a higher version. Versions are compared
within one source table, because the tables of a filing are published and loaded separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lag,
    lead,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from ledgerlake.frames import with_join_hint, join_lookup, filter_by_keys
from ledgerlake.functions.amounts import difference
from ledgerlake.presets import VersionOrder
from ledgerlake.schemas import (
    AMOUNT,
    CODE,
    COMPANY,
    DATE,
    LOADED_AT,
    PERIOD_KEY,
    SOURCE_TABLE,
    SOURCE_FILING_KEY,
    SOURCE_PERIOD_KEY,
    VERSION,
    YEAR,
)
from ledgerlake.sources.scratch import materialize


def cast_version(column: str = VERSION) -> Column:
    """Cast a validated version to int. It has no leading zeros, so the cast is reversible."""
    return col(column).try_cast("int")


def get_latest_versions(
    lines: DataFrame, order: VersionOrder = VersionOrder.NUMERIC
) -> DataFrame:
    """Return the highest version for each source table and period."""
    sort_key = (
        col(VERSION) if VersionOrder(order) is VersionOrder.TEXT else cast_version()
    )
    return lines.groupBy(*SOURCE_PERIOD_KEY).agg(
        F.max(sort_key).cast("string").alias(VERSION)
    )


def filter_by_versions(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Filter lines to the given versions, which must be distinct."""
    return join_lookup(lines, versions, SOURCE_FILING_KEY, "inner")


def filter_by_periods(stored: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter stored rows to the company and date pairs in ``periods``.

    The table is partitioned by year, so the year filter enables partition pruning. Years have
    four digits, which bounds the list collected to the driver.
    """
    years = periods.agg(collect_set(substring(DATE, 1, 4).cast("int"))).first()[0]
    return filter_by_keys(stored.filter(col(YEAR).isin(years)), periods, PERIOD_KEY)


def latest_version(
    lines: DataFrame, order: VersionOrder = VersionOrder.NUMERIC
) -> DataFrame:
    """Return the lines of each period's latest version. Removed accounts are not carried over."""
    return filter_by_versions(lines, get_latest_versions(lines, order))


def get_latest_lines_by_text_order(lines: DataFrame) -> DataFrame:
    """Return the latest lines by text order, flagged ``superseded`` if numeric order disagrees."""
    latest_versions = (
        lines.select(*SOURCE_FILING_KEY)
        .distinct()
        .groupBy(*SOURCE_PERIOD_KEY)
        .agg(
            F.max(VERSION).alias(VERSION),
            (F.max(cast_version()).cast("string") != F.max(VERSION)).alias(
                "superseded"
            ),
        )
    )
    return filter_by_versions(lines, latest_versions)


def find_version_conflicts(versions: DataFrame) -> DataFrame:
    """Find periods in ``get_latest_versions`` output whose source tables differ in version."""
    version_number = cast_version().alias("number")
    periods = versions.groupBy(*PERIOD_KEY).agg(
        F.max(version_number).alias("newest"),
        F.min(version_number).alias("oldest"),
        sort_array(collect_list(struct(SOURCE_TABLE, version_number))).alias("tables"),
    )
    stale_tables = F.filter("tables", lambda table: table["number"] < col("newest"))
    return periods.filter(col("newest") > col("oldest")).select(
        *PERIOD_KEY,
        "newest",
        "oldest",
        size("tables").alias("sources"),
        stale_tables[SOURCE_TABLE].alias("behind"),
    )


def diff_restatements(lines: DataFrame) -> DataFrame:
    """Return the accounts added, removed or changed between consecutive versions.

    The join keeps only restated periods. Each line is matched to the one or two version pairs
    it belongs to, and a single aggregation sums both the old and new amounts.
    """
    version_window = Window.partitionBy(*SOURCE_PERIOD_KEY).orderBy(cast_version())
    version_pairs = (
        lines.select(*SOURCE_FILING_KEY)
        .distinct()
        .withColumn("older", lag(VERSION).over(version_window))
        .filter(col("older").isNotNull())
        .withColumnRenamed(VERSION, "newer")
    )
    exploded_pairs = version_pairs.withColumn(VERSION, explode(array("older", "newer")))
    is_new = col(VERSION) == col("newer")
    accounts = (
        join_lookup(
            lines,
            with_join_hint(materialize(exploded_pairs, "comparisons")),
            SOURCE_FILING_KEY,
            "inner",
        )
        .groupBy(*SOURCE_PERIOD_KEY, "newer", "older", CODE)
        .agg(
            bool_or(~is_new).alias("in_old"),
            bool_or(is_new).alias("in_new"),
            F.sum(when(~is_new, col(AMOUNT))).alias("old_amount"),
            F.sum(when(is_new, col(AMOUNT))).alias("new_amount"),
        )
    )
    change_type = (
        when(~col("in_old"), "added")
        .when(~col("in_new"), "removed")
        .when(~col("old_amount").eqNullSafe(col("new_amount")), "changed")
    )
    return accounts.filter(change_type.isNotNull()).select(
        *SOURCE_PERIOD_KEY,
        col("newer").alias(VERSION),
        col("older").alias("previous_versao"),
        CODE,
        change_type.alias("difference_kind"),
        "old_amount",
        "new_amount",
    )


def find_comparative_differences(
    current: DataFrame, prior: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Find prior-year comparatives that differ from the company's latest filing for that year.

    ``current`` and ``prior`` hold all versions of the current and prior fiscal year lines. Both
    are filtered to the latest versions in ``current``. Aggregating lines and sorting them for a
    join never happen in the same task.
    """
    latest_versions = with_join_hint(
        materialize(get_latest_versions(current), "versions")
    )
    originals = (
        filter_by_versions(current, latest_versions)
        .groupBy(SOURCE_TABLE, COMPANY, col(DATE).alias("dt_fim_exerc"), CODE)
        .agg(F.sum(AMOUNT).alias("original"))
    )
    keys = [*SOURCE_PERIOD_KEY, "dt_fim_exerc", CODE]
    comparatives = (
        filter_by_versions(prior, latest_versions)
        .groupBy(keys)
        .agg(F.sum(AMOUNT).alias("comparative"))
    )
    amount_diff = difference(col("comparative"), col("original"))
    return (
        join_lookup(
            comparatives,
            originals,
            [SOURCE_TABLE, COMPANY, "dt_fim_exerc", CODE],
            "inner",
        )
        .filter(F.abs(amount_diff) > tolerance)
        .select(*keys, "original", "comparative", amount_diff.alias("difference"))
    )


def build_account_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's version and amount over load time.

    ``lines`` must include the load timestamp, which determines ``valid_from`` and ``valid_to``.
    No snapshots are reconstructed: a version is valid from its first load until the first load of
    a higher version, and within that interval an account's amount is a running sum. Window
    partitions hold a period's versions or an account's loads, never all of a filing's lines.
    """
    loads = lines.groupBy(*SOURCE_FILING_KEY, CODE, col(LOADED_AT).alias("valid_from"))
    loads = materialize(loads.agg(F.sum(AMOUNT).alias("added")), "account-loads")
    version_window = Window.partitionBy(*SOURCE_PERIOD_KEY).orderBy(
        cast_version().desc()
    )
    higher_versions = version_window.rowsBetween(Window.unboundedPreceding, -1)
    version_end_times = (
        loads.groupBy(*SOURCE_FILING_KEY)
        .agg(F.min("valid_from").alias("first_load"))
        .select(
            *SOURCE_FILING_KEY,
            F.min("first_load").over(higher_versions).alias("superseded"),
        )
    )
    is_effective = col("superseded").isNull() | (col("valid_from") < col("superseded"))
    load_window = Window.partitionBy(*SOURCE_FILING_KEY, CODE).orderBy("valid_from")
    is_unchanged = lag(struct("amount")).over(load_window).eqNullSafe(struct("amount"))
    valid_to = coalesce(lead("valid_from").over(load_window), "superseded").alias(
        "valid_to"
    )
    return (
        join_lookup(loads, version_end_times, SOURCE_FILING_KEY, "inner")
        .filter(is_effective)
        .withColumn("amount", F.sum("added").over(load_window))
        .withColumn("unchanged", is_unchanged)
        .filter(~col("unchanged"))
        .select(*SOURCE_PERIOD_KEY, CODE, "valid_from", valid_to, VERSION, "amount")
    )


def get_accounts_as_of(history: DataFrame, load_time: str) -> DataFrame:
    """Return the ``build_account_history`` rows valid at ``load_time``, compared as a string."""
    still_valid = col("valid_to").isNull() | (col("valid_to") > load_time)
    snapshot = history.filter((col("valid_from") <= load_time) & still_valid)
    return snapshot.drop("valid_from", "valid_to")
