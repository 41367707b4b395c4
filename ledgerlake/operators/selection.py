"""Choose comparable companies from the registry, and explain the choice.

Registry rows are judged singly and a company can have several, so the reports count rows.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    get,
    lag,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from ledgerlake.frames import with_join_hint, join_lookup
from ledgerlake.functions.amounts import null_to_zero, percent, rounded_percent
from ledgerlake.operators.ranking import asc_nulls_last, sum_over_group
from ledgerlake.presets import (
    ELIGIBILITY_RULES,
    LISTING_RULES,
    REAL_ESTATE_RULE,
    SECTOR_RULES,
    STATEMENTS,
    UNIVERSE_RULES,
    RegistryRule,
)
from ledgerlake.schemas import COMPANY, REGISTRY_COLUMNS, SECTOR, STATEMENT

# Registry column -> name of its distinct count in the summary.
DIMENSIONS = {
    SECTOR: "sectors",
    "uf": "states",
    "controle_acionario": "control_types",
    "categ_reg": "categories",
}
HEADLINE_DIMENSIONS = (SECTOR, "uf", "controle_acionario")
PREVIEW_COLUMNS = REGISTRY_COLUMNS[:8]


def passes_rules(*rules: RegistryRule) -> Column:
    """True if a registry row passes every rule. Null fails an equality and passes an exclusion."""
    tests = [
        (
            col(rule.column).isNotNull() & (col(rule.column) == rule.equals)
            if rule.equals is not None
            else col(rule.column).isNull() | ~col(rule.column).like(rule.unlike)
        )
        for rule in rules
    ]
    return reduce(operator.and_, tests, lit(True))


def eligible_companies(
    registry: DataFrame, rules: Sequence[RegistryRule] = ELIGIBILITY_RULES
) -> DataFrame:
    """The registry rows of active, listed, operating, non-financial companies."""
    return registry.filter(passes_rules(*rules))


def select_consolidation_universe(registry: DataFrame) -> DataFrame:
    """The eligible rows plus those of property managers, which are marked ``real_estate``."""
    universe = eligible_companies(registry, UNIVERSE_RULES)
    return universe.withColumn("real_estate", ~passes_rules(REAL_ESTATE_RULE))


def restrict_to_universe(
    rows: DataFrame, companies: DataFrame, dedupe: bool = True
) -> DataFrame:
    """The rows of the given companies; without ``dedupe``, one copy per registry row."""
    members = companies.select(COMPANY)
    if dedupe:
        return join_lookup(
            rows, with_join_hint(members.distinct()), [COMPANY], "left_semi"
        )
    return join_lookup(
        rows, with_join_hint(members, may_outweigh_rows=True), [COMPANY], "inner"
    )


def attach_sector(
    rows: DataFrame, companies: DataFrame, dedupe: bool = True
) -> DataFrame:
    """As ``restrict_to_universe``, adding the sector: the smallest, if a company has several."""
    sectors = companies.select(COMPANY, SECTOR)
    if dedupe:
        sectors = sectors.groupBy(COMPANY).agg(F.min(SECTOR).alias(SECTOR))
    return join_lookup(
        rows, with_join_hint(sectors, may_outweigh_rows=True), [COMPANY], "inner"
    )


def compute_selection_funnel(
    registry: DataFrame, rules: Sequence[RegistryRule] = UNIVERSE_RULES
) -> DataFrame:
    """How many rows survive each rule in turn, from one scan. Stage 0 is the whole registry."""
    failures = [when(~passes_rules(rule), index) for index, rule in enumerate(rules)]
    reached = registry.select(coalesce(*failures, lit(len(rules))).alias("reached"))
    counts = [count_if(col("reached") >= stage) for stage in range(len(rules) + 1)]
    stages = reached.agg(array(counts).alias("survivors")).select(
        "survivors", posexplode("survivors").alias("stage", "n")
    )
    stage, survivors = col("stage"), col("n")
    return stages.select(
        stage,
        get(lit(["All registry rows", *map(str, rules)]), stage).alias("filtro"),
        survivors,
        null_to_zero(get("survivors", stage - 1) - survivors).alias("excluidas"),
        percent(survivors, get("survivors", 0)).alias("pct_initial"),
        get(lit(["No rule applied", *(rule.reason for rule in rules)]), stage).alias(
            "motivo"
        ),
    )


def count_exclusions_by_sector(registry: DataFrame) -> DataFrame:
    """Rows per sector that only their sector keeps out of the universe, largest first."""
    excluded = registry.filter(
        passes_rules(*LISTING_RULES) & ~passes_rules(*SECTOR_RULES)
    )
    return (
        excluded.groupBy(SECTOR).agg(count("*").alias("n")).orderBy(desc("n"), SECTOR)
    )


def summarize_universe(
    registry: DataFrame, rules: Sequence[RegistryRule] = UNIVERSE_RULES
) -> DataFrame:
    """One row with the size and variety of the selection. Null counts as a value of its own."""
    chosen = col("chosen")
    total, selected = count("*"), count_if(chosen)
    return registry.withColumn("chosen", passes_rules(*rules)).agg(
        total.alias("registry_rows"),
        selected.alias("selected"),
        (total - selected).alias("excluded"),
        rounded_percent(selected, total, places=1, half_even=True).alias(
            "pct_selected"
        ),
        *(
            count_distinct(when(chosen, struct(column))).alias(name)
            for column, name in DIMENSIONS.items()
        ),
    )


def compute_distributions(
    companies: DataFrame, dimensions: Sequence[str] = (*DIMENSIONS,)
) -> DataFrame:
    """Count, share, chart label and rank of every value of each dimension, largest first.

    Free-text dimensions can have any number of values, but N rows allow fewer than sqrt(2N)
    different counts. Ranks and totals are therefore taken over the counts, not over the values.
    """
    values = _value_counts(companies, dimensions)
    sizes = values.groupBy("dimension", "n").agg(
        count("*").alias("ties"), F.sum("n").alias("covered")
    )
    at_least = F.sum("ties").over(Window.partitionBy("dimension").orderBy(desc("n")))
    share = rounded_percent(
        col("n"), sum_over_group("covered", "dimension"), 1, half_even=True
    )
    ranks = sizes.select(
        "dimension",
        "n",
        share.alias("pct"),
        (at_least - col("ties") + 1).cast("int").alias("size_rank"),
    )
    label = concat("n", lit("  ("), "pct", lit("%)")).alias("label")
    return (
        join_lookup(values, ranks, ["dimension", "n"])
        .select("dimension", "dim_value", "n", "pct", label, "size_rank")
        .orderBy(asc_nulls_last("dimension", "size_rank", "dim_value"))
    )


def get_modal_categories(
    companies: DataFrame, dimensions: Sequence[str] = HEADLINE_DIMENSIONS
) -> DataFrame:
    """The most frequent value of each dimension; ties go to the smallest, null last."""
    preference = struct(-col("n"), col("dim_value").isNull(), "dim_value")
    return (
        _value_counts(companies, dimensions)
        .groupBy("dimension")
        .agg(
            min_by("dim_value", preference).alias("dim_value"),
            F.max("n").alias("n"),
            percent(F.max("n"), F.sum("n")).alias("pct"),
        )
    )


def preview_registry(registry: DataFrame, size: int = 5) -> DataFrame:
    """The first rows in the order of the main columns, whatever the stored order."""
    return (
        registry.select(*PREVIEW_COLUMNS)
        .orderBy(asc_nulls_last(*PREVIEW_COLUMNS))
        .limit(size)
    )


def compute_registry_fanout(registry: DataFrame, consolidated: DataFrame) -> DataFrame:
    """How many lines each repeated company would have with one copy per registry row.

    The copies are counted by multiplying, never made.
    """
    repeated = (
        select_consolidation_universe(registry)
        .groupBy(COMPANY)
        .agg(
            count("*").alias("universe_rows"),
            count_if(~col("real_estate")).alias("eligible_rows"),
            count_distinct(struct(SECTOR)).alias("sectors"),
        )
        .filter(col(COMPANY).isNotNull() & (col("universe_rows") > 1))
    )
    curated = col(STATEMENT).isin([statement.kind for statement in STATEMENTS])
    volumes = consolidated.groupBy(COMPANY).agg(
        count("*").alias("lines"), count_if(curated).alias("curated_lines")
    )
    lines = null_to_zero(col("lines"))
    copies = col("universe_rows")
    return repeated.join(volumes, COMPANY, "left").select(
        *repeated.columns,
        lines.alias("line_count"),
        (lines * copies).alias("legacy_consolidated"),
        (null_to_zero(col("curated_lines")) * copies * col("eligible_rows")).alias(
            "legacy_curated"
        ),
    )


def detect_eligibility_changes(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Companies that entered or left the selection between a folder's successive snapshots.

    ``snapshots`` has one row per readable registry file: ``folder``, ``file_id`` and
    ``modified_at``. ``records`` holds their registry rows, each with its ``file_id``.
    """
    succession = Window.partitionBy("folder").orderBy("modified_at", "file_id")
    pairs = snapshots.select(
        "folder", "file_id", lag("file_id").over(succession).alias("previous_file_id")
    ).filter(col("previous_file_id").isNotNull())
    roles = create_map("file_id", lit("entered"), "previous_file_id", lit("left"))
    sides = pairs.select("*", explode(roles).alias("snapshot", "movement"))
    members = (
        eligible_companies(records)
        .filter(col(COMPANY).isNotNull())
        .select(col("file_id").alias("snapshot"), COMPANY)
    )
    return (
        join_lookup(members, sides, ["snapshot"], "inner")
        .groupBy(*pairs.columns, COMPANY)
        .agg(F.min("movement").alias("movement"), F.max("movement").alias("other"))
        .filter(col("movement") == col("other"))
        .drop("other")
    )


def _value_counts(companies: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    cells = companies.unpivot([], [*dimensions], "dimension", "dim_value")
    return cells.groupBy("dimension", "dim_value").agg(count("*").alias("n"))
