"""Account hierarchy operators: leaf detection and parent total repair.

Finding descendants directly needs a prefix join, which is quadratic within a filing. Instead, each
line is exploded to its few ancestors, aggregated per ancestor, and equi-joined back on the code.
The join keys include the code, so even a very large filing is distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    inline,
    left,
    length,
    lit,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from ledgerlake.frames import (
    with_join_hint,
    join_lookup,
    join_lookup_salted,
    union_by_name,
)
from ledgerlake.functions.amounts import abs_difference, null_to_zero, signed_sum
from ledgerlake.functions.codes import (
    code_depth,
    leading_segments,
    parent_code,
    two_digit_parent,
)
from ledgerlake.presets import ParentRepair
from ledgerlake.schemas import (
    ACCOUNT_KEY,
    AMOUNT,
    AMOUNT_TYPE,
    CODE,
    FILING,
    IS_LEAF,
    PERIOD_KEY,
    REBUILT,
    SOURCE_TABLE,
    TOTAL_TYPE,
)
from ledgerlake.sources.scratch import materialize

# A parent total within one currency unit of its children's sum is treated as a rounding difference.
REPAIR_TOLERANCE = 1

# A filing with more parent codes than this is split into hash buckets (bundles) of about this size.
PARENTS_PER_BUNDLE = 128

_REPAIR_RESULT_TYPE = f"struct<child_count: long, repaired: {TOTAL_TYPE.simpleString()}, rebuilt: boolean>"


def explode_ancestors(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per proper prefix of its code, stored in ``ancestor``."""
    code = col(CODE)
    # Skip root accounts here rather than with a filter, which Spark would push down into earlier
    # joins, preventing shuffle reuse.
    prefix_lengths = when(code.contains("."), sequence(lit(1), code_depth(code) - 1))
    exploded = rows.withColumn("ancestor", explode(prefix_lengths))
    return exploded.withColumn("ancestor", leading_segments(code, col("ancestor")))


def find_parent_accounts(lines: DataFrame) -> DataFrame:
    """Return the distinct codes in each filing that have at least one descendant line."""
    return (
        explode_ancestors(lines).select(*FILING, col("ancestor").alias(CODE)).distinct()
    )


def flag_leaves(lines: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """Add ``is_leaf``, true when the code has no descendant at any depth in the same filing.

    If ``parents`` is the materialized output of ``find_parent_accounts``, the lines are shuffled
    only when it is too large to broadcast.
    """
    parents = (
        find_parent_accounts(lines) if parents is None else with_join_hint(parents)
    )
    joined = join_lookup(
        lines.drop(IS_LEAF), parents.withColumn(IS_LEAF, lit(False)), ACCOUNT_KEY
    )
    return joined.withColumn(IS_LEAF, col(IS_LEAF).isNull())


def select_lines_with_leaf_flag(
    lines: DataFrame, versions: DataFrame, parents: DataFrame
) -> DataFrame:
    """Filter lines to ``versions`` and add ``is_leaf`` from ``parents``, both already materialized.

    Combines ``filter_by_versions`` and ``flag_leaves`` in a single join, for wide rows. Each lookup
    row holds the source tables for which a filing is selected and one bucket of its parent codes.
    A typical filing's lines therefore stay in one partition, where their shared text compresses well.
    """
    required_buckets = ceil(count("*") / PARENTS_PER_BUNDLE).alias("bundles")
    bucket_counts = (
        parents.groupBy(*FILING).agg(required_buckets).filter(col("bundles") > 1)
    )
    large_filings = with_join_hint(materialize(bucket_counts, "large-filings"))
    num_buckets = coalesce("bundles", lit(1))
    join_keys = [*FILING, "bundle"]

    def with_bucket(rows: DataFrame, bucket: Column) -> DataFrame:
        return (
            join_lookup(rows, large_filings, FILING)
            .withColumn("bundle", bucket)
            .drop("bundles")
        )

    code_bucket = pmod(F.hash(CODE), num_buckets)
    all_buckets = explode(sequence(lit(0), num_buckets - 1))
    entries = union_by_name(
        [
            with_bucket(versions.select(SOURCE_TABLE, *FILING), all_buckets),
            with_bucket(parents, code_bucket),
        ]
    )
    lookup = entries.groupBy(join_keys).agg(
        collect_list(SOURCE_TABLE).alias("sources"), collect_list(CODE).alias("parents")
    )
    return (
        join_lookup(
            with_bucket(lines, code_bucket),
            with_join_hint(materialize(lookup, "bundles")),
            join_keys,
            "inner",
        )
        .filter(array_contains("sources", col(SOURCE_TABLE)))
        .withColumn(IS_LEAF, ~array_contains("parents", col(CODE)))
        .drop("bundle", "sources", "parents")
    )


def rebuild_parents(
    lines: DataFrame,
    mode: ParentRepair = ParentRepair.PER_FILING,
    tolerance: int = REPAIR_TOLERANCE,
) -> DataFrame:
    """Replace parent totals that differ from the sum of their leaves, without adding rows.

    The original amount is kept in ``reported``, and ``flag_reconstrucao`` marks replaced amounts.
    """
    if ParentRepair(mode) is ParentRepair.TABLE_WIDE:
        return _rebuild_table_wide(lines, tolerance)
    leaf_sums = (
        explode_ancestors(lines.filter(IS_LEAF))
        .groupBy(*FILING, col("ancestor").alias(CODE))
        .agg(null_to_zero(F.sum(AMOUNT)).alias("leaf_sum"))
    )
    return apply_leaf_sums(
        join_lookup(lines.drop("leaf_sum"), leaf_sums, ACCOUNT_KEY), tolerance
    )


def account_leaf_sums(lines: DataFrame) -> DataFrame:
    """Compute ``leaf_sum`` for every account and ancestor; null if it has no descendant leaves."""
    depth = code_depth(col(CODE))
    prefix_lengths = sequence(when(col(IS_LEAF), 1).otherwise(depth), depth)
    contributions = lines.withColumn("length", explode(prefix_lengths)).select(
        *FILING,
        leading_segments(col(CODE), col("length")).alias(CODE),
        when(col("length") < depth, null_to_zero(col(AMOUNT))).alias("part"),
    )
    return contributions.groupBy(*ACCOUNT_KEY).agg(F.sum("part").alias("leaf_sum"))


def apply_leaf_sums(lines: DataFrame, tolerance: int = REPAIR_TOLERANCE) -> DataFrame:
    """Apply the ``rebuild_parents`` repair to lines that already have a ``leaf_sum`` column."""
    flagged = lines.withColumn(
        REBUILT, abs_difference(col(AMOUNT), col("leaf_sum")) > tolerance
    )
    return _replace_flagged(flagged, "leaf_sum")


def _rebuild_table_wide(lines: DataFrame, tolerance: int) -> DataFrame:
    """Apply the legacy table-wide repair, which loses data.

    Only direct children that are leaves are summed. A mismatch in one filing overwrites that code
    in every filing, with null where there is nothing to sum.
    """
    child_sums = (
        lines.filter(IS_LEAF)
        .groupBy(*FILING, parent_code(col(CODE)).alias(CODE))
        .agg(null_to_zero(F.sum(AMOUNT)).alias("child_sum"))
    )
    # Materialize so that finding and replacing the affected codes don't each recompute upstream joins.
    joined = materialize(
        join_lookup(lines.drop("child_sum", REBUILT), child_sums, ACCOUNT_KEY), "sums"
    )
    affected_codes = joined.filter(
        abs_difference(col(AMOUNT), col("child_sum")) > tolerance
    ).select(CODE)
    flags = affected_codes.distinct().withColumn(REBUILT, lit(True))
    return _replace_flagged(
        join_lookup_salted(joined, flags, [CODE], PERIOD_KEY, joined), "child_sum"
    )


def _replace_flagged(lines: DataFrame, replacement_col: str) -> DataFrame:
    """Replace flagged amounts. Overflow fails the job, as any fallback would give a wrong status."""
    is_flagged = col(REBUILT).eqNullSafe(True)
    total = col(replacement_col)
    message = "The repaired total of company %s, date %s, version %s, account %s is too large: %s"
    overflow_error = raise_error(
        format_string(message, *ACCOUNT_KEY, total.cast("string"))
    )
    cast_total = coalesce(
        total.try_cast(AMOUNT_TYPE), when(total.isNotNull(), overflow_error)
    )
    repaired = when(is_flagged, cast_total).otherwise(col(AMOUNT))
    return lines.withColumns(
        {"reported": col(AMOUNT), AMOUNT: repaired, REBUILT: is_flagged}
    )


def account_tree(lines: DataFrame) -> DataFrame:
    """Return one row per account with its maximum amount, ``parent`` and ``level``.

    The parent is the nearest ancestor present in the filing, and the level is the number of
    ancestors present. A child is thus exactly one level below its parent, even if codes skip a level.
    """
    accounts = materialize(
        lines.groupBy(*ACCOUNT_KEY).agg(F.max(AMOUNT).alias("reported")), "accounts"
    )
    existing_codes = accounts.select(*FILING, col(CODE).alias("ancestor"))
    ancestor_stats = (
        join_lookup(
            explode_ancestors(accounts),
            existing_codes,
            [*FILING, "ancestor"],
            "left_semi",
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max(length("ancestor")).alias("parent_length"), count("*").alias("level")
        )
    )
    return accounts.join(ancestor_stats, [*ACCOUNT_KEY], "left").select(
        *accounts.columns,
        left(col(CODE), col("parent_length")).alias("parent"),
        null_to_zero(col("level")).alias("level"),
    )


def rebuild_bottom_up(lines: DataFrame, tolerance: int = REPAIR_TOLERANCE) -> DataFrame:
    """Repair each account from its already repaired children.

    Whether a parent is replaced depends on its children's results, so each pass resolves the
    unbranched chains at the bottom of the remaining tree, each within one row. This at least halves
    every tree's leaf count, so the number of passes is logarithmic in its size, regardless of depth.
    """
    pending = account_tree(lines).withColumns(
        {"child_count": lit(0).cast("long"), "child_sum": lit(0).cast(TOTAL_TYPE)}
    )
    is_chain = col("size") == col("tip.level") - col("level") + 1
    pass_results: list[DataFrame] = []
    while not pass_results or not pending.isEmpty():
        accounts = materialize(
            _update_pending_accounts(pending, pass_results[-1:]), "account-tree"
        )
        pass_results.append(
            materialize(_repair_chains(accounts.filter(is_chain), tolerance), "chains")
        )
        pending = accounts.filter(~is_chain).drop("size", "tip")
    return union_by_name(pass_results).drop("top_parent")


def _update_pending_accounts(
    pending: DataFrame, repaired_chains: Sequence[DataFrame]
) -> DataFrame:
    """Roll up newly repaired children and add each pending subtree's ``size`` and deepest node (``tip``)."""
    with_tip = pending.withColumn("tip", struct("level", CODE))
    descendants = explode_ancestors(with_tip).select(
        *FILING, col("ancestor").alias(CODE), "tip"
    )
    children = [
        chains.filter(col("top_parent").isNotNull()).select(
            *FILING,
            col("top_parent").alias(CODE),
            lit(1).alias("child_count"),
            col("repaired").alias("child_sum"),
        )
        for chains in repaired_chains
    ]
    return (
        union_by_name([with_tip, descendants, *children])
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("reported", "parent", "level", "tip")
            ),
            *(F.sum(name).alias(name) for name in ("child_count", "child_sum")),
            count("tip").alias("size"),
        )
        .filter(col("level").isNotNull())
    )


def _repair_chains(accounts: DataFrame, tolerance: int) -> DataFrame:
    """Repair each chain bottom-up. Its length is bounded by the segment count of its deepest code."""

    def repair_account(acc: Column, account: Column) -> Column:
        child = try_element_at(acc, lit(-1))
        child_count = account["child_count"] + child.isNotNull().cast("long")
        total = signed_sum(
            [(1, account["child_sum"]), (1, null_to_zero(child["repaired"]))]
        )
        reported = account["reported"]
        needs_repair = (child_count > 0) & (
            reported.isNull() | (abs_difference(reported, total) > tolerance)
        )
        result = struct(
            child_count, when(needs_repair, total).otherwise(reported), needs_repair
        )
        return array_append(acc, result.cast(_REPAIR_RESULT_TYPE))

    node = struct("level", CODE, "parent", "reported", "child_count", "child_sum")
    chains = accounts.groupBy(*FILING, "tip").agg(
        sort_array(collect_list(node), asc=False).alias("links"),
        F.min("level").alias("top"),
    )
    results = aggregate(
        "links", array().cast(f"array<{_REPAIR_RESULT_TYPE}>"), repair_account
    )
    pairs = inline(arrays_zip("links", "outcomes"))
    repaired = chains.withColumn("outcomes", results).select(*FILING, "top", pairs)
    return repaired.select(
        *FILING,
        f"links.{CODE}",
        "outcomes.child_count",
        "links.reported",
        "outcomes.repaired",
        "outcomes.rebuilt",
        when(col("links.level") == col("top"), col("links.parent")).alias("top_parent"),
    )


def parent_child_pairs(lines: DataFrame) -> DataFrame:
    """Pair each parent amount in a period with the sum of the lines whose codes add two digits.

    Children are aggregated before the join. A duplicated parent line counts that sum once per
    duplicate, so it shows up as a mismatch.
    """
    parent = two_digit_parent(col(CODE))
    child_sums = lines.groupBy(*PERIOD_KEY, parent.alias(CODE)).agg(
        F.sum(AMOUNT).alias("child_sum")
    )
    # Force a sort-merge join: both sides scale with the table, but Spark would broadcast one
    # based on its compressed size.
    return (
        join_lookup(lines, child_sums.hint("merge"), [*PERIOD_KEY, CODE], "inner")
        .groupBy(
            *PERIOD_KEY,
            CODE,
            col(AMOUNT).alias("vl_pai"),
            col(REBUILT).alias("pai_reconstruido"),
        )
        .agg(F.sum("child_sum").alias("soma_filhos"))
    )
