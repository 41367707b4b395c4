"""Account label normalization and hierarchy level labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    least,
    lit,
    map_contains_key,
    map_from_entries,
    octet_length,
    sequence,
    struct,
    try_element_at,
    when,
)

from ledgerlake.frames import with_join_hint, join_lookup, join_lookup_salted
from ledgerlake.functions.codes import code_depth, code_prefix, leading_segments
from ledgerlake.functions.text import map_lookup
from ledgerlake.presets import STATEMENTS, LabelScope, StatementConfig
from ledgerlake.schemas import (
    CODE,
    FILING,
    LABEL,
    PERIOD_KEY,
    RENAMED,
    REPORTED_LABEL,
    STATEMENT,
)
from ledgerlake.sources.scratch import materialize

LEVELS = 5
LEVEL_NAMES = tuple(f"ds_nivel_{level}" for level in range(1, LEVELS + 1))

# Common labels are sent to every task, so they are capped at 4 MB in total. The rest are joined.
MAX_COMMON_LABELS = 256
MAX_COMMON_LABEL_BYTES = 16 * 1024


def normalize_labels(
    lines: DataFrame, statements: Sequence[StatementConfig] = STATEMENTS
) -> DataFrame:
    """Apply each statement's label mapping, keeping the reported label and flagging changes."""
    reported = col(LABEL)
    mapped_labels = [
        when(col(STATEMENT) == statement.kind, map_lookup(reported, statement.labels))
        for statement in statements
    ]
    normalized = lines.withColumns(
        {REPORTED_LABEL: reported, LABEL: coalesce(*mapped_labels, reported)}
    )
    return normalized.withColumn(RENAMED, ~col(LABEL).eqNullSafe(col(REPORTED_LABEL)))


def code_labels(lines: DataFrame, scope: LabelScope) -> DataFrame:
    """Select one label per code within the scope and materialize the result."""
    return materialize(_select_label_per_code(lines, LabelScope(scope)), "code-labels")


def build_level_labels(
    lines: DataFrame,
    scope: LabelScope = LabelScope.GLOBAL,
    num_levels: int = LEVELS,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return one row per code in the scope, with the label of its first n segments in ``ds_nivel_n``.

    A level is null if the code is not that deep or its prefix has no label in the scope. Pass the
    output of ``code_labels`` as ``labels`` to avoid rescanning the lines.
    """
    scope_keys = _get_scope_keys(scope)
    level = col("level")
    labels = code_labels(lines, scope) if labels is None else labels
    prefixes = _with_prefixes(labels.select(*scope_keys, CODE), num_levels)
    prefix_labels = labels.select(*scope_keys, col(CODE).alias("prefix"), LABEL)
    labeled = join_lookup(
        prefixes,
        with_join_hint(prefix_labels, may_outweigh_rows=True),
        [*scope_keys, "prefix"],
    )
    return labeled.groupBy(*scope_keys, CODE).agg(
        *(
            F.max(when(level == number, col(LABEL))).alias(f"ds_nivel_{number}")
            for number in range(1, num_levels + 1)
        )
    )


def join_level_labels(
    lines: DataFrame, labels: DataFrame, scope: LabelScope, key_source: DataFrame
) -> DataFrame:
    """Join the output of ``build_level_labels`` to the lines by code.

    ``key_source`` must contain every join key in ``lines``. The global-scope join is salted because
    the data is skewed: a few dozen standard codes account for most lines.
    """
    join_keys = [*_get_scope_keys(scope), CODE]
    if LabelScope(scope) is LabelScope.FILING:
        return join_lookup(lines, labels, join_keys)
    return join_lookup_salted(lines, labels, join_keys, PERIOD_KEY, key_source)


def common_labels(labels: DataFrame, scope: LabelScope) -> Column:
    """Build a code-to-label map of one statement's ``code_labels`` that add most bytes to its lines.

    Labels near the root repeat on nearly every line. To keep rows small while sorting, join
    ``get_uncommon_level_labels`` first, then sort, and apply ``with_common_labels`` last.
    """
    if LabelScope(scope) is LabelScope.FILING:
        return create_map().cast("map<string, string>")
    usage_counts = (
        _with_prefixes(labels, LEVELS)
        .groupBy(col("prefix").alias(CODE))
        .agg(F.sum("line_count").alias("uses"))
    )
    label_bytes = octet_length(LABEL)
    # Avoid a broadcast join: both sides contain every code, however small they are on disk.
    top_labels = (
        labels.filter(label_bytes <= MAX_COMMON_LABEL_BYTES)
        .join(usage_counts.hint("merge"), CODE)
        .orderBy(desc(label_bytes * col("uses")), CODE)
        .limit(MAX_COMMON_LABELS)
    )
    label_map = top_labels.agg(
        map_from_entries(collect_list(struct(CODE, LABEL))).alias("map")
    )
    return materialize(label_map, "common-labels").scalar()


def get_uncommon_level_labels(
    lines: DataFrame, scope: LabelScope, labels: DataFrame, common_map: Column
) -> DataFrame:
    """Build level labels with ``common_labels`` set to null, dropping leading all-null levels."""
    uncommon = labels.withColumn(
        LABEL, when(~map_contains_key(common_map, col(CODE)), col(LABEL))
    )
    depth = when(col(LABEL).isNotNull(), code_depth(col(CODE)))
    num_common_levels = uncommon.agg(least(F.min(depth) - 1, lit(LEVELS))).first()[0]
    return build_level_labels(lines, scope, labels=uncommon).drop(
        *LEVEL_NAMES[:num_common_levels]
    )


def with_common_labels(lines: DataFrame, common_map: Column) -> DataFrame:
    """Fill in missing level labels from the ``common_labels`` map."""
    level_columns = {}
    for level, name in enumerate(LEVEL_NAMES, start=1):
        label = try_element_at(common_map, code_prefix(col(CODE), level))
        level_columns[name] = coalesce(name, label) if name in lines.columns else label
    return lines.withColumns(level_columns)


def _with_prefixes(codes: DataFrame, num_levels: int) -> DataFrame:
    """Explode each row into one row per ``level`` of its code, with that level's ``prefix``."""
    code = col(CODE)
    levels = sequence(lit(1), least(code_depth(code), lit(num_levels)))
    exploded = codes.withColumn("level", explode(levels))
    return exploded.withColumn("prefix", leading_segments(code, col("level")))


def _get_scope_keys(scope: LabelScope) -> tuple[str, ...]:
    return (
        (STATEMENT, *FILING) if LabelScope(scope) is LabelScope.FILING else (STATEMENT,)
    )


def _select_label_per_code(lines: DataFrame, scope: LabelScope) -> DataFrame:
    """Select one label per code deterministically, regardless of row order.

    Filing scope uses the lexicographically greatest label. Global scope uses the label whose first
    occurrence comes last when ordered by company and date.
    """
    if scope is LabelScope.FILING:
        return lines.groupBy(*_get_scope_keys(scope), CODE).agg(
            F.max(LABEL).alias(LABEL)
        )
    label_stats = lines.groupBy(STATEMENT, CODE, LABEL).agg(
        F.min(struct(*PERIOD_KEY)).alias("first_use"), count("*").alias("line_count")
    )
    sort_key = when(col(LABEL).isNotNull(), struct("first_use", LABEL))
    return label_stats.groupBy(STATEMENT, CODE).agg(
        F.max(sort_key)[LABEL].alias(LABEL), F.sum("line_count").alias("line_count")
    )
