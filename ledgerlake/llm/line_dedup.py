"""Remove boilerplate lines that appear on many distinct sites.

Raw line frequency is a weak signal, since one site may legitimately repeat a line. Distinct sites
per line are estimated with a fixed-size HyperLogLog sketch that merges on the map side, so even a
line found in every document shuffles only one sketch per task. Exact counts are computed only for
estimates too close to the threshold to be reliable. Mirrored articles also inflate site counts, so
frequent lines are recounted with one site per group of duplicates. Only built-in Spark functions
are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    arrays_zip,
    bit_or,
    broadcast,
    btrim,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerlake.frames import join_lookup
from ledgerlake.llm.columns import document_key, text_or_empty, with_lookup_columns
from ledgerlake.sources.scratch import materialize

MIN_SITES = 10
PRECISION = 12

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_STANDARD_ERRORS = 6
_PREFILTER_SLOTS = 1 << 18

# DuckDB equivalent of ``remove_boilerplate`` with default arguments.
LINE_DEDUP_SQL = r"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, strlen(text), source NULLS FIRST, text) AS n
    FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[ \t\x0b\x0c\r]+|[ \t\x0b\x0c\r]+$', '', 'g') AS trimmed
    FROM (
        SELECT n, source, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM numbered)),
widespread AS (
    SELECT trimmed, min(n) AS earliest FROM lines WHERE trimmed <> ''
    GROUP BY trimmed HAVING count(DISTINCT [source]) >= 10),
pairs AS (SELECT DISTINCT n, earliest FROM lines JOIN widespread USING (trimmed)),
shingled AS (
    SELECT n, strlen(text) AS bytes, min(n) OVER (PARTITION BY text) AS first_copy,
        list_distinct([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) + 1)]) AS s
    FROM (
        SELECT *, regexp_extract_all(text, '[^ \t\n\x0b\x0c\r]+') AS words
        FROM numbered SEMI JOIN pairs USING (n))),
originals AS (
    SELECT a.n, min(if(
        3 * least(a.bytes, b.bytes) >= 2 * greatest(a.bytes, b.bytes)
        AND 3 * (len(a.s) + len(b.s) - list_unique(a.s || b.s)) >= 2 * greatest(len(a.s), len(b.s)),
        b.n, a.first_copy)) AS original
    FROM pairs JOIN shingled a ON a.n = pairs.n JOIN shingled b ON b.n = earliest GROUP BY a.n),
spread AS (
    SELECT trimmed, true AS boilerplate
    FROM lines JOIN widespread USING (trimmed) JOIN originals USING (n)
        JOIN numbered home ON home.n = original
    GROUP BY trimmed HAVING count(DISTINCT [home.source]) >= 10),
mirrors AS (
    SELECT n FROM originals JOIN numbered USING (n)
    QUALIFY count(DISTINCT [source]) OVER (PARTITION BY original) >= 10),
stripped AS (
    SELECT n, count(boilerplate) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (boilerplate IS NULL), '') AS rest
    FROM lines LEFT JOIN spread USING (trimmed) GROUP BY n),
cleaned AS (
    SELECT n, if(intact, 0, removed) AS removed, if(intact, text, rest) AS rest
    FROM (
        SELECT *, n IN (FROM mirrors) AND 2 * length(rest) < length(text) AS intact
        FROM stripped JOIN numbered USING (n)))
SELECT doc_id, rest AS text, lang, source, length(rest) AS n_chars,
       coalesce(removed, 0) AS n_lines_removed
FROM numbered LEFT JOIN cleaned USING (n)
"""


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    precision: int = PRECISION,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites and add ``n_lines_removed``.

    Text is split on line feeds, and lines are compared by a 64-bit hash after trimming whitespace.
    Blank lines are never removed, and the remaining lines keep their content and order.

    Exact and near-duplicate documents are attributed to the site of their original, so a mirrored
    article loses only the lines it shares with unrelated documents. If it is mirrored on at least
    ``min_sites`` sites and those lines make up most of its text, they are treated as the article
    body and the document is left unchanged.

    All rows are returned, including those with null or duplicate ids. Null text stays null, and
    text with every line removed becomes empty. All null sites count as one site. Other columns pass
    through, but an existing ``n_lines_removed`` is overwritten. Empty input returns an empty
    DataFrame.
    """
    doc_key = document_key(id_col, text_col)
    page_key = _page_key(id_col, text_col, site_col).alias("page")
    lines = materialize(
        extract_line_occurrences(docs, text_col, site_col, page_key), "lines"
    )
    shared_lines = _filter_frequent_occurrences(lines, min_sites, precision).select(
        "*", "page.variant"
    )
    shared_lines = materialize(shared_lines, "shared-lines")
    originals = _find_original_pages(
        shared_lines, docs.select(page_key, text_or_empty(text_col).alias("text"))
    )
    lines_with_original = materialize(
        join_lookup(shared_lines, originals, ["variant"]), "traced-lines"
    )
    site_counts = lines_with_original.groupBy("original").agg(
        count_distinct("site").alias("n_sites")
    )
    attributed_lines = lines_with_original.withColumn("site", xxhash64("original.site"))
    removals = (
        join_lookup(
            _filter_frequent_occurrences(attributed_lines, min_sites, precision),
            site_counts,
            ["original"],
        )
        .groupBy(struct("page.id", "variant").alias("key"))
        .agg(collect_set("place").alias("places"), F.max("n_sites").alias("n_sites"))
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        cleaned_text = _remove_lines(col(text_col), match["places"])
        is_body = (match["n_sites"] >= min_sites) & (
            length(cleaned_text) < length(text_col) / 2
        )
        is_unchanged = match.isNull() | is_body
        n_removed = array_size(match["places"])
        return {
            text_col: when(is_unchanged, col(text_col)).otherwise(cleaned_text),
            "n_lines_removed": when(is_unchanged, 0).otherwise(n_removed).cast("long"),
        }

    return with_lookup_columns(
        docs, doc_key, materialize(removals, "line-removals"), build_output_columns
    )


def find_frequent_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, precision: int = PRECISION
) -> DataFrame:
    """Return ``line_hash``, ``n_sites`` and ``exact`` for lines on at least ``min_sites`` sites.

    ``occurrences`` is the output of ``extract_line_occurrences``. Each sketch has
    ``2 ** precision`` registers. Estimates within six standard errors of the threshold are replaced
    by exact counts.
    """
    if min_sites < 2:
        raise ValueError(
            "min_sites must be at least 2, or every line would be boilerplate."
        )
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision))
    sketch = hll_sketch_agg("site", precision)
    estimates = occurrences.groupBy("line_hash").agg(
        hll_sketch_estimate(sketch).alias("n_sites")
    )
    candidates = materialize(
        estimates.filter(col("n_sites") >= min_sites - margin), "line-spread"
    )

    exceeds_margin = col("n_sites") > min_sites + margin
    exact_counts = (
        join_lookup(
            occurrences,
            candidates.filter(~exceeds_margin).select("line_hash"),
            ["line_hash"],
            "left_semi",
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("exact"))
        .filter(col("n_sites") >= min_sites)
    )
    approx_counts = candidates.filter(exceeds_margin).withColumn("exact", lit(False))
    return materialize(approx_counts.unionByName(exact_counts), "boilerplate")


def extract_line_occurrences(
    docs: DataFrame,
    text_col: str = "text",
    site_col: str = "source",
    *passthrough_cols: Column
) -> DataFrame:
    """Return each non-blank line's ``line_hash``, position (``place``) and hashed ``site``."""
    lines = posexplode(split("text", "\n")).alias("place", "line")
    trimmed = btrim("line", lit(_WHITESPACE_CHARS))
    pages = docs.select(
        *passthrough_cols, xxhash64(site_col).alias("site"), col(text_col).alias("text")
    )
    return (
        pages.select("*", lines)
        .filter(trimmed != "")
        .withColumn("line_hash", xxhash64(trimmed))
        .drop("text", "line")
    )


def _filter_frequent_occurrences(
    occurrences: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    frequent_lines = find_frequent_lines(occurrences, min_sites, precision).select(
        "line_hash"
    )
    return join_lookup(occurrences, frequent_lines, ["line_hash"], "left_semi")


def _page_key(id_col: str, text_col: str, site_col: str) -> Column:
    """Build a struct that identifies a page without its text and sorts by id, nulls last."""
    return struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        octet_length(text_col).cast("long").alias("bytes"),
        col(site_col).alias("site"),
        document_key(id_col, text_col)["variant"].alias("variant"),
    )


def _find_original_pages(shared_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Map each text ``variant`` with a shared line to the first page it duplicates (``original``).

    A text is compared only with the first page containing each of its shared lines, so the number
    of comparisons is linear in line occurrences rather than quadratic. Two texts are near-duplicates
    if each has at least two thirds of the other's length and word trigrams.
    """
    first_by_variant = materialize(
        shared_lines.groupBy("variant").agg(F.min("page").alias("page")), "first-pages"
    )
    first_by_line = shared_lines.groupBy("line_hash").agg(
        F.min("page").alias("original")
    )
    lengths = col("page.bytes"), col("original.bytes")
    pairs = (
        join_lookup(shared_lines, first_by_line, ["line_hash"])
        .filter(col("variant") != col("original.variant"))
        .filter(_has_two_thirds_overlap(least(*lengths), *lengths))
        .groupBy("variant")
        .agg(F.min("page").alias("page"), collect_set("original").alias("originals"))
    )
    pairs = materialize(pairs, "possible-copies")
    original_pages = pairs.select(explode("originals").alias("page")).distinct()
    texts = _prefilter_texts(texts, original_pages.union(pairs.select("page")))
    original_trigrams = (
        join_lookup(texts, original_pages, ["page"], "left_semi")
        .dropDuplicates(["page"])
        .select(
            col("page").alias("original"), _word_trigram_hashes("text").alias("theirs")
        )
    )
    candidates = (
        join_lookup(texts, pairs, ["page"], "inner")
        .select("variant", "originals", _word_trigram_hashes("text").alias("own"))
        .select("variant", "own", explode("originals").alias("original"))
    )
    overlap = size(array_intersect("own", "theirs"))
    return (
        join_lookup(
            candidates,
            materialize(original_trigrams, "originals"),
            ["original"],
            "inner",
        )
        .filter(_has_two_thirds_overlap(overlap, size("own"), size("theirs")))
        .select("variant", "original")
        .union(first_by_variant)
        .groupBy("variant")
        .agg(F.min("original").alias("original"))
    )


def _prefilter_texts(texts: DataFrame, required_pages: DataFrame) -> DataFrame:
    """Filter ``texts`` to ``required_pages``, plus a few false positives, to reduce shuffle size.

    Uses a Bloom-style bitmap of bounded size, which can be broadcast regardless of the page count.
    """
    slot = pmod("page.variant", lit(_PREFILTER_SLOTS))
    bit = expr("shiftleft(1L, int(shiftrightunsigned(page.variant, 58)))")
    bitmap = required_pages.groupBy(slot.alias("slot")).agg(bit_or(bit).alias("bits"))
    joined = texts.withColumn("slot", slot).join(
        broadcast(materialize(bitmap, "screen")), "slot"
    )
    return joined.filter(bit.bitwiseAND(col("bits")) != 0).select(*texts.columns)


def _has_two_thirds_overlap(overlap: Column, *sizes: Column) -> Column:
    return 3 * overlap >= 2 * greatest(*sizes)


def _word_trigram_hashes(text_col: str) -> Column:
    """Return the distinct word trigram hashes, including partial trigrams at the end of the text."""

    def hash_trigrams(words: Column) -> Column:
        shifted = (F.slice(words, start, size(words)) for start in (1, 2, 3))
        return array_distinct(
            transform(arrays_zip(*shifted), lambda trigram: xxhash64(trigram))
        )

    return transform(
        array(regexp_extract_all(text_col, lit(r"\S+"), 0)), hash_trigrams
    )[0]


def _remove_lines(text: Column, places: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), places)
        return array_join(
            transform(remaining_indices, lambda idx: get(lines, idx)), "\n"
        )

    # Wrap in a single-element array so the text is split once rather than once per remaining line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
