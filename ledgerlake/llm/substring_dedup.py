"""Exact substring deduplication: remove long word sequences that occur earlier in the corpus.

Querying every shard's index with every document would take quadratic time, so the corpus is sharded
by content instead:

1. Texts are split into passages such that equal windows have equal anchors (see ``passages``). A
   passage with a unique anchor can't contain a duplicate, so its text is never sent to a shard.
2. The remaining passages are partitioned by anchor. Those with a hot (``crowded``) anchor are
   partitioned by window instead and combined on the map side, so a frequent phrase or a large group
   of duplicates can't skew a shard.
3. Each shard builds an FM-index and queries it with its passages in corpus order. A window whose
   matching statistic reaches the threshold is a duplicate unless it is the first occurrence.
4. The results are joined back to each document, and intervals covered by duplicates are removed.

Hashes are only used for partitioning. Duplicates are detected by exact comparison of words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, struct, when, xxhash64

from ledgerlake.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    offsets_to_row_indices,
    concat_ranges,
    to_list_array,
)
from ledgerlake.llm.columns import select_id_and_text
from ledgerlake.llm.fm_index import SEPARATOR, FMIndex
from ledgerlake.llm.passages import MAX_WINDOW, Passages
from ledgerlake.llm.words import SLICE_BYTES, ngram_hashes, text_slices
from ledgerlake.sources.scratch import materialize

# DuckDB reference query for ``remove_duplicate_substrings``, assuming unique document ids.
SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT *,
        size = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS seen
    FROM windows),
covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

# A passage's start position, used as the sort key for corpus order. ``doc`` is a hash of the id and
# the text, which distinguishes texts with a null or duplicate id.
_POSITION_COLUMNS = ("id", "doc", "start")
_POSITION_SCHEMA = "id long, doc long, start int"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    anchor_words: int = 8,
    crowd: int = 1000,
    shard_bytes: int = 2 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed`` per row.

    Texts are split on ASCII whitespace. A word is removed if it is part of ``window`` consecutive
    words that also occur earlier in the input: under a smaller id, or earlier in the same text.
    ``removed`` lists those intervals of word positions. The remaining words are joined by spaces.

    The tuning parameters only affect partitioning: ``anchor_words`` is the anchor length in words,
    an anchor in more than ``crowd`` passages is split up as a hot key, and ``shard_bytes`` is the
    approximate amount of text indexed per shard.

    Null text is treated as empty, and null ids sort first. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= window < MAX_WINDOW or anchor_words < 1:
        raise ValueError(
            f"window must be from 1 to {MAX_WINDOW - 1}, and anchor_words positive."
        )
    steps = _ArrowBatchSteps(window, min(anchor_words, window), shard_bytes)
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "doc", xxhash64("id", "text")
    )
    anchors = texts.mapInArrow(steps.anchors, "anchor long, doc long, start int")

    # Three steps reuse this join, so Spark shuffles the texts only once.
    annotated_docs = texts.join(_find_candidate_passages(anchors, crowd), "doc", "left")
    routed_schema = f"route long, text string, {_POSITION_SCHEMA}"
    hot_anchor_windows = (
        annotated_docs.mapInArrow(steps.crowded_windows, routed_schema)
        .groupBy("route", "text")
        .agg(F.min(struct(*_POSITION_COLUMNS)).alias("place"))
        .select("route", "text", "place.*")
    )
    first_occurrences = (
        annotated_docs.mapInArrow(steps.shared_passages, routed_schema)
        .union(hot_anchor_windows)
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(steps.search, "doc long, start long, windows long")
        .groupBy("doc")
        .agg(collect_list(struct("start", "windows")).alias("originals"))
    )
    return annotated_docs.join(first_occurrences, "doc", "left").mapInArrow(
        steps.rewrite,
        "doc_id long, text string, n_words long, n_removed long, "
        "removed array<struct<start long, stop long>>",
    )


def _find_candidate_passages(anchors: DataFrame, crowd: int) -> DataFrame:
    """Collect each document's passage starts for ``shared`` and hot (``crowded``) anchors.

    Anchors are computed twice, which takes about as long as materializing them and uses no disk.
    """
    duplicate_anchors = anchors.groupBy("anchor").count().filter(col("count") > 1)
    is_hot_anchor = col("count") > crowd
    candidates = anchors.join(
        materialize(duplicate_anchors, "repeated-anchors"), "anchor"
    )
    candidates_by_doc = candidates.groupBy("doc").agg(
        collect_set(when(~is_hot_anchor, col("start"))).alias("shared"),
        collect_set(when(is_hot_anchor, col("start"))).alias("crowded"),
    )
    return materialize(candidates_by_doc, "suspect-passages")


@dataclass(frozen=True)
class _ArrowBatchSteps:
    """The ``mapInArrow`` transforms that run on executors."""

    window: int
    anchor_words: int
    shard_bytes: int

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the anchor and position of every passage."""
        for batch, passages in self._cut_up(batches):
            yield pa.record_batch(
                {
                    "anchor": passages.anchors,
                    "doc": batch["doc"].take(passages.owners),
                    "start": passages.starts.astype(np.int32),
                }
            )

    def shared_passages(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the text and position of each passage with a shared anchor, keyed by anchor."""
        for batch, passages in self._cut_up(_filter_non_empty(batches, "shared")):
            selected = _find_passage_indices(passages, batch["shared"])
            starts = passages.first_words[selected]
            window_counts = passages.windows[selected]
            yield self._routed(
                batch, passages, starts, window_counts, passages.anchors[selected]
            )

    def crowded_windows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the text and position of each window with a hot anchor, keyed by window hash."""
        for batch, passages in self._cut_up(_filter_non_empty(batches, "crowded")):
            selected = _find_passage_indices(passages, batch["crowded"])
            starts = concat_ranges(
                passages.first_words[selected], passages.windows[selected]
            )
            single_row_offsets = np.array([0, len(passages.hashes)])
            partition_keys = ngram_hashes(
                passages.hashes, single_row_offsets, self.window
            )[0].view(np.int64)
            for chunk in np.array_split(
                starts, 1 + len(starts) * self.window // SLICE_BYTES
            ):
                windows = self._routed(
                    batch, passages, chunk, np.ones_like(chunk), partition_keys[chunk]
                )
                yield _deduplicate_passages(windows)

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield runs of first-occurrence windows. Input passages must be sorted by ``route``."""
        for shard in map(
            _deduplicate_passages, _iter_shards(batches, self.shard_bytes)
        ):
            words, offsets = from_list_array(pc.split_pattern(shard["text"], " "))
            symbols = words.dictionary_encode().indices.to_numpy() + 1
            stream = np.insert(symbols, offsets[1:], SEPARATOR)
            passage_starts = offsets[:-1] + np.arange(len(shard))
            window_starts = concat_ranges(
                passage_starts, np.diff(offsets) - self.window + 1
            )

            # The query passages are themselves indexed, so a match requires a second occurrence.
            match_lengths, index_rows = FMIndex(stream).matching_statistics(
                stream, window_starts + self.window, self.window, min_occurrences=2
            )
            is_original = match_lengths < self.window
            matched = np.flatnonzero(~is_original)
            is_original[
                matched[np.unique(index_rows[matched], return_index=True)[1]]
            ] = True

            run_starts, run_lengths = _find_consecutive_runs(window_starts[is_original])
            row_indices = np.searchsorted(passage_starts, run_starts, "right") - 1
            starts_in_doc = (
                shard["start"].to_numpy()[row_indices]
                + run_starts
                - passage_starts[row_indices]
            )
            doc_keys = shard["doc"].take(row_indices)
            yield pa.record_batch(
                {"doc": doc_keys, "start": starts_in_doc, "windows": run_lengths}
            )

    def rewrite(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove candidate windows from each text, except those found to be first occurrences."""
        for batch, passages in self._cut_up(batches):
            words = passages.words
            is_candidate = _find_passage_indices(
                passages, batch["shared"]
            ) | _find_passage_indices(passages, batch["crowded"])
            is_duplicate = np.zeros(words.bounds[-1], bool)
            is_duplicate[
                concat_ranges(
                    passages.first_words[is_candidate], passages.windows[is_candidate]
                )
            ] = True
            is_duplicate[_original_window_positions(batch, words.bounds)] = False

            running_count = np.cumsum(is_duplicate)
            is_removed = (
                running_count
                > np.concatenate([np.zeros(self.window, int), running_count])[
                    : len(running_count)
                ]
            )
            retained_indices = np.flatnonzero(~is_removed)
            retained_offsets = np.searchsorted(retained_indices, words.bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["id"],
                    "text": words.joined(retained_indices, retained_offsets),
                    "n_words": words.counts,
                    "n_removed": words.counts - np.diff(retained_offsets),
                    "removed": _build_removed_intervals(is_removed, words.bounds),
                }
            )

    def _cut_up(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Passages]]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                yield batch[chunk], Passages.of(
                    batch["text"][chunk], self.window, self.anchor_words
                )

    def _routed(
        self,
        batch: pa.RecordBatch,
        passages: Passages,
        starts: np.ndarray,
        window_counts: np.ndarray,
        partition_keys: np.ndarray,
    ) -> pa.RecordBatch:
        words = passages.words
        sizes = window_counts + self.window - 1
        row_indices = np.searchsorted(words.bounds, starts, "right") - 1
        return pa.record_batch(
            {
                "route": partition_keys,
                "text": words.joined(
                    concat_ranges(starts, sizes), sizes_to_offsets(sizes)
                ),
                "id": batch["id"].take(row_indices),
                "doc": batch["doc"].take(row_indices),
                "start": (starts - words.bounds[row_indices]).astype(np.int32),
            }
        )


def _filter_non_empty(
    batches: Iterable[pa.RecordBatch], list_col: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch.filter(pc.greater(batch[list_col].value_lengths(), 0))
        for batch in batches
    )


def _deduplicate_passages(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first copy of each passage in corpus order. Later copies have no original window."""
    sorted_shard = shard.sort_by(
        [(name, "ascending") for name in _POSITION_COLUMNS], null_placement="at_start"
    )
    text_codes = sorted_shard["text"].dictionary_encode().indices.to_numpy()
    return sorted_shard.take(np.unique(text_codes, return_index=True)[1])


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``route`` into shards of about ``shard_bytes``, never splitting a key."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in text_slices(batch["text"], shard_bytes):
            combined = pa.concat_batches([*pending, batch[chunk]])
            keys = combined["route"].to_numpy()
            split_index = (
                int(np.searchsorted(keys, keys[-1]))
                if combined.nbytes >= shard_bytes
                else 0
            )
            pending = [combined[split_index:]]
            if split_index:
                yield combined[:split_index]
    yield from pending


def _find_passage_indices(passages: Passages, starts: pa.ListArray) -> np.ndarray:
    values, offsets = from_list_array(starts)
    return passages.find(offsets_to_row_indices(offsets), values.to_numpy())


def _original_window_positions(
    batch: pa.RecordBatch, word_offsets: np.ndarray
) -> np.ndarray:
    runs, offsets = from_list_array(batch["originals"])
    run_starts, run_lengths = (column.to_numpy() for column in runs.flatten())
    return concat_ranges(
        word_offsets[offsets_to_row_indices(offsets)] + run_starts, run_lengths
    )


def _find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first value and the length of each run of consecutive integers."""
    start_indices = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
    return positions[start_indices], np.diff(start_indices, append=len(positions))


def _build_removed_intervals(
    is_removed: np.ndarray, word_offsets: np.ndarray
) -> pa.ListArray:
    positions = np.flatnonzero(is_removed)
    # Insert a gap between texts so that runs never merge across document boundaries.
    padded_offsets = word_offsets + np.arange(len(word_offsets))
    run_starts, run_lengths = _find_consecutive_runs(
        positions + np.searchsorted(word_offsets, positions, "right") - 1
    )
    starts = (
        run_starts
        - padded_offsets[np.searchsorted(padded_offsets, run_starts, "right") - 1]
    )
    intervals = pa.StructArray.from_arrays(
        [starts, starts + run_lengths], ["start", "stop"]
    )
    return to_list_array(intervals, np.searchsorted(run_starts, padded_offsets))
