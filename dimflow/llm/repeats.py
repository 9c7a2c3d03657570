"""Exact substring deduplication across a corpus, based on merging Burrows-Wheeler transforms (BWTs).

A *window* is a substring of `min_bytes` bytes within one document. A single BWT of the whole corpus
would shuffle every byte once per symbol of sort depth, so the suffixes are first partitioned into
buckets that can be merged independently:

1. Each window is keyed by its *anchor* (minimizer), the minimum hash of its short substrings. Equal
   windows have equal anchors. Adjacent windows usually share an anchor, and together form a *piece*.
2. A piece whose anchor occurs once in the corpus contains no duplicates. All others are *candidates*.
   Identical candidates are indexed once, at their earliest occurrence, so copies do not create a hot key.
3. Pieces are bucketed by anchor and sharded by source document. Each shard is sorted independently
   and only its BWT, not its text, is passed to the next stage.
4. A bucket's BWTs are merged by interleave refinement. Rows with a common prefix of at least `min_bytes`
   form an interval of equal windows, and only the earliest window in each interval is unmarked.
5. Windows that are still marked as candidates are the duplicates.

A skewed anchor, with too many distinct pieces for one bucket, goes through a second pass that uses whole
windows as anchors. Hashes are only used for partitioning; equality is decided by comparing bytes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm import arrays, bwt
from dimflow.llm.corpus import (
    KEY,
    document_key,
    join_documents,
    prompt_shuffle_cleanup,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from dimflow.operators.joins import lookup, union_all
from dimflow.scratch import materialize, scratch_scope

MIN_BYTES = 100
BUCKET_BYTES = 1 << 18
SHARDS_PER_BUCKET = 4
ANCHOR_BYTES = 32

_PIECE_WINDOWS = 1024
_SCAN_BITS = 16
_MARKS_SCHEMA = "doc bigint, variant bigint, start int, n_windows int"
_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start:int,stop:int>>, kept binary"


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add `n_bytes`, `n_removed`, `spans` and the `kept` bytes to each row of `docs` (doc_id, text).

    A byte of the UTF-8 text is removed if it is part of a substring of `min_bytes` bytes that also starts in
    an earlier document, or earlier in the same one. Substrings may overlap but never cross documents, and are
    matched against the original input. `spans` are the maximal removed byte ranges, with `stop` exclusive.
    `bucket_bytes` controls the amount of work per merge and does not affect the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one
    document, not as duplicates of each other. Texts are never truncated. Other columns pass through unless
    their names collide with an output column. Empty input produces empty output.
    """
    df, marks_col = _with_repeat_marks(docs, min_bytes, bucket_bytes)
    return with_struct_fields(
        df, _removal_result(F.col(marks_col), min_bytes, whole_characters=False)
    ).drop(marks_col)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, leaving all other columns unchanged.

    A character is removed only if all its bytes are in a span. Documents whose entire text is removed are
    dropped; documents that were already null or empty are returned unchanged.
    """
    df, marks_col = _with_repeat_marks(docs, min_bytes, bucket_bytes)
    deduped_text = _removal_result(F.col(marks_col), min_bytes, whole_characters=True)[
        "kept"
    ].cast("string")
    deduped = df.withColumn(marks_col, deduped_text).filter(
        (F.col(marks_col) != "") | (text_or_empty() == "")
    )
    return deduped.withColumn(
        "text", F.when(F.col("text").isNotNull(), F.col(marks_col))
    ).drop(marks_col)


def _with_repeat_marks(
    docs: DataFrame, window: int, bucket_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of signed window runs that sum to 1 on duplicates; return the DataFrame and the column name."""
    if not 1 <= window < 1 << (_SCAN_BITS - 1):
        raise ValueError(f"min_bytes must be from 1 to {(1 << (_SCAN_BITS - 1)) - 1}.")
    marks_col = unique_column_name(docs, "_marks")
    texts = docs.select(
        *document_key(),
        F.lit(0).alias("base"),
        text_or_empty().cast("binary").alias("data"),
    )
    with prompt_shuffle_cleanup(docs.sparkSession), scratch_scope() as persist:
        marks = _compute_repeat_marks(
            texts, window, min(ANCHOR_BYTES, math.ceil(window / 3)), bucket_bytes
        )
        marks = persist(
            marks.groupBy(KEY).agg(F.flatten(F.collect_list("runs")).alias(marks_col))
        )
    return join_documents(docs, marks, "left"), marks_col


def _compute_repeat_marks(
    texts: DataFrame, window: int, anchor_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return signed `runs` (+1 marks a candidate, -1 unmarks it); each text starts at byte `base` of its document."""
    candidates = _find_candidate_runs(texts, window, anchor_bytes)
    pieces = _deduplicate_pieces(texts.join(candidates, [*KEY, "base"]), window)
    sizes = pieces.groupBy("anchor").agg(
        F.sum(F.col("n_windows") + window).alias("size")
    )
    hot_keys = materialize(
        sizes.filter(
            (F.col("size") > bucket_bytes) & F.lit(anchor_bytes < window)
        ).select("anchor")
    )

    n_buckets = (
        1
        + (pieces.agg(F.sum(F.col("n_windows") + window)).first()[0] or 0)
        // bucket_bytes
    )
    shards = _shard_transforms(
        lookup(pieces, hot_keys, ["anchor"], "left_anti"), n_buckets
    )
    mark_expr = F.expr(
        "transform(runs, run -> struct(run.start, run.n_windows, 1 AS sign)) AS runs"
    )
    unmark_expr = F.expr("array(struct(start, n_windows, -1 AS sign)) AS runs")
    marks = [
        candidates.select(*KEY, mark_expr),
        _earliest_windows(shards, window).select(*KEY, unmark_expr),
    ]
    if not hot_keys.isEmpty():
        skewed = materialize(lookup(pieces, hot_keys, ["anchor"], "left_semi"))
        skewed_texts = skewed.select(*KEY, F.col("start").alias("base"), "data")
        marks += [
            skewed.select(*KEY, unmark_expr),
            _compute_repeat_marks(skewed_texts, window, window, bucket_bytes),
        ]
    return union_all(marks)


def _find_candidate_runs(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return each text's `runs` of windows whose anchor occurs more than once, omitting texts with none."""

    def extract_anchor_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "data"):
            data, offsets = arrays.flatten_bytes(batch["data"])
            text_idx, start, n_windows, anchor, n_positions = _anchor_runs(
                data, offsets, window, anchor_bytes
            )
            keys = batch.select([*KEY, "base"]).take(text_idx)
            int_cols = [
                values.astype(np.int32)
                for values in (start + keys["base"].to_numpy(), n_windows, n_positions)
            ]
            names = [*KEY, "base", "start", "n_windows", "n_places", "anchor"]
            yield pa.record_batch(
                [*keys.columns, *int_cols, anchor.view(np.int64)], names
            )

    schema = "doc bigint, variant bigint, base int, start int, n_windows int, n_places int, anchor bigint"
    with scratch_scope() as persist:
        runs = materialize(texts.mapInArrow(extract_anchor_runs, schema))
        shared = materialize(
            runs.groupBy("anchor")
            .agg(F.sum("n_places").alias("n"))
            .filter("n > 1")
            .select("anchor")
        )
        candidates = lookup(
            runs, shared, ["anchor"], "left_semi", nulls_match=False
        ).groupBy(*KEY, "base")
        return persist(
            candidates.agg(
                F.collect_set(F.struct("start", "n_windows", "anchor")).alias("runs")
            )
        )


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Group windows into runs by anchor; return each run's text index, start, length, anchor and anchor count."""
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    step, last_position = 1 << (_SCAN_BITS - 1), -1
    for low in range(0, len(data) - window + 1, step):
        hashes = _substring_hashes(data[low : low + step + window - 1], anchor_bytes)
        positions = _sliding_argmin(hashes, window - anchor_bytes + 1)
        run_starts = np.flatnonzero(arrays.run_start_mask(positions))[
            int(low + positions[0] == last_position) :
        ]
        change_points.append(low + run_starts)
        anchors.append(hashes[positions[run_starts]])
        last_position = low + positions[-1]
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    window_ends = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    split_points = np.sort(np.concatenate([change_points, offsets, window_ends]))
    start = split_points[:-1]
    size = np.diff(split_points)
    start, size = start[size > 0], size[size > 0]
    text_idx = np.searchsorted(offsets, start, "right") - 1
    in_bounds = start < window_ends[text_idx]
    text_idx = text_idx[in_bounds]
    start = start[in_bounds]
    size = size[in_bounds]
    anchor = anchors[np.searchsorted(change_points, start, "right") - 1]
    start = start - offsets[text_idx]

    # In periodic text the same anchor recurs every few bytes, so merge those adjacent runs.
    run_starts = np.flatnonzero(
        arrays.run_start_mask(text_idx, anchor, start // _PIECE_WINDOWS)
    )
    bounds = np.append(run_starts, len(start))
    return (
        text_idx[run_starts],
        start[run_starts],
        np.diff(arrays.sizes_to_offsets(size)[bounds]),
        anchor[run_starts],
        np.diff(bounds),
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    n = len(data) - length + 1
    block_hashes = (
        arrays.sliding_uint64(data) << np.uint64(64 - 8 * min(length, 8))
    ) * arrays.ODD_MULTIPLIER
    block_hashes ^= block_hashes >> np.uint64(32)
    hashes = block_hashes[:n].copy()
    for offset in range(8, length, 8):
        hashes *= arrays.ODD_MULTIPLIER
        hashes += block_hashes[min(offset, length - 8) :][:n]
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes, taking the leftmost on ties."""
    index_mask = np.uint64((1 << _SCAN_BITS) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _deduplicate_pieces(candidate_texts: DataFrame, window: int) -> DataFrame:
    """Return the `data` of each distinct candidate run, with its anchor and earliest occurrence."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "data"):
            data, offsets = arrays.flatten_bytes(batch["data"])
            runs = batch["runs"].flatten()
            text_idx = _parent_indexes(batch["runs"])
            starts = (offsets[:-1] - batch["base"].to_numpy())[text_idx] + runs.field(
                "start"
            ).to_numpy()
            sizes = runs.field("n_windows").to_numpy() + window - 1
            for chunk in arrays.bounded_ranges(sizes, arrays.SLICE_BYTES):
                content = data[arrays.expand_ranges(starts[chunk], sizes[chunk])]
                columns = [runs.field("start")[chunk], runs.field("anchor")[chunk]]
                columns.append(
                    arrays.binary_array(content, arrays.sizes_to_offsets(sizes[chunk]))
                )
                keys = batch.select(KEY).take(text_idx[chunk])
                yield pa.record_batch(
                    [*keys.columns, *columns], [*KEY, "start", "anchor", "data"]
                )

    schema = "doc bigint, variant bigint, start int, anchor bigint, data binary"
    with scratch_scope() as persist:
        # Materialize first so that the shuffle files for the texts and the pieces are never on disk together.
        pieces = materialize(candidate_texts.mapInArrow(extract_pieces, schema))
        unique = pieces.groupBy("anchor", "data").agg(
            F.min(F.struct(*KEY, "start")).alias("origin")
        )
        return persist(
            unique.select(
                "anchor",
                "origin.*",
                (F.length("data") - window + 1).alias("n_windows"),
                "data",
            )
        )


def _parent_indexes(lists: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _shard_transforms(pieces: DataFrame, n_buckets: int) -> DataFrame:
    """Return one row per shard with its BWT (`transform`) and the `origins` of its pieces."""

    def build_transforms(group: pa.Table) -> pa.Table:
        shards = []
        for shard in arrays.split_batches(
            group.combine_chunks().to_batches(), "data", bwt.MAX_SHARD_SYMBOLS
        ):
            data, offsets = arrays.flatten_bytes(shard["data"])
            # Byte 255 never occurs in UTF-8, so adding 1 safely reserves 0 as the piece terminator.
            transform = bwt.transform(np.insert(data + 1, offsets[1:], 0))
            origins = shard.select([*KEY, "start", "n_windows"]).to_struct_array()
            columns = {
                "bucket": shard["bucket"][:1],
                "transform": [transform.tobytes()],
                "origins": arrays.list_array(origins, np.array([0, len(shard)])),
            }
            shards.append(pa.record_batch(columns))
        return pa.Table.from_batches(shards)

    bucketed = pieces.withColumns(
        {
            "bucket": F.pmod(F.xxhash64("anchor"), n_buckets),
            "shard": F.pmod(F.hash(*KEY), SHARDS_PER_BUCKET),
        }
    )
    schema = f"bucket bigint, transform binary, origins array<struct<{_MARKS_SCHEMA}>>"
    return (
        bucketed.drop("anchor")
        .groupBy("bucket", "shard")
        .applyInArrow(build_transforms, schema)
    )


def _earliest_windows(shards: DataFrame, window: int) -> DataFrame:
    """Merge each bucket's BWTs and return the runs of windows that are the first occurrence in their interval."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        transforms = [
            np.frombuffer(shard, np.uint8) for shard in bucket["transform"].to_pylist()
        ]
        doc, variant, start, size = (
            col.to_numpy()
            for col in bucket["origins"].combine_chunks().flatten().flatten()
        )
        lengths = size + window - 1
        intervals = bwt.merge(transforms, window).intervals(window)[
            bwt.locate(transforms, lengths)
        ]

        piece_order = np.lexsort((start, variant, doc))
        piece_offsets = arrays.sizes_to_offsets(lengths)
        sorted_windows = arrays.expand_ranges(
            piece_offsets[piece_order], size[piece_order]
        )
        rank = np.arange(len(sorted_windows))
        min_rank = np.full(intervals.max() + 1, len(sorted_windows))
        np.minimum.at(min_rank, intervals[sorted_windows], rank)
        is_earliest = min_rank[intervals[sorted_windows]] == rank

        earliest = sorted_windows[is_earliest]
        piece = np.repeat(piece_order, size[piece_order])[is_earliest]
        run_starts = np.flatnonzero(
            arrays.run_start_mask(piece, earliest - np.arange(len(earliest)))
        )
        piece = piece[run_starts]
        n_windows = np.diff(run_starts, append=len(earliest)).astype(np.int32)
        start = (start[piece] + earliest[run_starts] - piece_offsets[piece]).astype(
            np.int32
        )
        return pa.table(
            {
                "doc": doc[piece],
                "variant": variant[piece],
                "start": start,
                "n_windows": n_windows,
            }
        )

    return shards.groupBy("bucket").applyInArrow(merge_bucket, _MARKS_SCHEMA)


def _removal_result(marks: Column, window: int, whole_characters: bool) -> Column:
    """Apply each row's marks to its text and return a struct of byte counts, removed spans and remaining bytes."""

    @F.arrow_udf(_RESULT_SCHEMA)
    def apply_marks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            for rows in arrays.text_slices(texts):
                data, offsets = arrays.flatten_bytes(texts[rows])
                text_idx, start, stop = _removed_spans(runs[rows], offsets, window)
                if whole_characters:
                    start, stop = _align_to_characters(data, start, stop)
                lengths = np.diff(
                    np.column_stack([start, stop]).ravel(), prepend=0, append=len(data)
                )
                span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
                cumulative_removed = arrays.sizes_to_offsets(stop - start)[span_offsets]
                start, stop = (
                    (bound - offsets[text_idx]).astype(np.int32)
                    for bound in (start, stop)
                )
                remaining_bytes = data[
                    np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
                ]
                yield arrays.struct_array(
                    n_bytes=np.diff(offsets),
                    n_removed=np.diff(cumulative_removed),
                    spans=arrays.list_array(
                        arrays.struct_array(start=start, stop=stop), span_offsets
                    ),
                    kept=arrays.binary_array(
                        remaining_bytes, offsets - cumulative_removed
                    ),
                )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    return apply_marks.asNondeterministic()(text_or_empty().cast("binary"), marks)


def _removed_spans(
    marks: pa.Array, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and stop of each maximal byte range covered by windows with a positive mark sum."""
    start, n_windows, sign = (field.to_numpy() for field in marks.flatten().flatten())
    start = offsets[_parent_indexes(marks)] + start
    positions = np.concatenate([start, start + n_windows])
    order = np.argsort(positions)
    positions = positions[order]
    running_sum = np.cumsum(np.concatenate([sign, -sign])[order])
    duplicate_idx = np.flatnonzero(
        (running_sum[:-1] > 0) & (positions[1:] > positions[:-1])
    )

    start = positions[duplicate_idx]
    stop = positions[duplicate_idx + 1] + window - 1
    text_idx = np.searchsorted(offsets, start, "right") - 1
    is_span_start = arrays.run_start_mask(text_idx)
    is_span_start[1:] |= start[1:] > stop[:-1]
    return (
        text_idx[is_span_start],
        start[is_span_start],
        stop[np.roll(is_span_start, -1)],
    )


def _align_to_characters(
    data: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        start = start + (is_continuation[start] & (start < stop))
        stop = stop - (is_continuation[stop] & (start < stop))
    return start, stop
