"""Detect documents that contain most of a benchmark item, even if reordered, using greedy string tiling.

A *seed* is an n-gram of `min_match` words. Every tile consists of seeds shared by the document and item, so:

1. A single scan prefilters each document against a fixed-size bitmap of the benchmark's seeds, keeping
   only the words covered by matching seeds. The full texts are never shuffled.
2. A join on the seeds gives an upper bound on item coverage for each (document, item) pair.
3. Pairs whose bound reaches the threshold are tiled, and the actual coverage determines the result.

Each word is represented by a 64-bit hash of its lowercased letters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm import arrays
from dimflow.llm.corpus import KEY, document_key, join_documents, text_or_empty
from dimflow.llm.tiling import greedy_tiles
from dimflow.llm.words import split_words, window_hashes
from dimflow.operators.joins import lookup
from dimflow.scratch import materialize, scratch_scope

MIN_MATCH = 4
THRESHOLD = 0.6
COMMON_SEED_ITEMS = 8
MAX_BITMAP_BITS = 27

_TILE_TYPE = pa.struct(
    [("item_start", pa.int32()), ("doc_start", pa.int32()), ("n_words", pa.int32())]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Check `docs` (doc_id, text) against `benchmark` (item_id, text) and return one result per row of `docs`.

    A document is `contaminated` if tiles of at least `min_match` words cover at least a `threshold` fraction of
    any item's words, ignoring case and punctuation. `n_items` counts those items. `item_id`, `coverage` and `tiles`
    (in word offsets) describe the item with the highest coverage, with ties broken by smallest id. A clean
    document has a null `item_id`, zero coverage and no tiles.

    Null, empty and very short texts never match, in either input; long texts are not truncated. Items are
    deduplicated by text, keeping the smallest id. Duplicate rows and rows with a null id each get a result.
    If the benchmark is empty, all documents are clean. Other columns are ignored.
    """
    with scratch_scope() as keep:
        scanned, matches = _scan_and_tile(docs, benchmark, min_match, threshold)
        sort_key = F.struct(
            -F.col("coverage"), F.col("item_id").isNull(), "item_id", "item"
        )
        best_matches = matches.groupBy(KEY).agg(
            F.count("*").alias("n_items"),
            F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key).alias("best"),
        )
        results = scanned.select("doc_id", *KEY).join(
            materialize(best_matches), KEY, "left"
        )
        return keep(
            results.selectExpr(
                "doc_id",
                "best IS NOT NULL AS contaminated",
                "coalesce(best.coverage, 0D) AS coverage",
                "best.item_id",
                "coalesce(n_items, 0) AS n_items",
                "coalesce(best.tiles, array()) AS tiles",
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags and return the rest unchanged."""
    with scratch_scope() as keep:
        _, matches = _scan_and_tile(docs, benchmark, min_match, threshold)
        contaminated_keys = keep(matches.select(KEY).distinct())
    return join_documents(docs, contaminated_keys, "left_anti")


def _scan_and_tile(
    docs: DataFrame, benchmark: DataFrame, min_match: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the prefilter output for each row of `docs`, and the (document, item) pairs that reach `threshold`."""
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be at least 1, and threshold above 0 and at most 1."
        )
    items = materialize(_prepare_benchmark_items(benchmark, min_match))
    scanned = materialize(_prefilter_seeds(docs, _build_seed_bitmap(items), min_match))
    excerpts = materialize(
        scanned.filter(F.size("seeds") > 0).drop("doc_id").dropDuplicates(KEY)
    )

    doc_seeds = excerpts.select(
        *KEY, F.explode(F.array_distinct("seeds")).alias("seed")
    )
    shared_seeds = lookup(
        doc_seeds,
        materialize(_select_join_seeds(items, min_match, threshold)),
        ["seed"],
        "inner",
    )
    bounds = shared_seeds.groupBy(*KEY, "item", "n_words", "n_granted").agg(
        F.collect_list("covers").alias("covers")
    )
    max_coverage = (
        F.size(F.array_distinct(F.flatten("covers"))) + F.col("n_granted")
    ) / F.col("n_words")
    candidates = bounds.filter(max_coverage >= threshold).select(*KEY, "item")
    candidates = materialize(candidates.join(excerpts.drop("seeds"), KEY))

    @F.arrow_udf("array<struct<item_start:int,doc_start:int,n_words:int>>")
    def compute_tiles(
        patterns: pa.Array, words: pa.Array, positions: pa.Array
    ) -> pa.Array:
        rows = (
            [scalar.values.to_numpy() for scalar in row]
            for row in zip(patterns, words, positions)
        )
        return pa.array(
            [_find_tiles(*row, min_match) for row in rows], pa.list_(_TILE_TYPE)
        )

    pairs = lookup(candidates, items.select("item", "item_id", "pattern"), ["item"])
    tiles = compute_tiles.asNondeterministic()("pattern", "words", "places").alias(
        "tiles"
    )
    tiled = pairs.select(
        *KEY, "item", "item_id", F.size("pattern").alias("n_words"), tiles
    )
    coverage = F.aggregate(
        "tiles.n_words", F.lit(0), lambda acc, length: acc + length
    ) / F.col("n_words")
    return scanned, tiled.withColumn("coverage", coverage).filter(
        F.col("coverage") >= threshold
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate items by text and compute their word hashes (`pattern`) and n-gram hashes (`seeds`)."""

    @F.arrow_udf("pattern array<bigint>, seeds array<bigint>")
    def hash_words(texts: pa.Array) -> pa.Array:
        hashes, row_ids, seeds, starts = _hash_words_and_seeds(texts, min_match)
        return arrays.struct_array(
            pattern=_group_by_text(hashes, row_ids, len(texts)),
            seeds=_group_by_text(seeds, row_ids[starts], len(texts)),
        )

    texts = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = texts.select(
        F.xxhash64("text").alias("item"), "item_id", hash_words("text").alias("hashed")
    )
    return items.select("item", "item_id", "hashed.*")


def _select_join_seeds(items: DataFrame, min_match: int, threshold: float) -> DataFrame:
    """Return the seeds to use as join keys, with the item word positions that each one `covers`.

    A seed shared by many items causes join fan-out, pairing each item with every document that contains it. If
    such seeds alone cannot reach an item's threshold, they are excluded and their words are assumed to match.
    """
    seeds = items.select(
        "item",
        F.size("pattern").alias("n_words"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    positions = F.sequence("start", F.col("start") + min_match - 1)
    seeds = seeds.groupBy("item", "n_words", "seed").agg(
        F.flatten(F.collect_list(positions)).alias("covers")
    )
    common_seeds = (
        seeds.groupBy("seed").count().filter(F.col("count") > COMMON_SEED_ITEMS)
    )

    common_positions = F.collect_list(
        F.when(F.col("count").isNotNull(), F.col("covers"))
    ).over(Window.partitionBy("item"))
    seeds = seeds.join(common_seeds, "seed", "left").withColumn(
        "granted", F.array_distinct(F.flatten(common_positions))
    )
    assumed_matches = F.when(
        F.size("granted") / F.col("n_words") < threshold, F.col("granted")
    ).otherwise(F.array())
    covers = F.array_except("covers", assumed_matches)
    seeds = seeds.select(
        "seed",
        "item",
        "n_words",
        F.size(assumed_matches).alias("n_granted"),
        covers.alias("covers"),
    )
    return seeds.filter(F.size("covers") > 0)


def _build_seed_bitmap(items: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by seed hash prefix, capped at 2**MAX_BITMAP_BITS bits regardless of benchmark size."""
    n_seeds = items.agg(F.sum(F.size("seeds"))).first()[0] or 0
    bits = min(n_seeds.bit_length() + 10, MAX_BITMAP_BITS)
    slots = items.select(F.explode("seeds").alias("seed")).selectExpr(
        f"shiftrightunsigned(seed, {64 - bits}) AS slot"
    )
    bitmasks = (
        slots.groupBy(F.expr("slot div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << bits - 6, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitmap


def _prefilter_seeds(docs: DataFrame, bitmap: np.ndarray, min_match: int) -> DataFrame:
    """Return each row's `seeds` that pass the bitmap filter, the `words` they cover and their positions (`places`)."""
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(bitmap)
    shift = np.uint64(59 - len(bitmap).bit_length())

    @F.arrow_udf("seeds array<bigint>, words array<bigint>, places array<bigint>")
    def probe_bitmap(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in arrays.text_slices(batch):
                hashes, row_ids, seeds, starts = _hash_words_and_seeds(
                    texts := batch[row_slice], min_match
                )
                slots = (seeds >> shift).view(np.int64)
                hits = np.flatnonzero(
                    bitmap_bc.value.take(slots >> 6) >> (slots & 63) & 1
                )
                covered = np.unique(starts[hits, None] + np.arange(min_match))
                yield arrays.struct_array(
                    seeds=_group_by_text(
                        seeds[hits], row_ids[starts[hits]], len(texts)
                    ),
                    words=_group_by_text(hashes[covered], row_ids[covered], len(texts)),
                    places=_group_by_text(
                        covered - np.searchsorted(row_ids, row_ids[covered]),
                        row_ids[covered],
                        len(texts),
                    ),
                )

    return docs.select(
        "doc_id", *document_key(), probe_bitmap(text_or_empty()).alias("found")
    ).select("doc_id", *KEY, "found.*")


def _hash_words_and_seeds(texts: pa.Array, min_match: int) -> tuple[np.ndarray, ...]:
    """Return the hash and row index of each word, and the hash and starting word index of each seed."""
    words = split_words(texts)
    seeds = window_hashes(hashes := words.hashes(), min_match)
    starts = np.flatnonzero(words.owners[: len(seeds)] == words.owners[min_match - 1 :])
    return hashes, words.owners, seeds[starts], starts


def _group_by_text(values: np.ndarray, row_ids: np.ndarray, n_texts: int) -> pa.Array:
    return arrays.list_array(
        values.view(np.int64), np.searchsorted(row_ids, np.arange(n_texts + 1))
    )


def _find_tiles(
    pattern: np.ndarray, words: np.ndarray, positions: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    # No word hashes to zero, so a zero sentinel in each gap prevents tiles from spanning filtered-out words.
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    text, positions = np.insert(words, gaps, 0), np.insert(positions, gaps, 0)
    tiles = greedy_tiles(pattern.view(np.uint64), text.view(np.uint64), min_match)
    return sorted(
        (tile.pattern_start, int(positions[tile.text_start]), tile.length)
        for tile in tiles
    )
