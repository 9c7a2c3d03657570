"""Near-duplicate detection with SimHash, using a table of Hamming distances to pivot fingerprints.

By the triangle inequality, two fingerprints within k bits of each other have distances to any pivot
that differ by at most k. Each fingerprint's distances are computed once; a pair is pruned when its
largest coordinate difference exceeds k, and only the remaining candidates are compared bit by bit.

Pivots also determine which rows are compared. A *family* of pivots has bits set only within one mask.
Its distances, minus the distance to zero, are equal for fingerprints that agree on the mask, and k
differing bits leave at least one of k + 1 disjoint masks unchanged. Each fingerprint is therefore assigned
to k + 1 *cells* (buckets), one per family, and matching fingerprints share at least one. Oversized cells are
split the same way on the unused (`free`) bits until every cell is small. No match is missed, and cell size
stays bounded as the data grows.
"""

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.corpus import KEY, document_key, join_documents, text_or_empty
from dimflow.operators.components import (
    connected_components,
    local_connected_components,
)
from dimflow.operators.joins import lookup, union_all
from dimflow.scratch import materialize, scratch_scope

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
N_PIVOTS = 32
CELL_CAPACITY = 512

_ROWS_PER_SEARCH = 50_000
_SHINGLES_PER_COUNT = 1 << 15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return `doc_id`, a 64-bit `fingerprint` and `component_id` for each row of `docs` (doc_id, text).

    Fingerprints match if their Hamming distance is at most `max_distance`, and `component_id` is the smallest
    id in the connected component. Null texts and texts without words have fingerprint zero and match normally.
    Texts are never truncated, and duplicate rows are preserved. Null ids are excluded from the minimum, so
    `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    with scratch_scope() as persist:
        clustered = _assign_components(docs, shingle_words, max_distance, cell_capacity)
        min_ids = materialize(
            clustered.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        )
        return persist(
            lookup(clustered, min_ids, ["component"]).select(
                "doc_id", "fingerprint", "component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Deduplicate `docs` to exactly one unchanged row per `near_duplicates` component: its earliest document."""
    with scratch_scope() as persist:
        clustered = _assign_components(docs, shingle_words, max_distance, cell_capacity)
        counts = clustered.groupBy("component", *KEY).count()
        canonical = persist(
            counts.groupBy("component")
            .agg(F.min(F.struct(*KEY, "count")).alias("k"))
            .select("k.*")
        )

    df = join_documents(docs, canonical.filter("count = 1").select(KEY), "left_semi")
    duplicate_keys = canonical.filter("count > 1").select(KEY)
    if duplicate_keys.isEmpty():
        return df
    rows = join_documents(docs, duplicate_keys, "left_semi").select(
        *document_key(), F.struct("*").alias("row")
    )
    return df.union(
        rows.groupBy(KEY)
        .agg(F.min_by("row", F.col("row").cast("string")).alias("row"))
        .select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of non-null text, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is
    counted, and a text shorter than a shingle is treated as a single shingle.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        length = min(shingle_words, len(words))
        n_shingles = len(words) - length + 1 if words else 0
        bit_counts = np.zeros(64, np.int64)
        for low in range(0, n_shingles, _SHINGLES_PER_COUNT):
            shifted = (
                words[low + offset : low + offset + _SHINGLES_PER_COUNT]
                for offset in range(length)
            )
            hashes = [
                xxhash.xxh64_digest(shingle, HASH_SEED)
                for shingle in map(b" ".join, zip(*shifted))
            ]
            bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(hash_text(data.as_py()) for data in texts), ">i8"
            ).astype(np.int64)
        )

    return simhash(text.cast("binary"))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return edges (node, neighbour) with the same connected components as the graph of matching fingerprints.

    Each task reduces its matches to a spanning forest, so a large component never emits all its pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    rng = random.Random(HASH_SEED)
    pivots = [_bigint_literal(rng.getrandbits(64)) for _ in range(N_PIVOTS)]
    distances = ", ".join(
        f"tinyint(bit_count(fingerprint ^ {pivot}))" for pivot in pivots
    )
    distances_df = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("distances", F.expr(f"array({distances})"))
    )

    pending = distances_df.withColumns(
        {"cell": F.lit(0).cast("bigint"), "free": F.lit(-1).cast("bigint")}
    )
    free_masks, leaf_cells, n_rows = [-1], [], 0
    while free_masks:
        cells = materialize(_split_cells(pending, free_masks, pivots, max_distance))
        sizes = cells.groupBy("cell", "free").count()
        oversized = materialize(
            sizes.filter(
                (F.col("count") > cell_capacity) & (F.bit_count("free") > max_distance)
            )
        )
        leaf_cells.append(lookup(cells, oversized, ["cell", "free"], "left_anti"))
        pending = lookup(cells, oversized, ["cell", "free"], "left_semi")
        free_masks = [row.free for row in oversized.select("free").distinct().collect()]
        n_rows += cells.count()

    def find_edges(rows: pa.Table) -> pa.Table:
        nodes, roots = local_connected_components(*_verified_pairs(rows, max_distance))
        return pa.table(
            {"node": nodes[nodes != roots], "neighbour": roots[nodes != roots]}
        )

    batch = F.pmod("cell", F.lit(1 + n_rows // _ROWS_PER_SEARCH)).alias("batch")
    rows = union_all(leaf_cells).select(batch, "cell", "fingerprint", "distances")
    return rows.groupBy("batch").applyInArrow(
        find_edges, "node bigint, neighbour bigint"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_capacity: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, with its component's minimum fingerprint as `component`."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprints = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    rows = materialize(docs.select("doc_id", *document_key(), fingerprints))
    edges = link_fingerprints(rows, max_distance, cell_capacity).withColumn(
        "block", F.lit(0)
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "fingerprint")
    )
    labelled = lookup(rows, components, ["fingerprint"])
    return materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _bigint_literal(bits: int) -> str:
    return f"bigint({(bits + 2**63) % 2**64 - 2**63})"


def _split_cells(
    df: DataFrame, free_masks: list[int], pivots: list[str], max_distance: int
) -> DataFrame:
    """Partition each cell's free bits among the pivot families and assign each row to one subcell per family."""

    def family_masks_sql(free_mask: int) -> str:
        bits = [1 << position for position in range(64) if free_mask >> position & 1]
        return ", ".join(
            _bigint_literal(sum(bits[offset :: max_distance + 1]))
            for offset in range(max_distance + 1)
        )

    map_entries = ", ".join(
        f"{_bigint_literal(mask)}, array({family_masks_sql(mask)})"
        for mask in free_masks
    )
    deltas = ", ".join(
        f"bit_count(fingerprint ^ ({pivot} & family)) - bit_count(fingerprint)"
        for pivot in pivots
    )
    return df.withColumn(
        "family", F.expr(f"explode(map({map_entries})[free])")
    ).selectExpr(
        "fingerprint",
        "distances",
        f"xxhash64(cell, family, {deltas}) AS cell",
        "free ^ family AS free",
    )


def _verified_pairs(rows: pa.Table, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Scan each cell in first-pivot order, prune pairs by pivot distances, and verify the exact Hamming distance."""
    cells = rows["cell"].to_numpy()
    fingerprints = rows["fingerprint"].to_numpy()
    distances = (
        rows["distances"].combine_chunks().flatten().to_numpy().reshape(len(cells), -1)
    )
    order = np.lexsort((distances[:, 0], cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    distances = distances[order]

    pairs, left, offset = [], np.arange(len(cells)), 0
    while len(left):
        offset += 1
        left = left[left + offset < len(cells)]
        in_range = distances[left + offset, 0] - distances[left, 0] <= max_distance
        left = left[in_range & (cells[left] == cells[left + offset])]
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        pair = fingerprints[np.stack([candidates, candidates + offset])]
        pairs.append(
            pair[
                :, np.bitwise_count((pair[0] ^ pair[1]).view(np.uint64)) <= max_distance
            ]
        )
    return tuple(np.concatenate(pairs, axis=1))
