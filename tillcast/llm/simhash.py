"""Near-duplicate detection with SimHash (Charikar, 2002), joining fingerprints on their per-segment popcounts.

Counting the set bits in each segment maps a fingerprint to a grid point. Flipping one bit changes one count by one, so
the Manhattan distance between two points is a lower bound on the Hamming distance of their fingerprints. Two points
within distance d both reach a common cell in about d / 2 steps, which turns the range join into an equi-join on it.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_count,
    call_function,
    col,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
)
from xxhash import xxh64_intdigest

from tillcast.llm.components import with_component_minimum
from tillcast.llm.frames import pack_input, row_key, unpack_input, utf8_bytes
from tillcast.operators.lookups import salted_join
from tillcast.operators.staging import pin

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
# Small enough that a batch's per-bit counts fit in uint16.
_SHINGLE_BATCH_SIZE = 50_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view(np.int64)[0]


def simhash(text: str, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a long: the bits set in the XXH64 of more than half the shingles, counting duplicates.

    Text is ASCII-lowercased and split on ASCII whitespace. Too few words form a single shingle; no words give zero.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.array(
                [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
                np.int64,
            )
        )

    return simhash_udf(utf8_bytes(text))


def _shift_left(value: Column, offset: Column) -> Column:
    return call_function("shiftleft", value.cast("long"), offset)


def _to_grid_point(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its popcount."""
    counts = (
        _shift_left(
            bit_count(
                shiftrightunsigned(fingerprint, offset).bitwiseAND(2**segment_bits - 1)
            ),
            lit(offset),
        )
        for offset in range(0, _FINGERPRINT_BITS, segment_bits)
    )
    return reduce(lambda acc, count: acc.bitwiseOR(count), counts)


def _neighbour_cells(point: Column, radius: int, segment_bits: int) -> Column:
    """Return the grid cells within Manhattan distance ``radius`` of a point."""
    offsets = sequence(lit(0), lit(_FINGERPRINT_BITS - 1), lit(segment_bits))

    def get_adjacent_cells(cell: Column, delta: int) -> Column:
        def adjust_segment(offset: Column) -> Column:
            count = call_function("shiftrightunsigned", cell, offset).bitwiseAND(
                2**segment_bits - 1
            )
            new_count = least(greatest(count + delta, lit(0)), lit(segment_bits))
            return cell.bitwiseXOR(_shift_left(count.bitwiseXOR(new_count), offset))

        return transform(offsets, adjust_segment)

    cells = array(point)
    for _ in range(radius):
        expanded = transform(
            cells,
            lambda cell: concat(
                array(cell), get_adjacent_cells(cell, -1), get_adjacent_cells(cell, 1)
            ),
        )
        cells = array_distinct(flatten(expanded))
    return cells


def find_similar_fingerprints(
    fingerprints: DataFrame, max_bits: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Find all pairs ``left`` < ``right`` within Hamming distance ``max_bits`` in one column of distinct fingerprints.

    Narrow segments give a finer grid: with two bits each, unrelated fingerprints share a point once in 2 ** 45 pairs.
    Each fingerprint then expands to about 50 cells for a distance of 2, and 1,200 for 4. Wider segments produce fewer
    cells but more candidate pairs.
    """
    if max_bits < 0 or segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError(
            "max_bits cannot be negative, and segment_bits must be 2, 4, 8, 16 or 32."
        )
    points = fingerprints.toDF("fingerprint").withColumn(
        "point", _to_grid_point(col("fingerprint"), segment_bits)
    )

    def explode_cells(alias: str, radius: int) -> DataFrame:
        cells = _neighbour_cells(col("point"), radius, segment_bits)
        return points.select(
            col("fingerprint").alias(alias), explode(cells).alias("cell")
        )

    candidates = explode_cells("left", (max_bits + 1) // 2).join(
        explode_cells("right", max_bits // 2).hint("merge"), "cell"
    )
    left, right = col("left"), col("right")
    return (
        candidates.filter(
            (left < right) & (bit_count(left.bitwiseXOR(right)) <= max_bits)
        )
        .drop("cell")
        .distinct()
    )


def group_by_simhash(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``fingerprint``, ``component_id`` and ``kept``.

    Documents are connected if their fingerprints differ in at most ``max_bits`` bits. ``component_id`` is the smallest
    id in the connected component, and ``kept`` is true for exactly one row per component, which has that id.
    Fingerprints are deduplicated before the similarity join.

    Null, empty and blank texts have fingerprint zero and so share a component. Only one copy of a duplicate row is kept.
    Null ids sort last, so ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = pin(
        docs.select(
            row_key(key, text).alias("row"), simhash(text, shingle_words).alias("node")
        )
    )
    sort_key = struct(col("row.id").isNull().alias("lacks_id"), "row")
    nodes = pin(
        fingerprints.groupBy("node").agg(
            F.count("*").alias("copies"), F.min(sort_key).alias("first")
        )
    )
    edges = find_similar_fingerprints(nodes.select("node"), max_bits, segment_bits)
    representatives = pin(
        with_component_minimum(nodes, edges, "first", "leader").drop("first")
    )
    clustered = salted_join(
        fingerprints, representatives, ["node"], key_count="copies"
    ).dropDuplicates(["row"])

    duplicate_rank = row_number().over(Window.partitionBy("row").orderBy("row"))
    return unpack_input(
        pack_input(docs, row=row_key(key, text)).join(clustered, "row"),
        fingerprint=col("node"),
        component_id=col("leader.row.id"),
        kept=(col("row") == col("leader.row")) & (duplicate_rank == 1),
    )
