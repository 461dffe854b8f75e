"""Weighted SimHash fingerprints and near-duplicate search using permuted block tables.

The search follows Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007).
Fingerprints depend only on the text, so they are comparable across runs and corpora.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.llm import hamming
from tidewharf.llm.columns import div, exactly, words
from tidewharf.llm.simhash import FINGERPRINT_BITS, hamming_distance
from tidewharf.llm.steps import store_narrow
from tidewharf.operators.joins import join_dimension

TERM_WORDS = 2
RADIUS = 3

# Frequent terms are short, so term length is a proxy for rarity.
_BYTES_PER_WEIGHT = 7
_MAX_WEIGHT = 3


def fingerprint_texts(
    docs: DataFrame, id_cols: Sequence[str] = ("doc_id",), ngram_size: int = TERM_WORDS
) -> DataFrame:
    """Return `id_cols` and the 64-bit `fingerprint` of each `text` (0 if it is null or has no words).

    Terms are lowercase n-grams of `ngram_size` words, or all words if there are fewer. Each
    occurrence has a weight from 1 (short terms) to 3 (long terms), which is added for bits set in
    its hash and subtracted for the others. Rows with the same ids and text are deduplicated.

    Weights are aggregated map-side, so only one row per text is shuffled.
    """
    position, tokens = F.col("place"), F.col("words")
    term = F.concat_ws(
        " ", *(F.get(tokens, position + offset) for offset in range(ngram_size))
    )
    weight = F.least(
        div(F.octet_length("term"), _BYTES_PER_WEIGHT) + 1, F.lit(_MAX_WEIGHT)
    )
    is_term_start = position <= F.greatest(F.size(tokens) - ngram_size, F.lit(0))
    majority_sql = "2 * sum((shiftright(hash, {bit}) & 1) * weight) > sum(weight)"
    simhash_sql = " | ".join(
        f"if({majority_sql.format(bit=bit)}, shiftleft(1L, {bit}), 0)"
        for bit in range(FINGERPRINT_BITS)
    )
    keys = {f"id_{i}": exactly(name) for i, name in enumerate(id_cols)}
    return (
        docs.select(*keys.values(), F.xxhash64("text"), words(F.lower("text")))
        .toDF(*keys, "text_hash", "words")
        .select("*", F.posexplode_outer(tokens).alias("place", "word"))
        .withColumn("term", term)
        .withColumn("hash", F.xxhash64("term"))
        .withColumn("weight", F.when(is_term_start, weight).otherwise(0))
        .groupBy(*keys, "text_hash")
        .agg(F.expr(simhash_sql))
        .drop("text_hash")
        .toDF(*id_cols, "fingerprint")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 if equal, about 0.5 if unrelated."""
    left, right = (
        F.col(side) if isinstance(side, str) else side for side in (left, right)
    )
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_fingerprint_neighbours(
    df: DataFrame,
    radius: int = RADIUS,
    prefix_block_count: int = 2,
    max_bucket_rows: int = hamming.MAX_BUCKET_ROWS,
) -> DataFrame:
    """For each distinct `fingerprint`, return all others within the Hamming `radius` as `neighbours`.

    The bits are split into `radius + prefix_block_count` blocks. Each combination of
    `prefix_block_count` blocks forms the prefix of one table, and neighbours share a prefix in at
    least one table. The defaults give 10 tables with 25-bit prefixes; 3 prefix blocks give 20 tables
    with 31-bit prefixes, which suits billions of rows. The last two parameters affect the execution
    plan but not the result.

    A fingerprint can have several output rows with disjoint lists. Nulls have no neighbours.
    """
    hamming.check_radius(radius)
    blocks = hamming.block_bit_ranges(radius + prefix_block_count)
    buckets = (
        _table_bucket(blocks, prefix_blocks)
        for prefix_blocks in combinations(blocks, prefix_block_count)
    )
    distinct_fingerprints = store_narrow(df.select("fingerprint").dropna().distinct())
    postings = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    return hamming.find_neighbours_in_buckets(postings, radius, max_bucket_rows)


def with_neighbour_count(df: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add `n_near`: the number of other rows with a `fingerprint` within `radius`, or 0 for null.

    The input is scanned several times, so it should be materialized first.
    """
    copy_counts = store_narrow(
        df.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    )
    neighbours = join_dimension(
        find_fingerprint_neighbours(copy_counts, radius), copy_counts, "fingerprint"
    )
    # Distance is symmetric, so each fingerprint adds its duplicate count to its neighbours' totals.
    neighbour_counts = (
        copy_counts.select("fingerprint", (F.col("copies") - 1).alias("n_near"))
        .union(
            neighbours.select(
                F.inline(_neighbour_counts(F.col("neighbours"), F.col("copies")))
            )
        )
        .groupBy("fingerprint")
        .agg(F.sum("n_near").alias("n_near"))
    )
    packed_rows = df.drop("n_near").select("fingerprint", F.struct("*").alias("row"))
    return join_dimension(packed_rows, neighbour_counts, "fingerprint").select(
        "row.*", F.zeroifnull("n_near").alias("n_near")
    )


def _neighbour_counts(neighbours: Column, copy_count: Column) -> Column:
    def build_count_struct(fingerprint: Column, n_near: Column) -> Column:
        return F.struct(
            fingerprint.alias("fingerprint"), n_near.cast("bigint").alias("n_near")
        )

    own_count = F.array(build_count_struct(F.col("fingerprint"), F.size(neighbours)))
    neighbour_increments = F.transform(
        neighbours, lambda neighbour: build_count_struct(neighbour, copy_count - 1)
    )
    return F.when(copy_count > 1, F.concat(own_count, neighbour_increments)).otherwise(
        own_count
    )


def _table_bucket(blocks: list[range], prefix_blocks: tuple[range, ...]) -> Column:
    """Build one table's bucket, keyed by the concatenated fingerprint bits in `prefix_blocks`."""
    prefix = hamming.mask_of()
    for block in prefix_blocks:
        masked_bits = F.col("fingerprint").bitwiseAND(hamming.mask_of(block))
        bits = F.shiftrightunsigned(masked_bits, block.start)
        prefix = F.shiftleft(prefix, len(block)).bitwiseOR(bits)
    skipped_blocks = [
        block
        for block in blocks[: blocks.index(prefix_blocks[-1])]
        if block not in prefix_blocks
    ]
    skipped_masks = F.array(*map(hamming.mask_of, skipped_blocks)).cast("array<bigint>")
    return hamming.bucket(hamming.mask_of(*prefix_blocks), prefix, skipped_masks)
