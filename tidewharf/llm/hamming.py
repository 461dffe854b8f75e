"""Similarity join shared by all searches for fingerprints within a Hamming radius.

A search assigns each distinct `fingerprint` to buckets so that any pair within the radius shares
at least one. A `bucket` is a struct of

- `mask`: the bit positions on which its members match,
- `key`: the value of those bits,
- `skipped`: block masks that deduplicate pairs across buckets. A pair belongs to this bucket
  rather than an earlier one only if it differs in every skipped block.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.llm.columns import let
from tidewharf.llm.simhash import FINGERPRINT_BITS, bit_mask, hamming_distance
from tidewharf.llm.steps import store_narrow
from tidewharf.operators.joins import join_dimension
from tidewharf.sources.scratch import write_and_count

MAX_BUCKET_ROWS = 1024


def bucket(mask: Column, key: Column, skipped: Column) -> Column:
    return F.struct(mask.alias("mask"), key.alias("key"), skipped.alias("skipped"))


def block_buckets(fingerprint: Column, parent: Column, blocks: Column) -> Column:
    """Split `parent` into child buckets, each extending its mask with one of the `blocks` masks."""

    def build_child_bucket(block: Column, position: Column) -> Column:
        mask = parent["mask"].bitwiseOR(block)
        skipped = F.concat(parent["skipped"], F.slice(blocks, 1, position))
        return bucket(mask, fingerprint.bitwiseAND(mask), skipped)

    return F.transform(blocks, build_child_bucket)


def find_neighbours_in_buckets(
    postings: DataFrame, radius: int, max_bucket_rows: int
) -> DataFrame:
    """Self-join postings on bucket and return each `fingerprint` with its `neighbours` within `radius`.

    A fingerprint can have several output rows with disjoint lists, and is omitted if it has no
    neighbours. To limit skew, buckets larger than `max_bucket_rows` are split before the join: their
    varying bits are assigned round-robin to `radius + 1` blocks, so neighbours still match on at
    least one. Splitting repeats until all buckets are small, and never loses a pair.
    """
    small_bucket_dfs, oversized_count = [], None
    while oversized_count != 0:
        stored_postings, oversized_count = write_and_count(
            store_narrow,
            join_dimension(
                postings,
                _find_candidate_buckets(postings, radius, max_bucket_rows),
                "bucket",
                "inner",
            ),
            F.col("blocks").isNotNull(),
        )
        small_bucket_dfs.append(stored_postings.filter(F.col("blocks").isNull()))
        child_buckets = block_buckets(
            F.col("fingerprint"), F.col("bucket"), F.col("blocks")
        )
        postings = stored_postings.select(
            "fingerprint", F.explode(child_buckets).alias("bucket")
        )

    small_buckets = reduce(DataFrame.unionByName, small_bucket_dfs)
    members = small_buckets.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )

    def is_neighbour(candidate: Column) -> Column:
        differing_bits = F.col("fingerprint").bitwiseXOR(candidate)
        is_first_bucket = F.forall(
            "bucket.skipped", lambda block: differing_bits.bitwiseAND(block) != 0
        )
        return (
            (hamming_distance(F.col("fingerprint"), candidate) <= radius)
            & (differing_bits != 0)
            & is_first_bucket
        )

    return (
        small_buckets.join(members, "bucket")
        .select("fingerprint", F.filter("members", is_neighbour).alias("neighbours"))
        .filter(F.size("neighbours") > 0)
    )


def check_radius(radius: int) -> None:
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(
            f"the radius must be from 0 to {FINGERPRINT_BITS - 1} bits, not {radius}"
        )


def round_robin_block_masks(bits: Column, block_count: int) -> Column:
    """Distribute the set bits of `bits` round-robin across `block_count` masks."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)),
        lambda pos: F.bit_get(bits, pos) == 1,
    )

    def build_masks(positions: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(block_count - 1)),
            lambda block: bit_mask(
                F.filter(positions, lambda _, i: i % block_count == block)
            ),
        )

    return let(positions, build_masks)


def block_bit_ranges(block_count: int) -> list[range]:
    """Split the fingerprint's bit positions into `block_count` contiguous ranges of near-equal width."""
    boundaries = (FINGERPRINT_BITS * i // block_count for i in range(block_count + 1))
    return [range(start, end) for start, end in pairwise(boundaries)]


def mask_of(*blocks: range) -> Column:
    mask = sum(1 << bit for block in blocks for bit in block)
    return F.lit(mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)).cast(
        "bigint"
    )


def _find_candidate_buckets(
    postings: DataFrame, radius: int, max_bucket_rows: int
) -> DataFrame:
    """Return buckets with at least two members, with `blocks` masks for splitting oversized ones."""
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    needs_split = (F.col("size") > max_bucket_rows) & (F.bit_count("varying") > radius)
    return (
        postings.groupBy("bucket")
        .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
        .filter(F.col("size") > 1)
        .select(
            "bucket",
            F.when(
                needs_split, round_robin_block_masks(F.col("varying"), radius + 1)
            ).alias("blocks"),
        )
    )
