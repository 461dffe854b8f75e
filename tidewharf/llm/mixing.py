"""Mix the sources of a corpus to target weights, as shards of fixed-length blocks of words.

1. Each source's documents are concatenated in a pseudorandom order and split into blocks.
2. Each output shard samples a block count per source. The draws are multinomial in the sources'
   targets, conditioned on the totals, so that no source misses its target by chance.
3. A source's slots are numbered consecutively across shards and mapped to block indexes by a
   pseudorandom permutation, a new one per epoch. Within an epoch, sampling is without replacement.
4. The blocks are joined to the slots by index.

Only sizes and positions are shuffled until `build_mixed_documents` or `build_mixed_blocks` join in
the text. The mix is deterministic and independent of the input partitioning.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewharf.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    ceil_div,
    deduplicate_documents,
    div,
    document_key,
    let,
    matches,
    words,
)
from tidewharf.llm.ordering import with_exclusive_running_totals
from tidewharf.llm.steps import store_narrow
from tidewharf.operators.joins import join_dimension
from tidewharf.sources.scratch import materialize

# Adds a `weight` column to a DataFrame that has one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

_DRAWS_PER_ROW = 4096
_PERMUTATION_ROUNDS = 32


@dataclass(frozen=True)
class MixSettings:
    """Size and sampling settings for a mix.

    `total_words` defaults to the corpus size, and each source is sampled for at most `max_epochs`.
    A block holds `block_words` words, except at the end of an epoch or of a source's quota. Every
    shard but the last holds `shard_blocks` blocks.
    """

    total_words: int | None = None
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError("epochs, block length and shard length must be positive")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. `origin` wraps the source in a struct as a null-safe join key.

    - `documents`: `origin`, document `key`, `size` in words and `offset` within the source.
    - `sources`: `origin`, `source_size`, `weight` and `target`.
    - `pieces`: the word spans (`start`, `length`) in each `shard` and `slot`, with the `epoch` and
      the `origin`, `offset`, `key` and `size` of the document that each span comes from.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> Weighting:
    """Weight sources by name. The key None matches documents with a null source."""
    by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(by_name)).cast("array<string>"),
        F.lit(list(by_name.values())).cast("array<double>"),
    )
    explicit_weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(
        F.try_element_at(weight_map, F.col("source"))
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(explicit_weight, F.lit(default_weight))
    )


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        ranked = with_exclusive_running_totals(
            flagged, [], ["unnamed", "source"], rank=F.lit(1)
        )
        weight = F.get(F.lit(list(weights)), (F.col("rank") % len(weights)).cast("int"))
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame, weighting: Weighting, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Build the sampling plan for documents with a `source` column.

    The total is allocated to sources by weight. Whatever a source cannot supply within `max_epochs`
    is redistributed among the others, and a null or non-positive weight gets nothing. Null is
    treated as its own source, a null text has no words, and duplicate rows are counted separately.
    """
    doc_sizes = materialize(
        docs.select(
            F.struct("source").alias("origin"),
            document_key(),
            F.size(words("text")).cast("bigint").alias("size"),
        ).withColumn("place", F.xxhash64("key", F.lit(settings.seed)))
    )
    packed = with_exclusive_running_totals(
        doc_sizes, ["origin"], ["place", "key"], offset=F.col("size")
    )
    documents = store_narrow(packed.drop("place"))
    source_sizes = store_narrow(
        doc_sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    )
    sources = store_narrow(_with_targets(weighting(source_sizes), settings))
    slots = _assign_slots(_draws_per_shard(sources, settings), sources, settings)
    return MixPlan(
        documents,
        sources,
        _join_documents_to_slots(documents, slots, settings.block_words),
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Count the words sampled from each input row.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` (the count) and `source`.
    """
    # An empty document shares its offset with the next one, so the join key includes the size.
    join_keys = ["origin", "offset", "size"]
    word_counts = plan.pieces.groupBy(*join_keys).agg(F.sum("length").alias("taken"))
    return join_dimension(
        join_dimension(plan.documents, word_counts, join_keys), plan.sources, "origin"
    ).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "origin.source",
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as rows of `docs`, one for each epoch in which a document is sampled.

    A fully sampled document is unchanged. In a source's last epoch, a document's `text` may be
    trimmed to the sampled blocks.
    """
    sampled = plan.pieces.groupBy("origin", "offset", "epoch", "key", "size").agg(
        F.sum("length").alias("taken"),
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("parts"),
    )

    def concat_spans(spaced_words: Column) -> Column:
        spans = F.transform(
            "parts",
            lambda span: F.slice(spaced_words, span["start"] + 1, span["length"]),
        )
        return F.btrim(F.array_join(F.flatten(spans), ""), F.lit(" \t\n\v\f\r"))

    trimmed_text = let(
        matches(F.col("row.text"), f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), concat_spans
    )
    text = F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(
        trimmed_text
    )
    row = (
        F.col("row").withField("text", text).withField("source", F.col("origin.source"))
    )
    sampled_docs = join_dimension(sampled, deduplicate_documents(docs), "key", "inner")
    return sampled_docs.select(row.alias("row")).select("row.*")


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as training blocks: `shard`, `slot`, `source` and the block's `words`."""
    piece = F.struct("shard", "slot", "start", "length")
    sampled = plan.pieces.groupBy("origin", "offset", "key").agg(
        F.collect_list(piece).alias("pieces")
    )

    def with_words(doc_words: Column) -> Column:
        return F.transform(
            "pieces",
            lambda span: span.withField(
                "words", F.slice(doc_words, span["start"] + 1, span["length"])
            ),
        )

    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "words")))
    return (
        join_dimension(
            sampled,
            deduplicate_documents(docs.select("doc_id", "text")),
            "key",
            "inner",
        )
        .select("origin.source", "offset", F.inline(let(words("row.text"), with_words)))
        .groupBy("shard", "slot", "source")
        .agg(F.flatten(sorted_pieces["words"]).alias("words"))
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a keyed pseudorandom permutation of the range [0, `size`).

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size.
    """

    def swap_or_not(index: Column, round_key: Column) -> Column:
        def maybe_swap(partner: Column) -> Column:
            should_swap = F.xxhash64(round_key, F.greatest(index, partner)) < 0
            return F.when(should_swap, partner).otherwise(index)

        return let(F.pmod(round_key % size - index, size), maybe_swap)

    rounds = F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS))
    round_keys = let(
        key,
        lambda key: F.transform(
            rounds, lambda round_index: F.xxhash64(key, round_index)
        ),
    )
    return F.aggregate(round_keys, index.cast("bigint"), swap_or_not)


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's `target` word count by water-filling, so capped targets sum to the total.

    Sources are exhausted in order of capacity per unit weight. For each source, treating all earlier
    ones as exhausted and the rest as uncapped gives a lower bound on the words per unit weight. The
    bound is exact for one source, so the maximum is the solution.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * settings.max_epochs
    sources = store_narrow(
        sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    corpus_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    total_words = corpus_words if settings.total_words is None else settings.total_words
    cumulative = with_exclusive_running_totals(
        sources.filter(weight > 0).withColumn("reach", capacity / weight),
        [],
        ["reach", "source"],
        dry_supply=capacity,
        dry_weight=weight,
    )
    uncapped_weight = F.greatest(F.lit(total_weight) - F.col("dry_weight"), weight)
    words_per_weight = cumulative.agg(
        F.max((F.lit(total_words) - F.col("dry_supply")) / uncapped_weight)
    ).first()[0]
    target = F.least(weight * (words_per_weight or 0.0), capacity.cast("double"))
    return sources.select(
        F.struct("source").alias("origin"),
        "source_size",
        "weight",
        target.alias("target"),
    )


def _draws_per_shard(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Count `draws` per `origin` and `shard` by permuting all draws and splitting them into shards."""
    target_words = F.round("target").cast("bigint")
    source_size = F.col("source_size")
    quota = div(target_words, source_size) * ceil_div(
        source_size, settings.block_words
    ) + ceil_div(target_words % source_size, settings.block_words)
    quotas = sources.filter(target_words > 0).select("origin", quota.alias("quota"))
    draw_count = quotas.agg(F.sum("quota")).first()[0] or 1
    draw_ranges = with_exclusive_running_totals(
        quotas, [], ["origin"], first=F.col("quota")
    )
    last_draw = F.col("first") + F.col("quota") - 1
    chunk_starts = F.explode(F.sequence("first", last_draw, F.lit(_DRAWS_PER_ROW)))
    draw_ids = F.explode(
        F.sequence("start", F.least(F.col("start") + _DRAWS_PER_ROW - 1, last_draw))
    )
    position = permute_index(F.col("ticket"), F.lit(draw_count), F.lit(settings.seed))
    return (
        _repartition_for_explode(draw_ranges.withColumn("start", chunk_starts), "start")
        .select("origin", draw_ids.alias("ticket"))
        .groupBy("origin", div(position, settings.shard_blocks).alias("shard"))
        .agg(F.count("*").alias("draws"))
    )


def _assign_slots(
    draws: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign an `origin`, `epoch`, `block` and `block_length` to each `slot` of each `shard`."""
    draw_ranges = with_exclusive_running_totals(
        store_narrow(draws), ["origin"], ["shard"], first=F.col("draws")
    )
    source_size = F.col("source_size")
    block_words = settings.block_words
    seed = F.lit(settings.seed)
    draw = F.explode(F.sequence("first", F.col("first") + F.col("draws") - 1))
    num_blocks = ceil_div(source_size, block_words)
    num_full_blocks = div(source_size, block_words)
    epoch = div(F.col("draw"), num_blocks)
    epoch_position = F.col("draw") % num_blocks
    # A source's partial block comes last in each epoch, so the word count before any draw is known.
    permuted_block = permute_index(
        epoch_position, num_full_blocks, F.xxhash64("origin", epoch, seed)
    )
    remaining_words = (
        F.round("target").cast("bigint")
        - epoch * source_size
        - epoch_position * block_words
    )
    slot_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("origin", "draw", seed), "origin", "draw"
    )
    return (
        _repartition_for_explode(
            join_dimension(draw_ranges, sources, "origin"), "origin", "shard"
        )
        .withColumn("draw", draw)
        .select(
            "shard",
            (F.row_number().over(slot_window) - 1).alias("slot"),
            "origin",
            epoch.alias("epoch"),
            F.when(epoch_position < num_full_blocks, permuted_block)
            .otherwise(epoch_position)
            .alias("block"),
            F.least(remaining_words, F.lit(block_words)).alias("block_length"),
        )
    )


def _join_documents_to_slots(
    documents: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Join documents to slots on their blocks and compute the overlapping word spans.

    The merge hint prevents a broadcast: Spark would underestimate the size of `slots` from the few
    count rows that it was exploded from.
    """
    offset = F.col("offset")
    end = F.col("offset") + F.col("size")
    block = F.explode(F.sequence(div(offset, block_words), div(end - 1, block_words)))
    block_start = F.col("block") * block_words
    span_start = F.greatest(offset, block_start)
    length = F.least(end, block_start + F.col("block_length")) - span_start
    return (
        documents.filter(F.col("size") > 0)
        .withColumn("block", block)
        .join(slots.hint("merge"), ["origin", "block"])
        .withColumns(
            {"start": (span_start - offset).cast("int"), "length": length.cast("int")}
        )
        .filter(F.col("length") > 0)
        .drop("block", "block_length")
    )


def _repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode, since the small input would otherwise run in a single task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
