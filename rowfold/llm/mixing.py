"""Mix sources according to target weights, using only DataFrame functions.

1. Each source's documents are concatenated in pseudorandom order and split into blocks with a fixed word count.
2. Each output shard samples how many of its slots go to each source. The counts are multinomial, conditioned on each
   source's total: unconstrained sampling would miss a small source's target and could exceed its epoch limit.
3. Each source's slots are numbered across shards, and a keyed permutation maps each number to a block index.
   Every epoch has its own permutation, so no block repeats until all blocks have been used.
4. Slots are joined to blocks on source and block index.

Only metadata is shuffled until ``get_mixed_documents`` or ``get_mixed_blocks`` joins in the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    ceil,
    char_length,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from rowfold.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    doc_id,
    materialize_with_row_ids,
    text_hash,
)
from rowfold.llm.offsets import (
    get_shuffle_partitions,
    exclusive_running_sum,
    uniform,
    with_offsets,
)
from rowfold.operators.joins import attach
from rowfold.operators.ranking import with_row_numbers
from rowfold.plans.sizing import broadcast_if_small, joined_by_shuffle
from rowfold.plans.workspace import materialize

PERMUTATION_ROUNDS = 24
TICKETS_PER_ROW = 16384
IDENTITY_COLUMNS = ("doc_id", "source", "text_hash")
PROVENANCE_COLUMNS = ("epoch", "first_word", "n_words")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: either a mapping from source name to weight, where missing sources default to 0 and None is the key
            for the null source, or a list assigned cyclically to the sources in code point order, nulls last.
        budget: the size of the mix as a multiple of the corpus size.
        max_epochs: the cap on each source's contribution, as a multiple of its size. Any excess is redistributed to
            the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and no weight, budget or limit may be negative"
            )
        if min(self.block_words, self.shard_blocks) < 1:
            raise ValueError("Blocks and shards cannot be empty")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. ``__row`` identifies an input row.

    Attributes:
        sizes: ``__row``, doc_id, source, text_hash and size (word count).
        targets: source, source_size, weight and target.
        spans: the document spans assigned to each slot: shard, slot, epoch, block, offset (within the block),
            start (within the document), length, and the columns of ``sizes``.
    """

    sizes: DataFrame
    targets: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with its source's target, the words ``taken`` (including repeats) and their ``shards``."""
        shards = sort_array(collect_set("shard")).alias("shards")
        row_usage = self.spans.groupBy("__row").agg(
            F.sum("length").alias("taken"), shards
        )
        joined = attach(
            self.sizes.join(row_usage, "__row", "left"), self.targets, ["source"]
        ).fillna(0, ["taken"])
        shards = coalesce("shards", array()).alias("shards")
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source", shards
        )


def mix_sources(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Sample a mix in which each ``source`` contributes its target word count, rounded down.

    All blocks are full except a source's last block and the block that reaches its target. The result is deterministic
    for the same rows and config, regardless of partitioning. Null is treated as a regular source. Null and empty texts
    have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows and rows with a null id are each
    counted separately. Other columns are ignored, and an empty table produces an empty mix.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes = materialize_with_row_ids(
        docs.select(*_identity_columns(), word_count.alias("size")), "sizes"
    )
    targets = _compute_source_targets(sizes, config)
    slots = _assign_blocks_to_slots(
        _sample_shard_counts(targets, config), targets, config
    )
    joined = attach(
        slots,
        joined_by_shuffle(_assign_documents_to_blocks(sizes, config)),
        ["source", "block"],
        "inner",
    )
    spans = joined.withColumn(
        "length", least("length", col("wanted") - col("offset"))
    ).filter("length > 0")
    return MixPlan(sizes, targets, spans.drop("wanted"))


def get_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the sampled rows of ``docs``, one per contiguous word span in each epoch.

    PROVENANCE_COLUMNS record the zero-based epoch and span, overwriting existing columns with those names. A fully
    sampled document keeps its original text. A partial span runs from its first word to its last, and ``n_chars`` is
    recomputed if present. Rows with the same id, source and text are all represented by the one whose other columns
    have the lowest hash.
    """
    parts = sort_array(collect_list(struct("start", "length")))
    epoch_parts = plan.spans.groupBy("__row", "epoch", *IDENTITY_COLUMNS, "size").agg(
        parts.alias("parts")
    )
    sampled_docs = _with_documents(
        epoch_parts.withColumn("parts", _merge_adjacent_parts(col("parts"))), docs
    )
    is_full_doc = col("parts")[0]["length"] == col("size")
    text = col("doc.text")
    texts = (
        when(is_full_doc, array(text))
        .otherwise(_extract_excerpts(text, col("parts")))
        .alias("text")
    )
    row = col("doc").withField("text", col("text"))
    for name, source_col in zip(
        PROVENANCE_COLUMNS, ("epoch", "parts.start", "parts.length")
    ):
        row = row.withField(name, col(source_col))
    spans = sampled_docs.select("doc", "epoch", inline(arrays_zip("parts", texts)))
    mixed = spans.select(row.alias("doc")).select("doc.*")
    return (
        mixed.withColumn("n_chars", char_length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def get_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the training blocks: shard, slot, source and ``parts``, each document's doc_id and text in block order."""
    parts = collect_list(struct("shard", "slot", "offset", "start", "length"))
    sampled_docs = _with_documents(
        plan.spans.groupBy("__row", *IDENTITY_COLUMNS).agg(parts.alias("parts")), docs
    )
    texts = _extract_excerpts(col("doc.text"), col("parts")).alias("text")
    spans = sampled_docs.select("source", "doc_id", inline(arrays_zip("parts", texts)))
    sorted_parts = sort_array(collect_list(struct("parts.offset", "doc_id", "text")))
    return spans.groupBy("parts.shard", "parts.slot", "source").agg(
        sorted_parts.alias("parts")
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of 0 to ``count`` - 1.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which works for any count and needs no lookup table.
    """

    def swap_or_not(position: Column, round_id: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_id), count) - position, count)
        return when(
            xxhash64(key, round_id, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(PERMUTATION_ROUNDS)), index.cast("long"), swap_or_not
    )


def _identity_columns() -> list[Column]:
    return [doc_id(), col("source").cast("string").alias("source"), text_hash()]


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count, iteratively redistributing the excess of capped sources by weight."""
    source_sizes = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes"
    )
    sources = materialize(_with_source_weights(source_sizes, config.weights), "sources")
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, weight)),
        )
        corpus_size, capped_size, uncapped_weight = (
            total or 0 for total in sources.agg(*sums).first()
        )
        remaining_budget = config.budget * corpus_size - config.max_epochs * capped_size
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return broadcast_if_small(
                sources.withColumn("target", least(weight * words_per_weight, cap))
            )
        words_per_weight = remaining_budget / uncapped_weight


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        names = lit([name for name in weights if name is not None]).cast(
            "array<string>"
        )
        values = lit(
            [float(value) for name, value in weights.items() if name is not None]
        ).cast("array<double>")
        mapped_weight = coalesce(
            try_element_at(map_from_arrays(names, values), "source"), lit(0.0)
        )
        return sources.withColumn(
            "weight",
            when(isnull("source"), float(weights.get(None, 0))).otherwise(
                mapped_weight
            ),
        )
    ordered = with_row_numbers(
        sources.withColumn("unnamed", isnull("source")),
        [],
        ["unnamed", "source"],
        "place",
    )
    weight = get(
        lit([float(value) for value in weights]),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    return ordered.select("source", "source_size", weight.alias("weight"))


def _assign_documents_to_blocks(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row for each block that a document overlaps."""
    sort_key = uniform(lit(config.seed), "doc_id", "text_hash")
    block_words = config.block_words
    doc_offsets = with_offsets(
        sizes.filter("size > 0"),
        "begin",
        ["source"],
        col("size"),
        sort_key,
        [*IDENTITY_COLUMNS, "__row"],
    )
    blocks = explode(
        expr(f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})")
    )
    block_start = col("block") * block_words
    start = greatest("begin", block_start)
    end = least(col("begin") + col("size"), block_start + block_words)
    span_cols = {
        "offset": start - block_start,
        "start": start - col("begin"),
        "length": end - start,
    }
    return doc_offsets.withColumn("block", blocks).withColumns(span_cols).drop("begin")


def _sample_shard_counts(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Sample the slot count per shard and source, and add each source's running total over the preceding shards.

    Sampling is without replacement: each block in a source's quota gets a global index (``ticket``), and the indices
    are permuted and split into shards.
    """
    full_epochs = expr("floor(target) div source_size")
    remainder = floor("target") % col("source_size")
    quota = full_epochs * ceil(col("source_size") / config.block_words) + ceil(
        remainder / config.block_words
    )
    quotas = targets.filter("target >= 1").select("source", quota.alias("quota"))
    total_blocks = quotas.agg(F.sum("quota")).first()[0] or 1
    index_ranges = (
        with_offsets(quotas, "first", [], col("quota"), uniform("source"), ["source"])
        .withColumn("last", col("first") + col("quota") - 1)
        .withColumn("first", explode(sequence("first", "last", lit(TICKETS_PER_ROW))))
        .repartition(get_shuffle_partitions(targets.sparkSession), "first")
    )
    index = explode(
        sequence("first", least("last", col("first") + TICKETS_PER_ROW - 1))
    )
    permuted_index = permute_index(col("ticket"), lit(total_blocks), lit(config.seed))
    assignments = index_ranges.withColumn("ticket", index).withColumn(
        "shard", floor(permuted_index / config.shard_blocks)
    )
    counts = materialize(
        assignments.groupBy("shard", "source").count(), "source-counts"
    )
    return with_offsets(
        counts,
        "drawn",
        ["source"],
        col("count"),
        col("shard") * config.shard_blocks / total_blocks,
    )


def _assign_blocks_to_slots(
    counts: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign a block to each slot. ``wanted`` is the number of words still needed to reach the source's target."""
    shard_cols = {
        "first_slot": exclusive_running_sum("count", ["shard"], ["source"]),
        "shard_size": F.sum("count").over(Window.partitionBy("shard")),
    }
    seed = lit(config.seed)
    block_words = config.block_words
    n_blocks_sql = f"((source_size + {block_words - 1}) div {block_words})"
    n_full_blocks = expr(f"source_size div {block_words}")
    slots = (
        attach(counts.withColumns(shard_cols), targets, ["source"])
        .repartition(get_shuffle_partitions(counts.sparkSession), "shard", "source")
        .withColumn("turn", explode(sequence(lit(0), col("count") - 1)))
        .withColumns(
            {
                "epoch": expr(f"(drawn + turn) div {n_blocks_sql}"),
                "index": expr(f"(drawn + turn) % {n_blocks_sql}"),
            }
        )
    )
    # The partial block comes last in every epoch, so the words sampled so far can be derived from the index alone.
    index = col("index")
    block = when(
        index < n_full_blocks,
        permute_index(index, n_full_blocks, xxhash64(seed, "source", "epoch")),
    )
    return slots.select(
        "shard",
        permute_index(
            col("first_slot") + col("turn"), col("shard_size"), xxhash64(seed, "shard")
        ).alias("slot"),
        "source",
        "epoch",
        block.otherwise(index).alias("block"),
        (
            floor("target") - col("epoch") * col("source_size") - index * block_words
        ).alias("wanted"),
    )


def _with_documents(samples: DataFrame, docs: DataFrame) -> DataFrame:
    """Join in the full input row as ``doc``. The deduplication and the join share a single shuffle of the text."""
    non_null_keys = {
        "id_key": zeroifnull("doc_id"),
        "source_key": xxhash64(isnull("doc_id"), "source"),
    }
    join_keys = ["text_hash", *non_null_keys]
    keyed = (
        docs.select(*_identity_columns(), struct("*").alias("doc"))
        .withColumns(non_null_keys)
        .select(*join_keys, "doc")
    )
    tiebreaker = xxhash64(to_json(col("doc").dropFields("text")))
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(tiebreaker))
    deduplicated = (
        keyed.withColumn("place", row_number).filter("place = 1").drop("place")
    )
    return samples.withColumns(non_null_keys).join(
        joined_by_shuffle(deduplicated), join_keys
    )


def _merge_adjacent_parts(parts: Column) -> Column:
    """Merge parts where one starts at the end of the previous one. ``parts`` must be sorted."""

    def merge_or_append(acc: Column, part: Column) -> Column:
        last = element_at(acc, -1)
        preceding = F.slice(acc, 1, size(acc) - 1)
        merged = array_append(
            preceding, last.withField("length", last["length"] + part["length"])
        )
        is_adjacent = last["start"] + last["length"] == part["start"]
        return when(is_adjacent, merged).otherwise(array_append(acc, part))

    return aggregate(
        F.slice(parts, 2, size(parts)), F.slice(parts, 1, 1), merge_or_append
    )


def _extract_excerpts(text: Column, parts: Column) -> Column:
    """Extract each part's words, preserving the whitespace between them. The text is tokenized once for all parts."""

    def extract_parts(words: Column) -> Column:
        def extract_part(part: Column) -> Column:
            start = part["start"].cast("int")
            length = part["length"].cast("int")
            last_word = regexp_extract(get(words, start + length - 1), WORD_PATTERN, 0)
            return concat(
                array_join(F.slice(words, start + 1, length - 1), ""), last_word
            )

        return transform(parts, extract_part)

    return transform(
        array(regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)),
        extract_parts,
    )[0]
