"""Mixing sources to target weights, in fixed-length blocks of tokens.

1. Each source's documents are laid end to end and cut into numbered blocks.
2. Every output shard draws how many of its slots go to each source, from a multinomial.
3. A source's draws are numbered across the shards. Draw j falls in pass ``j div blocks`` and takes
   the block that this pass's pseudorandom permutation puts at ``j mod blocks``.
4. Slots are joined to blocks by source and index.

No block is repeated before all of its source's have been taken. Every choice is a hash of the seed,
so reruns and retried tasks agree on any cluster. A token is a run of characters other than ASCII
white space. All of it is built from SQL functions, and documents are never grouped by source alone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelgrove.llm.tables import saved, null_to_empty

TOKEN = r"[^\x20\x09-\x0D]+"
# Tables with one row per source are ranked in one task and broadcast.
MAX_SOURCES = 100_000
# Token offsets are summed within chunks of about this many documents, then across the chunks.
CHUNK_DOCUMENTS = 1024
SAMPLING_BUCKETS = 4096
PERMUTATION_ROUNDS = 64


@dataclass(frozen=True)
class MixSettings:
    """The shape of a mix. ``budget`` is its size as a share of all tokens of the input."""

    budget: float = 1.0
    max_passes: int = 3
    block_tokens: int = 1024
    shard_blocks: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_passes, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(f"Sizes must be positive in {self}")


@dataclass(frozen=True)
class Mix:
    """A drawn mix.

    ``pieces`` has a row for each part of a document that lies in one block, and one for each empty
    document. ``slots`` has a row for each place in an output shard, naming the block that fills it.
    """

    pieces: DataFrame
    slots: DataFrame

    def blocks(self) -> DataFrame:
        """The training data: per ``shard`` and ``slot``, a block's ``text`` and its ``doc_ids``.

        Tokens are joined by single spaces. Only the end of a source, and its last draw, are short.
        """
        parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
        contents = (
            self.pieces.filter(F.col("length") > 0)
            .groupBy("source_index", "block")
            .agg(parts.alias("parts"))
        )
        taken = F.filter("parts", lambda part: part["offset"] < F.col("n_tokens"))
        text = F.call_function(
            "substring_index",
            F.array_join(taken["tokens"], " "),
            F.lit(" "),
            F.col("n_tokens"),
        )
        return self.slots.join(contents, ["source_index", "block"]).select(
            *("shard", "slot", "source", "block", "pass", "n_tokens"),
            taken["doc_id"].alias("doc_ids"),
            text.alias("text"),
        )

    def usage(self) -> DataFrame:
        """Per document: its ``size``, its source's size and ``target``, and tokens ``taken``."""
        slots = self.slots.select("source_index", "block", "n_tokens")
        reach = F.coalesce("n_tokens", F.lit(0)) - F.col("offset")
        facts = ("doc_id", "source", "size", "source_size", "target")
        return (
            self.pieces.join(slots, ["source_index", "block"], "left")
            .groupBy("chunk", "number", *facts)
            .agg(F.sum(F.greatest(F.least("length", reach), F.lit(0))).alias("taken"))
            .select(*facts, "taken")
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, recipe: MixSettings = MixSettings()
) -> Mix:
    """Draw a mix of ``docs`` in which each ``source`` has the share that its ``weight`` asks for.

    A source's target stops at ``max_passes`` times its size, and the excess is shared among the
    others by weight. The mix takes each target exactly, rounded to a whole token.

    Only ``doc_id``, ``text`` and ``source`` are read. Null is a source like any other. A source
    without a positive weight is not taken; the weights of a repeated source add up. Null and empty
    texts have size 0. Repeated rows, and rows with a null id, are documents of their own.
    """
    counts = saved(docs.groupBy(F.col("source").alias("named")).count(), "mix-counts")
    if counts.count() > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources")
    sized = docs.select(
        "doc_id",
        "source",
        null_to_empty().alias("text"),
        F.regexp_count(null_to_empty(), F.lit(TOKEN)).cast("long").alias("size"),
        F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("order"),
    )
    chunk = F.pmod("order", F.ceil(F.col("count") / CHUNK_DOCUMENTS)).alias("chunk")
    sized = sized.join(F.broadcast(counts), _same_source()).select(
        *sized.columns, chunk
    )
    chunks = saved(
        sized.groupBy("source", "chunk").agg(F.sum("size").alias("size")), "mix-chunks"
    )
    sources = saved(_plan_source_quotas(chunks, weights, recipe), "mix-sources")
    return Mix(
        _pack_documents(sized, chunks, sources, recipe), _assign_slots(sources, recipe)
    )


def cycling_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources in code point order, with null last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit([float(value) for value in cycle]), rank % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Where the pseudorandom permutation of ``range(count)`` named by ``key`` puts ``index``.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each round pairs the
    indexes up and swaps some pairs, so it is a bijection for every count, and needs no sort.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), count) - position, count)
        swaps = F.xxhash64(key, step, F.greatest(position, partner)) < 0
        return F.when(swaps, partner).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index, swap_or_not
    )


def _plan_source_quotas(
    chunks: DataFrame, weights: DataFrame, recipe: MixSettings
) -> DataFrame:
    """Per source: its size, its target in tokens, and its ``quota`` of draws."""
    sizes = chunks.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = chunks.agg(F.sum("size")).first()[0] or 0
    asked = weights.groupBy(F.col("source").alias("named")).agg(
        F.sum("weight").alias("weight")
    )
    weighed = sizes.join(asked, _same_source(), "left")

    # Sources reach their caps in the order of cap per weight. The tokens per weight that are left
    # for the others rise until the first source that stays below its cap, so the peak is the level.
    size = F.col("source_size")
    weight = F.when(F.col("weight") > 0, F.col("weight"))
    cap = F.when(weight.isNotNull(), size * recipe.max_passes).otherwise(0)
    filling = Window.orderBy(cap / weight, "source")
    left = recipe.budget * total - _exclusive_prefix_sum(cap, filling)
    level = left / F.sum(weight).over(filling.rowsBetween(0, Window.unboundedFollowing))
    target = F.least(cap, F.max("level").over(Window.partitionBy()) * weight)

    tokens = F.round("target").cast("long")
    divisor = F.greatest(size, F.lit(1))
    blocks = _num_blocks(size, recipe)
    return (
        weighed.withColumn("level", level)
        .withColumn("target", target.cast("double"))
        .select(
            *("source", "source_size", "target"),
            F.row_number().over(Window.orderBy("source")).alias("source_index"),
            (
                _int_div(tokens, divisor) * blocks
                + _num_blocks(tokens % divisor, recipe)
            ).alias("quota"),
        )
    )


def _pack_documents(
    sized: DataFrame, chunks: DataFrame, sources: DataFrame, recipe: MixSettings
) -> DataFrame:
    """Lay each source's documents end to end, and cut them where blocks end."""
    width = recipe.block_tokens
    facts = F.broadcast(sources.withColumnRenamed("source", "named"))
    across_chunks = Window.partitionBy("source_index").orderBy("chunk")
    chunk_starts = chunks.join(facts, _same_source()).select(
        "source_index",
        "chunk",
        _exclusive_prefix_sum(F.col("size"), across_chunks).alias("chunk_start"),
    )
    in_chunk = Window.partitionBy("source_index", "chunk").orderBy(
        "order", "doc_id", "size"
    )
    placed = (
        sized.join(facts, _same_source())
        .withColumn("number", F.row_number().over(in_chunk))
        .withColumn("start", _exclusive_prefix_sum(F.col("size"), in_chunk))
        .join(chunk_starts, ["source_index", "chunk"])
        .withColumn("start", F.col("start") + F.col("chunk_start"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(TOKEN), 0))
    )
    start = F.col("start")
    end = F.col("start") + F.col("size")
    spanned = F.sequence(
        _int_div(start, width), _int_div(F.greatest(end - 1, start), width)
    )
    first = F.greatest(start, F.col("block") * width)
    length = F.least(end, (F.col("block") + 1) * width) - first
    tokens = F.slice("words", (first - start + 1).cast("int"), length.cast("int"))
    return placed.withColumn("block", F.explode(spanned)).select(
        *("doc_id", "chunk", "number", "size", "source", "source_size", "target"),
        *("source_index", "block"),
        (first % width).alias("offset"),
        length.alias("length"),
        F.array_join(tokens, " ").alias("tokens"),
    )


def _sample_shard_counts(sources: DataFrame, recipe: MixSettings) -> DataFrame:
    """Multinomial counts per shard and source, and a closing shard that is open to every source.

    Each slot draws one of as many tickets as there are slots, of which a source owns its quota.
    Tickets are grouped into cells, so that an equi-join finds a ticket's owner.
    """
    total = sources.agg(F.sum("quota")).first()[0] or 0
    cell_size = total // SAMPLING_BUCKETS + 1
    low = F.col("first_ticket")
    high = F.col("first_ticket") + F.col("quota") - 1
    owners = (
        sources.filter(F.col("quota") > 0)
        .withColumn(
            "first_ticket",
            _exclusive_prefix_sum(F.col("quota"), Window.orderBy("source_index")),
        )
        .withColumn(
            "cell",
            F.explode(F.sequence(_int_div(low, cell_size), _int_div(high, cell_size))),
        )
    )
    drawn = (
        sources.sparkSession.range(total)
        .withColumn(
            "ticket", F.pmod(F.xxhash64(F.lit(recipe.seed), "id"), F.lit(max(total, 1)))
        )
        .withColumn("cell", _int_div(F.col("ticket"), cell_size))
        .join(F.broadcast(owners), "cell")
        .filter(F.col("ticket").between(low, high))
        .groupBy(
            "source_index", _int_div(F.col("id"), recipe.shard_blocks).alias("shard")
        )
        .count()
    )
    closing = F.lit(-(-total // recipe.shard_blocks)).cast("long")
    return drawn.union(sources.select("source_index", closing, "quota"))


def _assign_slots(sources: DataFrame, recipe: MixSettings) -> DataFrame:
    """Number each source's draws across the shards, and send them through its permutations.

    Draws beyond a source's quota lapse, and the closing shard makes up for those it fell short of.
    A short last block stays last in every pass, so the tokens before any draw are known.
    """
    width = recipe.block_tokens
    size = F.col("source_size")
    across_shards = Window.partitionBy("source_index").orderBy("shard")
    last_draw = F.least(F.col("first_draw") + F.col("count"), "quota") - 1
    draws = (
        _sample_shard_counts(sources, recipe)
        .withColumn("first_draw", _exclusive_prefix_sum(F.col("count"), across_shards))
        .repartition("shard")
        .join(F.broadcast(sources), "source_index")
        .filter(F.col("first_draw") <= last_draw)
        .withColumn("draw", F.explode(F.sequence("first_draw", last_draw)))
        .withColumn("pass", _int_div(F.col("draw"), _num_blocks(size, recipe)))
        .withColumn("turn", F.col("draw") % _num_blocks(size, recipe))
        .withColumn("key", F.xxhash64(F.lit(recipe.seed), "source", "pass"))
    )
    turn = F.col("turn")
    full_blocks = _int_div(size, width)
    block = F.when(
        turn < full_blocks, permute_index(turn, full_blocks, F.col("key"))
    ).otherwise(turn)
    wanted = F.round("target").cast("long") - F.col("pass") * size
    in_shard = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "draw"), "source_index"
    )
    return draws.select(
        "shard",
        (F.row_number().over(in_shard) - 1).alias("slot"),
        *("source", "source_index", "pass"),
        block.alias("block"),
        F.least(F.lit(width), F.least(size, wanted) - turn * width)
        .cast("int")
        .alias("n_tokens"),
    )


def _same_source() -> Column:
    return F.col("source").eqNullSafe(F.col("named"))


def _exclusive_prefix_sum(value: Column, order: Window) -> Column:
    return F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, 0)) - value


def _num_blocks(tokens: Column, recipe: MixSettings) -> Column:
    return _int_div(tokens + (recipe.block_tokens - 1), recipe.block_tokens)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
