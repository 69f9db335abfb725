"""Mix sources to target weights on a low-discrepancy schedule, using only built-in DataFrame functions.

Each source's documents are shuffled once per epoch and packed into blocks with a fixed word count.
The training order is a sequence of slots. Slot i gets the i-th van der Corput point, which falls into
one source's range of the cumulative weights; that source's k-th slot holds its k-th block. Any run
of consecutive slots then closely matches the target proportions, far more evenly than random sampling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lpad,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from courtside.functions.text import prevent_inlining
from courtside.llm.words import WHITESPACE_PATTERN, WORD_PATTERN
from courtside.scaling.running import (
    PART_COLUMN,
    partition_by_range,
    running_count,
    running_sum,
    with_running_aggregates,
)
from courtside.scaling.salting import join_lookup
from courtside.storage import materialize

# Points per cell. Each source's range is exploded into the cells it overlaps, turning a range join into an equi-join.
_CELL_POINTS = 256


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _n_parts(df: DataFrame) -> int:
    """Return the number of partitions used for a source's running sum. It does not affect results."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return df.withColumn("source_key", struct("source")).drop("source")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words. A null text has size 0.

    Rows with a null id cannot be scheduled and are dropped. For duplicate ids, the largest document is kept.
    """
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    sizes = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct(size, "source").alias("row")
    )
    return (
        sizes.groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.source", "row.size")
    )


def compute_source_sizes(sizes: DataFrame) -> DataFrame:
    """Sum document sizes per ``source`` into ``source_size``. Null is treated as a regular source."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by cycling through ``weights`` over the sources in code-point order, nulls last."""
    order_cols = ["is_null", "source"]
    sources = partition_by_range(
        sources.withColumn("is_null", isnull("source")), [], order_cols
    )
    ranked = with_running_aggregates(sources, [], order_cols, rank=running_count())
    weight = get(
        lit([float(weight) for weight in weights]),
        ((col("rank") - 1) % len(weights)).cast("int"),
    )
    return ranked.select("source", "source_size", weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, budget_share: float = 1.0, max_epochs: float = 2.0
) -> DataFrame:
    """Compute each source's ``target`` word count from ``source``, ``source_size`` and ``weight``.

    A budget of ``budget_share`` times the total size is allocated by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed until none exceeds its cap. Null
    and negative weights count as 0. Sources reach their caps in order of cap-to-weight ratio, so the final
    words per unit of weight can be computed from running sums in that order, without iterating.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    sources = sources.select("source", "source_size", weight.alias("weight"))
    order_cols = ["full_at", "source"]
    sources = partition_by_range(
        sources.withColumn("full_at", try_divide(cap, weight)), [], order_cols
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = with_running_aggregates(
        sources.filter(weight > 0),
        [],
        order_cols,
        caps=running_sum(cap),
        weights=running_sum(weight),
    )
    remaining_words = budget_share * (total_size or 0) - (col("caps") - cap)
    remaining_weight = (total_weight or 0) - (col("weights") - weight)
    words_per_weight = (
        running_totals.agg(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        "weight",
        least(cap, weight * words_per_weight).alias("target"),
    )


def _allocate_source_ranges(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each source an integer word ``quota`` and a contiguous range of points, one per block."""
    quotas = targets.select(
        "source", "source_size", F.round("target").cast("long").alias("quota")
    ).filter("quota > 0")
    n_blocks = _integer_divide(col("quota") + block_words - 1, block_words)
    source_ranges = with_running_aggregates(
        partition_by_range(quotas, [], ["source"]),
        [],
        ["source"],
        stretch_end=running_sum(n_blocks),
    )
    return materialize(
        source_ranges.withColumn("stretch", col("stretch_end") - n_blocks).drop(
            PART_COLUMN
        )
    )


def _assign_slots(source_ranges: DataFrame) -> DataFrame:
    """Return each filled ``slot`` with its source's range start (``stretch``) and its rank in that source (``block``).

    The first 2^b van der Corput points, scaled by 2^b, are a permutation of the integers below 2^b, so
    each source gets exactly one slot per block. Points beyond the last range are unused.
    """
    n_bits = max(
        (source_ranges.agg(F.max("stretch_end")).first()[0] or 1) - 1, 1
    ).bit_length()
    point = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    points = source_ranges.sparkSession.range(1 << n_bits).select(
        col("id").alias("slot"), point.alias("point")
    )
    first_cell, last_cell = (
        _integer_divide(bound, _CELL_POINTS)
        for bound in (col("stretch"), col("stretch_end") - 1)
    )
    cells = source_ranges.select(
        "stretch", "stretch_end", explode(sequence(first_cell, last_cell)).alias("cell")
    )
    filled_slots = (
        points.withColumn("cell", _integer_divide(col("point"), _CELL_POINTS))
        .join(cells, "cell")
        .filter((col("point") >= col("stretch")) & (col("point") < col("stretch_end")))
        .select(
            "stretch",
            "slot",
            shiftright(col("slot") * _n_parts(source_ranges), n_bits).alias(
                PART_COLUMN
            ),
        )
    )
    ranked = with_running_aggregates(
        filled_slots, ["stretch"], ["slot"], rank=running_count()
    )
    return ranked.select("stretch", (col("rank") - 1).alias("block"), "slot")


def _pack_documents_into_blocks(
    sizes: DataFrame, source_ranges: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document chunks in each block. Only a source's last epoch and last block may be partial."""
    docs = join_lookup(
        _with_null_safe_key(sizes.filter(col("size") > 0)),
        _with_null_safe_key(source_ranges),
        ["source_key"],
        ["doc_id"],
    )
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")).cast("int") - 1)
    shuffled = (
        docs.withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
        .withColumn(
            PART_COLUMN, shiftright(shiftright("draw", 32) * _n_parts(sizes), 32)
        )
    )
    running_totals = with_running_aggregates(
        materialize(shuffled),
        ["stretch", "epoch"],
        ["draw", "doc_id"],
        through=running_sum("size"),
    )
    start = col("epoch") * col("source_size") + col("through") - col("size")
    end = least(start + col("size"), col("quota"))
    blocks = sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    chunk_start = greatest(start, col("block") * block_words)
    chunk_end = least(end, (col("block") + 1) * block_words)
    return (
        running_totals.filter(start < col("quota"))
        .withColumn("block", explode(blocks))
        .select(
            *("stretch", "block", "source_key.source", "doc_id", "epoch"),
            (chunk_start % block_words).alias("offset"),
            (chunk_start - start).alias("first_word"),
            (chunk_end - chunk_start).alias("n_words"),
        )
    )


def build_mix_schedule(
    sizes: DataFrame, targets: DataFrame, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """Build a schedule from ``compute_document_sizes`` and ``compute_source_targets``, with one row per document chunk.

    The training order is by ``slot``, which has gaps, then ``offset`` within the block. A chunk covers
    ``n_words`` from zero-based ``first_word`` of ``doc_id`` in ``source``, in the given ``epoch``.
    Each source contributes its target, rounded to the nearest word. Empty documents and sources without
    a target produce no rows, and very long documents span many blocks. The order depends only on ids
    and the seed; ties in the shuffle go to the smaller id.
    """
    if block_words < 1:
        raise ValueError("block_words must be positive")
    source_ranges = _allocate_source_ranges(targets, block_words)
    chunks = _pack_documents_into_blocks(
        sizes.select("doc_id", "source", "size"), source_ranges, block_words, seed
    )
    scheduled = chunks.join(_assign_slots(source_ranges), ["stretch", "block"])
    return scheduled.select(
        "slot", "offset", "source", "doc_id", "epoch", "first_word", "n_words"
    )


def build_mix_report(
    sizes: DataFrame, targets: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Report each document's ``size``, source size and ``target``, scheduled words (``taken``) and ``first_slot``."""
    usage = schedule.groupBy("doc_id").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    docs = join_lookup(
        _with_null_safe_key(sizes),
        _with_null_safe_key(targets),
        ["source_key"],
        ["doc_id"],
    ).join(usage, "doc_id", "left")
    scheduled_words = coalesce("taken", lit(0)).alias("taken")
    return docs.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        scheduled_words,
        "source_key.source",
        "first_slot",
    )


def extract_scheduled_texts(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add each chunk's ``text`` to the schedule, preserving the whitespace after each word.

    Documents are deduplicated by id, keeping the row with the most words, then the greatest source, then text.
    """
    chunks = schedule.groupBy("doc_id").agg(
        collect_list(struct(*schedule.columns)).alias("pieces")
    )
    largest = F.max(struct(regexp_count("text", lit(WORD_PATTERN)), "source", "text"))
    texts = docs.groupBy("doc_id").agg(largest["text"].alias("text"))
    words = prevent_inlining(
        regexp_extract_all("text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)
    ).alias("words")
    chunk_words = F.slice(
        "words", (col("first_word") + 1).cast("int"), col("n_words").cast("int")
    )
    exploded_chunks = (
        texts.join(chunks, "doc_id")
        .select("pieces", words)
        .select("words", inline("pieces"))
    )
    return exploded_chunks.select(
        *schedule.columns, array_join(chunk_words, "").alias("text")
    )
