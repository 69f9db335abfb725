"""Fuzzy line deduplication using only built-in DataFrame functions.

Each line is normalised to lower-case words (runs of letters and digits), and exact duplicates are merged.
Distinct lines are bucketed by their SimHash blocks and match if their word-level edit similarity reaches
the threshold. Only the first occurrence in each connected component is kept.

Long words get the highest weight, which avoids computing word frequencies but causes large buckets in
two cases. Clusters of near duplicates are linked through the bucket leader. Lines that only share a
template or passage are separated by fingerprinting them again, weighting their rarest words highest.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    array_union,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    explode,
    explode_outer,
    first,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    min_by,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from courtside.functions.text import prevent_inlining
from courtside.llm.frames import select_texts_with_id, let, join_decisions, workspace
from courtside.llm.line_fingerprints import (
    assign_block_buckets,
    n_voters,
    plain_simhashes,
    skipped_votes,
    required_spare_voters,
    votes,
    within_radius,
)
from courtside.llm.linking import (
    link_buckets,
    merge_components,
    pair_with_leaders,
    find_unresolved_members,
)
from courtside.scaling.components import connected_components
from courtside.scaling.salting import (
    join_salted,
    join_lookup,
    add_salt,
    collect_salts,
    find_duplicate_groups,
)
from courtside.scaling.sizes import broadcast_if_small, is_broadcastable
from courtside.session import default_settings
from courtside.settings import MAX_GROUP_ROWS
from courtside.storage import Materializer, materialize, scratch

# Matches a run of space-separated words. Matching whole runs and splitting them is faster than matching each word.
# The ASCII letters are listed explicitly and first because they are faster to test that way.
_PHRASE_PATTERN = rf"[[{ascii_lowercase}]\p{{L}}\p{{M}}\p{{N}}][[ {ascii_lowercase}]\p{{L}}\p{{M}}\p{{N}}]*"

# Words of at least this many bytes have equal weight, so the voting words are an unbiased sample of the line.
_LONG_WORD_BYTES = 6

# Number of hash bits in a word code. The bits above them store how many bytes short of _LONG_WORD_BYTES the word is.
_HASH_BITS = 60

# Buckets with at most this many lines use all-pairs comparison.
_SMALL_BUCKET_SIZE = 8

# Dropping this many low bits maps a word code to a supplementary code point. The last quarter is reserved.
_UNSPELLED_BITS = 43
_N_POINTS = 1 << 20
_N_SPARE_POINTS = 1 << 18

# Intermediate results are mostly hashes, so dictionary encoding and heavy compression are not worth the time.
_HASH_STORAGE_SETTINGS = {
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "snappy",
}


@dataclass(frozen=True)
class _SimilarityCriteria:
    """Criteria for matching two lines. ``slack`` is the fraction of the longer line's words that may be edited."""

    slack: Fraction
    n_spare: int

    def n_edits(self, *n_words: Column) -> Column:
        longest = greatest(*n_words, lit(0)).cast("long")
        return call_function(
            "div", longest * self.slack.numerator, lit(self.slack.denominator)
        ).cast("int")

    def are_of_like_length(self, *n_words: Column) -> Column:
        return greatest(*n_words) - least(*n_words) <= self.n_edits(*n_words)

    def may_link(self, left: Column, right: Column) -> Column:
        n_words = left["n_words"], right["n_words"]
        is_within_radius = within_radius(
            left["simhash"], right["simhash"], self.n_edits(*n_words)
        )
        return self.are_of_like_length(*n_words) & is_within_radius

    def may_link_here_first(self, left: Column, right: Column) -> Column:
        return ~arrays_overlap(left["skipped"], right["skipped"]) & self.may_link(
            left, right
        )

    def links(self, left: Column, right: Column) -> Column:
        """Run the exact similarity check on two lines' word codes. Two linear-time bounds decide most pairs."""
        n_edits = self.n_edits(size(left), size(right))
        n_mismatches = size(array_remove(_elementwise_equal(left, right), True))
        too_many_unshared = (size(array_except(left, right)) > n_edits) | (
            size(array_except(right, left)) > n_edits
        )
        trimmed = let(
            let(array(left, right), _strip_common_prefix_and_reverse),
            _strip_common_prefix_and_reverse,
        )
        is_similar = let(
            trimmed, lambda pair: _within_edit_distance(pair[0], pair[1], n_edits)
        )
        return (
            when(n_mismatches <= n_edits, True)
            .when(too_many_unshared, False)
            .otherwise(is_similar)
        )


def _elementwise_equal(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a.eqNullSafe(b))


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix from two lines and reverse them. This preserves their edit distance."""
    start = array_position(
        array_append(_elementwise_equal(pair[0], pair[1]), False), False
    ).cast("int")
    return transform(pair, lambda codes: reverse(F.slice(codes, start, size(codes))))


def _within_edit_distance(left: Column, right: Column, n_edits: Column) -> Column:
    """Check whether the word-level edit distance between two lines is at most ``n_edits``."""

    def compute_distance(collisions: Column) -> Column:
        return call_function(
            "levenshtein",
            _encode_as_code_points(left, collisions),
            _encode_as_code_points(right, collisions),
            n_edits,
        )

    collisions = let(sort_array(array_union(left, right)), _find_colliding_codes)
    return when(greatest(size(left), size(right)) <= n_edits, True).otherwise(
        let(collisions, compute_distance) >= 0
    )


def _find_colliding_codes(known: Column) -> Column:
    """Return the codes in a sorted array whose high bits equal those of the previous code.

    If there are more collisions than reserved code points, return all codes.
    """
    collisions = F.filter(
        known, lambda code, i: code.bitwiseXOR(get(known, i - 1)) < 1 << _UNSPELLED_BITS
    )
    return let(
        collisions,
        lambda codes: when(size(codes) <= _N_SPARE_POINTS, codes).otherwise(known),
    )


def _encode_as_code_points(codes: Column, collisions: Column) -> Column:
    """Encode each word as one code point, so that string edit distance counts words.

    Codes in ``collisions`` are assigned from the end of the code point range. All others are mapped by their high bits.
    """

    def to_code_point(code: Column) -> Column:
        reserved_offset = pmod(-array_position(collisions, code), lit(_N_POINTS))
        offset = when(array_contains(collisions, code), reserved_offset).otherwise(
            shiftright(code, _UNSPELLED_BITS)
        )
        return lpad(F.hex(0x10000 + offset), 8, "0")

    return decode(unhex(array_join(transform(codes, to_code_point), "")), "UTF-32")


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _encode_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its word ``codes`` and their hash, ``node``. Higher-weight words have smaller codes."""
    length_prefixes = lit(
        [
            missing_bytes << _HASH_BITS
            for missing_bytes in range(_LONG_WORD_BYTES, 0, -1)
        ]
    )

    def encode_word(word: Column) -> Column:
        length_prefix = coalesce(get(length_prefixes, octet_length(word)), lit(0))
        return length_prefix.bitwiseOR(
            shiftrightunsigned(xxhash64(word), 64 - _HASH_BITS)
        )

    words = split(
        concat_ws(" ", regexp_extract_all(lower("line"), lit(_PHRASE_PATTERN), 0)), " "
    )
    lines = lines.select(
        *lines.drop("line").columns,
        prevent_inlining(transform(words, encode_word)).alias("codes"),
    )
    codes = array_remove("codes", encode_word(lit("")))
    return lines.withColumn("codes", prevent_inlining(codes)).withColumn(
        "node", xxhash64("codes")
    )


def _encode_occurrences(sorted_codes: Column) -> Column:
    """Hash each word code with its occurrence number, so that repeats of a word get distinct codes."""

    def encode_repeats(repeats: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                run = array_repeat(
                    repeats[end], end - coalesce(get(run_ends, run_index - 1), lit(-1))
                )
                return transform(run, lambda code, i: xxhash64(code, i + 2))

            return flatten(transform(run_ends, encode_run))

        run_ends = transform(
            repeats, lambda code, i: when(~code.eqNullSafe(get(repeats, i + 1)), i)
        )
        return let(array_compact(run_ends), encode_runs)

    first_occurrences = transform(
        array_distinct(sorted_codes), lambda code: xxhash64(code, lit(1))
    )
    return concat(
        first_occurrences,
        let(
            F.filter(sorted_codes, lambda code, i: code == get(sorted_codes, i - 1)),
            encode_repeats,
        ),
    )


def _fingerprint_lines(docs: DataFrame, likeness: _SimilarityCriteria) -> DataFrame:
    """Return ``doc_id``, zero-based ``line_no``, ``node``, ``n_words`` and ``votes`` for each line containing a word.

    ``votes`` comes from the highest-weight words. If the allowed edits could change nearly all of a line's long
    words, as in a repetitive line, it also gets ``second_votes``, which weights all occurrences equally.
    """
    lines = _encode_lines(
        docs.select(
            "doc_id", posexplode(_split_lines(col("text"))).alias("line_no", "line")
        )
    )
    lines = lines.withColumn("n_words", size("codes")).filter(col("n_words") > 0)
    n_edits = likeness.n_edits(col("n_words"))
    n_spare = likeness.n_spare
    n_at_risk = n_edits + shiftright(n_edits, 2)
    n_needed = greatest(n_at_risk + 1, lit(n_voters(n_spare)))
    # Spark skips code generation inside higher-order functions, so these steps are computed as separate columns.
    lines = lines.withColumn("codes", sort_array("codes"))
    lines = lines.withColumn(
        "heaviest",
        array_distinct(F.slice("codes", 1, n_needed + shiftright(n_needed, 1))),
    )
    top_codes = when(size("heaviest") >= n_needed, col("heaviest")).otherwise(
        array_distinct("codes")
    )
    lines = lines.withColumn("heaviest", top_codes)
    lines = lines.withColumn("votes", prevent_inlining(votes(col("heaviest"), n_spare)))
    has_enough_long_words = shiftright(
        get("heaviest", n_at_risk), _HASH_BITS
    ).eqNullSafe(0)
    occurrence_votes = let(
        sort_array(_encode_occurrences(col("codes"))),
        lambda occurrences: votes(occurrences, n_spare),
    )
    second_votes = when((n_edits > n_spare) & ~has_enough_long_words, occurrence_votes)
    return lines.select(
        "doc_id",
        "line_no",
        "node",
        "n_words",
        "votes",
        second_votes.alias("second_votes"),
    )


def _find_candidates(
    lines: DataFrame, likeness: _SimilarityCriteria, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return similar-length pairs (``hub``, ``node``) from small buckets, and (``bucket``, ``node``) from large ones.

    Hot buckets, which are too large for one task, are detected by sampling and treated as large without a full count.
    """

    def assign_buckets(df: DataFrame) -> DataFrame:
        line_votes = df.select(
            "node", "n_words", explode(array("votes", "second_votes")).alias("votes")
        ).dropna()
        line_votes = line_votes.withColumn("n_edits", likeness.n_edits(col("n_words")))
        return assign_block_buckets(line_votes, likeness.n_spare).select(
            "bucket", "node", "n_words"
        )

    stride = max(MAX_GROUP_ROWS.of(lines.sparkSession) // (8 * _SMALL_BUCKET_SIZE), 1)
    sample_counts = (
        assign_buckets(lines.filter(col("node") % stride == 0))
        .groupBy("bucket")
        .count()
    )
    hot_buckets = broadcast_if_small(
        checkpoint(
            sample_counts.filter(col("count") > _SMALL_BUCKET_SIZE).drop("count")
        )
    )
    bucketed = assign_buckets(lines)
    bucket_window = Window.partitionBy("bucket")
    members = (
        bucketed.join(hot_buckets, "bucket", "left_anti")
        .withColumn("n", count("*").over(bucket_window))
        .filter(col("n") > 1)
    )
    is_large_bucket = col("n") > _SMALL_BUCKET_SIZE
    members = members.withColumn(
        "few",
        collect_list(when(~is_large_bucket, struct("node", "n_words"))).over(
            bucket_window
        ),
    )
    is_pair = (col("hub.node") < col("node")) & likeness.are_of_like_length(
        col("hub.n_words"), col("n_words")
    )
    candidates = members.withColumn("hub", explode_outer("few")).filter(
        is_large_bucket | is_pair
    )
    candidates = candidates.select(
        when(is_large_bucket, col("bucket")).alias("bucket"),
        col("hub.node").alias("hub"),
        "node",
    )
    candidates = checkpoint(
        candidates.unionByName(
            bucketed.join(hot_buckets, "bucket", "left_semi").drop("n_words"),
            allowMissingColumns=True,
        )
    )
    return (
        checkpoint(candidates.select("hub", "node").dropna().distinct()),
        candidates.select("bucket", "node").dropna(),
    )


def _load_line_codes(
    lines: DataFrame, docs: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Re-read the materialized ``lines`` from their documents and materialize their ``node`` and ``codes``."""
    requested = lines.groupBy("doc_id").agg(collect_set("line_no").alias("line_nos"))
    texts = docs.join(
        requested.hint("broadcast" if is_broadcastable(lines) else "merge"), "doc_id"
    )
    selected_lines = let(
        _split_lines(col("text")),
        lambda doc_lines: transform(
            "line_nos", lambda line_no: get(doc_lines, line_no)
        ),
    )
    encoded = checkpoint(
        _encode_lines(
            texts.select(explode(selected_lines).alias("line")).dropna()
        ).select("node", "codes")
    )
    # Extra rows only appear when several documents share an id.
    return (
        encoded
        if encoded.count() == lines.count()
        else checkpoint(encoded.dropDuplicates(["node"]))
    )


def _prefilter_pairs(
    pairs: DataFrame, signatures: DataFrame, likeness: _SimilarityCriteria
) -> DataFrame:
    """Filter candidate pairs by length and SimHash distance. Assumes each line appears in only a few pairs."""
    traits = signatures.select("node", "traits")
    joined = pairs.join(traits.toDF("hub", "hub_traits"), "hub").join(traits, "node")
    return joined.filter(likeness.may_link(col("hub_traits"), col("traits"))).select(
        "hub", "node"
    )


def _verify_pairs(
    codes: DataFrame, likeness: _SimilarityCriteria, pairs: DataFrame
) -> DataFrame:
    """Filter the materialized ``pairs`` to those that pass the exact similarity check."""
    joined = join_lookup(pairs, codes.toDF("hub", "hub_codes"), ["hub"], ["node"]).join(
        codes, "node"
    )
    return joined.filter(likeness.links(col("hub_codes"), col("codes"))).select(
        "hub", "node"
    )


def _pair_with_largest_group(
    unresolved: DataFrame, likeness: _SimilarityCriteria
) -> DataFrame:
    """Pair each line outside its bucket's largest group with a member of that group, sampled per bucket.

    This connects loose clusters, where each line is similar to many others but none is similar to all.
    """
    rank = struct("is_hub", xxhash64("bucket", "node")).alias("rank")
    traits = col("traits").withField("is_hub", col("is_hub")).alias("traits")
    members = unresolved.select("bucket", "node", rank, traits)
    return pair_with_leaders(
        members, lambda leader, line: line["is_hub"] & likeness.may_link(leader, line)
    )


def _compute_rare_word_votes(
    codes: DataFrame, signatures: DataFrame, likeness: _SimilarityCriteria
) -> DataFrame:
    """Return ``node``, ``traits``, ``n_edits`` and new ``votes`` based on the rarest words among the given lines.

    A word found in only one line cannot match, so it gets no vote and reduces that line's edit budget by one.
    Word frequencies are binned by powers of four, with equal weight within a bin.
    """
    words = codes.select("node", array_distinct("codes").alias("codes"))
    words = words.select(
        "node", size("codes").alias("n_distinct"), explode("codes").alias("code")
    )
    line_window = Window.partitionBy("node")
    words = find_duplicate_groups(words, ["code"], ["node"]).withColumn(
        "level", floor(log(4.0, "n_rows"))
    )
    words = words.withColumn(
        "place", row_number().over(line_window.orderBy("level", "code"))
    )
    words = words.withColumn(
        "n_unique", col("n_distinct") - F.max("place").over(line_window)
    )
    ranked = sort_array(collect_list(struct("place", "code")))["code"].alias("ranked")
    lines = (
        words.filter(col("place") <= n_voters(likeness.n_spare))
        .groupBy("node", "n_unique")
        .agg(ranked)
    )
    lines = lines.select(
        "node", "n_unique", votes(col("ranked"), likeness.n_spare).alias("votes")
    )
    n_edits = likeness.n_edits(col("traits.n_words")) - col("n_unique")
    return lines.join(signatures, "node").select(
        "node", "traits", n_edits.alias("n_edits"), "votes"
    )


def _select_multi_group_buckets(
    lines: DataFrame, roots: DataFrame, likeness: _SimilarityCriteria
) -> DataFrame:
    """Assign the materialized ``lines`` to buckets, dropping single-group buckets because they add no new links."""
    grouped = lines.join(roots, "node", "left").withColumn(
        "group", coalesce("root", "node")
    )
    buckets = (
        assign_block_buckets(grouped, likeness.n_spare)
        .groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
    )
    members = assign_block_buckets(lines, likeness.n_spare).join(
        buckets.filter("mixed").hint("merge"), "bucket", "left_semi"
    )
    return members.select(
        "bucket",
        "node",
        col("traits").withField("skipped", skipped_votes()).alias("traits"),
    )


def _find_near_duplicate_lines(
    distinct_lines: DataFrame,
    docs: DataFrame,
    likeness: _SimilarityCriteria,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the distinct lines that match an earlier line, directly or transitively."""
    # A line whose edit budget is zero even with one more word can only match its exact duplicates.
    lines = distinct_lines.filter(likeness.n_edits(col("n_words") + 1) > 0)
    pairs, large_bucket_members = _find_candidates(lines, likeness, checkpoint)
    candidate_nodes = (
        large_bucket_members.select("node")
        .union(pairs.select(explode(array("hub", "node"))))
        .distinct()
        .hint("merge")
    )
    candidates = checkpoint(
        lines.select("node", "first.*", "n_copies", "n_words").join(
            candidate_nodes, "node", "left_semi"
        )
    )
    codes = _load_line_codes(candidates, docs, checkpoint).hint("merge")
    signatures = candidates.join(plain_simhashes(codes), "node", "left").withColumn(
        "rank", -col("n_copies")
    )
    signatures = checkpoint(
        signatures.select("node", "rank", struct("n_words", "simhash").alias("traits"))
    ).hint("merge")

    members = checkpoint(large_bucket_members.join(signatures, "node"))
    pairs = checkpoint(
        pair_with_leaders(members, likeness.may_link)
        .union(_prefilter_pairs(pairs, signatures, likeness))
        .distinct()
    )
    roots = connected_components(
        _verify_pairs(codes, likeness, pairs), [], "hub", "node"
    )
    unresolved = checkpoint(find_unresolved_members(members, roots))
    if not unresolved.isEmpty():
        codes = checkpoint(codes.join(unresolved, "node", "left_semi"))
        verify = partial(_verify_pairs, codes.hint("merge"), likeness)
        roots = merge_components(
            roots,
            checkpoint(
                verify(checkpoint(_pair_with_largest_group(unresolved, likeness)))
            ),
        )
        rebucketed = checkpoint(
            _select_multi_group_buckets(
                checkpoint(_compute_rare_word_votes(codes, signatures, likeness)),
                roots,
                likeness,
            )
        )
        roots = link_buckets(
            rebucketed, likeness.may_link_here_first, verify, checkpoint, roots
        )

    position = struct("doc_id", "line_no")
    groups = candidates.join(roots.hint("merge"), "node", "left").groupBy(
        coalesce("root", "node")
    )
    first_occurrences = groups.agg(
        min_by("node", struct(position, "node")).alias("node")
    )
    return candidates.join(first_occurrences.hint("merge"), "node", "left_anti").select(
        "doc_id", "line_no"
    )


def find_repeated_lines(
    docs: DataFrame, min_similarity: float = 0.8, recall: float = 0.95
) -> DataFrame:
    """Return ``doc_id`` and zero-based ``line_no`` for all but the first line in each group of matching lines.

    Lines are split on LF. Two lines match only if ``1 - word edit distance / longer line's word count`` is
    at least ``min_similarity``. A pair exactly at the threshold is found with probability ``recall``, assuming
    randomly placed edits, and more similar pairs with higher probability. With the defaults, lines up to
    three edits apart always share a block, as do all similar lines of fewer than twenty words.

    Lines are ordered by document id, then line number. Lines without a letter or digit never match.
    Long lines are not truncated, so verifying a pair can take time proportional to the product of their lengths.
    """
    if not (0 < min_similarity <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_similarity must be above 0 and at most 1, and recall between 0 and 1"
        )
    likeness = _SimilarityCriteria(
        1 - Fraction(min_similarity).limit_denominator(10**6),
        required_spare_voters(min_similarity, recall),
    )
    docs = select_texts_with_id(docs)
    with default_settings(docs.sparkSession, _HASH_STORAGE_SETTINGS), workspace(
        docs.sparkSession
    ) as checkpoint:
        position = struct("doc_id", "line_no")
        content_keys = ["node", "n_words"]
        with scratch(docs.sparkSession) as temp_checkpoint:
            lines = add_salt(
                temp_checkpoint(_fingerprint_lines(docs, likeness)),
                ["doc_id", "line_no"],
            )
            summary_aggs = (
                F.min(position).alias("first"),
                count("*").alias("n_copies"),
                collect_salts(),
            )
            vote_aggs = (
                first(col_name).alias(col_name)
                for col_name in ("votes", "second_votes")
            )
            distinct_lines = checkpoint(
                lines.groupBy(*content_keys).agg(*summary_aggs, *vote_aggs)
            )
            duplicated_lines = join_salted(
                lines,
                distinct_lines.filter(col("n_copies") > 1),
                content_keys,
                hint="merge",
            )
            exact_duplicates = checkpoint(
                duplicated_lines.filter(position != col("first")).select(
                    "doc_id", "line_no"
                )
            )
        return materialize(
            exact_duplicates.union(
                _find_near_duplicate_lines(distinct_lines, docs, likeness, checkpoint)
            )
        )


def remove_repeated_lines(
    docs: DataFrame, min_similarity: float = 0.8, recall: float = 0.95
) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` from ``text``, and add ``n_lines`` and ``n_lines_removed``.

    ``n_lines`` counts the input lines. All other lines, including blank ones, are unchanged. A text with every
    line removed becomes empty; a null text stays null and has zero lines. Rows with a null id keep their text.
    Rows that share an id are not treated as duplicates of each other, and have the same line numbers removed.
    """
    line_nos = sort_array(collect_set("line_no"))
    duplicates_by_doc = (
        find_repeated_lines(docs, min_similarity, recall)
        .groupBy("doc_id")
        .agg(line_nos.alias("line_nos"))
    )

    def build_mask_segment(line_no: Column, index: Column) -> Column:
        previous = coalesce(get("line_nos", index - 1), lit(-1))
        return array_append(array_repeat(lit(False), line_no - previous - 1), True)

    # A per-line boolean mask keeps the rewrite linear in the length of the document.
    removal_mask = flatten(transform("line_nos", build_mask_segment))
    decisions = duplicates_by_doc.select(
        "doc_id", removal_mask.alias("goes"), size("line_nos").alias("n_removed")
    )

    def remove_flagged_lines(decision: Column, lines: Column) -> Column:
        retained_lines = F.filter(
            lines, lambda _, line_no: ~get(decision["goes"], line_no).eqNullSafe(True)
        )
        return struct(
            when(decision.isNull(), col("text"))
            .otherwise(array_join(retained_lines, "\n"))
            .alias("text"),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            coalesce(decision["n_removed"], lit(0))
            .cast("long")
            .alias("n_lines_removed"),
        )

    def apply_decision(decision: Column) -> Column:
        return let(
            _split_lines(col("text")),
            lambda lines: remove_flagged_lines(decision, lines),
        )

    return join_decisions(
        docs,
        decisions,
        "doc_id",
        apply_decision,
        ["text", "n_lines", "n_lines_removed"],
    )
