"""Build a training mix from raw documents in five sequential stages.

Every stage processes full texts of any length and returns an empty DataFrame for empty input. The first
four stages preserve all input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    max_by,
    regexp_count,
    size,
    split,
    struct,
    to_json,
)

from courtside.llm.decontamination import find_contaminated_texts, find_contamination
from courtside.llm.jaccard import find_jaccard_groups
from courtside.llm.language import identify_language, train_language_model
from courtside.llm.lines import remove_repeated_lines
from courtside.llm.mixing import extract_scheduled_texts
from courtside.llm.queries import build_standard_mix
from courtside.llm.tables import read_corpus_table
from courtside.llm.words import WORD_PATTERN
from courtside.scaling.sizes import broadcast_if_small
from courtside.storage import exists, materialize, scratch

# Low enough to accept a text split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4

# High enough to accept a text with short quotes in a language missing from the labelled data.
MAX_NOVELTY = 0.3

# A word n-gram of this length is unlikely to match by chance.
MIN_INFORMATIVE_WORDS = 13


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each input row in a struct to avoid name collisions with columns added by an operator."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match no language in the labelled documents.

    Each row is classified independently on its full text, including duplicates and rows with a null id.
    If no document is labelled, there is no training data and all rows are kept.
    """
    model = train_language_model(docs)
    is_known = (col("score") >= (MIN_LANGUAGE_SCORE if model.languages else 0)) & (
        col("novelty") <= MAX_NOVELTY
    )
    return (
        identify_language(_wrap_rows_in_struct(docs), model)
        .filter(is_known)
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, update ``n_chars`` and drop documents with no words left.

    Null and empty texts are dropped. Rows that share an id have the same lines removed, and rows with a
    null id keep all their lines.
    """
    wrapped_docs = _wrap_rows_in_struct(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    cleaned = remove_repeated_lines(wrapped_docs).filter(
        col("text").rlike(WORD_PATTERN)
    )
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Null and empty texts match nothing and are kept. Rows with a null id are dropped. Among rows that share
    an id, the maximum is kept, ordered by text and then by the other columns.
    """
    clusters = find_jaccard_groups(docs, shingle_words=5, threshold=0.8)
    representatives = clusters.filter(col("doc_id") == col("component_id"))
    sort_key = struct("text", to_json(col("row").dropFields("text")))
    deduplicated = (
        _wrap_rows_in_struct(docs)
        .groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
    )
    return deduplicated.join(representatives, "doc_id", "left_semi").select("row.*")


def _find_residual_contamination(
    docs: DataFrame, original_docs: DataFrame, items: DataFrame, item_lines: DataFrame
) -> DataFrame:
    """Return the ids of documents that still contain a line of a benchmark item found in their original text."""
    original_hits = find_contaminated_texts(original_docs, items).select(
        "doc_id", "item_id"
    )
    candidates = docs.join(
        broadcast_if_small(original_hits.select("doc_id")), "doc_id", "left_semi"
    )
    return (
        find_contaminated_texts(candidates, item_lines)
        .select(original_hits.columns)
        .intersect(original_hits)
        .select("doc_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or a fragment of one left by line deduplication.

    One long line of an item counts as a match. A shorter line of at least three words counts if the original
    text with that id in ``documents`` contained the item. Null and empty texts are kept. Duplicate rows get
    the same result, and a row with a null id has no original to check.
    """
    items = read_corpus_table(spark, sf_dir, "benchmark").select("item_id", "text")
    item_lines = items.withColumn("text", explode(split("text", "\n")))
    long_lines = item_lines.filter(
        regexp_count("text", lit(WORD_PATTERN)) >= MIN_INFORMATIVE_WORDS
    )
    clean_docs = find_contamination(
        _wrap_rows_in_struct(docs), items.union(long_lines)
    ).filter(size("matches") == 0)
    if exists(spark, f"{sf_dir}/documents.parquet"):
        contaminated_ids = _find_residual_contamination(
            docs, read_corpus_table(spark, sf_dir, "documents"), items, item_lines
        )
        clean_docs = clean_docs.join(
            broadcast_if_small(contaminated_ids), "doc_id", "left_anti"
        )
    return clean_docs.select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks of the standard mix, to be read in ``slot`` and ``offset`` order.

    Only the input columns ``doc_id``, ``source`` and ``text`` are retained. Long texts are split into chunks;
    null texts, empty texts and rows with a null id produce none. A null source counts as its own source. Rows
    are deduplicated by id, keeping the one with the most words and breaking ties by maximum source and text.
    """
    _, _, schedule = build_standard_mix(docs)
    return extract_scheduled_texts(docs, schedule)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
