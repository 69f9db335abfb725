"""Queries that apply each corpus operator to a full table. Each query takes ``(spark, data_dir)``."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    crc32,
    floor,
    get,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    unhex,
    zip_with,
)

from courtside.functions.text import prevent_inlining
from courtside.llm import mixing
from courtside.llm.decontamination import find_contamination
from courtside.llm.embeddings import find_near_duplicate_vectors
from courtside.llm.filter_audit import audit_filters, flag_duplicates
from courtside.llm.jaccard import find_jaccard_groups
from courtside.llm.language import identify_language, train_language_model
from courtside.llm.lines import remove_repeated_lines
from courtside.llm.main_text import (
    extract_main_text,
    extract_labelled_blocks,
    train_block_tree,
)
from courtside.llm.page_layouts import generate_labelled_pages
from courtside.llm.pseudonyms import pseudonymize
from courtside.llm.substrings import remove_repeats
from courtside.llm.tables import read_corpus_table
from courtside.llm.whitening import fit_whitening, identity_error, is_finite, whiten
from courtside.llm.words import WHITESPACE_PATTERN, WORD_PATTERN
from courtside.storage import materialize, stored

PSEUDONYM_SECRET_CONF = "spark.courtside.pseudonyms.secret"

# For demo use only: anyone can reverse pseudonyms generated with this key.
_SAMPLE_SECRET = "courtside sample key"


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL used to validate a query's result. It expects views named after the tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each document using the key in ``spark.courtside.pseudonyms.secret``."""
    pseudonymized = pseudonymize(
        _read_documents(spark, data_dir),
        spark.conf.get(PSEUDONYM_SECRET_CONF, _SAMPLE_SECRET),
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("replacements").cast("long").alias("n_replaced"),
        "replacements",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 3 == 1
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_lines_removed"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicate passages of 20+ words, and hash the remaining text."""
    normalized_text = trim(
        regexp_replace(
            "text", rf"(?:[\x09-\x0D]| {WHITESPACE_PATTERN}){WHITESPACE_PATTERN}*", " "
        )
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    deduplicated = remove_repeats(_read_documents(spark, data_dir), min_words=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label, using a cosine similarity threshold of 0.98."""
    grouped = find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )
    return grouped.select(
        "vec_id", "n_links", "component_id", "kept", "beam", "audit_recall"
    )


def trigram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.9 over three-word shingles."""
    return find_jaccard_groups(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and where they occur."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = size("matches").cast("long")
    return contamination.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "matches",
    )


def build_standard_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document sizes, source targets and schedule for the standard mix.

    Source weights cycle through 5, 2, 1. The budget is 150% of the corpus word count, capped at two epochs per source.
    """
    sizes = materialize(mixing.compute_document_sizes(docs))
    sources = mixing.with_cyclic_weights(mixing.compute_source_sizes(sizes), [5, 2, 1])
    targets = mixing.compute_source_targets(sources, budget_share=1.5, max_epochs=2)
    return sizes, targets, mixing.build_mix_schedule(sizes, targets)


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    return mixing.build_mix_report(
        *build_standard_mix(_read_documents(spark, data_dir))
    )


def _squared_deviation(
    vector: Column, n_vectors: int, sums: list[int | None]
) -> Column:
    """Return the exact sum of ``(n_vectors * x - sum) ** 2`` over all dimensions, or null on long overflow."""
    scaled = transform(vector, lambda x: try_multiply(x, lit(n_vectors)))
    diffs = zip_with(scaled, lit(sums).cast("array<long>"), try_subtract)
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four whitened components of each finite embedding.

    The model is fitted on the distinct vectors after quantization to steps of 1/256.
    ``deviation`` is the quantized vector's squared distance from the mean, multiplied by ``n`` squared.
    """
    finite = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = finite.select("vec_id", quantized.alias("embedding"))
    with stored(vectors.select("embedding").distinct()) as distinct_vectors:
        model = fit_whitening(distinct_vectors, n_components=4)
        error = identity_error(whiten(distinct_vectors, model))
        elements = distinct_vectors.filter(size("embedding") == len(model.mean)).select(
            posexplode("embedding")
        )
        sums = [
            total
            for _, total in sorted(
                elements.groupBy("pos").agg(try_sum("col")).collect()
            )
        ]
    deviation = prevent_inlining(
        _squared_deviation(col("embedding"), model.n_rows, sums)
    )
    whitened = whiten(vectors, model).withColumn("deviation", deviation)
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n_rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(error).alias("identity_error"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a decision tree trained on the built-in labelled layouts."""
    tree = train_block_tree(extract_labelled_blocks(generate_labelled_pages(spark)))
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"), tree)
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "n_blocks", "n_blocks_kept")


def filter_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per source for every ordering of five filters, including counts of good and toxic documents.

    The filters reject texts that are short (A), are repetitive (B), have too many uppercase letters (C),
    contain markup symbols (D) or are duplicates (E).
    """
    text, words = col("text"), col("words")
    docs = (
        _read_documents(spark, data_dir).select("doc_id", "source", "text").fillna("")
    )
    docs = docs.withColumn(
        "words", prevent_inlining(regexp_extract_all(text, lit(WORD_PATTERN), 0))
    )
    filter_flags = docs.select(
        "doc_id",
        "source",
        (size(words) < 200).alias("A"),
        (2 * size(array_distinct(words)).cast("long") < size(words)).alias("B"),
        (50 * regexp_count(text, lit("[A-Z]")).cast("long") > length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        *[bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic")]
    )
    flagged_docs = flag_duplicates(
        materialize(filter_flags), "digest"
    ).withColumnRenamed("is_copy", "E")
    audit = audit_filters(
        flagged_docs.join(labels.hint("merge"), "doc_id", "left"),
        failures={name: col(name) for name in "ABCDE"},
        part=col("source"),
        losses={"good_lost": col("quality"), "toxic_lost": col("toxic")},
    )
    metric_cols = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )
    return audit.select(
        "part",
        array_join("filter_order", "").alias("filter_order"),
        "step",
        *metric_cols,
    )
