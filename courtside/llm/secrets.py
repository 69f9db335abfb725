"""Secret scanning with DataFrame functions: high-recall regexes, then a random forest to filter false positives.

The patterns match anything that looks random or is assigned to a credential. The forest is trained on
manually labelled findings and classifies candidates by length, character transitions, dictionary word
coverage, path and surrounding keywords. Its trees are compiled to SQL CASE expressions.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from courtside.functions.text import prevent_inlining
from courtside.storage import scratch

CONTEXT_CHARS = 48

# Keywords that typically precede a password, any credential, or a harmless random string.
_PASSWORD_WORDS = "passw|passphrase|pwd"
_CREDENTIAL_WORDS = f"{_PASSWORD_WORDS}|secret|token|key|credential|auth|bearer"
_HARMLESS_WORDS = "commit|sha|md5|hash|checksum|digest|uuid|etag|integrity|revision|trace|request|build|public"

# Keywords that indicate a placeholder when found in or near a value.
PLACEHOLDER_WORDS = (
    "example|sample|dummy|fake|mock|placeholder|changeme|redacted|your|xxxx"
)

# Path patterns for tests, documentation and generated files, and for configuration files.
_HARMLESS_PATHS = r"test|spec|fixture|example|sample|docs?\b|readme|vendor|lock|\.md$"
_SETTINGS_PATHS = (
    r"\.env|conf|settings|secret|credential|deploy|\.ya?ml$|\.properties$|\.ini$|\.pem$"
)

# Documented access key prefixes, and the start of a PEM private key header.
_KEY_PREFIXES = "AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|sk-|AIza|eyJ|-----BEGIN"

# Words common in identifiers and placeholders.
DICTIONARY = tuple("""
    access account admin api app array auth base buffer build cache call change check class client code config
    connect content context count create data date debug default delete demo dummy element email enable encode env
    error event example factory fake field file format from function get group handle header here host http image
    index info input insert item json key length level line link list load local log main manage map max message
    method min mock model module name new node number object option order output page param parse pass path
    placeholder port process product property query read replace request resource response result route sample
    secret server service session set size source state status store stream string system table test text time token
    type update url user util value version view word write your
    """.split())

# A credential name followed by an assignment operator, allowing for alignment whitespace.
_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|passphrase|pwd|secret|token|key)["'\]]{0,2}[ \t]{0,32}(?:=>|:=|[=:])[ \t]{0,32}"""

# Alternatives, in order: a private key block, a password in a URL, a quoted or unquoted value assigned to a
# credential, and a long token containing a digit or a lowercase-to-uppercase transition. Cheap lookbehinds
# rule out most positions early.
_CANDIDATE_PATTERN = (
    r"(?<!\w)(?:"
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
    r"|(?<=:)(?<=://[\w.-]{1,32}:)[^\s@/]{4,}+(?=@)"
    rf"""|(?<=["'])(?<={_ASSIGNMENT_PATTERN}["'])[^\r\n"']{{6,}}+(?=["'])"""
    rf"""|(?<=[=:>"']|[=:> \t][ \t])(?![\s=>])(?<={_ASSIGNMENT_PATTERN}["']?)[^\s"',;]{{6,}}+"""
    r"|(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]++={0,2})"
)


def find_candidates(docs: DataFrame, path_col: str | None = None) -> DataFrame:
    """Return one row per candidate secret: ``doc_id``, ``path``, ``start``, ``candidate``, ``before`` and ``after``.

    ``path_col`` names the source path column. ``start`` is a zero-based offset in code points. Context extends
    up to 48 characters on each side, stopping at an adjacent candidate. Null text yields no candidates,
    duplicate rows are reported once, and null IDs or paths are preserved. Texts are scanned in full
    regardless of length, and only candidates are shuffled.
    """
    source_path = (
        (col(path_col) if path_col else lit(None)).cast("string").alias("path")
    )
    candidates = prevent_inlining(
        regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    ).alias("candidates")
    matched_docs = docs.select("doc_id", source_path, "text", candidates).filter(
        size("candidates") > 0
    )
    digest_and_gaps = struct(
        xxhash64("text").alias("digest"),
        split("text", _CANDIDATE_PATTERN).alias("gaps"),
    )
    matched_docs = matched_docs.select(
        "doc_id", "path", "candidates", inline(array(digest_and_gaps))
    )
    gap_before, gap_after = (get("gaps", col("place") + offset) for offset in (0, 1))
    key_cols = ["doc_id", "path", "digest"]
    exploded = matched_docs.select(
        "*", posexplode("candidates").alias("place", "candidate")
    ).select(
        *key_cols,
        "place",
        "candidate",
        (F.length(gap_before) + F.length("candidate")).alias("advance"),
        right(gap_before, lit(CONTEXT_CHARS)).alias("before"),
        left(gap_after, lit(CONTEXT_CHARS)).alias("after"),
    )
    start = F.sum("advance").over(
        Window.partitionBy(*key_cols).orderBy("place")
    ) - F.length("candidate")
    return exploded.distinct().select(
        "doc_id", "path", start.alias("start"), "candidate", "before", "after"
    )


def _build_features() -> dict[str, Column]:
    """Build the classifier's feature expressions, treating null inputs as empty strings."""
    value, before, after, path = (
        coalesce(name, lit("")) for name in ("candidate", "before", "after", "path")
    )

    def normalize_by_length(count: Column) -> Column:
        return count / greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return normalize_by_length(regexp_count(value, lit(pattern)))

    def contains_pattern(text: Column, pattern: str) -> Column:
        return lower(text).rlike(pattern)

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    code_points = transform(split(value, ""), F.ascii)
    deltas = zip_with(
        code_points,
        F.slice(code_points, 2, F.length(value)),
        lambda code, next_code: next_code - code,
    )
    preceding_words = regexp_extract(before, r"(?:\w+\W+)?\w*\W*$", 0)
    context = concat_ws(" ", before, after)
    features = {
        "length": F.length(value),
        "distinct_characters": size(array_distinct(code_points)),
        "digit_share": match_rate(r"\d"),
        "letter_digit_transitions": match_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_rate(r"[\W_](?=[^\W_])|[^\W_](?=[\W_])"),
        "repeating_or_counting_transitions": normalize_by_length(
            size(F.filter(deltas, lambda delta: delta.between(0, 1)))
        ),
        "dictionary_coverage": 1
        - normalize_by_length(
            F.length(regexp_replace(lower(value), dictionary_pattern, ""))
        ),
        "has_key_prefix": value.rlike(f"^(?:{_KEY_PREFIXES})"),
        "is_placeholder": contains_pattern(value, rf"{PLACEHOLDER_WORDS}|^[$<{{%]"),
        "in_harmless_path": contains_pattern(path, _HARMLESS_PATHS),
        "in_settings_path": contains_pattern(path, _SETTINGS_PATHS),
        "is_assigned": before.rlike(r"""(?:[=:]|=>)\s*["']?$"""),
        "is_quoted": before.rlike("""["']$"""),
        "is_expression": value.rlike(r"^[A-Za-z_]+(?:\.[A-Za-z_]+)*[.(\[]"),
        "follows_password_word": contains_pattern(preceding_words, _PASSWORD_WORDS),
        "follows_credential_word": contains_pattern(preceding_words, _CREDENTIAL_WORDS),
        "follows_harmless_word": contains_pattern(
            preceding_words, rf"(?<![a-z])(?:{_HARMLESS_WORDS})(?![a-z])"
        ),
        "near_placeholder_word": contains_pattern(
            context, rf"\b(?:{PLACEHOLDER_WORDS})\b(?!\.\w)"
        ),
        "precedes_host": after.startswith("@"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are float predictions: 1 for a secret, 0 otherwise."""

    feature: str
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


def _parse_tree(lines: Iterator[str], feature_names: list[str]) -> Split | float:
    """Parse a tree from MLlib's debug string, which has one line per condition, "Else" branch and leaf."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return float(line.removeprefix("Predict:"))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_child = _parse_tree(lines, feature_names)
    next(lines)
    return Split(
        feature_names[int(feature_index)],
        float(threshold),
        left_child,
        _parse_tree(lines, feature_names),
    )


def _tree_to_sql(tree: Split | float) -> str:
    """Convert a tree to a SQL expression over the feature columns.

    A SQL string needs a single JVM call instead of several per node.
    """
    if not isinstance(tree, Split):
        return f"{tree}D"
    return f"CASE WHEN `{tree.feature}` <= {tree.threshold}D THEN {_tree_to_sql(tree.at_most)} ELSE {_tree_to_sql(tree.above)} END"


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows of a materialized DataFrame with the smallest hashes, in hash order.

    A limit alone would send that many rows from every partition to a single task. Hashes are uniformly
    distributed, so pre-filtering with a safety margin sends only slightly more than ``max_rows`` in total.
    """
    row_hash = xxhash64(*df.columns)
    fraction = (1.25 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )


def train_secret_forest(
    findings: DataFrame,
    max_rows: int = 20_000,
    n_trees: int = 25,
    max_depth: int = 8,
    seed: int = 0,
) -> list[Split | float]:
    """Train a random forest on findings (``candidate``, ``before``, ``after``, ``path``) labelled with ``is_secret``.

    Uses the ``max_rows`` distinct findings with the smallest hashes, skipping unlabelled rows.
    With no training data, the model fails safe by classifying every candidate as a secret.
    """
    columns = ["candidate", "before", "after", "path", "is_secret"]
    labelled = findings.select(*columns).filter(col("is_secret").isNotNull()).distinct()
    features = _build_features()
    with scratch(findings.sparkSession) as materialize:
        examples = _sample_by_hash(materialize(labelled), max_rows)
        training_data = materialize(
            examples.select(
                array(*features.values()).alias("values"),
                col("is_secret").cast("double"),
            )
        )
        if training_data.isEmpty():
            return [1.0]
        # A single partition in hash order makes bootstrap sampling deterministic across clusters.
        training_data = training_data.coalesce(1).withColumn(
            "features", array_to_vector(col("values"))
        )
        classifier = RandomForestClassifier(
            labelCol="is_secret", numTrees=n_trees, maxDepth=max_depth, seed=seed
        )
        # With a small feature subset, splits often miss the decisive feature and overfit to specific token formats.
        classifier.setFeatureSubsetStrategy("0.5")
        tree_dumps = [
            tree.toDebugString.splitlines()[1:]
            for tree in classifier.fit(training_data).trees
        ]
    return [_parse_tree(iter(lines), list(features)) for lines in tree_dumps]


def classify_findings(
    findings: DataFrame, forest: list[Split | float], min_score: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``is_secret`` to the output of ``find_candidates``.

    ``score`` is the fraction of trees that predict a secret. ``is_secret`` is true when ``score >= min_score``.
    """
    columns = ["doc_id", "path", "start", "candidate", "before", "after"]
    features = _build_features()
    featurized = findings.select(
        *columns, *[feature.alias(name) for name, feature in features.items()]
    )
    votes = array(*[expr(_tree_to_sql(tree)) for tree in forest])
    score = aggregate(votes, lit(0.0), lambda acc, vote: acc + vote) / len(forest)
    return featurized.select(*columns, score.alias("score")).withColumn(
        "is_secret", col("score") >= min_score
    )


def scan_secrets(
    docs: DataFrame,
    forest: list[Split | float],
    path_col: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Classify every candidate from ``find_candidates`` and return a report with the secrets redacted.

    The report contains ``doc_id``, ``path``, ``start``, ``length``, ``score``, ``is_secret`` and ``preview``
    (the first fifth of the candidate, up to four characters).
    """
    length = F.length("candidate")
    preview = left("candidate", least(lit(4), floor(length / 5).cast("int"))).alias(
        "preview"
    )
    classified = classify_findings(find_candidates(docs, path_col), forest, min_score)
    return classified.select(
        "doc_id", "path", "start", length.alias("length"), preview, "score", "is_secret"
    )
