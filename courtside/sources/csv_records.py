"""Read CSV files as numbered records with any number of fields.

Spark's CSV reader requires the same column count in all files, reads a file with multiline fields in a single
task, and alters the embedded line breaks. Files are therefore read as lines, and running aggregates track
whether a quoted field is open, which lets a large file stay in its input splits. A small file with one
complete record per line skips that step and is numbered in the task that reads it.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from courtside.functions.measures import one_if
from courtside.functions.text import prevent_inlining, matches
from courtside.scaling.running import (
    PART_COLUMN,
    previous_non_null,
    running_sum,
    with_running_aggregates,
)
from courtside.session import default_settings
from courtside.storage import (
    Materializer,
    bulk_file_listing,
    literal_path,
    materialize,
    scratch,
)

# A field is quoted only if its first character is a quote. Anything after the closing quote is literal text.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'"{_QUOTED_TEXT_PATTERN}"[^,]*+|[^",][^,]*+|'

_MAX_WHOLE_FILE_BYTES = 1024 * 1024

# By default Spark counts every file as at least 4 MB, which limits a task to 32 files.
_SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.files.maxPartitionBytes": "128m",
}


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")


def _ends_inside_quotes(text: Column) -> Column:
    """Return whether ``text``, starting at a field boundary, ends inside a quoted field."""
    return matches(text, rf'(?:(?:{_FIELD_PATTERN}),)*+"{_QUOTED_TEXT_PATTERN}')


def _parse_fields(record: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(record.contains('"'), transform(fields, unquote_field)).otherwise(
        split(record, ",")
    )


def _with_continuations(lines: DataFrame, materializer: Materializer) -> DataFrame:
    """Add ``continues`` to lines containing a quote, indicating whether the line break is inside a quoted field.

    Each line either sets the quote state regardless of the previous state, preserves it, or toggles it. The
    current state is therefore the last one set, toggled once per toggling line since. A field spans lines only
    if its closing quote ends the field; otherwise the opening quote is malformed and must not consume the
    records that follow.
    """
    line = col("line")
    window_args = (["file"], ["position"])
    lines = lines.withColumns(
        {
            "if_closed": _ends_inside_quotes(line),
            "if_open": _ends_inside_quotes(concat(lit('"'), line)),
        }
    )
    if lines.filter("if_closed").isEmpty():
        return lines.drop("if_closed", "if_open").withColumn("continues", lit(False))
    opens_quote = col("if_closed")
    stays_open = col("if_open")
    is_toggled = col("flips") % 2 == 1
    lines = materializer(
        with_running_aggregates(
            lines, *window_args, flips=running_sum(one_if(opens_quote & ~stays_open))
        )
    )
    base_state = when(opens_quote == stays_open, opens_quote != is_toggled)
    lines = materializer(
        with_running_aggregates(
            lines, *window_args, earlier=previous_non_null(base_state)
        )
    )
    ends_open = coalesce(base_state, "earlier", lit(False)) != is_toggled
    has_valid_close = when(
        line.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"'),
        line.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"(?:,|\r?\z)'),
    )
    lines = with_running_aggregates(
        lines,
        *window_args,
        backwards=True,
        closed_later=previous_non_null(has_valid_close),
    )
    continues = ends_open & col("closed_later").eqNullSafe(True)
    return materializer(
        lines.select(
            "file", PART_COLUMN, "position", "line", continues.alias("continues")
        )
    )


def _load_files(
    spark: SparkSession, folders: Sequence[str], file_format: str
) -> DataFrame:
    with bulk_file_listing(spark):
        return spark.read.load(
            list(map(literal_path, folders)),
            file_format,
            lineSep="\n",
            recursiveFileLookup=True,
        )


def _is_small_file(spark: SparkSession) -> Column:
    """Return whether a file can be read as a single value: it is uncompressed, small, and fits in one split."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)",
        spark.conf.get("spark.sql.files.maxPartitionBytes").lower(),
    ).groups()
    max_bytes = min(_MAX_WHOLE_FILE_BYTES, int(number) * 1024 ** " kmgtp".index(unit))
    return col("_metadata.file_name").endswith(".csv") & (
        col("_metadata.file_size") <= max_bytes
    )


def _extract_whole_file_lines(
    files: DataFrame, file_columns: Mapping[str, Column]
) -> DataFrame:
    """Split whole files into lines, setting ``is_plain`` for files where no line ends inside a quoted field.

    For those files, ``position`` is the record number, computed without a shuffle.
    """
    content, lines = col("content"), col("lines")
    without_bom = when(
        content.substr(1, 3) == lit(BOM_UTF8), content.substr(4, _MAX_WHOLE_FILE_BYTES)
    ).otherwise(content)
    lines_df = files.select(
        _file_path_column(),
        prevent_inlining(split(without_bom.cast("string"), "\n")).alias("lines"),
    )
    is_plain = ~exists(
        lines, lambda line: line.contains('"') & _ends_inside_quotes(line)
    )
    filtered_lines = when(
        col("is_plain"), array_remove(array_remove(lines, ""), "\r")
    ).otherwise(lines)
    annotated_df = lines_df.withColumns({**file_columns, "is_plain": is_plain})
    return annotated_df.select(
        *file_columns,
        "file",
        "is_plain",
        posexplode(filtered_lines).alias("position", "line"),
    )


def _extract_split_lines(files: DataFrame) -> DataFrame:
    return files.select(
        _file_path_column(),
        col("_metadata.file_block_start").alias(PART_COLUMN),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )


def _assemble_multiline_records(
    lines: DataFrame, materializer: Materializer
) -> DataFrame:
    """Assemble materialized lines into records, handling multiline fields and files that span splits."""
    has_quote = col("line").contains('"')
    is_continuation = col("inside").eqNullSafe(True)
    quoted_lines = _with_continuations(lines.filter(has_quote), materializer)
    lines = quoted_lines.unionByName(lines.filter(~has_quote), allowMissingColumns=True)
    lines = with_running_aggregates(
        lines, ["file"], ["position"], inside=previous_non_null("continues")
    )
    lines = materializer(lines.filter(is_continuation | ~col("line").isin("", "\r")))
    numbered_lines = with_running_aggregates(
        lines, ["file"], ["position"], record_no=running_sum(one_if(~is_continuation))
    )
    text = array_join(
        sort_array(collect_list(struct(PART_COLUMN, "position", "line")))["line"], "\n"
    ).alias("text")
    records = numbered_lines.groupBy(
        "file", (col("record_no") - 1).alias("line_no")
    ).agg(text)
    record = col("record")
    records = records.withColumn(
        "record", prevent_inlining(regexp_replace("text", r"\r\z", ""))
    )
    return records.withColumn(
        "unclosed", when(record.contains('"') & _ends_inside_quotes(record), record)
    ).drop("text")


def read_records(
    spark: SparkSession, *folders: str, **file_columns: Column
) -> DataFrame:
    """Recursively read UTF-8 CSV files, returning ``file``, 0-based ``line_no`` and ``fields`` for each record.

    Records may end in LF or CRLF, and both are preserved inside fields. Blank lines between records are skipped.
    A quote within a field, as in ``6ft 7"``, is literal. A record with an unclosed quoted field ends at the end
    of its line and has its raw text in ``unclosed``, which is otherwise null. The ``file_columns``, which are
    derived from ``file``, come first. The text is materialized, so using the result does not reread the CSV files.
    """
    files = _load_files(spark, folders, "binaryFile")
    is_small = _is_small_file(spark)
    line = col("line")
    with default_settings(spark, _SMALL_FILE_SETTINGS):
        small_file_lines = materialize(
            _extract_whole_file_lines(files.filter(is_small), file_columns)
        )
    records = small_file_lines.filter("is_plain").select(
        *file_columns,
        "file",
        col("position").cast("long").alias("line_no"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("record"),
        lit(None).cast("string").alias("unclosed"),
    )
    remaining_lines = small_file_lines.filter(~col("is_plain")).select(
        "file", lit(0).alias(PART_COLUMN), "position", "line"
    )
    if not files.filter(~is_small).isEmpty():
        remaining_lines = _extract_split_lines(
            _load_files(spark, folders, "text").filter(~is_small)
        ).unionByName(remaining_lines)
    if not remaining_lines.isEmpty():
        with scratch(spark) as materializer:
            records = records.unionByName(
                materialize(
                    _assemble_multiline_records(
                        materializer(remaining_lines), materializer
                    ).withColumns(file_columns)
                )
            )
    repaired_record = coalesce(concat("unclosed", lit('"')), "record")
    return records.select(
        *file_columns,
        "file",
        "line_no",
        _parse_fields(repaired_record).alias("fields"),
        "unclosed",
    )
