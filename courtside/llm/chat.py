"""Format conversations for training using a compiled chat template and a loss mask."""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from courtside.llm.templates import Scope, compile_template
from courtside.scaling.running import (
    PART_COLUMN,
    partition_by_range,
    running_count,
    with_running_aggregates,
)
from courtside.scaling.salting import join_salted, add_salt, collect_salts
from courtside.scaling.sizes import split_by_group_size

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

CHAT_ML = (
    "{% for message in messages %}"
    "{{ '<|im_start|>' ~ message.role }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.content }}{% endgeneration %}"
    "{% else %}{{ message.content }}{% endif %}"
    "<|im_end|>\n"
    "{% endfor %}"
    "{% if add_generation_prompt %}<|im_start|>assistant\n{% endif %}"
)

# An escape sequence is this character, a hex code point and a semicolon. The character is rare,
# so ordinary text and code are left unchanged.
_ESCAPE_CHAR = "\N{SYMBOL FOR ESCAPE}"
_ESCAPE_PATTERN = re.compile(f"{_ESCAPE_CHAR}([0-9A-Fa-f]+);")
_CHAT_ML_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_parts": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_PARTS_OR_DIGESTS_SCHEMA = _PARTS_SCHEMA.append(
    pa.field("digest", pa.struct(_DIGESTS_SCHEMA))
)
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_BATCH_ROWS = 256


def unescape(text: str) -> str:
    """Decode the escape sequences in a role or text."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


class ChatFormat:
    """A compiled chat template and the control strings reserved for it.

    In roles and texts, the first character of each control string is escaped. Matching is case-insensitive and
    includes a truncated control string at the end of the value. Newlines in roles are also escaped.
    """

    def __init__(
        self,
        template: str = CHAT_ML,
        control_strings: Sequence[str] = (TURN_START, TURN_END),
        **constants,
    ) -> None:
        constants = {"add_generation_prompt": False, **constants}
        self.prologue, self.turn, self.epilogue = compile_template(template, constants)
        literals = [
            re.escape(control)
            for control in (_ESCAPE_CHAR, *control_strings)
            if control
        ]
        prefixes = [
            rf"{re.escape(control[:n])}\s*\Z"
            for control in control_strings
            for n in range(1, len(control))
        ]
        first_chars = re.escape(
            "".join(control[:1] for control in (_ESCAPE_CHAR, *control_strings))
        )
        self.unsafe_in_text = re.compile(
            f"[{first_chars}](?<=(?={'|'.join(literals + prefixes)}).)",
            re.IGNORECASE | re.DOTALL,
        )
        self.unsafe_in_role = re.compile(
            f"\n|{self.unsafe_in_text.pattern}", self.unsafe_in_text.flags
        )

    def _scope(
        self, turn_number: int, total_turns: int, role: str | None, text: str | None
    ) -> Scope:
        def escape(match: re.Match) -> str:
            return f"{_ESCAPE_CHAR}{ord(match[0]):x};"

        return {
            "role": self.unsafe_in_role.sub(escape, role or ""),
            "content": self.unsafe_in_text.sub(escape, text or ""),
            "index0": turn_number - 1,
            "index": turn_number,
            "first": turn_number == 1,
            "last": turn_number == total_turns,
            "length": total_turns,
        }

    def render(
        self, turns: Sequence[dict], total_turns: int
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render consecutive turns (``number``, ``role``, ``text``) and return the text and its loss spans.

        ``total_turns`` is the number of turns in the full conversation.
        """
        fragments, spans, length = [], [], 0

        def emit(fragment: str, generated: bool) -> None:
            nonlocal length
            if generated and fragment:
                start = spans.pop()[0] if spans and spans[-1][1] == length else length
                spans.append((start, length + len(fragment)))
            fragments.append(fragment)
            length += len(fragment)

        if turns[0]["number"] == 1:
            self.prologue({}, emit)
        for turn in turns:
            self.turn(
                self._scope(turn["number"], total_turns, turn["role"], turn["text"]),
                emit,
            )
        if turns[-1]["number"] == total_turns:
            self.epilogue({}, emit)
        return "".join(fragments), spans


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _iter_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(itertools.islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _render_parts(
    batches: Iterable[pa.RecordBatch], chat_format: ChatFormat
) -> Iterator[pa.RecordBatch]:
    def iter_parts() -> Iterator[dict]:
        for _, group in itertools.groupby(
            _iter_rows(batches), itemgetter("conv_id", "part")
        ):
            turns = list(group)
            text, spans = chat_format.render(turns, turns[0]["total"])
            part_metadata = {
                name: turns[0][name] for name in ("conv_id", "part", "n_parts")
            }
            yield {
                **part_metadata,
                "n_turns": len(turns),
                "text": text,
                "loss_spans": spans,
            }

    return _iter_batches(iter_parts(), _PARTS_SCHEMA)


def _number_short_conversation_turns(df: DataFrame) -> DataFrame:
    """Number the turns of single-part conversations, reusing the one shuffle that co-locates them."""
    window = Window.partitionBy("key").orderBy(*_TURN_ORDER)
    total = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {"number": row_number().over(window), "total": total, "part": lit(0)}
    )


def _number_long_conversation_turns(df: DataFrame, part_turns: int) -> DataFrame:
    """Number the turns of arbitrarily long conversations across tasks, then repartition by conversation and part."""
    salted_df = add_salt(
        partition_by_range(df, ["key"], _TURN_ORDER), ["turn", PART_COLUMN]
    )
    totals_df = salted_df.groupBy("key").agg(count("*").alias("total"), collect_salts())
    numbered_df = join_salted(
        with_running_aggregates(
            salted_df, ["key"], _TURN_ORDER, number=running_count()
        ),
        totals_df,
        ["key"],
    )
    return numbered_df.withColumn(
        "part", floor((col("number") - 1) / part_turns)
    ).repartition("key", "part")


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat | None = None, part_turns: int = 1024
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) with a chat template, ChatML by default.

    Returns one row per part of up to ``part_turns`` turns: ``conv_id``, ``part`` (zero-based), ``n_parts``,
    ``n_turns``, ``text`` and ``loss_spans`` (the generated spans, as code point offsets into ``text``).
    Concatenating the parts gives the full rendering, so no task has to hold an unbounded conversation in
    memory. Other input columns are ignored.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are all rendered. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    keyed_df = turns.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
        isnull("turn").alias("unnumbered"),
        "turn",
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
    )
    render = partial(_render_parts, chat_format=chat_format or ChatFormat())
    n_parts = ceil(col("total") / part_turns).alias("n_parts")

    def render_numbered_turns(df: DataFrame) -> DataFrame:
        df = df.select(
            "key.conv_id", "part", n_parts, "total", "number", "role", "text"
        )
        return df.sortWithinPartitions("conv_id", "number").mapInArrow(
            render, from_arrow_schema(_PARTS_SCHEMA)
        )

    short_df, long_df = split_by_group_size(keyed_df, ["key"], part_turns)
    parts = render_numbered_turns(_number_short_conversation_turns(short_df))
    return (
        parts
        if long_df is None
        else parts.union(
            render_numbered_turns(_number_long_conversation_turns(long_df, part_turns))
        )
    )


def parse_chat_ml(text: str) -> list[tuple[str, str]]:
    """Parse a part rendered with ``CHAT_ML`` into the unescaped role and text of each turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _CHAT_ML_TURN.findall(text)
    ]


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, content in parse_chat_ml(part["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _digest_single_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest_part(part: dict) -> dict:
        return {
            "conv_id": part["conv_id"],
            "digest": _digest_conversation(part["conv_id"], [part]),
        }

    return _iter_batches(
        (
            digest_part(part) if part["n_parts"] == 1 else part
            for part in _iter_rows(batches)
        ),
        _PARTS_OR_DIGESTS_SCHEMA,
    )


def _digest_remaining_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        for conv_id, parts in itertools.groupby(
            _iter_rows(batches), itemgetter("conv_id")
        ):
            first_part = next(parts)
            yield first_part["digest"] or _digest_conversation(
                conv_id, itertools.chain([first_part], parts)
            )

    return _iter_batches(iter_digests(), _DIGESTS_SCHEMA)


def compute_chat_ml_digests(parts: DataFrame) -> DataFrame:
    """Parse ChatML parts and hash each conversation's turns and the text in its loss spans.

    Single-part conversations are hashed map-side, so their text is not shuffled. SHA-256 is sequential,
    so the parts of a longer conversation stream through a single task in constant memory.
    """
    partial_df = parts.select(*_PARTS_SCHEMA.names).mapInArrow(
        _digest_single_parts, from_arrow_schema(_PARTS_OR_DIGESTS_SCHEMA)
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(
        _digest_remaining_parts, from_arrow_schema(_DIGESTS_SCHEMA)
    )
