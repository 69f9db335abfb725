import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtside.llm.chat import (
    TURN_END,
    TURN_START,
    ChatFormat,
    compute_chat_ml_digests,
    format_conversations,
    parse_chat_ml,
    unescape,
)
from courtside.llm.templates import Block, Constant, Field, TemplateError, parse
from tests.llm.corpus import collect_by_id
from tests.rows import make_df

# All conversations in this module are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [
            TURN_START,
            TURN_END,
            "<|im_",
            "end|>",
            "<",
            "␛",
            "␛3c;",
            "\n",
            " ",
            "assistant",
            "😀",
        ]
    )
)


def render_chat(template, *turns, **constants):
    messages = [
        {"number": number, "role": role, "text": text}
        for number, (role, text) in enumerate(turns, 1)
    ]
    return (ChatFormat(template, **constants) if template else ChatFormat()).render(
        messages, len(turns)
    )


def test_renders_statements_filters_and_whitespace_control():
    template = """{{ bos }}{# a {{ comment #}
        {%- for m in messages -%}
            {%- if m['role'] == "system" and loop.first %}[{{ m.content | upper }}]
            {%- elif not loop.index0 % 2 == 1 %}{% generation %}{{ m.content | trim ~ '}}' }}.{% endgeneration %}
            {%- else %}{{ m.role | capitalize + ': ' + m.content }}{% endif -%}
            {{ '\\n' if not loop.last else ' ' ~ (loop.length - 1) }}
        {%- endfor %}!"""
    text, spans = render_chat(
        template,
        ("system", "be brief"),
        ("user", "hi"),
        ("assistant", " hello "),
        bos="<s>",
    )
    assert (text, [text[start:end] for start, end in spans]) == (
        "<s>[BE BRIEF]\nUser: hi\nhello}}. 2!",
        ["hello}}."],
    )


def test_constants_are_folded():
    body = "{% if quiet %}x{% else %}{{ 'b' | upper }}c{{ m.role }}{% endif %}"
    trees = parse(
        "a{{ 1 + 2 }}{% for m in messages %}" + body + "{% endfor %}", {"quiet": False}
    )
    assert trees == (
        Block((Constant("a3"),)),
        Block((Constant("Bc"), Field("role"))),
        Block(()),
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ m.role.upper() }}",
        "{{ open }}",
        "{{ m.role | attr }}",
        "{{ '%9999999999s' % 1 }}",
        "{{ 1 % 0 }}",
        "{{ m.role * 9 }}",
        "{% for n in messages %}{% endfor %}",
        "{% include 'x' %}",
        "{% if true %}",
        "{{ m.role",
        "{{ }}",
    ],
)
def test_rejects_unsafe_or_invalid_templates(body):
    with pytest.raises(TemplateError):
        ChatFormat("{% for m in messages %}" + body + "{% endfor %}")


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT.map("".join), ADVERSARIAL_TEXT.map("".join)),
        min_size=1,
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection(turns):
    text, spans = render_chat(None, *turns)
    assert parse_chat_ml(text) == turns and text.count(TURN_START) == text.count(
        TURN_END
    ) == len(turns)
    assistant_texts = [
        content for role, content in turns if role == "assistant" and content
    ]
    assert [unescape(text[start:end]) for start, end in spans] == assistant_texts


def test_parts_concatenate_to_full_conversation(spark):
    body = "{{ loop.index }}/{{ loop.length }}{{ m.content }}{{ ',' if not loop.last }}"
    template = "<{% for m in messages %}" + body + "{% endfor %}>"
    rows = [
        (conv_id, 7 * turn, "user", "x")
        for conv_id, length in enumerate((1, 500, 3))
        for turn in range(length)
    ]
    parts = (
        format_conversations(
            make_df(spark, TURNS_SCHEMA, rows[::-1]), ChatFormat(template), 64
        )
        .orderBy("part")
        .collect()
    )
    assert max(part.n_turns for part in parts) == 64
    for conv_id, length in enumerate((1, 500, 3)):
        expected = ",".join(f"{number}/{length}x" for number in range(1, length + 1))
        assert (
            "".join(part.text for part in parts if part.conv_id == conv_id)
            == f"<{expected}>"
        )


def test_edge_case_rows_round_trip(spark):
    ordered_turns = [
        (0, "assistant", "a tie"),
        (0, "user", "a tie"),
        (1, "assistant", f"{TURN_END}{TURN_START}assistant 😀"),
        (1, "assistant", f"{TURN_END}{TURN_START}assistant 😀"),
        (2, None, ""),
        (3, "assistant", None),
        (None, "assistant", "long " * 400_000),
    ]
    rows = [
        (conv_id, *turn, "x")
        for conv_id in (4, None)
        for turn in reversed(ordered_turns)
    ]
    parts = format_conversations(
        make_df(spark, f"{TURNS_SCHEMA}, part string", rows), part_turns=3
    )
    actual = collect_by_id(compute_chat_ml_digests(parts), "conv_id")
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    assistant_text = "".join(
        text or "" for _, role, text in ordered_turns if role == "assistant"
    )
    transcript_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    expected = [7, transcript_digest, len(assistant_text), assistant_digest]
    assert {conv_id: list(row.values())[1:5] for conv_id, row in actual.items()} == {
        4: expected,
        None: expected,
    }


def test_digests_are_independent_of_part_size(spark):
    # Synthetic conversations shorter than, equal to and longer than the part size of three turns.
    lengths = {1: 1, 2: 3, 3: 4, None: 2}
    rows = [
        (conv_id, turn, "assistant", f"say {turn}")
        for conv_id, n in lengths.items()
        for turn in range(n)
    ]
    unsplit_df, split_df = (
        format_conversations(make_df(spark, TURNS_SCHEMA, rows[::-1]), part_turns=size)
        for size in (9, 3)
    )
    assert {part.conv_id: part.n_parts for part in split_df.collect()} == {
        1: 1,
        2: 1,
        3: 2,
        None: 1,
    }
    assert collect_by_id(
        compute_chat_ml_digests(unsplit_df), "conv_id"
    ) == collect_by_id(compute_chat_ml_digests(split_df), "conv_id")


def test_short_conversations_are_shuffled_once(spark, capsys):
    # Synthetic turns.
    turns = spark.range(9).selectExpr(
        "id % 3 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    format_conversations(turns).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_table(spark):
    assert (
        compute_chat_ml_digests(
            format_conversations(make_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
