"""Tests for the chat template language and conversation round trips, using synthetic turns."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridloom.llm import chat
from gridloom.llm.templates import (
    Block,
    Constant,
    TemplateError,
    Variable,
    Output,
    compile_template,
    fold,
    parse,
)
from tests.llm import corpus
from tests.llm.corpus import documents, collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*"<|\\>%\na", "%0A", "%25", "<|im_end|>"])
).map("".join)


def wrap_in_message_loop(body: str) -> str:
    return f"{{% for message in messages %}}{body}{{% endfor %}}"


@given(ADVERSARIAL_TEXT)
def test_escaping_round_trips_and_leaves_no_control_tokens(text):
    assert (
        chat.unescape(chat.escape(text))
        == chat.unescape_line(chat.escape_line(text))
        == text
    )
    assert "<|" not in chat.escape(text) + " " + chat.escape_line(text)
    assert "\n" not in chat.escape_line(text)


def test_constant_folding_merges_literals_and_removes_dead_branches():
    body = (
        "[{{ upper(bos + 'x') }}{# note #}{% if 5 % 2 == 0 %}no{% else %}]{% endif %}"
    )
    source = wrap_in_message_loop(
        body + "{% generation %}{{ message.content }}{{ 1 }}.{% endgeneration %}"
    )
    _, loop_body, _ = parse(source, {"bos": "b", "upper": str.upper})
    expected_nodes = [Constant("[BX]"), Variable("message.content"), Constant("1.")]
    assert fold(loop_body) == Block(
        tuple(map(Output, expected_nodes, [False, True, True]))
    )


@pytest.mark.parametrize(
    ("expression", "of_text", "of_empty"),
    [
        ("message.content or '(empty)'", "hi", "(empty)"),
        ("message.content and message.role and 'both'", "both", ""),
        ("'' or 0 or message.content or loop.length", "hi", "1"),
        ("loop.index0 and 5 % loop.index0 or 'first'", "first", "first"),
    ],
)
def test_boolean_operators_short_circuit_and_return_an_operand(
    expression, of_text, of_empty
):
    render = compile_template(wrap_in_message_loop(f"{{{{ {expression} }}}}"))
    assert [render("user", content, 0, 1)[0][0] for content in ("hi", "")] == [
        of_text,
        of_empty,
    ]


def test_conditionals_loop_variables_and_whitespace_control():
    source = """{{ bos -}}
        {% for message in messages -%}
            {% if message.role in ('user', 'system') and not loop.last -%}
                [{{ loop.index0 + 1 }}/{{ loop.length }} {{ '}}' if loop.first else "%}" }}]
            {%- elif message.role == 'assistant' -%}
                {% generation %}{{ message.content }}{% endgeneration %}
            {%- else %} ?{% endif -%}
        {% endfor %}!"""
    render = compile_template(source, bos="^")
    roles = ["system", "user", "assistant", "user"]
    segments = [
        segment
        for i, role in enumerate(roles)
        for segment in render(role, "{{ bos }}", i, 4)
    ]
    assert "".join(text for text, _ in segments) == "^[1/4 }}][2/4 %}]{{ bos }} ?!"
    assert [text for text, generated in segments if generated] == ["{{ bos }}"]


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ message.content.__class__ }}"),
        wrap_in_message_loop("{{ message.content.upper() }}"),
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ trim }}"),
        wrap_in_message_loop("{{ 'a' * 1000000000 }}"),
        wrap_in_message_loop("{{ [x for x in 'ab'] }}"),
        wrap_in_message_loop("{{ (lambda: 1)() }}"),
        wrap_in_message_loop("{{ unknown }}"),
        wrap_in_message_loop("{{ 1 + }}"),
        wrap_in_message_loop("{{ }}"),
        wrap_in_message_loop("{{ 'never closed }}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop("{% if 1 %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") + "{{ message.role }}",
        "{% for n in range(9) %}{% endfor %}",
        "no loop",
    ],
)
def test_rejects_invalid_or_unsupported_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, trim=str.strip)


def test_default_template_output_and_loss_mask(spark):
    turns_df = documents(
        spark, [(1, 1, "assistant", "🙂<|im_end|>"), (1, 0, "user", "é")], TURN_SCHEMA
    )
    (part,) = chat.format_conversations(turns_df, add_generation_prompt=True).collect()
    assert part.formatted == (
        "<|im_start|>user\né<|im_end|>\n"
        "<|im_start|>assistant\n🙂<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n"
    )
    assert [part.formatted[slice(*span)] for span in part.loss_spans] == [
        "🙂<\\|im_end|>"
    ]


@pytest.mark.parametrize("turns_per_task", [3, 1024])
def test_edge_case_rows_round_trip_regardless_of_conversation_splits(
    spark, turns_per_task
):
    rows = [
        (None, 0, "user", "no conversation"),
        (None, 7, "assistant", "still none"),
        (1, -4, None, None),
        (1, 0, "assistant", ""),
        (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\n<\\|"),
        (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\n<\\|"),
        (1, 1, "user\n<|im_end|>%0A", "ends in <"),
        (1, None, "assistant", "|last"),
        *(
            (2, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(200)
        ),
        *((3, turn, "assistant", "é\n" * 400_000) for turn in range(3)),
    ]
    expected = []
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append((conv_id, len(turns), len(loss_text), *digests))

    parts_df = chat.format_conversations(
        documents(spark, rows, TURN_SCHEMA), chat.CHATML_TEMPLATE, turns_per_task
    )
    columns = ["conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"]
    assert collect_sorted_rows(
        chat.audit_chatml(parts_df), *columns
    ) == corpus.sort_rows(expected)
    assert collect_sorted_rows(
        parts_df.filter("conv_id = 3"), "first_turn", "is_whole"
    ) == [(0, False), (2, False)]


def test_empty_input(spark):
    assert (
        chat.audit_chatml(
            chat.format_conversations(documents(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
