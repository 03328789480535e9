"""Test the chat template compiler and conversation formatting round trips. All turns are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stallwise.llm import chat
from stallwise.llm.chat import (
    INSTRUCT_CONTROL_TOKENS,
    audit_formatted_conversations,
    format_conversations,
    build_instruct_template,
    parse_instruct_turns,
)
from stallwise.llm.chat_template import (
    Block,
    ChatTemplate,
    Constant,
    TemplateError,
    Turn,
    unescape,
)
from stallwise.session import create_local_df
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_parquet_rows,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = build_instruct_template()
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*INSTRUCT_CONTROL_TOKENS, *"\\[]</> \ns", "INST", "user", "assistant"]
    )
).map("".join)


def render(template: ChatTemplate, messages: list[tuple[str, str]]) -> tuple[str, list]:
    return template.render(
        Turn(*message, index, len(messages)) for index, message in enumerate(messages)
    )


def make_loop_template(body: str, **constants) -> ChatTemplate:
    return ChatTemplate(
        "{% for m in messages %}" + body + "{% endfor %}", ["<T>"], **constants
    )


def compute_expected_audit(ordered_rows: list[tuple]) -> list[tuple]:
    expected = []
    for conv_id, rows in groupby(ordered_rows, lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in rows]
        turns_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, loss_text)
        )
        rendered_length = len(render(TEMPLATE, messages)[0])
        expected.append(
            (
                conv_id,
                len(messages),
                turns_digest,
                len(loss_text),
                loss_digest,
                rendered_length,
            )
        )
    return expected


def test_renders_expected_text_and_loss_spans():
    messages = [
        ("system", "Be brief"),
        ("user", "a\\b </s>"),
        ("assistant", "[INST] 🙂"),
    ]
    text, spans = render(build_instruct_template(add_generation_prompt=True), messages)
    assert (
        text
        == r"<s>[ROLE]system[/ROLE]Be brief[/TURN][INST] a\\b <\/s> [/INST][ANSWER][\INST] 🙂</s>[ANSWER]"
    )
    assert [text[start:end] for start, end in spans] == [r"[\INST] 🙂"]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        ),
        min_size=1,
    )
)
def test_adversarial_text_cannot_inject_turns_or_bypass_loss_mask(messages):
    text, spans = render(TEMPLATE, messages)
    assert list(parse_instruct_turns(text)) == messages
    assistant_texts = [
        content for role, content in messages if role == "assistant" and content
    ]
    assert [unescape(text[start:end]) for start, end in spans] == assistant_texts
    assert not any(
        token in TEMPLATE.escape(content)
        for token in INSTRUCT_CONTROL_TOKENS
        for _, content in messages
    )


@pytest.mark.parametrize(
    "body, expected",
    [
        (
            "{{ loop.index }}/{{ loop.length }}{% if not loop.last %},{% endif %}",
            "1/2,2/2",
        ),
        ("{{ loop.index0 % 2 + 10 - 1 }}{# note #}", "910"),
        ("{{ '<T>' + upper(trim(m.text)) }}", r"<T><\T><T>"),
        ("{{ '<T>' if loop.first and m.role in ('a', 'z') else m.role }}", "<T>b"),
        ("{{ m.text or 'none' }}", " <t> none"),
        (
            " {%- if m.role > 'a' -%} x {%- elif false %}y{% else %} z {% endif %}",
            " z x",
        ),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert render(make_loop_template(body), [("a", " <t> "), ("b", "")])[0] == expected


def test_folds_constants_and_eliminates_dead_branches():
    body = "a{{ upper(name + 'c') }}{% if size > 1 and true %}{{ size + 1 }}{% else %}{{ m.text }}{% endif %}"
    assert make_loop_template(body, name="b", size=2).tree[1] == Block(
        (Constant("aBC3"),)
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ __import__('os') }}",
        "{{ m.text.__class__ }}",
        "{{ ''.join }}",
        "{{ m }}",
        "{{ m.text[0] }}",
        "{{ [x for x in m.text] }}",
        "{{ (lambda: 1)() }}",
        "{{ 'a' * 9999999999 }}",
        "{{ '%9999999999d' % 1 }}",
        "{{ m.text + 1 }}",
        "{{ 1 + }}",
        "{{ m.text",
        "{% if true %}",
        "{% include 'other' %}",
        "{% for n in messages %}{% endfor %}",
    ],
)
def test_rejects_unsupported_template_syntax(body):
    with pytest.raises(TemplateError):
        make_loop_template(body)


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, turn, ("user", "assistant", None)[turn % 3], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    rows += [
        (2, -1, "assistant", "same"),
        (2, -1, "assistant", "same"),
        (2, -1, "user", "tie"),
        (2, None, "x", "last"),
    ]
    rows += [
        (3, 5, "assistant", "</s>\\" * 300_000),
        (None, 0, "user", "no id"),
        (None, None, None, None),
    ]
    turns_df = with_conflicting_columns(create_local_df(spark, rows[::-1], TURN_SCHEMA))
    assert_same_rows(
        audit_formatted_conversations(format_conversations(turns_df, TEMPLATE)),
        compute_expected_audit(rows),
    )
    assert (
        audit_formatted_conversations(
            format_conversations(turns_df.limit(0), TEMPLATE)
        ).collect()
        == []
    )


def test_skewed_conversation_is_rendered_in_bounded_parts_across_partitions(spark):
    turn_counts = {None: 1_500, 1: 90, **dict.fromkeys(range(2, 100), 3)}
    rows = [
        (conv_id, n, ("user", "assistant")[n % 2], f"turn {n}")
        for conv_id in turn_counts
        for n in range(turn_counts[conv_id])
    ]
    turns_df = create_local_df(spark, rows[::-1], TURN_SCHEMA)
    formatted_df = format_conversations(
        turns_df, TEMPLATE, part_chars=1_000, min_hot_turns=100
    )
    assert_same_rows(
        audit_formatted_conversations(formatted_df), compute_expected_audit(rows)
    )
    parts = (
        formatted_df.withColumn("task", F.spark_partition_id())
        .filter("conv_id IS NULL")
        .sort("first_turn")
        .collect()
    )
    assert (
        "".join(part.text for part in parts)
        == render(TEMPLATE, [row[2:] for row in rows[:1_500]])[0]
    )
    assert (
        max(len(part.text) for part in parts) <= 1_000
        and len({part.task for part in parts}) > 1
    )


def test_duplicate_turns_are_numbered_across_partitions(spark):
    rows = [
        (1, 0, "user", "first"),
        *[(1, 1, "assistant", "again")] * 600,
        (1, 2, "user", "last"),
    ]
    turns_df = create_local_df(spark, rows, TURN_SCHEMA).repartition(3)
    numbered_df = chat._with_conversation_totals(
        turns_df.withColumnRenamed("conv_id", "conversation"), min_hot_turns=100
    )
    assert (
        max(
            count
            for _, count in numbered_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 500
    )
    formatted_df = format_conversations(
        turns_df, TEMPLATE, part_chars=1_000, min_hot_turns=100
    )
    assert_same_rows(
        audit_formatted_conversations(formatted_df), compute_expected_audit(rows)
    )


def test_stored_conversations_round_trip_with_single_shuffle(spark, medium_folder):
    rows = sorted(
        tuple(row.values()) for row in read_parquet_rows(medium_folder, "conversations")
    )
    formatted_df = format_conversations(
        spark.read.parquet(f"{medium_folder}/conversations.parquet"), TEMPLATE
    )
    assert_same_rows(
        audit_formatted_conversations(formatted_df), compute_expected_audit(rows)
    )
    assert get_executed_plan(formatted_df).count("- Exchange") == 1
