"""Round-trip tests for conversation formatting. All turns are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargetrace.errors import InputError
from chargetrace.llm.chat import (
    ChatTemplate,
    assemble_turns,
    digest_conversations,
    format_conversations,
)
from chargetrace.operators.skew import GROUP_LIMIT_SETTING
from chargetrace.session import settings as session_settings
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("«turn»", "«says»", "«end»\n", ("«turn»", "«says»", "«end»")),
]
FRAGMENTS = [
    "<",
    "[",
    "«",
    "\\",
    "/",
    "s>",
    "INST]",
    "end»",
    "</s>\n",
    "[/INST]\n",
    "<s>",
    "\n",
    "é🙂",
    "assistant",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def compute_digests(turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.tuples(st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS),
            min_size=1,
            max_size=4,
        ),
        min_size=1,
    ),
    st.sampled_from(TEMPLATES),
)
def test_escaping_prevents_control_token_injection(conversations, template):
    column = pa.array(
        [
            [{"role": role, "text": text} for role, text in turns]
            for turns in conversations
        ]
    )
    for turns, text, spans in zip(
        conversations, *(x.to_pylist() for x in assemble_turns(column, template))
    ):
        assert template.parse(text) == turns
        loss_texts = [
            template.unescape(text[span["start"] : span["stop"]]) for span in spans
        ]
        assert loss_texts == [content for role, content in turns if role == "assistant"]
        assert all(text.count(control) == len(turns) for control in template.controls)


def test_formats_conversation_with_template(spark):
    (row,) = format_conversations(
        table(spark, [(1, 1, "assistant", "né</s>"), (1, 0, "user", "hi")])
    ).collect()
    assert (
        row.text
        == "<s>[INST]user[/INST]\nhi</s>\n<s>[INST]assistant[/INST]\nné<\\/s></s>\n"
    )
    assert [row.text[span.start : span.stop] for span in row.loss_spans] == ["né<\\/s>"]


@pytest.mark.parametrize("part_turns, most_parts", [(3, 100), (1024, 2)])
def test_edge_case_and_long_conversations_round_trip(spark, part_turns, most_parts):
    ordered_turns = {
        1: [
            (turn, "assistant", text)
            for turn, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 400_000)])
        ],
        2: [
            (0, None, "no role"),
            (1, "assistant", "b"),
            (1, "user", "a"),
            (1, "user", "a"),
            (None, "user", "last"),
        ],
        3: [(turn, ["user", "assistant"][turn % 2], str(turn)) for turn in range(300)],
        4: [(-5, "assistant", "same")] * 10,
        None: [(0, "user", "no conversation")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    formatted_df = format_conversations(table(spark, rows), part_turns=part_turns)
    assert (
        formatted_df.groupBy("conv_id").count().agg({"count": "max"}).first()[0]
        == most_parts
    )
    expected = {
        key: compute_digests([(role or "", text or "") for _, role, text in turns])
        for key, turns in ordered_turns.items()
    }
    assert {
        row.conv_id: row[1:5] for row in digest_conversations(formatted_df).collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert digest_conversations(format_conversations(table(spark, []))).collect() == []


@pytest.mark.parametrize("changes", [{"controls": ("<<SYS>>",)}, {"after_text": "\n"}])
def test_rejects_template_that_cannot_round_trip(changes):
    with pytest.raises(InputError):
        ChatTemplate(**changes)


def test_unnumbered_turns_over_group_limit_stay_ordered(spark):
    # The turns are synthetic.
    texts = [f"line {number % 70:02d}" for number in range(90)]
    rows = [(None, None, "user", text) for text in texts]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string"
    )
    with session_settings(spark, {GROUP_LIMIT_SETTING: "20"}):
        parts = sorted(
            format_conversations(turns_df, part_turns=8).collect(),
            key=lambda row: row.part,
        )
    assert [row.n_parts for row in parts] == [12] * 12
    assert ChatTemplate().parse("".join(row.text for row in parts)) == [
        ("user", text) for text in sorted(texts)
    ]
