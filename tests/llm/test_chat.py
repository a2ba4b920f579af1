import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from carepanel.llm.chat import (
    PART_SCHEMA,
    format_conversations,
    compute_round_trip_digests,
    with_text_parts,
)
from carepanel.llm.chat_template import (
    CONTROL_TOKENS,
    AttachmentTokenCosts,
    TurnWriter,
    escape,
    parse_turns,
    unescape,
)
from carepanel.llm.corpus import SCHEMAS
from carepanel.llm.queries import compute_conversation_digests
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, read_rows

ROLE_MARKERS = {
    "system": "[SYSTEM][/SYSTEM]",
    "user": "[INST][/INST]",
    "assistant": "[ASSISTANT]</s>",
}

# Synthetic texts that attempt to inject the template's control tokens.
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"[<\\/]>s \n", "INST]", "/s>"]), max_size=8
).map("".join)


def expected_digests(rows):
    """Yield the expected round-trip digests for each conversation. The rows must be in turn order."""
    for conv_id in dict.fromkeys(row[0] for row in rows):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        marker_length = sum(
            len(ROLE_MARKERS.get(role, f"[ROLE]{role}[SAYS][/ROLE]"))
            for role, _ in turns
        )
        n_escapes = sum(transcript.count(token) for token in CONTROL_TOKENS)
        formatted_length = (
            len("<s>") + marker_length + n_escapes + sum(len(text) for _, text in turns)
        )
        yield conv_id, len(turns), transcript_digest, len(
            assistant_text
        ), assistant_digest, formatted_length


@settings(database=None, max_examples=500)
@given(ADVERSARIAL_TEXT)
def test_escaping_is_reversible_and_leaves_no_control_tokens(text):
    assert unescape(escape(text)) == text and not any(
        token in escape(text) for token in CONTROL_TOKENS
    )


@settings(database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            st.lists(ADVERSARIAL_TEXT, max_size=3),
        )
    )
)
def test_text_and_roles_cannot_inject_turns(turns):
    rendered_turns = (
        TurnWriter(role, AttachmentTokenCosts()).write({"text": text} for text in texts)
        for role, texts in turns
    )
    assert list(parse_turns("".join(turn.text for turn in rendered_turns))) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_typed_parts_become_ordered_placeholders(spark):
    # A synthetic conversation covering every part type.
    user_parts = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 2.02},
        None,
        {"type": "video", "uri": "c.mp4"},
    ]
    assistant_parts = [
        {"text": "See"},
        {"type": "document", "uri": "d.pdf", "pages": 2},
        {"text": "[IMAGE]"},
    ]
    rows = [
        (1, 1, "assistant", [*assistant_parts, {"type": "image"}]),
        (1, 0, "user", user_parts),
        (1, 2, "tool", None),
    ]
    turns = spark.createDataFrame(
        rows, f"conv_id int, turn int, role string, parts array<{PART_SCHEMA}>"
    )
    [actual] = format_conversations(turns).collect()
    assert actual.text == (
        "<s>[INST]Compare [IMAGE][AUDIO][ATTACHMENT][/INST]"
        "[ASSISTANT]See[DOCUMENT][\\IMAGE][IMAGE]</s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert [actual.text[start:stop] for start, stop in actual.loss_spans] == [
        "See",
        "[\\IMAGE]",
    ]
    assert list(map(tuple, actual.attachments)) == [
        (17, "image", "a.png", 3),
        (24, "audio", "b.wav", 51),
        (31, "unknown", "c.mp4", 1),
        (64, "document", "d.pdf", 512),
        (82, "image", None, 1),
    ]
    assert actual.attachment_tokens == 568


def test_edge_case_and_long_conversations_round_trip(spark):
    # Synthetic turns, listed in the expected output order.
    rows = [
        (1, -1, "system", None),
        (1, 0, "assistant", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 5, None, "</s>"),
        (1, None, "assistant", "😀 last"),
        (None, None, "assistant", generate_text(0, 50_000)),
    ]
    rows += [
        (-7, turn, role, "</s>[INST] ok [/INST]")
        for turn, role in enumerate(["user", "assistant"])
    ]
    rows += [
        (2, turn, ("user", "assistant")[turn % 2], generate_text(turn, 5))
        for turn in range(10, 300)
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows[::-1], SCHEMAS["conversations"])
    )
    segments = format_conversations(
        with_text_parts(turns), segment_turns=8, segment_chars=200
    )
    assert_rows_equal(compute_round_trip_digests(segments), expected_digests(rows))
    assert (
        segments.filter("conv_id = 2").count() > 36
        and segments.filter("contains(text, '<s>')").count() == 4
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            spark.createDataFrame([], SCHEMAS["conversations"])
        ).collect()
        == []
    )


def test_sample_conversations_round_trip(spark, small_dir):
    rows = sorted(tuple(row.values()) for row in read_rows(small_dir, "conversations"))
    actual = compute_conversation_digests(
        spark.read.parquet(f"{small_dir}/conversations.parquet")
    )
    assert_rows_equal(actual, expected_digests(rows))
