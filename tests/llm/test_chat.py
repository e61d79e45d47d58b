import random
from collections import defaultdict

import pytest

from playmart.llm import queries
from playmart.llm.chat import render_perspectives
from tests.llm.rows import physical_plan, table, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
# All conversations in this module are synthetic test data.
GROUP_CHAT_TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "ana", "Tea? 🍵"),
    (1, 2, "bo", "Yes"),
    (1, 3, "cy", "No"),
]


def brute_force(turns):
    """Return the full rendered text and the text of each loss span, keyed by conversation and participant."""
    conversations, views = defaultdict(list), {}
    distinct_turns = {
        (conv_id, turn, speaker, text or "") for conv_id, turn, speaker, text in turns
    }
    for row in sorted(
        distinct_turns, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3])
    ):
        conversations[row[0]].append(row[2:])
    for conv_id, messages in conversations.items():
        for participant in {speaker for speaker, _ in messages} - {None, "system"}:
            roles = {participant: "assistant", "system": "system", None: "user"}
            text = "".join(
                f"<|im_start|>{roles.get(s, f'user name={s}')}\n{t}<|im_end|>\n"
                for s, t in messages
            )
            views[conv_id, participant] = text, [
                f"{t}<|im_end|>" for s, t in messages if s == participant
            ]
    return views


def join_conversation_views(rows):
    views = {}
    for row in sorted(rows, key=lambda row: row.part):
        text, loss_texts = views.get((row.conv_id, row.participant), ("", []))
        views[row.conv_id, row.participant] = text + row.text, loss_texts + [
            row.text[start:end] for start, end in row.loss_spans
        ]
    return views


def test_renders_each_participant_as_assistant(spark):
    rendered_df = render_perspectives(table(spark, GROUP_CHAT_TURNS, TURN_SCHEMA))
    views = join_conversation_views(rendered_df.collect())
    assert views.keys() == {(1, "ana"), (1, "bo"), (1, "cy")}
    assert views[1, "bo"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=ana\nTea? 🍵<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n<|im_start|>user name=cy\nNo<|im_end|>\n",
        ["Yes<|im_end|>"],
    )
    assert "Python" not in physical_plan(rendered_df) and "Arrow" not in physical_plan(
        rendered_df
    )


@pytest.mark.parametrize("part_turns", [7, 512])
def test_matches_brute_force_on_edge_cases_and_skewed_conversations(
    spark, no_broadcast, part_turns
):
    rng = random.Random(2)
    turns = [
        (
            rng.choice([None, 0, 0, rng.randrange(60)]),
            rng.choice([None, 5, rng.randrange(10**12)]),
            rng.choice([None, "system", "user", "assistant", "zoë"]),
            rng.choice([None, "", "😀\n", f"line {rng.randrange(9)}"]),
        )
        for _ in range(700)
    ]
    turns += turns[:50] + [
        (100, 0, "system", "alone"),
        (101, 0, "ana", "long " * 200_000),
    ]
    rows = render_perspectives(
        with_conflicting_columns(table(spark, turns, TURN_SCHEMA)),
        part_turns=part_turns,
    ).collect()
    assert join_conversation_views(rows) == brute_force(turns)
    assert max(row.n_turns for row in rows) <= part_turns


def test_empty_table(spark):
    assert not render_perspectives(table(spark, [], TURN_SCHEMA)).collect()


def test_query_matches_brute_force_on_sample_data(spark, medium_data):
    expected = brute_force(
        queries.read_table(spark, medium_data, "conversations").collect()
    )
    assert expected == {
        (row.conv_id, row.participant): (
            row.text,
            [
                row.text[slice(*map(int, span.split(":")))]
                for span in row.loss_spans.split(",")
            ],
        )
        for row in queries.chat_perspectives(spark, medium_data).collect()
    }
