"""All conversations in these tests are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cryoledger.llm.chat import (
    TEMPLATE,
    ChatTemplate,
    digest_examples,
    expand_replies,
    round_trip_digests,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.plans import count_operator_rows
from tests.support.tables import to_multiset, make_dataframe

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHAT_TEMPLATE = ChatTemplate(
    ("<S>", "</S>"), ("<U>", "</U>"), ("<A>", "</A>"), ("<R>", "<T>", "<E>")
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(conv_id, turns):
    lines = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    replies = "".join(text or "" for role, text in turns if role == "assistant")
    return conv_id, len(turns), sha256(lines), len(replies), sha256(replies)


def table(spark, conversations):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return make_dataframe(spark, TURNS_SCHEMA, rows[::-1])


def test_each_reply_becomes_an_example_with_all_prior_turns(spark):
    turns = [("system", "s"), ("user", "😀"), ("assistant", "a"), ("assistant", "</s>")]
    turns.append(("user", "unanswered"))
    examples = expand_replies(
        with_conflicting_columns(table(spark, {1: turns}), "end", "n_turns", "piece")
    )
    first_text = "[SYS]s[/SYS][INST]😀[/INST]<s>a</s>"
    assert sorted(
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end], row.is_whole)
        for row in examples.collect()
    ) == [
        (3, first_text, "a", False),
        (4, first_text + r"<s><\/s></s>", r"<\/s>", False),
    ]


@pytest.mark.parametrize("template", [TEMPLATE, CHAT_TEMPLATE])
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "INST]",
        "/INST]",
        "[TEXT]",
        "/A>",
        "E>",
        "\n",
        "$1",
        "é",
    ]

    def random_content():
        noise = "".join(rng.choices(fragments, k=rng.randint(1, 9)))
        return noise if rng.random() < 0.75 else rng.choice(EDGE_CASE_TEXTS)

    def random_role():
        return rng.choice(
            ["user", "assistant", "assistant", "system", "Assistant", random_content()]
        )

    conversations = {
        conv_id: [(random_role(), random_content()) for _ in range(rng.randint(1, 7))]
        for conv_id in [None, *range(300)]
    }
    conversations[-5] = [("user", "é[" * 300_000), ("assistant", "</s>" * 100_000)]
    examples = expand_replies(
        table(spark, conversations), template, keep_unanswered=True
    )
    digests = digest_examples(examples, template).drop("formatted_chars", "n_examples")
    assert to_multiset(digests) == to_multiset(
        expected_digests(*conversation) for conversation in conversations.items()
    )


def test_tied_duplicate_and_null_turns_are_ordered_deterministically(spark):
    rows = [
        (1, None, "assistant", "z"),
        (1, 4, "user", "b"),
        *[(1, 4, "user", "a")] * 2,
    ]
    (example,) = expand_replies(make_dataframe(spark, TURNS_SCHEMA, rows)).collect()
    assert example.text == "[INST]a[/INST][INST]a[/INST][INST]b[/INST]<s>z</s>"


def test_long_conversation_is_expanded_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("cryoledger.llm.chat.CHARACTERS_PER_TASK", 10_000)
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(400)]
    examples = expand_replies(table(spark, {1: turns}))
    partition_sizes = to_multiset(examples.select(F.spark_partition_id()))
    assert partition_sizes.total() == 200 and max(partition_sizes.values()) < 60
    assert tuple(digest_examples(examples).first())[:5] == expected_digests(1, turns)


def test_round_trip_handles_short_and_long_conversations(spark, monkeypatch):
    monkeypatch.setattr("cryoledger.llm.chat.CHARACTERS_PER_TASK", 2_000)
    turns = [(("user", "assistant")[n % 2], f"turn {n} </s>") for n in range(60)]
    conversations = {length or None: turns[: length + 1] for length in range(60)}
    digests = round_trip_digests(table(spark, conversations))
    assert to_multiset(digests.drop("formatted_chars", "n_examples")) == to_multiset(
        expected_digests(*conversation) for conversation in conversations.items()
    )


def test_round_trip_shuffles_short_conversations_once(spark):
    turns = table(spark, dict.fromkeys(range(50), [("user", "a"), ("assistant", "b")]))
    assert (
        count_operator_rows(
            round_trip_digests(turns), "Exchange", "shuffleRecordsWritten"
        )
        == 100
    )


@pytest.mark.parametrize("opening", ["<", "<u<", "<s>u", "<\\u"])
def test_rejects_ambiguous_control_strings(opening):
    with pytest.raises(ValueError):
        ChatTemplate(user=(opening, "</u>"))


def test_empty_input_returns_no_examples(spark):
    assert (
        digest_examples(expand_replies(make_dataframe(spark, TURNS_SCHEMA, []))).count()
        == 0
    )
