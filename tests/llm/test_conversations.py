"""Tests for conversation threading. All messages are synthetic."""

import textwrap
from collections import Counter
from random import Random

from starsift.llm import conversations
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support import make_df, records, collect_sorted_tuples

MESSAGES_SCHEMA = "message_id long, thread string, sent int, role string, text string"
THREAD_COLUMNS = "message_id", "parent_id", "conversation_id", "position"


def run_link_replies(spark, rows):
    return conversations.link_replies(
        add_conflicting_columns(make_df(spark, MESSAGES_SCHEMA, rows).repartition(3))
    )


def test_parses_quote_levels_and_drops_attributions():
    text = "On Monday, Kim wrote:\r\n> Lee wrote:\n> > Tea?\n>>Now?\n> Yes.\n"
    text += "\nGood.\n> Cake?\nAs I said:"
    assert conversations.split_quote_levels(text) == {
        0: ["Good.", "As I said:"],
        1: [" Yes.", " Cake?"],
        2: [" Tea?\nNow?"],
    }


def test_links_replies_to_parent_messages(spark):
    rows = [
        (9, "t", 1, "user", "Which tea goes with cake? I have only green tea at home."),
        (8, "t", 2, "assistant", "> WHICH tea goes\n> with cake?\n\nBlack."),
        (7, "t", 3, "user", "And what goes with fish?"),
        (6, "t", 4, "assistant", "Black.\n\nKim wrote:\n> And what goes with fish?"),
        (5, "t", 5, "user", "> > And what goes with fish?\n> Black.\nThanks."),
        (4, "t", 6, "user", "> I have only green tea at home.\nThat will do."),
        (3, "t", 7, "user", "> A message that got lost.\n> > That will do.\nAgreed."),
        (2, "t", 0, "user", "> Thanks.\nQuoted before it was said."),
        (1, "other", 9, "user", "> And what goes with fish?\nWrong thread."),
    ]
    turns = run_link_replies(spark, rows)
    assert collect_sorted_tuples(turns, *THREAD_COLUMNS) == [
        (1, None, 1, 0),
        (2, None, 2, 0),
        (3, 4, 4, 1),
        (4, 9, 4, 0),
        (5, 6, 7, 2),
        (6, 7, 7, 1),
        (7, None, 7, 0),
        (8, 9, 9, 1),
        (9, None, 9, 0),
    ]
    rendered = collect_sorted_tuples(
        conversations.render_transcripts(turns, "%s: %s\n").filter(
            "conversation_id = 7"
        )
    )
    text = "user: And what goes with fish?\nassistant: Black.\nuser: Thanks.\n"
    assert rendered == [(7, 0, None, [7, 6, 5], text)]


def compute_expected_parents(rows):
    """Yield each message's parent by a weighted vote over all digests. Expects rows in send order."""
    first_seen = {}
    for message_id, thread, _, _, text in rows:
        *_, (body_digests, quoted_digests) = conversations._parse(text.encode())
        votes = Counter()
        for level, digest, weight in quoted_digests:
            if (thread, digest) in first_seen:
                votes[level, first_seen[thread, digest]] += weight
        candidates = [
            (-level, weight, parent) for (level, parent), weight in votes.items()
        ]
        yield message_id, max(candidates)[2] if candidates else None
        for digest in body_digests:
            first_seen.setdefault((thread, digest), message_id)


def test_matching_full_quotes_first_does_not_change_parents(spark):
    rng, rows = Random(3), []
    sentences = [f"This is remark number {i}." for i in range(6)]
    for i in range(400):
        thread = str(rng.randrange(40))
        prior_text = rng.choice([row[4] for row in rows if row[1] == thread] + [""])
        quote = rng.choice([prior_text] * 6 + [prior_text[:24], prior_text[5:]])
        body = " ".join(rng.sample(sentences, rng.randrange(4)))
        rows.append((i, thread, i, "user", f"{body}\n{textwrap.indent(quote, '> ')}"))
    assert collect_sorted_tuples(
        run_link_replies(spark, rows), *THREAD_COLUMNS[:2]
    ) == list(compute_expected_parents(rows))


def test_long_reply_chain_stays_ordered_with_heavily_quoted_message(spark):
    ids = [(i * 37) % 101 for i in range(70)]
    rows = [
        (ids[i], None, i, None, f"{generate_text(i, 9)}\n> {generate_text(i - 1, 9)}")
        for i in range(1, 70)
    ]
    rows += [
        (200 + i, None, 100, "user", f"> {generate_text(5, 9)}\nMe too.")
        for i in range(50)
    ]
    parts = conversations.render_transcripts(
        run_link_replies(spark, rows), "%s %s|", turns_per_part=32
    )
    chain = records(parts.filter(f"conversation_id = {ids[1]}"), "part")
    assert [len(part["message_ids"]) for part in chain] == [32, 32, 5]
    expected_text = "".join(f"user {generate_text(i, 9)}|" for i in range(1, 70))
    assert "".join(part["text"] for part in chain) == expected_text
    assert parts.filter(f"replies_to = {ids[5]}").count() == 50


def test_edge_case_messages_each_produce_one_turn(spark):
    rows = [
        (i, None, None, None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, ">", "> one"])
    ]
    actual = collect_sorted_tuples(
        run_link_replies(spark, [*rows, rows[3], (None, None, 0, None, "x")]),
        *THREAD_COLUMNS[:2],
        "text",
    )
    assert actual[:-2] == [
        (i, None, (text or "").rstrip()) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert actual[-2:] == [(10, None, ""), (11, 3, "")]
