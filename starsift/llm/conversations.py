"""Convert messages that quote each other, such as emails and forum posts, into chat transcripts.

Replies have no parent id, so the parent is inferred from quotes. Quoted passages are hashed and
joined to the messages they first appeared in. A conversation is a chain of replies. If a message
has several replies, the earliest continues the chain and each of the others branches into a new
conversation. Every message therefore belongs to exactly one conversation, and no thread is ever
collected into a single task.
"""

import re
from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import once
from starsift.llm.frames import (
    Save,
    broadcast_if_small,
    map_values,
    deduplicate_by_id,
    saved_steps,
    utf8,
)
from starsift.operators.keys import join_in_lanes, with_group_aggregates
from starsift.sources.tables import materialize

CHATML = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|said|schrieb|a écrit|escribió) ?:\s*\Z")
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")

# Shorter sentences, such as "Thanks.", are not matched unless they make up the entire quote.
_MIN_SENTENCE_CHARS = 16

_QUOTE = "struct<level: int, digest: long, weight: long>"
_DIGESTS = f"struct<said: array<long>, quoted: array<{_QUOTE}>>"
_PARSED = f"struct<text: string, decisive: {_DIGESTS}, complete: {_DIGESTS}>"

# Quote level -> digest -> weight.
_DigestsByLevel = dict[int, dict[int, int]]


def link_replies(messages: DataFrame) -> DataFrame:
    """Assign each message to a conversation and strip the quotes from its text.

    `messages` has `message_id`, `thread` (quotes are matched within a thread; nulls form one
    thread), `sent` (any orderable type; nulls sort first and ties are broken by id), `role` and
    `text`. The result has `message_id`, `thread`, `role`, `text`, `parent_id`, `conversation_id`
    (the id of the conversation's first message) and `position` (0-based).

    The parent is the earlier message that originated the most text in the outermost quote level
    with any match; ties resolve to the later message. A message with no parent starts a
    conversation. Null text is treated as empty. Null and duplicate ids are handled by
    `deduplicate_by_id`. Empty input produces no rows.
    """
    messages = messages.select("message_id", "thread", "sent", "role", "text")
    messages = deduplicate_by_id(messages, "message_id")
    parsed = messages.withColumn(
        "text", once(map_values(utf8("text"), _parse, _PARSED))
    )
    with saved_steps(messages.sparkSession, "conversations") as save:
        parsed = save(parsed.select("message_id", "thread", "sent", "role", "text.*"))
        replies = _resolve_replies(parsed, save)
        positions = _compute_chain_positions(replies, save)
        linked = parsed.join(replies.drop("order"), "message_id", "left")
        turns = linked.join(positions, "message_id", "left").selectExpr(
            *("message_id", "thread", "role", "text", "parent_id"),
            "coalesce(head, message_id) AS conversation_id",
            "coalesce(position, 0) AS position",
        )
        return materialize(turns, "turns")


def render_transcripts(
    turns: DataFrame, template: str = CHATML, turns_per_part: int = 64
) -> DataFrame:
    """Render the output of `link_replies`, formatting each role and text with `template`.

    Long conversations are split across rows to bound the row size. Each row has `conversation_id`,
    `part` (0-based), `replies_to` (the parent of its first turn), `message_ids` and `text`. A null
    role defaults to "user".
    """
    rendered = F.format_string(
        template, F.coalesce("role", F.lit("user")), "text"
    ).alias("text")
    turn = F.struct("position", "message_id", "parent_id", rendered)
    parts = turns.groupBy(
        "conversation_id", F.expr(f"position div {turns_per_part} AS part")
    )
    return parts.agg(F.sort_array(F.collect_list(turn)).alias("turns")).selectExpr(
        "conversation_id",
        "part",
        "turns[0].parent_id AS replies_to",
        "turns.message_id AS message_ids",
        "array_join(turns.text, '') AS text",
    )


def split_quote_levels(text: str) -> dict[int, list[str]]:
    """Group a message's passages by quote level (0 is unquoted), dropping attribution lines."""
    parsed_lines = []
    for line in text.replace("\r\n", "\n").split("\n"):
        quote_prefix = _QUOTE_MARKS.match(line)[0]
        parsed_lines.append((quote_prefix.count(">"), line[len(quote_prefix) :]))
    blocks = [
        (level, "\n".join(line for _, line in lines).rstrip().lstrip("\n"))
        for level, lines in groupby(parsed_lines, itemgetter(0))
    ]
    passages = defaultdict(list)
    for (level, passage), (next_level, _) in zip(blocks, [*blocks[1:], (0, "")]):
        body, _, last_line = passage.rpartition("\n")
        if next_level > level and _ATTRIBUTION.search(last_line):
            passage = body.rstrip()
        if passage:
            passages[level].append(passage)
    return dict(passages)


def _parse(data: bytes) -> tuple[str, tuple, tuple]:
    """Return the unquoted text, the digests whose match determines a parent, and all digests."""
    levels = split_quote_levels(data.decode(errors="replace"))
    normalized = {
        level: [" ".join(passage.casefold().split()) for passage in passages]
        for level, passages in levels.items()
    }
    text_digests = {
        level: _full_text_digests(normalized[level], normalized.get(level + 1))
        for level in normalized
    }
    outer_level = min(normalized.keys() - {0}, default=0)
    decisive_digests = {
        level: weights
        for level, weights in text_digests.items()
        if level <= outer_level
    }
    all_digests = {
        level: _sentence_digests(normalized[level]) | text_digests[level]
        for level in normalized
    }
    return (
        "\n\n".join(levels.get(0, ())),
        _split_own_and_quoted_digests(decisive_digests),
        _split_own_and_quoted_digests(all_digests),
    )


def _sentence_digests(passages: list[str]) -> dict[int, int]:
    """Return sentence digests, weighted by length, for matching partial quotes."""
    sentences = (
        sentence for passage in passages for sentence in _SENTENCE_END.split(passage)
    )
    return {
        _digest(f"sentence {s}"): len(s)
        for s in sentences
        if len(s) >= _MIN_SENTENCE_CHARS
    }


def _full_text_digests(
    passages: list[str], context: list[str] | None
) -> dict[int, int]:
    """Return weighted digests of a level's full text, with and without the context it quotes.

    The full text outweighs its sentences, and the text with context outweighs both. The context
    disambiguates messages with identical text.
    """
    full_text = " ".join(passages)
    weights = {_digest(f"whole {full_text}"): 2 * len(full_text)}
    if context:
        weights[_digest(f"whole {full_text}\n{' '.join(context)}")] = 4 * len(full_text)
    return weights


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1


def _split_own_and_quoted_digests(
    digests: _DigestsByLevel,
) -> tuple[list[int], list[tuple[int, int, int]]]:
    quoted = [
        (level, *item) for level in digests if level for item in digests[level].items()
    ]
    return list(digests.get(0, ())), quoted


def _resolve_replies(parsed: DataFrame, save: Save) -> DataFrame:
    """Return `message_id`, `order` and `parent_id` for each message that has a parent.

    Most replies quote their parent in full, which no other match can outweigh. Digests of
    sentences and deeper levels are therefore shuffled only for threads with unresolved quotes.
    """
    # Wrap the thread in a struct to make the join key null-safe.
    keys = F.struct("thread").alias("scope"), F.struct("sent", "message_id").alias(
        "order"
    )
    decisive_digests = parsed.select("message_id", *keys, "decisive.*")
    full_matches = save(_match_parents(decisive_digests, decisive_digests))

    replies = decisive_digests.filter(F.size("quoted") > 0)
    replies = replies.select("message_id", F.xxhash64("scope").alias("thread_hash"))
    unmatched = save(replies.join(full_matches, "message_id", "left_anti"))
    unmatched_threads = broadcast_if_small(unmatched.select("thread_hash"))
    all_digests = parsed.select("message_id", *keys, "complete.*")
    candidates = all_digests.join(
        unmatched_threads, F.xxhash64("scope") == F.col("thread_hash"), "left_semi"
    )
    partial_matches = _match_parents(
        candidates.join(unmatched, "message_id", "left_semi"), candidates
    )
    return full_matches.unionByName(save(partial_matches))


def _match_parents(replies: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find parents by joining the replies' `quoted` digests to the candidates' `said` digests.

    The result has the same schema as `_resolve_replies`.
    """
    own_digests = candidates.select("scope", "order", F.explode("said").alias("digest"))
    originals = own_digests.groupBy("digest", "scope").agg(
        F.min("order").alias("original")
    )
    quoted_digests = replies.select("scope", "order", F.inline("quoted"))
    matches = join_in_lanes(
        quoted_digests, originals, ["digest", "scope"], salt="order"
    )
    scores = (
        matches.filter("original < order")
        .groupBy("order", "level", "original")
        .sum("weight")
    )
    best_match = F.max(F.struct(-F.col("level"), "sum(weight)", "original")).alias(
        "best"
    )
    parents = scores.groupBy("order").agg(best_match)
    return parents.selectExpr(
        "order.message_id", "order", "best.original.message_id AS parent_id"
    )


def _compute_chain_positions(replies: DataFrame, save: Save) -> DataFrame:
    """Return the chain `head` and `position` for each message that continues a reply chain.

    Uses pointer jumping, so a chain of n messages takes log n iterations. Unresolved pointers are
    all distinct, so the join has no hot key.
    """
    earliest = F.min("order").alias("earliest")
    with_earliest = with_group_aggregates(
        replies, ["parent_id"], earliest, salt="message_id"
    )
    first_replies = with_earliest.filter("order = earliest").selectExpr(
        "message_id", "parent_id AS head"
    )
    reply_flags = first_replies.selectExpr("message_id AS head", "true AS goes_on")
    pointers = first_replies.join(reply_flags, "head", "left").withColumn(
        "done", F.isnull("goes_on")
    )
    positions = save(
        pointers.selectExpr("message_id", "head", "1L AS position", "done")
    )
    while not positions.filter("NOT done").isEmpty():
        next_hops = positions.toDF("head", "next_head", "distance", "next_done")
        jumped = positions.filter("NOT done").join(next_hops, "head")
        jumped = jumped.selectExpr(
            "message_id", "next_head", "position + distance", "next_done"
        )
        positions = save(positions.filter("done").union(jumped))
    return positions.drop("done")
