"""Conversations from messages that quote one another.

Lines that open with ``>`` quote an earlier message, and more marks a message
quoted within it. The outermost quoted lines, and runs of words in them whatever the line
breaks, are hashed and joined to the first message that wrote them; the message that
explains most of them, rare ones first, is the one replied to. Where several messages
wrote the same, what they quoted tells them apart: it is the next level of the quote.
Replies then form conversations, without the quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lendscope.llm.words import mixed, window_hashes, word_hashes
from lendscope.session import reusable

#: Words in a run that is looked up by itself.
RUN_WORDS = 8
#: Neighbouring runs of which one is kept.
RUNS = 8
_MARKS = re.compile(r"^((?:\s?>)+)")


def split_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """The text without quoted lines, and the quoted lines with their level from 1."""
    own, quoted = [], []
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line)
        if marks:
            quoted.append((marks[1].count(">"), line[marks.end() :]))
        else:
            own.append(line)
    return "\n".join(own).strip("\n"), quoted


def line_key(line: str) -> int | None:
    """A hash of the line without regard to case, white space and punctuation at
    its ends; None for a line without letters or digits."""
    plain = " ".join(line.casefold().split())
    return xxh3_64_intdigest(plain) - 2**63 if any(c.isalnum() for c in plain) else None


def run_keys(lines: list[str]) -> np.ndarray:
    """Hashes of runs of words over the lines: the smallest of every ``RUNS`` neighbours,
    so that two texts with as many runs in common share one. Fewer runs are all kept,
    and fewer words are one run."""
    words = word_hashes("\n".join(lines).casefold())
    runs = window_hashes(words, min(RUN_WORDS, max(len(words), 1)))
    return np.unique(sliding_window_view(runs, RUNS).min(1)) if len(runs) >= RUNS else np.unique(runs)


def passage_keys(lines: list[str], below: dict[int, list[str]]) -> list[int]:
    """Hashes of the lines and of runs of words in them. With the lines quoted so many
    levels ``below`` them, each line, and the text as a whole, has one more per level."""
    own = np.array(sorted({line_key(x) for x in lines} - {None}), np.int64).view(np.uint64)
    if not len(own):
        return []
    runs = run_keys(lines)
    keys, anchors = [own, runs], np.append(own, runs.min())
    for level, quoted in below.items():
        deeper = run_keys(quoted)
        if len(deeper):
            keys.append(mixed(anchors ^ mixed(deeper[:1] + np.uint64(level))))
    return np.unique(np.concatenate(keys)).view(np.int64).tolist()


def quotation_threads(messages: DataFrame) -> DataFrame:
    """``message_id, conversation_id, reply_to, depth, text`` per message.

    ``messages`` has ``message_id, sent, text``; ``sent`` orders them. Only an
    earlier message can be replied to. Sorted by ``depth`` and then ``sent``, a
    conversation is in reply order; ``conversation_id`` is its first message. A
    message without a known quote opens a conversation. Of messages that wrote
    the same and quoted the same, the first counts. Null texts are empty; rows without
    ``message_id`` are left out, and repeats of one count once. A message without
    ``sent`` neither replies nor is replied to.
    """

    def parse(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text in part["text"]:
                own, quoted = split_quotes(text)
                levels: dict[int, list[str]] = {}
                for level, line in quoted:
                    levels.setdefault(level, []).append(line)
                outer = min(levels, default=0)
                written = passage_keys(own.split("\n"), {level - outer + 1: lines for level, lines in levels.items()})
                replied = passage_keys(levels.pop(outer, []), {level - outer: lines for level, lines in levels.items()})
                rows.append((written, replied))
            out = pd.DataFrame(rows, columns=["written", "quoted"])
            yield pd.concat([out, part[["message_id", "sent", "version"]].reset_index(drop=True)], axis=1)

    def unquoted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(text=[split_quotes(text)[0] for text in part["text"]])

    rows = messages.where("message_id is not null").select("message_id", "sent", F.xxhash64("text").alias("version"), "text")
    ids = "message_id long, sent long, version long"

    def first_of_each(found: DataFrame, *columns: str) -> DataFrame:
        chosen = F.min(F.struct("sent", "version", *columns)).alias("m")
        return found.groupBy("message_id").agg(chosen).select("message_id", "m.*")

    # Only keys are kept for the search; the texts are read again at the end.
    parsed = reusable(first_of_each(rows.mapInPandas(parse, f"written array<long>, quoted array<long>, {ids}"), "written", "quoted"))
    # A message without a date can't be told to be earlier than its quote.
    authors = reusable(
        parsed.where("sent is not null").select("message_id", "sent", F.explode("written").alias("line"))
        .groupBy("line").agg(F.min(F.struct("sent", "message_id")).alias("author"), F.count("*").alias("writers"))
    )
    quotes = parsed.select("message_id", "sent", F.explode("quoted").alias("line"))
    votes = (
        quotes.join(authors, "line")
        .where((F.col("author.sent") < F.col("sent")) & (F.col("author.message_id") != F.col("message_id")))
        .groupBy("message_id", "author").agg(F.sum(1 / F.col("writers")).alias("weight"))
    )
    replies = votes.groupBy("message_id").agg(F.max_by("author.message_id", F.struct("weight", "author")).alias("reply_to"))
    replies = reusable(replies)
    # Each round doubles how far up the messages have looked that are not at the top yet.
    below = replies.select("message_id", F.col("reply_to").alias("top"), F.lit(1).alias("depth"))
    reached = below.limit(0)
    while not below.isEmpty():
        up = reached.unionByName(below).select(F.col("message_id").alias("top"), F.col("top").alias("_top"), F.col("depth").alias("_depth"))
        further = reusable(below.join(up, "top", "left"))
        reached = reached.unionByName(further.where("_top is null").select("message_id", "top", "depth"))
        below = further.where("_top is not null").select("message_id", F.col("_top").alias("top"), (F.col("depth") + F.col("_depth")).alias("depth"))
    own = first_of_each(rows.mapInPandas(unquoted, f"{ids}, text string"), "text")
    found = own.join(replies, "message_id", "left").join(reached, "message_id", "left")
    return found.select(
        "message_id", F.coalesce("top", "message_id").alias("conversation_id"), "reply_to",
        F.coalesce("depth", F.lit(0)).alias("depth"), "sent", "text",
    )
