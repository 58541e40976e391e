"""Conversations as token sequences with a loss mask.

Every turn is encoded on its own and set between reserved identifiers, which no
text can produce.  In the written form of the template the same marks are
control strings, so those that occur in a text get a backslash, which reading
takes away again.  Prefix sums of the segment lengths give each turn's place in
the sequence and the range of tokens that training learns from: the texts of the
assistant, without any mark.

A conversation is stored as one row per turn in order, so even one with a large
part of all turns is streamed, not gathered.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.session import new_run_dir

#: Control strings; the identifier of each is the size of the vocabulary plus its place here.
CONTROLS = ("[INST]", "[/INST]", "<s>", "</s>", "[SYS]", "[/SYS]", "[ROLE]", "[/ROLE]")
#: Marks before and after the text of a role; other roles are written out between [ROLE] and [/ROLE].
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("[SYS]", "[/SYS]")}
#: The split pattern that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TAILS = "|".join(re.escape(c[1:].lstrip("/")) for c in CONTROLS if "/" not in c)
_PLAIN = re.compile(rf"([\[<])(\\*/?(?:{_TAILS}))")
_ESCAPED = re.compile(rf"([\[<])\\(\\*/?(?:{_TAILS}))")


def escape(text: str) -> str:
    """``text`` with one more backslash inside everything that looks like a control string."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def turn_tokens(encoding: tiktoken.Encoding, role: str, text: str) -> tuple[list[int], int, int]:
    """Tokens of one turn, and where its text begins and ends in them."""
    mark = {c: encoding.n_vocab + i for i, c in enumerate(CONTROLS)}
    content = encoding.encode_ordinary(escape(text))
    if role in MARKS:
        before, after = ([mark[c]] for c in MARKS[role])
    else:
        before, after = [mark["[ROLE]"], *encoding.encode_ordinary(escape(role)), mark["[/ROLE]"]], [mark["</s>"]]
    return [*before, *content, *after], len(before), len(before) + len(content)


def format_chats(turns: DataFrame, ranks_file: str) -> DataFrame:
    """Token rows of ``turns`` (conv_id, turn, role, text).

    Returns one row per turn: conv_id, start (place of its first token in the
    conversation), tokens, and learn_from and learn_to, the places of the tokens
    under the loss mask (equal if there are none).  Turns are in the order of
    ``turn``, then role and text.  Null roles and texts count as empty; repeated
    rows stay; rows without a conv_id form one conversation.
    """
    with open(ranks_file, "rb") as file:
        ranks = turns.sparkSession.sparkContext.broadcast(file.read())
    kind = turns.schema["conv_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            done = [turn_tokens(encoding, r.as_py(), t.as_py()) for r, t in zip(batch.column(2), batch.column(3), strict=True)]
            tokens, begin, end = zip(*done, strict=True) if done else ((), (), ())
            new = [pa.array(tokens, pa.list_(pa.int32())), pa.array(begin, pa.int64()), pa.array(end, pa.int64())]
            yield pa.record_batch([*batch.columns, *new], [*batch.schema.names, "tokens", "begin", "end"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = object(), 0
        for batch in batches:
            starts, learn_from, learn_to = [], [], []
            columns = (batch.column(i).to_pylist() for i in (0, 1, 3, 4, 5))
            for conv, role, size, begin, end in zip(*columns, strict=True):
                if conv != current:
                    current, total = conv, 0
                starts.append(total)
                learn_from.append(total + begin)
                learn_to.append(total + (end if role == "assistant" else begin))
                total += size
            new = [pa.array(x, pa.int64()) for x in (starts, learn_from, learn_to)]
            yield pa.record_batch(
                [batch.column(0), new[0], batch.column(2), *new[1:]], ["conv_id", "start", "tokens", "learn_from", "learn_to"]
            )

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    encoded = turns.select("conv_id", "turn", *text).mapInArrow(
        encode, f"conv_id {kind}, turn {turns.schema['turn'].dataType.simpleString()}, role string, text string, "
        "tokens array<int>, begin long, end long",
    )
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "tokens", F.size("tokens").cast("long").alias("n"), "begin", "end").mapInArrow(
        place, f"conv_id {kind}, start long, tokens array<int>, learn_from long, learn_to long"
    )


def read_turn(encoding: tiktoken.Encoding, tokens: list[int]) -> tuple[str, str, int]:
    """Role, text and length of the written form of one turn, from its tokens alone."""
    size = encoding.n_vocab
    marks = [i for i, t in enumerate(tokens) if t >= size]
    pieces = [encoding.decode(tokens[a + 1 : b]) for a, b in zip(marks, marks[1:], strict=False)]
    chars = sum(map(len, pieces)) + sum(len(CONTROLS[tokens[i] - size]) for i in marks)
    opened = CONTROLS[tokens[0] - size]
    role = next((r for r, (before, _) in MARKS.items() if before == opened), None)
    return (unescape(pieces[0]) if role is None else role), unescape(pieces[-1]), chars


def chat_digests(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """Read formatted conversations back and sum each one up.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per
    turn), loss_chars and loss_sha256 (all text under the loss mask) and
    formatted_chars (length of the written form, marks included).
    """
    with open(ranks_file, "rb") as file:
        ranks = formatted.sparkSession.sparkContext.broadcast(file.read())
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        current, sums, kind = None, None, None

        def row(conv: object, state: list) -> tuple:
            n, turns, learnt, loss, chars = state
            return conv, n, turns.hexdigest(), learnt, loss.hexdigest(), chars

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv, start, tokens, learn_from, learn_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if sums is None or conv != current:
                    if sums:
                        done.append(row(current, sums))
                    current, sums = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, chars = read_turn(encoding, tokens)
                sums[0] += 1
                sums[1].update(f"{role}\n{text}\n".encode())
                learnt = unescape(encoding.decode(tokens[learn_from - start : learn_to - start]))
                sums[2] += len(learnt)
                sums[3].update(learnt.encode())
                sums[4] += chars
            yield batch_of(done)
        if sums:
            yield batch_of([row(current, sums)])

    shape = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    rows = formatted.select("conv_id", "start", "tokens", "learn_from", "learn_to")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "start").mapInArrow(read, shape)


def format_and_read_back(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format ``turns``, store the token rows in the shared work folder and sum up what they hold."""
    spark = turns.sparkSession
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = new_run_dir(spark, "chats")
    formatted = format_chats(turns, ranks)
    formatted.write.parquet(folder)
    return chat_digests(spark.read.schema(formatted.schema).parquet(folder), ranks)
