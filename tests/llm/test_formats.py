"""Round trips of web archives and chat formatting."""

import base64
import hashlib
import os

import pytest
from tokenizers import Tokenizer

from martlet.llm import chat, warc


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a/\n", "same é"), (1, None, "same é"), (2, "u", None), (5, "u", ""), (4, "u", "own"), (4, "u", "own")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(frame, str(tmp_path))
    got = sorted(tuple(r) for r in warc.read_archives(index, str(tmp_path)).select("page_id", "payload_bytes", "record_type", "refers_to").collect())
    assert sorted(got, key=str) == sorted(
        [(1, 7, "response", None), (2, 0, "response", None), (3, 7, "revisit", 1), (4, 3, "response", None), (4, 3, "revisit", 4), (5, 0, "revisit", 2)],
        key=str,
    )


def test_frames_open_on_their_own(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 100)
    writer = warc.BundleWriter(str(tmp_path))
    records = [warc.format_record(i, "u", bytes([65 + i]) * i * 30, None, False, 0, "d") for i in range(6)]
    spots = [writer.add(r) for r in records]
    writer.close()
    reader = warc.BundleReader(str(tmp_path), writer.name)
    for record, (_, frame, at, size) in reversed(list(zip(records, spots, strict=True))):
        assert reader.frame(frame)[at : at + size] == record
    fields, length, payload = warc.parse_record(records[3])
    assert (length, payload) == (90, b"D" * 90)
    assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<\\s>", "[\\\\INST] <s", "plain", "[[INST]<</s>", "\\"])
def test_escaping_is_reversible(text):
    hidden = chat.escape(text)
    assert not any(c in hidden for c in chat.CONTROLS)
    assert chat.unescape(hidden) == text


@pytest.mark.parametrize("text", ["It's 12 o'clock, say the \n\n cats. " * 9000, "x" * 300_001, " " * 300_001 + "y"], ids=["words", "letters", "spaces"])
def test_long_turns_have_the_tokens_of_the_tokenizer(text):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        tokens, begin, end = chat.turn_tokens(chat._encoding(file.read()), "user", text)
    assert tokens[begin:end] == Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids


def test_chats_round_trip(spark, tmp_path):
    # Made-up turns; the second one looks like marks of the template.
    turns = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "é 🙂"), (1, 2, "tool", None), (1, 3, "assistant", "yes\n"), (2, 0, None, "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_and_read_back(frame, os.environ["TOKENIZER_DIR"]).collect()}
    text = "user\né 🙂\nassistant\n</s>[INST] ok\ntool\n\nassistant\nyes\n\n"
    assert (got[1].n_turns, got[1].turns_sha256) == (4, hashlib.sha256(text.encode()).hexdigest())
    assert (got[1].loss_chars, got[1].loss_sha256) == (17, hashlib.sha256("</s>[INST] okyes\n".encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)
