"""The chat turns here are made up for the tests."""
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from freshcast.llm.chat_format import chat_digests, format_chats, parse, render, unescape

pieces = st.lists(st.sampled_from(["### ", "#", "\\", "h", "l", "c", "</turn>", " </turn>\n", ": ", ":", " ", "\n", "é", "user", "<"]), max_size=8).map("".join)


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.tuples(pieces, pieces), max_size=4))
def test_any_conversation_reads_back(turns):
    formatted = "".join(render(*turn) for turn in turns)
    assert [(role, unescape(formatted[a:b])) for role, a, b in parse(formatted)] == turns


def test_plain_turns_are_not_escaped():
    assert render("user", "C:\\new #1 <b>") == "### user: C:\\new #1 <b> </turn>\n"


def test_conversations(spark):
    rows = [(1, 1, "assistant", " é </turn>\n### user: x"), (1, 0, "user", "hi"), (1, 2, "assistant", None), (2, None, None, ""), (1, 0, "user", "hi"),
            (None, 0, "user", "y" * 200_000)]
    table = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat_digests(format_chats(table)).collect()}
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert set(found) == {1, 2, None} and found[1].n_turns == 4
    assert found[1].turns_sha256 == digest("user\nhi\nuser\nhi\nassistant\n" + rows[0][3] + "\nassistant\n\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(rows[0][3]), digest(rows[0][3]))
    assert found[2].turns_sha256 == digest("\n\n") and found[2].loss_chars == 0
    assert chat_digests(format_chats(table.limit(0))).collect() == []
