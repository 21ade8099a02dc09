"""Chat examples: masks, contexts and the way back to the turns. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from featurestream.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, last_turn string"


def test_each_reply_is_trained_once_after_all_earlier_turns(spark):
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"), (1, 3, "user", "more"),
             (1, 4, "assistant", "no"), (1, 5, "user", "why")]
    rows = chat.expand(spark.createDataFrame([(*t, "x") for t in turns], SCHEMA)).orderBy("last_turn").collect()
    trained = [r.text[r.loss_start : r.loss_start + r.loss_length] for r in rows]
    assert trained == ["hello", "no", ""]
    assert [r.last_turn for r in rows] == [3, 5, 6]
    assert all(b.text.startswith(a.text) for a, b in zip(rows, rows[1:]))
    assert rows[0].text == "[ROLE]system[TEXT]be brief[/TEXT][INST] hi [/INST]<s>hello</s>"


control = st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/TEXT]", "\\", "[\\INST]", "<\\\\/s>", " ", "\n", "x", "é🎉"])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "tool", "[INST]", None]), st.none() | st.lists(control, max_size=8).map("".join)), min_size=1, max_size=30))
def test_turns_come_back_from_the_formatted_text(spark, turns):
    rows = [(k // 6, k, role, text, "x") for k, (role, text) in enumerate(turns)]
    found = {r.conv_id: r for r in chat.summarise(chat.expand(spark.createDataFrame(rows, SCHEMA))).collect()}
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        said = "".join(text for role, text in own if role == "assistant")
        one = found[conv]
        assert one.n_turns == len(own)
        assert one.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (one.loss_chars, one.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_ties_nulls_and_empty_tables(spark):
    rows = [(1, None, "assistant", "last", None), (1, 2, "user", "b", None), (1, 2, "user", "a", None), (1, 2, "user", "a", None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert chat.expand(table).first().text == "[INST] a [/INST][INST] a [/INST][INST] b [/INST]<s>last</s>"
    assert chat.summarise(chat.expand(table.where("false"))).count() == 0
