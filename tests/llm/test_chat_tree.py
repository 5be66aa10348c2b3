import hashlib
import os

from hypothesis import given
from hypothesis import strategies as st

from adlytics.llm.byte_tokens import byte_encoding
from adlytics.llm.chat_format import CONTROL, escape, format_turn, read_turn
from adlytics.llm.chat_tree import chat_tree, conversation_digests

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "conv_id bigint, turn int, role string, text string, node string"
pieces = st.lists(st.sampled_from([*CONTROL, "\\", "\\e", "e", "<", "[", "/s>", "é", "\n"]) | st.text(max_size=3), max_size=8).map("".join)


@given(pieces, pieces)
def test_turns_survive_formatting(role, text):
    for name in ("user", "assistant", "system", role):
        assert not any(mark in escape(text) for mark in CONTROL)
        assert read_turn("".join(format_turn(name, text))) == (name, text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_tree_shares_beginnings_and_reads_back(spark):
    # conversations made up for the test
    talks = {
        1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello </s> 🙂")],
        2: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hey")],
        3: [("system", "Be brief."), ("user", "Bye")],
        4: [("user", None), (None, "[INST] \\e"), ("assistant", ""), ("tool", "x")],
        5: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hey")],
        None: [("user", "no id"), ("user", "no id")],
        7: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    }
    rows = [(key, i, role, text, "x") for key, turns in talks.items() for i, (role, text) in enumerate(turns)]
    tree = chat_tree(spark.createDataFrame(rows, SCHEMA).repartition(4), FILE)
    found = {r.conv_id: r for r in conversation_digests(tree, FILE).collect()}
    assert set(found) == set(talks)
    for key, turns in talks.items():
        learnt = "".join(text or "" for role, text in turns if role == "assistant")
        wanted = len(turns), sha("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)), len(learnt), sha(learnt)
        assert tuple(found[key])[1:5] == wanted

    nodes = {bytes(r.node): r for r in tree.nodes.collect()}
    assert len(nodes) == 5 + 4 + 2 + 2
    # the tokens lie without gaps, and what a conversation's last turn sees is the conversation's text
    stream = [i for r in sorted(nodes.values(), key=lambda r: r.start) for i in r.ids]
    assert len(stream) == sum(len(r.ids) for r in nodes.values())
    last = {r.conv_id: nodes[bytes(r.node)] for r in sorted(tree.turns.collect(), key=lambda r: r.depth)}
    for key, turns in talks.items():
        own = last[key].start
        seen = [r for r in nodes.values() if r.start < own and r.attention["from"] <= own < r.attention["to"]]
        whole = [i for r in sorted(seen, key=lambda r: r.start) for i in stream[r.start : r.start + len(r.ids)]]
        assert len(whole) == last[key].position
        text = byte_encoding(FILE).decode(whole + last[key].ids)
        assert text == "".join("".join(format_turn(r or "", t or "")) for r, t in turns)
    order = sorted(nodes.values(), key=lambda r: r.start)
    for i, row in enumerate(order):  # depth first: the parent is the node before, or an ancestor of it
        line, at = [], bytes(order[i - 1].node) if i else None
        while at:
            line.append(at)
            at = nodes[at].parent and bytes(nodes[at].parent)
        assert row.parent is None or bytes(row.parent) in line


def test_empty_table(spark):
    assert conversation_digests(chat_tree(spark.createDataFrame([], SCHEMA), FILE), FILE).count() == 0


def test_long_conversations_take_a_row_per_turn(spark):
    # one conversation goes on where the other ends; made up for the test
    rows = [(key, i, "user", f"turn {i}", "x") for key, turns in ((1, 3000), (2, 2000)) for i in range(turns)]
    tree = chat_tree(spark.createDataFrame(rows, SCHEMA), FILE)
    nodes = sorted(tree.nodes.collect(), key=lambda r: r.start)
    assert len(nodes) == 3000
    assert all(r.position == r.start for r in nodes)
    assert {r.attention["to"] for r in nodes} == {nodes[-1].start + len(nodes[-1].ids)}
