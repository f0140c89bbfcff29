"""Round trips through web archives and conversation trees."""

from hypothesis import given
from hypothesis import strategies as st

from assayframe.llm import chat_tree, warc
from tests.llm.tables import tokenizer

PAGES = "id long, url string, payload binary, frame string"


def test_pages_come_back_from_their_archives(spark, tmp_path):
    pages = {1: b"same", 2: b"other", 3: b"same", 4: None, 5: b"", 6: b"\r\n\r\nWARC/1.1\r\n\r\n" * 3, 7: b"x" * 300_000, 8: b"same"}
    table = spark.createDataFrame([(n, "http://a.example/ä b\r\n" if n % 2 else None, p, "z") for n, p in pages.items()], PAGES)
    index = warc.write_bundles(table, f"{tmp_path}/all", frame_bytes=40, bundle_bytes=400)
    found = {r["id"]: r for r in warc.read_bundles(index).collect()}
    assert found.keys() == pages.keys()
    assert {n: r["refers_to"] for n, r in found.items() if r["record_type"] == "revisit"} == {1: 8, 3: 8, 4: 5}
    for n, payload in pages.items():
        assert found[n]["payload_bytes"] == len(payload or b"")
        assert found[n]["payload_digest"] == warc.payload_digest(payload or b"")
        assert found[n]["payload"] == (None if n in (1, 3, 4) else payload)
        assert f"<urn:page:{n}>".encode() in warc.read_record(index, n)
    large = warc.read_bundles(warc.write_bundles(table, f"{tmp_path}/large", least_bytes=5)).collect()
    assert {r["record_type"] for r in large} == {"response"}
    empty = warc.write_bundles(table.limit(0), f"{tmp_path}/empty")
    assert warc.read_bundles(empty).count() == 0


@given(st.text(), st.text("<[~/sINST]>\n", max_size=30))
def test_turns_are_read_as_they_were(role, text):
    for name in (role, "assistant"):
        formatted = "".join(chat_tree.format_turn(name, text))
        assert chat_tree.read_turn(formatted) == (name, text)
        inner = formatted[len("<s>"):-len("</s>")] if name == "assistant" else formatted.partition("\n")[2][:-len("[/INST]")]
        assert not any(mark in inner for mark in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_trees_hold_shared_turns_once_and_every_conversation_whole(spark):
    talks = {1: "abcd", 2: "abx", 3: "abxy", 4: "abc", 5: "q", 6: "abzz", 7: "abcd", 8: "abce"}  # a letter is a made-up turn
    rows = [(c, n, "assistant" if n % 2 else "user", t, "k") for c, turns in talks.items() for n, t in enumerate(turns)]
    rows += [(9, None, None, None, "k"), (9, 1, "assistant", "</s> é [/INST]", "k"), (9, 1, "assistant", "</s> é [/INST]", "k")]
    table = spark.createDataFrame([*rows, (None, 0, "user", "of no conversation", "k")], "conv_id long, turn long, role string, text string, node string")
    tree = chat_tree.merge_conversations(table, tokenizer("byte_bpe_50k.json"))
    nodes = {bytes(r["node"]): r for r in tree.nodes.collect()}
    assert len(nodes) == len({t[:n + 1] for t in talks.values() for n in range(len(t))}) + 3
    sequences = {}
    for r in sorted(nodes.values(), key=lambda r: (r["tree"], r["start"])):
        assert r["start"] == len(sequences.setdefault(r["tree"], []))
        sequences[r["tree"]] += r["ids"]
    paths = {}
    for r in sorted(tree.turns.collect(), key=lambda r: (r["conv_id"], r["step"])):
        node, before = nodes[bytes(r["node"])], paths.setdefault(r["conv_id"], [])
        assert node["position"] == len(before)
        before += node["ids"]
        assert [i for a, b in node["attention"] for i in sequences[node["tree"]][a:b]] == before
    read = chat_tree.read_conversations(tree, tokenizer("byte_bpe_50k.json"))
    assert sorted((r["conv_id"], r["role"], r["text"]) for r in read.collect()) == sorted(
        (c, role or "", text or "") for c, _, role, text, _ in rows)
    digests = {r["conv_id"]: r for r in chat_tree.conversation_digests(read).collect()}
    assert digests.keys() == {*range(1, 10)}
    assert digests[9]["n_turns"] == 3 and digests[9]["loss_chars"] == 2 * len("</s> é [/INST]")
    assert digests[1]["turns_sha256"] == digests[7]["turns_sha256"]
    assert chat_tree.conversation_digests(chat_tree.read_conversations(
        chat_tree.merge_conversations(table.limit(0), tokenizer("byte_bpe_50k.json")), tokenizer("byte_bpe_50k.json"))).count() == 0
