"""Web archives and tool calls: exact round trips and hand-written cases."""

from __future__ import annotations

import zipfile

import pyarrow as pa

from shelfwise.llm.tool_calls import format_conversations, format_tool_calls
from shelfwise.llm.web_archives import archive_pages, read_packages, stored_members


def test_pages_survive_archiving(spark):
    page = "<p>é</p>" * 20
    rows = [(3, "http://a", page), (1, None, page), (2, "http://c\r\nd", "tiny"), (4, "http://d", "tiny"), (5, "http://e", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in read_packages(archive_pages(pages)).collect()}
    assert found["1"].payload == page and found["3"].payload is None
    assert (found["3"].record_type, found["3"].refers_to, found["3"].payload_bytes) == ("revisit", "1", 180)
    assert found["3"].payload_digest == found["1"].payload_digest
    assert [found[i].record_type for i in ("2", "4", "5")] == ["response"] * 3
    assert found["5"].payload == "" and found["1"].url is None
    assert archive_pages(pages.limit(0)).count() == 0


def test_members_of_a_zip64_package(tmp_path):
    path = str(tmp_path / "many.zip")
    with zipfile.ZipFile(path, "w") as package:  # more members than the plain end record can count
        for i in range(65_600):
            package.writestr(f"m{i}", b"")
        package.writestr("last", b"here")
    with pa.OSFile(path) as file:
        member = stored_members(file)["last"]
        assert file.read_at(member.size, member.offset) == b"here"


def test_tool_calls_are_ordered_and_checked(spark):
    # made-up calls
    calls = [
        (1, "b", "add", '{"y": 2, "x": 1}', ["a"]), (1, "a", "add", '{"x": 1}', None), (1, "c", "add", '{"x": "1"}', []),
        (1, "d", "add", "{", []), (1, "e", "add", "{}", ["e"]), (1, "f", "no", "{}", []), (1, "g", "add", "{}", []), (1, "h", "add", '{"x": 1}', []),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, i, 5, "ok") for i in "abcdefg"], "conv_id long, call_id string, turn long, content string")
    tools = spark.sql("select 'add' name, array(named_struct('name','x','type','integer','required',true), named_struct('name','y','type','integer','required',false)) parameters")
    found = {r.call_id: r for r in format_tool_calls(calls, results, tools).collect()}
    assert {i: (r.step, r.problem) for i, r in found.items()} == {
        "a": (0, None), "b": (1, None), "c": (0, "wrong_type"), "d": (0, "malformed_arguments"), "e": (None, "unplaced"),
        "f": (0, "unknown_tool"), "g": (0, "missing_argument"), "h": (0, "no_result"),
    }
    assert found["b"].message == '{"arguments":{"x":1,"y":2},"id":"b","name":"add","result":"ok"}'


def test_results_without_a_call_are_named(spark):
    # made-up results
    calls = spark.createDataFrame([(1, "a", "add", "{}", [])], "conv_id long, call_id string, name string, arguments string, uses array<string>")
    results = [(1, "a", 2, "first"), (1, "a", 3, "again"), (1, "z", 4, "lost"), (1, None, 5, "nameless")]
    results = spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string")
    tools = spark.sql("select 'add' name, cast(array() as array<struct<name: string, type: string, required: boolean>>) parameters")
    found = format_tool_calls(calls, results, tools).collect()
    assert {(r.message, r.problem) for r in found} == {
        ('{"arguments":{},"id":"a","name":"add","result":"first"}', None), ('{"id":"a","result":"again"}', "repeated_result"),
        ('{"id":"z","result":"lost"}', "no_call"), ('{"result":"nameless"}', "no_id"),
    }


def test_every_turn_of_a_conversation_has_a_message(spark):
    # made-up chat turns
    turns = [
        (1, 0, "system", "be brief", None, None, None), (1, 1, "user", "hello", None, None, None), (1, 2, "assistant", None, "a", "add", '{"x": 1}'),
        (1, 3, "tool", "2", "a", None, None), (1, 4, "tool", "3", "z", None, None), (1, 5, "assistant", "so", "b", "add", "{"),
        (2, None, None, None, None, None, None),
    ]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, content string, call_id string, name string, arguments string")
    tools = spark.sql("select 'add' name, array(named_struct('name','x','type','integer','required',true)) parameters")
    found = format_conversations(turns.selectExpr("*", "cast(array() as array<string>) uses"), tools).collect()
    assert len(found) == 7
    assert {(r.turn, r.problem, r.message) for r in found} == {
        (0, None, '{"content":"be brief","role":"system"}'), (1, None, '{"content":"hello","role":"user"}'),
        (2, None, '{"arguments":{"x":1},"id":"a","name":"add","role":"assistant"}'), (3, None, '{"content":"2","id":"a","role":"tool"}'),
        (4, "no_call", '{"content":"3","id":"z","role":"tool"}'),
        (5, "malformed_arguments", '{"arguments":"{","content":"so","id":"b","name":"add","role":"assistant"}'), (None, None, "{}"),
    }
