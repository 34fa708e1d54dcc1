"""Linking of tool calls, on made-up calls and results."""

import json

from pyspark.sql.types import IntegerType, StringType, StructType

from tablemill.llm.tool_calls import link_tool_calls

TOOLS = {"add": StructType().add("b", IntegerType(), False).add("a", IntegerType(), False).add("note", StringType())}
CALLS = "conv_id long, call_id string, turn long, name string, arguments string, status string"


def test_statuses_steps_and_canonical_json(spark):
    use = lambda *ids: json.dumps({"a": {"$result": ids[0]}, "b": {"$result": ids[-1]}})
    calls = [(1, "x", 1, "add", '{"b": 2,  "a": 1}', ""), (1, "y", 2, "add", use("x"), ""), (1, "z", 3, "add", use("x", "y"), ""),
             (1, "no result", 4, "add", '{"a": 1, "b": 2}', ""), (1, "text", 5, "add", '{"a": "one", "b": 2}', ""),
             (1, "field", 6, "add", '{"a": 1, "b": 2, "c": 3}', ""), (1, "missing", 7, "add", '{"a": 1}', ""),
             (1, "broken", 8, "add", '{"a": 1', ""), (1, "null", 9, "add", None, ""), (1, "tool", 10, "sub", "{}", ""),
             (2, "p", 1, "add", use("q"), ""), (2, "q", 1, "add", use("p"), ""), (2, "lost", 1, "add", use("none"), ""),
             (None, "x", 1, "add", "{}", ""), (1, "x", 1, "add", '{"b": 2,  "a": 1}', "")]
    results = [(conv, call, "3") for conv, call, *_ in calls if call != "no result"] + [(3, "alone", None)]
    linked = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(
        results, "conv_id long, call_id string, content string"), TOOLS)
    rows = {(r.conv_id, r.call_id): r for r in linked.collect()}
    assert linked.count() == len(rows) == 14
    status = {call: row.status for (_, call), row in rows.items()}
    bad = "invalid arguments"
    assert status == {"x": "ok", "y": "ok", "z": "ok", "no result": "no result", "text": bad, "field": bad, "missing": bad,
                      "broken": bad, "null": bad, "tool": "unknown tool", "p": "unordered", "q": "unordered",
                      "lost": "unordered", "alone": "no call"}
    assert [rows[1, call].step for call in "xyz"] == [0, 1, 2]
    message = json.loads(rows[1, "x"].message)
    assert message == {"arguments": '{"a":1,"b":2}', "id": "x", "name": "add", "result": "3"}


def test_arguments_with_references_keep_their_types(spark):
    tools = {"search": StructType().add("query", StringType(), False).add("limit", IntegerType())}
    # Made up for the test; the last query is a string that only reads like a reference.
    given = ['{"query": "a"}', '{"query": {"$result": "0"}, "limit": 5}',
             '{"query": "say \\"x\\"", "limit": {"$result": "0"}}',
             '{"limit": {"$result": "0"}, "query": "{\\"$result\\": \\"9\\"}"}']
    calls = [(1, str(i), i, "search", arguments, "") for i, arguments in enumerate(given)]
    results = spark.createDataFrame([(1, str(i), "r") for i in range(4)], "conv_id long, call_id string, content string")
    rows = {r.call_id: r for r in link_tool_calls(spark.createDataFrame(calls, CALLS), results, tools).collect()}
    assert [rows[str(i)].status for i in range(4)] == ["ok"] * 4
    assert [json.loads(rows[str(i)].message)["arguments"] for i in range(4)] == [
        '{"query":"a"}', '{"limit":5,"query":{"$result":"0"}}',
        '{"limit":{"$result":"0"},"query":"say \\"x\\""}',
        '{"limit":{"$result":"0"},"query":"{\\"$result\\": \\"9\\"}"}']


def test_empty_tables(spark):
    calls = spark.createDataFrame([], CALLS)
    results = spark.createDataFrame([], "conv_id long, call_id string, content string")
    assert link_tool_calls(calls, results, TOOLS).count() == 0
