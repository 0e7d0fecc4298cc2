"""Turning conversations with tool calls into checked, ordered, canonical chat messages.

Calls meet their results by identifier, are put after the calls whose results
they use, have their arguments checked against the tool's parameters, and
become JSON with sorted keys and no spare white space. One row is one message,
so a conversation may have any number of them. ``format_conversations`` gives
every turn its message, ``format_tool_calls`` pairs calls with their results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.stored import store

#: The JSON types of a parameter, as the start of the type that Spark sees in a value.
JSON_TYPES = {
    "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE", "string": "STRING", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT",
}


def call_order(calls: DataFrame) -> DataFrame:
    """The ``step`` of each of ``calls`` (conv_id, call_id, uses): after those of all calls that it uses.

    Calls that use none have step 0. Calls in a circle, and those that use a
    call that doesn't exist or can't be placed, are missing from the result.
    Each round places one more step for all conversations at once.
    """
    ids = calls.select("conv_id", "call_id", F.array_distinct("uses").alias("uses")).dropDuplicates(["conv_id", "call_id"])
    ids = store(ids, "tool_call_uses")
    needs = ids.select("conv_id", "call_id", F.size("uses").alias("needed"), F.explode("uses").alias("used"))
    last = placed = store(ids.where("coalesce(size(uses), 0) <= 0").select("conv_id", "call_id", F.lit(0).alias("step")), "call_steps")
    step = 0
    while not last.isEmpty():
        step += 1
        ready = needs.join(placed.withColumnRenamed("call_id", "used"), ["conv_id", "used"])
        ready = ready.groupBy("conv_id", "call_id").agg(F.first("needed").alias("needed"), F.count("*").alias("met"), F.max("step").alias("latest"))
        ready = ready.where((F.col("met") == F.col("needed")) & (F.col("latest") == step - 1))
        last = store(ready.select("conv_id", "call_id", F.lit(step).alias("step")), "call_steps")
        placed = placed.union(last)
    return placed


def _rank() -> Column:
    """Orders the results of one call, the earliest first."""
    return F.struct(F.coalesce("turn", F.lit(0)).alias("turn"), "content")


def _checked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame, *others: str) -> DataFrame:
    """``calls`` with their ``step``, ``result``, ``parsed`` arguments and first ``problem``; ``others`` are columns to keep."""
    answer = F.min_by("content", _rank()).alias("result")
    answers = results.groupBy("conv_id", "call_id").agg(answer, F.lit(True).alias("answered"))
    known = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    rows = calls.select("conv_id", "call_id", "name", "arguments", *others)
    rows = rows.join(call_order(calls), ["conv_id", "call_id"], "left").join(answers, ["conv_id", "call_id"], "left").join(known, "name", "left")

    parsed = F.try_parse_json("arguments")
    rows = rows.withColumn("parsed", F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed))
    rows = rows.withColumn("given", F.map_keys(F.from_json(F.to_json("parsed"), "map<string,string>")))
    rows = rows.withColumn("typed", F.from_json(F.to_json("parsed"), "map<string,variant>"))
    types = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    names = F.transform("parameters", lambda p: p["name"])
    absent = F.exists("parameters", lambda p: p["required"] & ~F.array_contains("given", p["name"]))
    wrong = F.exists(
        "parameters",
        lambda p: F.array_contains("given", p["name"])
        & ~F.regexp_like(F.schema_of_variant(F.try_element_at("typed", p["name"])), F.concat(F.lit("^("), F.try_element_at(types, p["type"]), F.lit(")"))),
    )
    problem = (
        F.when(F.col("call_id").isNull(), "no_id")
        .when(F.col("step").isNull(), "unplaced")
        .when(F.col("parameters").isNull(), "unknown_tool")
        .when(F.col("parsed").isNull(), "malformed_arguments")
        .when(absent, "missing_argument")
        .when(F.size(F.array_except("given", names)) > 0, "unknown_argument")
        .when(wrong, "wrong_type")
        .when(F.col("answered").isNull(), "no_result")
    )
    return rows.withColumn("problem", problem)


def _checked_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``results`` with their ``problem``: ``no_id``, ``no_call``, ``repeated_result`` or null."""
    called = calls.select("conv_id", "call_id").distinct().withColumn("called", F.lit(True))
    firsts = results.groupBy("conv_id", "call_id").agg(F.min(_rank()).alias("first"))
    rows = results.join(called, ["conv_id", "call_id"], "left").join(firsts, ["conv_id", "call_id"], "left")
    problem = (
        F.when(F.col("call_id").isNull(), "no_id")
        .when(F.col("called").isNull(), "no_call")
        .when(_rank() > F.col("first"), "repeated_result")
    )
    return rows.withColumn("problem", problem)


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One chat message for each of ``calls``, with its result, and one for each result that no call takes.

    Takes ``calls`` (conv_id, call_id, name, arguments as JSON text, uses: ids
    of calls whose results it needs), ``results`` (conv_id, call_id, turn,
    content) and ``tools`` (name, parameters: array of name, type, required).
    Returns conv_id, ``step`` and call_id, which order a conversation's calls;
    ``message``, canonical JSON; and ``problem``, the first of ``no_id``,
    ``unplaced``, ``unknown_tool``, ``malformed_arguments``,
    ``missing_argument``, ``unknown_argument``, ``wrong_type`` and
    ``no_result``, or null. Of repeated results the earliest counts; the others
    follow as ``repeated_result``, and results without a call as ``no_call`` or
    ``no_id``, all without a step and name. Repeated calls stay, and other
    columns are ignored.
    """
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    paired = _checked_calls(calls, results, tools).select("conv_id", "step", "call_id", "name", "problem", message.alias("message"))
    message = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result")))
    left = _checked_results(calls, results).where("problem is not null")
    return paired.unionByName(left.select("conv_id", "call_id", "problem", message.alias("message")), allowMissingColumns=True)


def format_conversations(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One chat message for each of ``turns``: plain texts, tool calls and their results.

    Takes ``turns`` (conv_id, turn, role, content, call_id, name, arguments,
    uses) and ``tools`` as :func:`format_tool_calls` does. Turns of the role
    ``tool`` are results, others with a call_id, name or arguments are calls,
    and the rest is plain. Returns conv_id, ``turn``, role, ``step``, call_id,
    name, ``problem`` (null for plain turns) and ``message``, canonical JSON.
    Arguments that are no JSON object stay in it as text.
    """
    is_result = F.col("role").eqNullSafe("tool")
    is_call = ~is_result & F.coalesce("call_id", "name", "arguments").isNotNull()
    calls, results = turns.where(is_call), turns.where(is_result)
    columns = ["conv_id", "turn", "role", "step", "call_id", "name", "problem", "message"]

    arguments = F.coalesce("parsed", F.col("arguments").cast("variant")).alias("arguments")
    message = F.to_json(F.struct(arguments, "content", F.col("call_id").alias("id"), "name", "role"))
    called = _checked_calls(calls, results, tools, "turn", "role", "content").withColumn("message", message).select(columns)
    message = F.to_json(F.struct("content", F.col("call_id").alias("id"), "role"))
    answered = _checked_results(calls, results).withColumns({"message": message, "step": F.lit(None).cast("int")}).select(columns)
    plain = turns.where(~is_result & ~is_call).select("conv_id", "turn", "role", F.to_json(F.struct("content", "role")).alias("message"))
    return called.unionByName(answered).unionByName(plain, allowMissingColumns=True)
