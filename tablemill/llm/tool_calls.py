"""Tool calls of conversations: linked to their results, ordered, validated and serialised.

Calls and results meet in a join on conversation and call id.  A call may use the result of another
one by naming its id as ``{"$result": "<id>"}`` in its arguments; calls are then ordered
so that each follows all calls it uses.  Arguments are checked against the schema of their tool and
written as canonical JSON: keys in alphabetical order, no white space, no null fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, VariantType

from tablemill.llm.storage import stored

REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'
KEY = ["conv_id", "call_id"]


def call_steps(calls: DataFrame) -> DataFrame:
    """``step`` of each call: 0 without references, else one after the last call it uses.

    Calls on a cycle, after one, or with a reference to a call that does not exist have no step.
    Each round settles one step, so the rounds follow the longest chain, not the number of calls.
    """
    nodes = calls.select(*KEY).distinct()
    uses = stored(calls.select(*KEY, F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))).alias(
        "used")).distinct(), "tool_calls")
    settled = stored(nodes.join(uses, KEY, "left_anti").withColumn("step", F.lit(0)), "tool_calls")
    step = 0
    while True:
        step += 1
        known = settled.select("conv_id", F.col("call_id").alias("used"), F.col("step").alias("before"))
        ready = uses.join(known, ["conv_id", "used"], "left").groupBy(*KEY).agg(
            F.count("*").alias("all"), F.count("before").alias("done"), F.max("before").alias("last")
        ).where((F.col("all") == F.col("done")) & (F.col("last") == step - 1))
        new = stored(ready.select(*KEY, F.lit(step).alias("step")), "tool_calls")
        if new.isEmpty():
            return settled
        settled = settled.union(new)


def _member(value: Column, name: str) -> Column:
    """``"name":value`` as canonical JSON; null for a null value."""
    text = F.to_json(F.struct(value.alias(name)))
    return F.when(text != "{}", text.substr(F.lit(2), F.length(text) - 2))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, StructType]) -> DataFrame:
    """One row per call and per result without a call.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name`` and ``arguments`` (JSON text), ``results`` has
    ``conv_id``, ``call_id`` and ``content``.  ``tools`` maps each tool to the schema of its arguments;
    fields that are not nullable are required.  ``status`` is the first that applies of: ``no call``,
    ``unknown tool``, ``invalid arguments``, ``unordered`` (a cycle or a missing reference), ``no result``, ``ok``.
    ``step`` and ``turn`` order the calls of a conversation, and ``message`` is the canonical JSON of
    the call with its result.  Of repeated calls or results with one id the first by turn or content is
    kept.  Rows with a null ``conv_id`` or ``call_id`` are left out.
    """
    keyed = "conv_id is not null and call_id is not null"
    calls = calls.where(keyed).groupBy(*KEY).agg(F.min(F.struct("turn", "name", "arguments")).alias("call")).select(
        *KEY, "call.*")
    results = results.where(keyed).groupBy(*KEY).agg(F.min(F.struct(F.lit(True).alias("given"), "content")).alias(
        "result")).select(*KEY, "result.*")

    valid, canonical = F.lit(None).cast("boolean"), F.lit(None).cast("string")
    for name, schema in tools.items():
        fields = StructType(sorted(schema.fields, key=lambda field: field.name))
        loose = StructType().add("_bad", StringType())
        for field in fields:
            # A reference stands in for a value of any type.
            loose.add(field.name, StringType())
        parsed = F.from_json("arguments", loose, {"columnNameOfCorruptRecord": "_bad"})
        # Unlike text, a variant tells a reference from a string that reads like one.
        given = F.from_json("arguments", StructType([type(field)(field.name, VariantType()) for field in fields]))
        typed = F.from_json("arguments", StructType([type(field)(field.name, field.dataType) for field in fields]))
        members = []
        checks = [parsed.isNotNull(), parsed["_bad"].isNull(), F.size(F.array_except(
            F.json_object_keys("arguments"), F.array(*[F.lit(field.name) for field in fields]))) == 0]
        for field in fields:
            value = parsed[field.name]
            member = _member(given[field.name], field.name)
            refers = F.coalesce(member.rlike(REFERENCE), F.lit(False))
            members.append(F.when(refers, member).otherwise(_member(typed[field.name], field.name)))
            fits = value.try_cast(field.dataType).isNotNull() | refers
            checks.append(fits if not field.nullable else value.isNull() | fits)
        fine = F.lit(True)
        for check in checks:
            fine = fine & F.coalesce(check, F.lit(False))
        valid = F.when(F.col("name") == name, fine).otherwise(valid)
        linking = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
        canonical = F.when(F.col("name") == name, F.when(
            F.col("arguments").rlike(REFERENCE), linking).otherwise(F.to_json(typed))).otherwise(canonical)

    linked = calls.join(call_steps(calls), KEY, "left").join(results, KEY, "full_outer")
    status = (F.when(F.col("turn").isNull() & F.col("name").isNull() & F.col("arguments").isNull(), "no call")
              .when(valid.isNull(), "unknown tool").when(~valid, "invalid arguments")
              .when(F.col("step").isNull(), "unordered").when(F.col("given").isNull(), "no result").otherwise("ok"))
    message = F.to_json(F.struct(F.when(valid, canonical).otherwise(F.col("arguments")).alias("arguments"),
                                 F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return linked.select(*KEY, "turn", "step", "name", status.alias("status"), message.alias("message"))
