"""Tool calls of chats: linked with their results, ordered, checked and written as canonical JSON.

Everything is built-in expressions, grouped aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkexpr.llm.staging import stage

#: JSON types that a parameter type accepts, as ``schema_of_variant`` names them.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL\\(\\d+,\\d+\\)",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
}


def call_levels(calls: DataFrame) -> DataFrame:
    """Topological level of each call in ``calls (conv_id, call_id, needs)``: the longest chain of needs below it.

    Calls that need no other have level 0.  Calls in a cycle, and those that
    need them, get null.  Needs that name no call of the conversation do not
    count; null identifiers are no calls.

    Each round resolves needs on calls that have their level, and passes over a
    call that waits for one other only, so that the steps of a chain double:
    chains, trees and steps that fan out and in again take as many rounds as
    their length has binary digits.  Only where calls keep needing several that
    wait for different calls does a round gain one level.

    Returns ``conv_id, call_id, level``, one row per identifier.
    """
    known = calls.where("conv_id is not null and call_id is not null")
    nodes = stage(known.select("conv_id", "call_id").distinct(), "calls")
    needs = known.select("conv_id", "call_id", F.explode("needs").alias("needed")).distinct()
    needs = needs.join(nodes.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left_semi")
    sizes = nodes.groupBy("conv_id").agg(F.count("*").alias("size"))
    # ``open`` holds what a call still waits for, and by how many levels it lies above that at least.
    waits = needs.groupBy("conv_id", "call_id").agg(F.collect_list(F.struct("needed", F.lit(1).cast("long").alias("steps"))).alias("open"))
    levels = nodes.join(waits, ["conv_id", "call_id"], "left").join(sizes, "conv_id")
    levels = levels.select("conv_id", "call_id", "size", F.lit(0).cast("long").alias("level"), F.coalesce("open", F.array()).alias("open"))
    levels, before = stage(levels, "call-levels"), None
    while True:
        # Steps beyond the number of calls go round in a circle; such needs stay open and rest.
        moving = F.exists("open", lambda o: o["steps"] <= F.col("size"))
        state = levels.where(moving).agg(F.count("*"), F.sum(F.size("open")), F.sum(F.aggregate("open", F.lit(0).cast("long"), lambda n, o: n + o["steps"]))).first()
        if state[0] == 0 or state == before:
            return levels.select("conv_id", "call_id", F.when(F.size("open") == 0, F.col("level")).cast("int").alias("level"))
        before = state
        links = levels.select("conv_id", "call_id", "size", F.explode("open").alias("o")).select("conv_id", "call_id", "size", "o.*")
        below = levels.select("conv_id", F.col("call_id").alias("needed"), F.col("level").alias("low"), F.col("open").alias("next"))
        passed = (F.size("next") == 1) & (F.col("steps") <= F.col("size"))
        onward = links.join(below, ["conv_id", "needed"]).select(
            "conv_id",
            "call_id",
            (F.col("steps") + F.col("low")).alias("low"),
            F.when(passed, F.col("next")[0]["needed"]).when(F.size("next") > 0, F.col("needed")).alias("needed"),
            F.when(passed, F.col("steps") + F.col("next")[0]["steps"]).otherwise(F.col("steps")).alias("steps"),
        )
        merged = onward.groupBy("conv_id", "call_id", "needed").agg(F.max("low").alias("low"), F.max("steps").alias("steps"))
        entry = F.when(F.col("needed").isNotNull(), F.struct("needed", "steps"))
        gained = merged.groupBy("conv_id", "call_id").agg(F.max("low").alias("low"), F.collect_list(entry).alias("left"))
        levels = levels.join(gained, ["conv_id", "call_id"], "left").select(
            "conv_id", "call_id", "size", F.greatest("level", "low").alias("level"), F.coalesce("left", F.array()).alias("open")
        )
        levels = stage(levels, "call-levels")


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """Link calls with results, order and validate them, and write each as canonical JSON.

    ``calls``: ``conv_id, turn, call_id, tool, arguments`` (JSON), ``needs``
    (identifiers of calls whose results it uses).  ``results``: ``conv_id,
    turn, call_id, content``.  ``parameters``: the tools' schemas, ``tool,
    parameter, type`` (a key of ``JSON_TYPES``), ``required``.

    Returns one row per call: ``conv_id, level, turn, call_id`` (ordered by
    these, a call comes after all it needs), ``problems`` and ``message``, the
    call with its result as JSON with sorted keys and no blanks.  If a call has
    several results, the earliest counts (ties: the smallest content).  Results
    without a call come too, with a null ``level``.  Problems: ``arguments are
    not an object``, ``unknown tool``, ``missing NAME``, ``unknown NAME``,
    ``NAME is not TYPE``, ``no result``, ``no call``, ``circular``.
    Identifiers that are null link to nothing; repeated calls keep their rows.  Arguments and results
    are kept whole, however long; without calls, only orphaned results come.
    """
    schema = parameters.groupBy("tool").agg(
        F.map_from_entries(F.collect_set(F.struct("parameter", F.struct("type", "required")))).alias("schema")
    )
    answers = results.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("answer"))
    parsed = calls.withColumn("parsed", F.try_parse_json("arguments"))
    keyed = parsed.withColumn("given", F.from_json("arguments", "map<string,variant>"))
    rows = (
        keyed.join(schema, "tool", "left")
        .join(answers, ["conv_id", "call_id"], "left")
        .join(call_levels(calls), ["conv_id", "call_id"], "left")
    )
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    keys, names = F.map_keys("given"), F.map_keys("schema")
    accepted = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))

    def mistyped(name):
        kind = F.col("schema")[name]["type"]
        fits = F.regexp_like(F.schema_of_variant(F.col("given")[name]), F.concat(F.lit("^("), accepted[kind], F.lit(")$")))
        return F.when(~F.coalesce(fits, F.lit(False)), F.concat(name, F.lit(" is not "), kind))

    absent = F.filter(F.array_except(names, keys), lambda n: F.col("schema")[n]["required"])
    checked = F.concat(
        F.transform(absent, lambda n: F.concat(F.lit("missing "), n)),
        F.transform(F.array_except(keys, names), lambda n: F.concat(F.lit("unknown "), n)),
        F.transform(F.array_intersect(keys, names), mistyped),
    )
    problems = F.when(~is_object, F.array(F.lit("arguments are not an object"))).when(F.col("schema").isNull(), F.array(F.lit("unknown tool"))).otherwise(checked)
    others = F.array(F.when(F.col("answer").isNull(), "no result"), F.when(F.col("level").isNull() & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull(), "circular"))
    message = F.to_json(
        F.struct(
            F.col("parsed").alias("arguments"), F.col("call_id"), F.col("answer.content").alias("result"), F.col("tool")
        )
    )
    linked = rows.select(
        "conv_id", "level", "turn", "call_id", F.array_sort(F.array_compact(F.concat(problems, others))).alias("problems"), message.alias("message")
    )
    orphans = results.join(calls.select("conv_id", "call_id").distinct(), ["conv_id", "call_id"], "left_anti").select(
        "conv_id",
        F.lit(None).cast("int").alias("level"),
        "turn",
        "call_id",
        F.array(F.lit("no call")).alias("problems"),
        F.to_json(F.struct("call_id", F.col("content").alias("result"))).alias("message"),
    )
    return linked.unionByName(orphans)
