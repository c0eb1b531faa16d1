"""Turning the tool calls of conversations into training records.

Calls are joined with their results by identifier, put into an order in which every call comes
after those it builds on, checked against the tools' schemas and written as canonical JSON.
Everything runs as DataFrame expressions, and a conversation is never gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import materialize

# The parts of a JSON text: strings, numbers, and what stands between them.
JSON_PARTS = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'
NUMBER = "^-?[0-9]"


def _json_parts(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(JSON_PARTS), F.lit(0))


def _has_endless_number(text: Column) -> Column:
    """Whether a JSON text holds a number beyond the range of 64-bit floating point."""
    endless = F.exists(_json_parts(text), lambda part: part.rlike(NUMBER) & (F.abs(part.try_cast("double")) == float("inf")))
    return F.when(text.rlike("[eE][+]?[0-9]{3}|[0-9]{300}"), endless).otherwise(False)


def _equal_numbers_alike(text: Column) -> Column:
    """A JSON text with equal numbers written alike: whole ones without a fraction or exponent,
    others as the shortest text of their 64-bit value."""
    def written(part: Column) -> Column:
        value, whole = part.try_cast("double"), part.try_cast("decimal(38,0)")
        number = F.when(whole.cast("double") == value, whole.cast("string")).otherwise(value.cast("string"))
        return F.when(part.rlike(NUMBER), number).otherwise(part)

    return F.when(text.rlike(r"[0-9][.eE]|[0-9]{18}"), F.array_join(F.transform(_json_parts(text), written), "")).otherwise(text)


def _chain_starts(links: DataFrame) -> DataFrame:
    """For calls that build on one other: the call ``start`` where their chain leaves ``links``,
    and how many calls ``back`` it is. Calls whose chain ends in a circle are left out.

    Each round doubles the distance that is followed, so rounds grow with the logarithm of a chain.
    """
    links = materialize(links)
    longest = links.groupBy("conv_id").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    for _ in range(longest.bit_length() + 1):
        onward = links.select("conv_id", F.col("call_id").alias("start"), F.col("start").alias("next"),
                              F.col("back").alias("more"))
        links = materialize(links.join(onward, ["conv_id", "start"], "left").select(
            "conv_id", "call_id", F.coalesce("next", "start").alias("start"),
            (F.col("back") + F.coalesce("more", F.lit(0))).alias("back"), F.col("next").isNotNull().alias("open")))
        if links.where("open").isEmpty():
            break
    return links.where("NOT open").drop("open") if longest else links


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step``: 0 for calls that build on none, else one more than
    the latest call they build on. Calls in a circle, or after one, have no step.

    Chains of calls that build on one other are followed in leaps. Each further round places the
    calls that build on several, once all of these are placed.
    """
    key = ["conv_id", "call_id"]
    needs = calls.select(*key, F.explode("after").alias("needed")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("needed")).distinct()
    needs = materialize(needs.join(known, ["conv_id", "needed"]))     # unknown ids hold up no call
    missing = needs.groupBy(*key).agg(F.count("*").alias("missing"), F.min("needed").alias("start"))
    chains = _chain_starts(missing.where("missing = 1").select(*key, "start", F.lit(1).alias("back")))
    placed = newest = materialize(calls.select(*key).distinct().join(missing, key, "left_anti")
                                  .withColumn("step", F.lit(0)))
    waiting = materialize(missing.where("missing > 1").select(*key, "missing", F.lit(0).alias("step")))
    if not waiting.isEmpty():
        ends = chains.select("conv_id", F.col("call_id").alias("needed"), "start", "back")
        needs = materialize(needs.join(waiting, key, "left_semi").join(ends, ["conv_id", "needed"], "left")
                            .select(*key, F.coalesce("start", "needed").alias("start"),
                                    (F.coalesce("back", F.lit(0)) + 1).alias("back")))
        while not newest.isEmpty():
            met = (needs.join(newest.select("conv_id", F.col("call_id").alias("start"), F.col("step").alias("at")),
                              ["conv_id", "start"])
                   .groupBy(*key).agg(F.count("*").alias("met"), F.max(F.col("at") + F.col("back")).alias("least")))
            waiting = materialize(waiting.join(met, key, "left").select(
                *key, (F.col("missing") - F.coalesce("met", F.lit(0))).alias("missing"),
                F.greatest("step", "least").alias("step")))
            newest = waiting.where("missing = 0").select(*key, "step")
            placed = placed.union(newest)
            waiting = waiting.where("missing > 0")
    starts = placed.select("conv_id", F.col("call_id").alias("start"), "step")
    return placed.union(chains.join(starts, ["conv_id", "start"])
                        .select(*key, (F.col("step") + F.col("back")).alias("step")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One record per tool call: conv_id, call_id, step, valid, problems and record.

    * ``calls``: conv_id, call_id, tool, arguments (a JSON object as text) and after (the ids of
      the calls it builds on). Of calls that repeat an id in a conversation, one stays: the
      first by tool and arguments.
    * ``results``: conv_id, call_id and content; of several, the smallest content counts.
    * ``schemas``: tool, parameter, type (string, number, boolean, object or array) and required.

    Sorting by conv_id, step and call_id gives a valid order of execution. ``problems`` names
    broken JSON, unknown tools, missing, unknown and wrongly typed parameters, absent results
    and circular calls; ``valid`` is true without any. ``record`` is JSON with sorted keys and
    no spaces, and equal numbers are written alike; arguments that are no JSON object, or hold a
    number too large for 64-bit floating point, count as broken and become null. Calls without conv_id or call_id
    cannot be linked and are left out. Other columns are ignored.
    """
    key = ["conv_id", "call_id"]
    calls = (calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*key)
             .agg(F.min(F.struct("tool", "arguments", "after")).alias("call")).select(*key, "call.*"))
    results = results.groupBy(*key).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    tools = schemas.groupBy("tool").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("schema"))
    steps = call_steps(calls)
    parsed = (calls.join(results, key, "left").join(steps, key, "left")
              .join(broadcast_if_small(tools), "tool", "left")
              .withColumn("json", F.try_parse_json("arguments"))
              .withColumn("json", F.when(F.schema_of_variant("json").startswith("OBJECT")
                                                 & ~_has_endless_number(F.col("arguments")), F.col("json")))
              .withColumn("given", F.col("json").cast("map<string,variant>")))

    def kind(value):
        name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        return (F.when(name.isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"), "number")
                .otherwise(F.lower(name)))

    def check(p):
        value = F.try_element_at("given", p.parameter)
        return (F.when(value.isNull() & p.required, F.concat(F.lit("missing "), p.parameter))
                .when(value.isNotNull() & (kind(value) != p.type), F.concat(F.lit("type of "), p.parameter)))

    unknown = F.array_except(F.map_keys("given"), F.transform("schema", lambda p: p.parameter))
    none = F.array().cast("array<string>")
    problems = F.concat(
        F.when(F.col("json").isNull(), F.array(F.lit("arguments"))).otherwise(none),
        F.when(F.col("schema").isNull(), F.array(F.lit("unknown tool"))).otherwise(none),
        F.coalesce(F.when(F.col("json").isNotNull(), F.filter(F.transform("schema", check), lambda x: x.isNotNull())), none),
        F.coalesce(F.transform(unknown, lambda name: F.concat(F.lit("unknown "), name)), none),
        F.when(F.col("answered").isNull(), F.array(F.lit("no result"))).otherwise(none),
        F.when(F.col("step").isNull(), F.array(F.lit("circular"))).otherwise(none))
    others = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result"), "tool"),
                       {"ignoreNullFields": "false"})
    record = F.concat(F.lit('{"arguments":'), F.coalesce(_equal_numbers_alike(F.to_json("json")), F.lit("null")),
                      F.lit(","), F.substr(others, F.lit(2)))
    return (parsed.withColumn("problems", F.array_sort(problems))
            .select(*key, "step", (F.size("problems") == 0).alias("valid"), "problems", record.alias("record")))

