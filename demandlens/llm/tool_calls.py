"""Link the tool calls of conversations with their results, order them, and write them as canonical JSON.

A call has an identifier, a tool name and JSON arguments; a result names the call it answers.
Identifiers hold within a conversation.  A string argument ``"$id"`` stands for the result of the
call with that identifier, so that call comes first.  Everything is joins and sums over short rows: a conversation is never gathered
in one place, and the columns ``level``, ``turn`` and ``call_id`` put its calls in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.text import stored

#: For each JSON type that a schema may ask for, what Spark calls the type of such a value.
_ALLOWED = """CASE type
    WHEN 'integer' THEN kind = 'BIGINT'
    WHEN 'number' THEN kind IN ('BIGINT', 'DOUBLE', 'FLOAT') OR kind LIKE 'DECIMAL%'
    WHEN 'string' THEN kind = 'STRING'
    WHEN 'boolean' THEN kind = 'BOOLEAN'
    WHEN 'object' THEN kind LIKE 'OBJECT%'
    WHEN 'array' THEN kind LIKE 'ARRAY%' END"""


def with_keys(rows: DataFrame, name: str, sign: int) -> DataFrame:
    """``rows`` with a ``key`` of their own, and ``n``, how many rows have the identifier.

    The key is (conv_id, call_id, copy).  ``copy`` is 0 for the earliest row of an identifier, which
    others refer to; any other row has a number that no other has, with the given sign.
    """
    rest = [c for c in rows.columns if c not in ("conv_id", "call_id", "turn")]
    rows = stored(rows.withColumn("row", (F.monotonically_increasing_id() + 1) * sign), name)
    used = rows.where("call_id IS NOT NULL").groupBy(F.struct("conv_id", "call_id").alias("id")).agg(
        F.min(F.struct("turn", F.xxhash64(*rest), "row")).alias("first"), F.count("*").alias("n"))
    again = stored(used.where("n > 1").select("id", F.col("first.row").alias("first"), "n"), f"{name}-again")
    copy = F.when(F.col("call_id").isNull() | (F.col("row") != F.col("first")), F.col("row")).otherwise(F.lit(0))
    return rows.withColumn("id", F.struct("conv_id", "call_id")).join(again, "id", "left").withColumn(
        "key", F.struct("conv_id", "call_id", copy.alias("copy"))).withColumn("n", F.coalesce("n", F.lit(1))).drop("id", "row", "first")


def call_levels(calls: DataFrame) -> DataFrame:
    """(key, level): 0 if a call needs no other, else one more than the highest that it needs.

    Each round settles the calls whose needs are settled, so there are as many rounds as the
    longest chain has calls.  Calls that need each other in a circle get no level.  Needs
    that name no known call don't count.
    """
    named = calls.select("key", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"')))).alias("name"))
    needs = named.select("key", F.struct(F.col("key.conv_id").alias("conv_id"), F.col("name").alias("call_id"), F.lit(0).cast("long").alias("copy")).alias("need"))
    known = calls.select("key")
    edges = stored(needs.join(known.withColumnRenamed("key", "need"), "need").distinct(), "tool-call-needs")
    settled = stored(known.join(edges, "key", "left_anti").withColumn("level", F.lit(0)), "tool-call-levels")
    rounds, level = [settled], 0
    last = settled
    while not last.isEmpty():
        level += 1
        # a need that was settled goes; calls without any left are settled now
        met = edges.join(last.select(F.col("key").alias("need")), "need", "left_anti")
        last = stored(edges.select("key").distinct().join(met, "key", "left_anti").withColumn("level", F.lit(level)), "tool-call-levels")
        edges = stored(met, "tool-call-needs")
        rounds.append(last)
    found = rounds[0]
    for part in rounds[1:]:
        found = found.union(part)
    return found


def with_faults(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``calls`` with ``faults``: what is wrong with each call's arguments, in alphabetical order.

    ``schemas`` has (name, field, type, required) with the JSON types string, integer, number,
    boolean, array and object.  A reference to another call's result may stand for any type.
    """
    tools = schemas.groupBy("name").agg(
        F.map_from_entries(F.collect_set(F.struct("field", "type"))).alias("types"),
        F.collect_set(F.when(F.col("required"), F.col("field"))).alias("needed"))
    parsed = calls.withColumn("fields", F.expr(
        "from_json(IF(schema_of_variant(try_parse_json(arguments)) LIKE 'OBJECT%', arguments, NULL), 'map<string, variant>')"))
    given = parsed.withColumn("given", F.expr("transform(map_entries(fields), e -> struct("
        "e.key AS key, schema_of_variant(e.value) AS kind, coalesce(try_variant_get(e.value, '$', 'string') LIKE '$%', false) AS refers))"))
    typed = given.join(tools, "name", "left").withColumn("given", F.expr(
        "transform(given, e -> struct(e.key AS key, e.kind AS kind, e.refers AS refers, types[e.key] AS type))"))
    wrong = _ALLOWED.replace("CASE type", "CASE e.type").replace("kind", "e.kind")
    return typed.withColumn("faults", F.expr(f"""CASE
        WHEN types IS NULL THEN array('unknown tool')
        WHEN fields IS NULL THEN array('arguments are no JSON object')
        ELSE sort_array(concat(
            transform(filter(given, e -> e.type IS NULL), e -> concat('unknown argument ', e.key)),
            transform(filter(given, e -> e.type IS NOT NULL AND NOT e.refers AND NOT {wrong}), e -> concat('argument ', e.key, ' is no ', e.type)),
            transform(filter(needed, k -> NOT map_contains_key(fields, k)), k -> concat('no argument ', k)))) END""")).select(*calls.columns, "faults")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call with its result, and for each other result: (conv_id, level, turn, call_id, status, faults, n_results, json).

    ``calls`` has (conv_id, turn, call_id, name, arguments) and ``results`` has (conv_id, turn,
    call_id, content).  If an identifier is used again in a conversation, its earliest call and its
    earliest result are linked.  ``status`` is ``linked``, ``unanswered``, or ``orphan`` for a result
    whose call is missing; later rows of an identifier are a ``repeated call`` or ``repeated result``,
    and rows without one an ``unidentified call`` or ``unidentified result``.  ``n_results`` counts
    the results of an identifier, beside its earliest row only.  ``json`` has its keys in
    alphabetical order, no white space, and no keys that are null; arguments that can't be
    parsed stay as text.  ``level`` is null for results alone and for calls that need each other.
    """
    made = with_keys(calls.select("conv_id", "turn", "call_id", "name", "arguments"), "tool-calls", 1).drop("n")
    answers = with_keys(results.select("conv_id", "turn", "call_id", "content"), "tool-results", -1).select(
        "key", F.struct("turn", "content").alias("answer"), F.when(F.col("key.copy") == 0, F.col("n")).alias("n_results"))
    checked = with_faults(made.drop("conv_id", "call_id"), schemas).withColumn("called", F.lit(True))
    linked = checked.join(answers, "key", "full").join(call_levels(made), "key", "left").select("*", "key.*")
    kind = F.when(F.col("called").isNull(), "result").otherwise("call")
    status = (F.when(F.col("call_id").isNull(), F.concat(F.lit("unidentified "), kind)).when(F.col("copy") != 0, F.concat(F.lit("repeated "), kind))
              .when(F.col("called").isNull(), "orphan").when(F.col("answer").isNull(), "unanswered").otherwise("linked"))
    # variants keep an object's keys sorted at every depth
    arguments = F.coalesce(F.expr("try_parse_json(arguments)"), F.expr("CAST(arguments AS variant)"))
    record = F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), "name", F.col("answer.content").alias("result")))
    return linked.select(
        "conv_id", "level", F.coalesce("turn", "answer.turn").alias("turn"), "call_id", status.alias("status"),
        F.coalesce("faults", F.array().cast("array<string>")).alias("faults"), F.coalesce("n_results", F.lit(0)).alias("n_results"), record.alias("json"))
