"""Typed tables for the custom events and entities that users define, whatever fields they have.

A custom record is a JSON object with a text ``schema`` and an object ``data``: an event's own payload, or one of
the entities attached to it. The fields of every schema and their types are found from the records themselves, so
a new schema gives a new table and a new field a new column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.web import parsed_json

#: Columns that lead from a row of a typed table back to its event.
TRACE = ["event_id", "entity_index"]


def _shape(value: str) -> Column:
    return F.expr(f"schema_of_variant({value})")


def custom_records(events: DataFrame) -> DataFrame:
    """One row per custom record: ``origin`` (event or entity), ``schema``, its event, place and ``data``.

    ``entity_index`` counts an event's entities from 1 and is 0 for the event's own payload. Payloads that
    aren't valid JSON, and records without a text ``schema`` or an object ``data``, give no rows.
    """
    own = events.select("event_id", F.lit("event").alias("origin"), F.lit(0).alias("entity_index"),
                        parsed_json("unstruct_event").alias("record"))
    lists = events.select("event_id", parsed_json("contexts").alias("attached")).filter(_shape("attached").startswith("OBJECT"))
    attached = lists.select("event_id", F.posexplode(F.try_variant_get("attached", "$.data", "array<variant>")).alias("at", "record")) \
        .select("event_id", F.lit("entity").alias("origin"), (F.col("at") + 1).alias("entity_index"), "record")
    parts = own.unionByName(attached).filter(_shape("record").startswith("OBJECT")) \
        .withColumn("name", F.try_variant_get("record", "$.schema", "variant")) \
        .withColumn("data", F.try_variant_get("record", "$.data", "variant"))
    return parts.filter((_shape("name") == "STRING") & _shape("data").startswith("OBJECT")).select(
        "origin", F.expr("variant_get(name, '$', 'string')").alias("schema"), *TRACE, "data")


def members(data: str = "data") -> Column:
    """The members of a JSON object by name."""
    return F.expr(f"variant_get({data}, '$', 'map<string, variant>')")


def schema_fields(records: DataFrame) -> DataFrame:
    """Every field of every schema: its ``type``, the schema's ``records`` and how many have a value (``filled``).

    The type is the narrowest of string, boolean, bigint and double that holds all values; mixed values, lists,
    objects and fields without any value are strings.
    """
    shape = _shape("value")
    kind = F.when(shape == "VOID", None).when(shape.isin("STRING", "BOOLEAN", "BIGINT"), shape) \
        .when(shape == "DOUBLE", "NUMBER").when(shape.startswith("DECIMAL"), "NUMBER").otherwise("OTHER")
    values = records.select("origin", "schema", F.explode(members()).alias("field", "value")) \
        .select("origin", "schema", "field", kind.alias("kind"))
    filled = F.count("kind")
    only = lambda *kinds: (F.col("filled") > 0) & (F.col("filled") == sum(F.col(k) for k in kinds))
    found = values.groupBy("origin", "schema", "field").agg(
        filled.alias("filled"), *(F.count_if(F.col("kind") == k).alias(k) for k in ("BOOLEAN", "BIGINT", "NUMBER")))
    totals = records.groupBy("origin", "schema").agg(F.count(F.lit(1)).alias("records"))
    return found.join(totals, ["origin", "schema"]).select(
        "origin", "schema", "field",
        F.when(only("BOOLEAN"), "boolean").when(only("BIGINT"), "bigint").when(only("BIGINT", "NUMBER"), "double")
        .otherwise("string").alias("type"), "records", "filled")


def column_names(fields: list[str]) -> list[str]:
    """A column name for each field; names that differ only in case, or are taken, get a number."""
    taken, names = {c.lower() for c in TRACE}, []
    for field in fields:
        name, n = field, 1
        while name.lower() in taken:
            n += 1
            name = f"{field}_{n}"
        taken.add(name.lower())
        names.append(name)
    return names


def typed_table(records: DataFrame, fields: dict[str, str]) -> DataFrame:
    """The records of one schema with a typed column for each field, traceable to their events."""
    columns = [F.try_variant_get(F.col("members")[F.lit(field)], "$", kind).alias(name)
               for (field, kind), name in zip(fields.items(), column_names(list(fields)), strict=True)]
    return records.select(*TRACE, members().alias("members")).select(*TRACE, *columns)
