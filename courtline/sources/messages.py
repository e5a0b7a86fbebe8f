"""Messages on the wire: keyed JSON records, their decoding, and validation.

Producers send each message as a keyed JSON record; the consumer lands and decodes
them. Encoding uses ``to_json`` with NULL fields written out; decoding parses each value
once into a VARIANT, reads every top-level field only when its JSON type matches the
schema (a score sent as a string is NULL, not coerced), and reads nested fields with
the schema's types. No schema is ever inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, MapType, StringType, StructType, TimestampType,
)

from courtline.schemas import GENDERS, TOPIC_DDL, struct_type

# ISO-8601 timestamp with a zone offset (or Z), as producers stamp scraped_at.
ISO_OFFSET_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Season text such as 2025-26.
SEASON_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"

_INT_JSON = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def iso_utc(ts: Column) -> Column:
    """A timestamp as ISO-8601 text in UTC with an explicit +00:00 offset (session zone is UTC)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def parse_iso_offset(text: Column) -> Column:
    """ISO-8601 text with offset to a timestamp; NULL when absent or not in that form."""
    return F.when(text.rlike(ISO_OFFSET_PATTERN), text.try_cast("timestamp"))


def none_part(c: Column) -> Column:
    """A key part as text, 'None' when NULL."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def message_key(topic: str) -> Column:
    """The record key producers send for a message of ``topic``."""
    if topic == "game":
        return F.coalesce(F.col("game_id"), F.concat_ws(":", *[none_part(F.col(c)) for c in
                                                              ("date_raw", "winner_display", "loser_display")]))
    parts = {"team_season": ("gender", "team_key", "season"), "player_profile": ("gender", "person_key")}[topic]
    return F.concat_ws(":", *[none_part(F.col(c)) for c in parts])


def message_value(df: DataFrame, run_ts=None) -> Column:
    """The message as one JSON object: every column but dt, NULLs written as null.

    scraped_at is ISO-8601 UTC with offset; ``run_ts`` stamps messages that have none.
    """
    fields = []
    for f in df.schema.fields:
        if f.name == "dt":
            continue
        c = F.col(f.name)
        if f.name == "scraped_at":
            ts = F.coalesce(c, F.lit(run_ts).cast("timestamp")) if run_ts is not None else c
            c = iso_utc(ts)
        fields.append(c.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def envelope(df: DataFrame, topic: str, run_ts=None) -> DataFrame:
    """Keyed JSON records (topic, msg_key, value) for messages of one topic."""
    return df.select(F.lit(topic).alias("topic"), message_key(topic).alias("msg_key"),
                     message_value(df, run_ts).alias("value"))


def topic_records(team_msgs: DataFrame, profile_msgs: DataFrame, game_msgs: DataFrame, run_ts=None) -> DataFrame:
    """All three message types routed to their topics as keyed JSON records."""
    return (envelope(team_msgs, "team_season", run_ts)
            .unionByName(envelope(profile_msgs, "player_profile", run_ts))
            .unionByName(envelope(game_msgs, "game", run_ts)))


def publish(records: DataFrame, bootstrap_servers: str | None = None, path: str | None = None,
            fmt: str = "json") -> None:
    """Send keyed records to their topics.

    With ``bootstrap_servers`` the Kafka sink is used with ``acks=all``, so a write only
    succeeds once every in-sync replica has the record. Otherwise records are written
    as files under ``path`` in folders by topic (a transport for offline runs).
    """
    if bootstrap_servers:
        (records.select("topic", F.col("msg_key").alias("key"), "value")
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("kafka.acks", "all").option("kafka.enable.idempotence", "true").save())
    elif path:
        records.write.mode("append").partitionBy("topic").format(fmt).save(path)
    else:
        raise ValueError("publish needs bootstrap_servers or path")


# --- decoding ------------------------------------------------------------------------

def is_json_object(value: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return json_object(value).isNotNull()


def json_object(value: Column) -> Column:
    """The value as a VARIANT when it is exactly one JSON object, else NULL.

    The JSON parser ignores what follows the first value. So the text is parsed as the
    first of two array elements: anything after the object breaks the array or moves the
    second element. That element is a hash of the value, which the value can't hold itself.
    """
    end = F.xxhash64(value).cast("string")

    def first_of_two(pair: Column) -> Column:
        second = F.call_function("try_variant_get", pair, F.lit("$[1]"), F.lit("string"))
        third = F.call_function("try_variant_get", pair, F.lit("$[2]"), F.lit("string"))
        return F.when((second == end) & third.isNull(),
                      F.call_function("try_variant_get", pair, F.lit("$[0]"), F.lit("variant")))

    pair = F.call_function("try_parse_json", F.concat(F.lit("["), value, F.lit(',"'), end, F.lit('"]')))
    return F.when(value.rlike(r"^\s*\{"), F.get(F.transform(F.array(pair), first_of_two), 0))


def _field_variant(v: Column, name: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit(f"$.{name}"), F.lit("variant"))


def _json_type(fv: Column) -> Column:
    return F.call_function("schema_of_variant", fv)


def _typed_field(v: Column, name: str, dtype) -> Column:
    fv = _field_variant(v, name)
    jt = _json_type(fv)
    if isinstance(dtype, StringType):
        return F.when(jt == "STRING", F.call_function("try_variant_get", fv, F.lit("$"), F.lit("string")))
    if isinstance(dtype, (IntegerType, LongType)):
        return F.when(jt.isin(*_INT_JSON),
                      F.call_function("try_variant_get", fv, F.lit("$"), F.lit(dtype.simpleString())))
    if isinstance(dtype, DoubleType):
        return F.when(jt.isin(*_INT_JSON, "DOUBLE", "FLOAT") | jt.startswith("DECIMAL"),
                      F.call_function("try_variant_get", fv, F.lit("$"), F.lit("double")))
    if isinstance(dtype, TimestampType):
        return parse_iso_offset(F.when(jt == "STRING",
                                       F.call_function("try_variant_get", fv, F.lit("$"), F.lit("string"))))
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        return F.call_function("try_variant_get", fv, F.lit("$"), F.lit(dtype.simpleString()))
    return F.call_function("try_variant_get", fv, F.lit("$"), F.lit(dtype.simpleString()))


PARSED = "_parsed_value"


def with_parsed(df: DataFrame, value: str) -> DataFrame:
    """Add the value parsed once as a VARIANT (NULL unless it is one JSON object).

    Later field reads refer to this column, so each value is parsed once per row
    however many fields are read from it.
    """
    return df.withColumn(PARSED, json_object(F.col(value)))


def decode_parsed(ddl: str, parsed: str = PARSED) -> list[Column]:
    """Typed top-level fields from a column made by ``with_parsed``."""
    v = F.col(parsed)
    return [_typed_field(v, f.name, f.dataType).alias(f.name) for f in struct_type(ddl).fields]


def decode_columns(value: Column, ddl: str) -> list[Column]:
    """Typed top-level fields of a JSON object value; all NULL when it is not one object."""
    v = json_object(value)
    return [_typed_field(v, f.name, f.dataType).alias(f.name) for f in struct_type(ddl).fields]


def decode_frame(df: DataFrame, value: str, ddl: str, keep: tuple = ()) -> DataFrame:
    """``keep`` columns plus the typed fields of ``value`` (parsed once per row)."""
    return with_parsed(df, value).select(*keep, *decode_parsed(ddl))


def right_schema(dtype) -> str:
    """Pattern of the schema texts (see ``schema_of_variant``) of JSON values that fit ``dtype`` throughout.

    Objects list their fields by name. A value with unknown fields doesn't match though it may fit.
    """
    if isinstance(dtype, StructType):
        fields = "".join(rf"(?:{f.name}: {right_schema(f.dataType)}(?:, |(?=>)))?" for f in sorted(dtype.fields, key=lambda f: f.name))
        return f"(?:VOID|OBJECT<{fields}>)"
    if isinstance(dtype, ArrayType):
        return f"(?:VOID|ARRAY<{right_schema(dtype.elementType)}>)"
    whole = "|".join(_INT_JSON)
    if isinstance(dtype, DoubleType):
        return rf"(?:VOID|{whole}|DOUBLE|FLOAT|DECIMAL\([0-9,]+\))"
    return f"(?:VOID|{whole})" if isinstance(dtype, (IntegerType, LongType)) else "(?:VOID|STRING)"


def _wrong_inside(v: Column, dtype) -> Column:
    """Whether a JSON value, or any value within it, has another JSON type than ``dtype``; null fits every type."""
    kind = _json_type(v)
    if isinstance(dtype, StructType):
        inside = F.lit(False)
        for f in dtype.fields:
            inside = inside | F.coalesce(_wrong_inside(_field_variant(v, f.name), f.dataType), F.lit(False))
        return (kind != "VOID") & (~kind.startswith("OBJECT") | inside)
    if isinstance(dtype, ArrayType):
        items = F.call_function("try_variant_get", v, F.lit("$"), F.lit("array<variant>"))
        return (kind != "VOID") & (~kind.startswith("ARRAY") | F.coalesce(
            F.exists(items, lambda e: F.coalesce(_wrong_inside(e, dtype.elementType), F.lit(False))), F.lit(False)))
    if isinstance(dtype, DoubleType):
        right = kind.isin(*_INT_JSON, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    else:
        right = kind.isin(*_INT_JSON) if isinstance(dtype, (IntegerType, LongType)) else kind == "STRING"
    return ~right & (kind != "VOID")


def wrong_type_fields(v: Column, ddl: str) -> Column:
    """Names of fields of parsed value ``v`` present with a non-null value of the wrong JSON type.

    One look at a nested field's schema settles nearly all messages; only the others are searched value by value.
    """
    checks = []
    for f in struct_type(ddl).fields:
        fv = _field_variant(v, f.name)
        present = fv.isNotNull() & ~F.call_function("is_variant_null", fv)
        typed = _typed_field(v, f.name, f.dataType)
        if isinstance(f.dataType, TimestampType):
            typed = F.when(_json_type(fv) == "STRING", F.lit(True))
        wrong = typed.isNull()
        if isinstance(f.dataType, (StructType, ArrayType)):
            wrong = F.when(_json_type(fv).rlike(f"^{right_schema(f.dataType)}$"), F.lit(False)).otherwise(_wrong_inside(fv, f.dataType))
        checks.append(F.when(present & wrong, F.lit(f.name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def distinct_records(records: DataFrame) -> DataFrame:
    """Redelivered records (exact repeats of one topic, partition and offset) counted once."""
    return records.distinct()


def raw_scan(records: DataFrame, topic: str = "game") -> DataFrame:
    """The landed log of one topic decoded with its schema; unreadable lines kept in corrupt_record."""
    lines = distinct_records(records.where(F.col("topic") == F.lit(topic))
                             .select("topic_partition", "record_offset", "record_ts", "msg_value"))
    parsed = with_parsed(lines, "msg_value")
    return parsed.select("topic_partition", "record_offset", F.to_date("record_ts").alias("dt"),
                         *decode_parsed(TOPIC_DDL[topic]),
                         F.when(F.col(PARSED).isNull(), F.col("msg_value")).alias("corrupt_record"))


# Validation rules in the order they are tested; the first failing one is the reason.
VALIDATION_RULES = ("not_json", "schema_mismatch", "bad_version", "no_scraped_at", "bad_gender", "bad_season",
                    "no_key", "bad_type")


def validation_reason(topic: Column, v: Column) -> Column:
    """The first rule a record fails, or NULL when it passes all of them (``v`` from ``with_parsed``)."""
    def field(name: str) -> Column:
        fv = _field_variant(v, name)
        return F.when(_json_type(fv) == "STRING", F.call_function("try_variant_get", fv, F.lit("$"), F.lit("string")))

    schema = field("schema")
    version_v = _field_variant(v, "schema_version")
    version_ok = _json_type(version_v).isin(*_INT_JSON) & (
        F.call_function("try_variant_get", version_v, F.lit("$"), F.lit("bigint")) == 1)
    scraped = parse_iso_offset(field("scraped_at"))
    gender = field("gender")
    season = field("season")
    bad_type = F.lit(None).cast("array<string>")
    for t, ddl in TOPIC_DDL.items():
        bad_type = F.when(topic == t, wrong_type_fields(v, ddl)).otherwise(bad_type)
    key_ok = (F.when(topic == "team_season", field("team_key").isNotNull())
              .when(topic == "player_profile", field("person_key").isNotNull())
              .otherwise(F.lit(True)))
    return (F.when(v.isNull(), F.lit("not_json"))
            .when(F.coalesce(schema != topic, F.lit(True)), F.lit("schema_mismatch"))
            .when(~F.coalesce(version_ok, F.lit(False)), F.lit("bad_version"))
            .when(scraped.isNull(), F.lit("no_scraped_at"))
            .when(~F.coalesce(gender.isin(*GENDERS), F.lit(False)), F.lit("bad_gender"))
            .when(topic.isin("team_season", "game") & ~F.coalesce(season.rlike(SEASON_PATTERN), F.lit(False)),
                  F.lit("bad_season"))
            .when(~key_ok, F.lit("no_key"))
            .when(F.size(bad_type) > 0, F.lit("bad_type")))


def validate(records: DataFrame) -> DataFrame:
    """Every distinct record with status valid or quarantined and the reason."""
    r = distinct_records(records.select("topic", "topic_partition", "record_offset", "msg_value"))
    parsed = with_parsed(r, "msg_value")
    reason = validation_reason(F.col("topic"), F.col(PARSED))
    out = parsed.select("topic", "topic_partition", "record_offset", "msg_value", reason.alias("reason"))
    return out.withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined")))


# --- DuckDB statements of what the decoding jobs return ---------------------------------------

def top_level_fields(ddl: str) -> list[tuple[str, str]]:
    """(name, type) of the top-level fields of a DDL column list, without a Spark session."""
    out, depth, cur = [], 0, ""
    for ch in ddl + ",":
        if ch == "," and depth == 0:
            name, typ = cur.strip().split(" ", 1)
            out.append((name, typ.strip()))
            cur = ""
            continue
        depth += ch == "<"
        depth -= ch == ">"
        cur += ch
    return out


_DUCK_ISO = ISO_OFFSET_PATTERN.removeprefix("^").removesuffix(r"\z")


def json_field_sql(v: str, name: str, typ: str) -> str:
    """DuckDB: field ``name`` of JSON text ``v`` when its JSON type fits ``typ``, else NULL."""
    jt = f"json_type({v}, '$.\"{name}\"')"
    raw = f"json_extract({v}, '$.\"{name}\"')"
    text = f"json_extract_string({v}, '$.\"{name}\"')"
    if typ == "string":
        return f"CASE WHEN {jt} = 'VARCHAR' THEN {text} END"
    if typ == "int":
        return f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({raw} AS INTEGER) END"
    if typ == "double":
        return f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({raw} AS DOUBLE) END"
    if typ == "timestamp":
        return (f"CASE WHEN {jt} = 'VARCHAR' AND regexp_full_match({text}, '{_DUCK_ISO}') "
                f"THEN TRY_CAST({text} AS TIMESTAMPTZ) END")
    raise ValueError(typ)


def json_type_ok_sql(v: str, name: str, typ: str) -> str:
    """DuckDB: true when field ``name`` is absent, null, or of a JSON type that fits ``typ``."""
    jt = f"json_type({v}, '$.\"{name}\"')"
    absent = f"({jt} IS NULL OR {jt} = 'NULL')"
    if typ.startswith("struct"):
        return f"({absent} OR {jt} = 'OBJECT')"
    if typ.startswith("array"):
        return f"({absent} OR {jt} = 'ARRAY')"
    if typ == "timestamp":
        return f"({absent} OR {jt} = 'VARCHAR')"
    return f"({absent} OR ({json_field_sql(v, name, typ)}) IS NOT NULL)"


def json_object_sql(v: str) -> str:
    return ("coalesce(regexp_matches(" + v + ", '^\\s*[{]') AND json_valid(" + v + "), false)")


RAW_SCAN_SQL = (
    "WITH r AS (SELECT DISTINCT topic_partition, record_offset, record_ts, msg_value FROM topic_records "
    "WHERE topic = 'game'), o AS (SELECT *, " + json_object_sql("msg_value") + " AS obj FROM r)\n"
    "SELECT topic_partition, record_offset, CAST(timezone('UTC', record_ts) AS DATE) AS dt, "
    + ", ".join(f"CASE WHEN obj THEN {json_field_sql('msg_value', n, t)} END AS {n}"
                for n, t in top_level_fields(TOPIC_DDL["game"]))
    + ", CASE WHEN NOT obj THEN msg_value END AS corrupt_record FROM o"
)


def _bad_type_sql(v: str) -> str:
    cases = []
    for topic, ddl in TOPIC_DDL.items():
        ok = " AND ".join(json_type_ok_sql(v, n, t) for n, t in top_level_fields(ddl))
        cases.append(f"WHEN topic = '{topic}' THEN NOT ({ok})")
    return "CASE " + " ".join(cases) + " END"


MESSAGE_VALIDATION_SQL = (
    "WITH r AS (SELECT DISTINCT topic, topic_partition, record_offset, msg_value AS v FROM topic_records), "
    "o AS (SELECT *, " + json_object_sql("v") + " AS obj FROM r), "
    "f AS (SELECT topic, topic_partition, record_offset, obj, "
    "CASE WHEN obj THEN " + json_field_sql("v", "schema", "string") + " END AS schema_s, "
    "CASE WHEN obj THEN json_type(v, '$.schema_version') IN ('BIGINT', 'UBIGINT') "
    "AND TRY_CAST(json_extract(v, '$.schema_version') AS BIGINT) = 1 END AS ver_ok, "
    "CASE WHEN obj THEN " + json_field_sql("v", "scraped_at", "timestamp") + " END AS ts, "
    "CASE WHEN obj THEN " + json_field_sql("v", "gender", "string") + " END AS gender, "
    "CASE WHEN obj THEN " + json_field_sql("v", "season", "string") + " END AS season, "
    "CASE WHEN obj THEN " + json_field_sql("v", "team_key", "string") + " END AS team_key, "
    "CASE WHEN obj THEN " + json_field_sql("v", "person_key", "string") + " END AS person_key, "
    "CASE WHEN obj THEN " + _bad_type_sql("v") + " END AS bad_type FROM o), "
    "x AS (SELECT *, CASE WHEN NOT obj THEN 'not_json' "
    "WHEN coalesce(schema_s <> topic, true) THEN 'schema_mismatch' "
    "WHEN NOT coalesce(ver_ok, false) THEN 'bad_version' "
    "WHEN ts IS NULL THEN 'no_scraped_at' "
    "WHEN NOT coalesce(gender IN ('MBB', 'WBB'), false) THEN 'bad_gender' "
    "WHEN topic IN ('team_season', 'game') AND NOT coalesce(regexp_full_match(season, '[0-9]{4}-[0-9]{2}'), false) "
    "THEN 'bad_season' "
    "WHEN (topic = 'team_season' AND team_key IS NULL) OR (topic = 'player_profile' AND person_key IS NULL) "
    "THEN 'no_key' WHEN bad_type THEN 'bad_type' END AS reason FROM f)\n"
    "SELECT topic, topic_partition, record_offset, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END "
    "AS status, reason FROM x"
)
