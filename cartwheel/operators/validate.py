"""Validate and decode raw log records against the event contract.

Each record's value is parsed once into a VARIANT (``try_parse_json``); both
the validator and the decoder read that one parse. Types are checked on the
JSON value itself, so text in a numeric field, a number in a text field or a
fraction in an integer field are all caught - a plain ``from_json`` would
silently coerce or blank them.

Error codes (ascending, distinct per record):

* ``not_json``        - value NULL, empty or not parseable
* ``not_object``      - parseable, but not a JSON object
* ``missing:<path>``  - required field absent or null
* ``type:<path>``     - field of the wrong JSON type; integer fields need a whole number

Paths use dots; fields of order lines are ``items[].<field>``. A missing or
mistyped struct or ``items`` array reports only its own path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import schemas

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOATING = ("DOUBLE", "FLOAT")
OK, MISSING, WRONG = "ok", "missing", "type"

# The checks are generated as SQL expression text and handed to Spark in one
# piece per column: building thousands of Column objects one call at a time
# would cost more than validating a large batch.


def _q(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"


def _at(v: str, field: str) -> str:
    return f"variant_get({v}, {_q('$.' + field)}, 'variant')"


def _is_object(v: str) -> str:
    # Casting to an empty struct succeeds exactly for JSON objects and reads no fields.
    return f"(try_variant_get({v}, '$', 'struct<>') IS NOT NULL)"


def _elements(v: str) -> str:
    return f"try_variant_get({v}, '$', 'array<variant>')"


def _present(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT is_variant_null({v}))"


def _scalar_ok(v: str, k: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return f"({k} = 'STRING')"
    if isinstance(dtype, T.BooleanType):
        return f"({k} = 'BOOLEAN')"
    if isinstance(dtype, T.IntegerType):
        ints = ", ".join(_q(t) for t in _INTEGRAL)
        floats = ", ".join(_q(t) for t in _FLOATING)  # how 1e2 is read
        return (f"(({k} IN ({ints}) OR {k} RLIKE '^DECIMAL\\\\(\\\\d+,0\\\\)$' "
                f"OR ({k} IN ({floats}) AND try_variant_get({v}, '$', 'double') % 1 = 0)) "
                f"AND try_variant_get({v}, '$', 'int') IS NOT NULL)")
    if isinstance(dtype, (T.DoubleType, T.LongType)):
        nums = ", ".join(_q(t) for t in _INTEGRAL + _FLOATING)
        return f"({k} IN ({nums}) OR startswith({k}, 'DECIMAL'))"
    raise TypeError(dtype)


def _type_ok(v: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.StructType):
        return _is_object(v)
    if isinstance(dtype, T.ArrayType):
        return f"({_elements(v)} IS NOT NULL)"
    return _scalar_ok(v, f"schema_of_variant({v})", dtype)


def _status(v: str, dtype: T.DataType) -> str:
    """SQL for 'ok', 'missing' (absent or null) or 'type' (wrong JSON type) of one value."""
    if isinstance(dtype, (T.StructType, T.ArrayType)):
        return (f"CASE WHEN NOT {_present(v)} THEN 'missing' "
                f"WHEN {_type_ok(v, dtype)} THEN 'ok' ELSE 'type' END")
    # One type lookup serves both tests: absent gives NULL, JSON null gives VOID.
    k = f"schema_of_variant({v})"
    return (f"CASE WHEN {k} IS NULL OR {k} = 'VOID' THEN 'missing' "
            f"WHEN {_scalar_ok(v, k, dtype)} THEN 'ok' ELSE 'type' END")


def _typed(v: str, dtype: T.DataType, depth: int = 0) -> str:
    """SQL for the value at ``v`` as ``dtype``, or NULL when absent, null or mistyped."""
    ok = f"({_present(v)} AND {_type_ok(v, dtype)})"
    if isinstance(dtype, T.StructType):
        parts = ", ".join(f"{_q(f.name)}, {_typed(_at(v, f.name), f.dataType, depth)}"
                          for f in dtype.fields)
        return f"CASE WHEN {ok} THEN named_struct({parts}) END"
    if isinstance(dtype, T.ArrayType):
        x = f"x{depth}"
        return (f"CASE WHEN {ok} THEN transform({_elements(v)}, "
                f"{x} -> {_typed(x, dtype.elementType, depth + 1)}) END")
    return f"CASE WHEN {ok} THEN try_variant_get({v}, '$', {_q(dtype.simpleString())}) END"


def _statuses(doc: str, fields) -> list[tuple[str, str]]:
    """(path, SQL) of every status of an event: fields, struct children, per-line structs."""
    out = []
    for name, dtype in fields:
        v = _at(doc, name)
        out.append((name, _status(v, dtype)))
        if isinstance(dtype, T.StructType):
            out += [(f"{name}__{f.name}", _status(_at(v, f.name), f.dataType)) for f in dtype.fields]
        elif isinstance(dtype, T.ArrayType):
            item = dtype.elementType
            parts = ", ".join([f"'_self', {_status('x', item)}"] +
                              [f"{_q(f.name)}, {_status(_at('x', f.name), f.dataType)}"
                               for f in item.fields])
            out.append((f"{name}__lines", f"transform({_elements(v)}, x -> named_struct({parts}))"))
    return out


def _codes(col, fields, optional: tuple[str, ...]) -> str:
    """SQL for the sorted distinct error codes, given status columns named by ``col(path)``."""
    codes = []
    for name, dtype in fields:
        s = col(name)
        if name not in optional:
            codes.append(f"CASE WHEN {s} = 'missing' THEN {_q('missing:' + name)} END")
        codes.append(f"CASE WHEN {s} = 'type' THEN {_q('type:' + name)} END")
        if isinstance(dtype, T.StructType):
            child_optional = schemas.PAYMENT_OPTIONAL if name == "payment" else ()
            for f in dtype.fields:
                cs = col(f"{name}__{f.name}")
                if f.name not in child_optional:
                    codes.append(f"CASE WHEN {s} = 'ok' AND {cs} = 'missing' "
                                 f"THEN {_q(f'missing:{name}.{f.name}')} END")
                codes.append(f"CASE WHEN {s} = 'ok' AND {cs} = 'type' "
                             f"THEN {_q(f'type:{name}.{f.name}')} END")
        elif isinstance(dtype, T.ArrayType):
            lines = col(f"{name}__lines")
            codes.append(f"CASE WHEN {s} = 'ok' AND exists({lines}, x -> x._self != 'ok') "
                         f"THEN {_q(f'type:{name}[]')} END")
            for f in dtype.elementType.fields:
                for status in ("missing", "type"):
                    codes.append(f"CASE WHEN {s} = 'ok' AND exists({lines}, x -> x._self = 'ok' "
                                 f"AND x.{f.name} = '{status}') "
                                 f"THEN {_q(f'{status}:{name}[].{f.name}')} END")
    return f"array_sort(array_distinct(array_compact(array({', '.join(codes)}))))"


# Nearly all records are plain: every field has its type, and integers are written as such. The type
# that Spark prints for the whole document tells, and one cast decodes it. Only the others are looked
# at field by field, which costs about thirty times as much.

PLAIN = {schemas.TOPIC_ACTIVITY: "_plain_activity", schemas.TOPIC_PURCHASES: "_plain_purchase"}
_PRINTED = {T.StringType(): "STRING", T.BooleanType(): "BOOLEAN", T.IntegerType(): "BIGINT",
            T.DoubleType(): "(?:BIGINT|DOUBLE|DECIMAL[(][0-9]+,[0-9]+[)])"}


def _printed(dtype: T.DataType, optional: tuple[str, ...] = ()) -> str:
    """Pattern of what ``schema_of_variant`` prints for a plain value; it sorts the keys of objects."""
    if isinstance(dtype, T.StructType):
        out = ""
        for f in sorted(dtype.fields, key=lambda f: f.name):
            kind = _printed(f.dataType, schemas.PAYMENT_OPTIONAL if f.name == "payment" else ())
            out += (f"(?:{f.name}: (?:{kind}|VOID)(?:, |(?=>)))?" if f.name in optional
                    else f"{f.name}: {kind}(?:, |(?=>))")
        return f"OBJECT<{out}>"
    if isinstance(dtype, T.ArrayType):
        return f"ARRAY<(?:{_printed(dtype.elementType)}|VOID)>"
    return _PRINTED[dtype]


def _in_range(event: str, fields, optional: tuple[str, ...]) -> str:
    """SQL for what the printed type leaves open: integers that don't fit, and fields that some lines lack."""
    checks = []
    for name, dtype in fields:
        if isinstance(dtype, T.IntegerType):
            absent = f" OR NOT contains(_printed, '{name}: BIGINT')" if name in optional else ""
            checks.append(f"({event}.{name} IS NOT NULL{absent})")
        elif isinstance(dtype, T.ArrayType):
            whole = " AND ".join(f"x.{f.name} IS NOT NULL" for f in dtype.elementType.fields)
            checks.append(f"forall({event}.{name}, x -> {whole})")
    return " AND ".join(checks)


def _with_plain(parsed: DataFrame) -> DataFrame:
    """Add the decoded event of plain records, in a column for each topic; NULL for all others."""
    if PLAIN[schemas.TOPIC_ACTIVITY] in parsed.columns:
        return parsed
    events, kept = [], []
    for topic, fields, optional in ((schemas.TOPIC_ACTIVITY, schemas.ACTIVITY_FIELDS, schemas.ACTIVITY_OPTIONAL),
                                    (schemas.TOPIC_PURCHASES, schemas.PURCHASE_FIELDS, schemas.PURCHASE_OPTIONAL)):
        kind, event = T.StructType([T.StructField(*field) for field in fields]), f"_cast{PLAIN[topic]}"
        events.append(F.expr(f"CASE WHEN topic = {_q(topic)} AND _printed RLIKE {_q(f'^{_printed(kind, optional)}$')} "
                             f"THEN try_variant_get(doc, '$', {_q(kind.simpleString())}) END").alias(event))
        kept.append(F.expr(f"CASE WHEN {_in_range(event, fields, optional)} THEN {event} END").alias(PLAIN[topic]))
    return (parsed.withColumn("_printed", F.expr("schema_of_variant(doc)")).select("*", *events)
            .select(*parsed.columns, *kept))


def parse(feed: DataFrame) -> DataFrame:
    """Add ``value_text`` (UTF-8 text of the value) and ``doc`` (its VARIANT parse or NULL).

    The parser ignores what follows the first JSON value. So the text is parsed as the first
    element of an array whose second is a hash of the text: only a text that is one whole
    JSON value leaves the hash in second place. Of a key that an object repeats, the last value counts.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    framed = ("try_parse_json(concat('[', value_text, ',', xxhash64(value_text), ']'))")
    whole = "try_variant_get(_framed, '$[1]', 'bigint') = xxhash64(value_text)"
    return (feed.withColumn("value_text", F.col("value").cast("string"))
            .withColumn("_framed", F.expr(framed))
            .withColumn("doc", F.expr(f"CASE WHEN {whole} THEN variant_get(_framed, '$[0]', 'variant') END"))
            .drop("_framed"))


def with_errors(parsed: DataFrame) -> DataFrame:
    """Add ``errors`` (array of codes) and ``is_valid`` to parsed records.

    Statuses of every field path are projected first as plain columns, so each
    JSON lookup runs once per record (a status used by several codes is not
    inlined again), and the codes are derived from them in a second projection.
    They pass through ``inline``, so that a filter on them isn't pushed below, where
    it would work them out once more for every use.
    """
    stages = [("_a", schemas.TOPIC_ACTIVITY, schemas.ACTIVITY_FIELDS, schemas.ACTIVITY_OPTIONAL),
              ("_p", schemas.TOPIC_PURCHASES, schemas.PURCHASE_FIELDS, schemas.PURCHASE_OPTIONAL)]
    status_cols, branches, staged = [], [], []
    for prefix, topic, fields, optional in stages:
        names = {}
        for i, (path, sql) in enumerate(_statuses("doc", fields)):
            names[path] = f"{prefix}{i}"
            status_cols.append(F.expr(f"CASE WHEN topic = {_q(topic)} AND {PLAIN[topic]} IS NULL THEN {sql} END").alias(names[path]))
        staged += names.values()
        branches.append(f"WHEN topic = {_q(topic)} THEN {_codes(names.__getitem__, fields, optional)}")
    plain = " OR ".join(f"{event} IS NOT NULL" for event in PLAIN.values())
    errors = (f"CASE WHEN {plain} THEN CAST(array() AS array<string>) WHEN doc IS NULL THEN array('not_json') "
              "WHEN NOT _is_object THEN array('not_object') "
              + " ".join(branches) + " ELSE array('unknown_topic') END")
    with_status = _with_plain(parsed).select("*", F.expr(_is_object("doc")).alias("_is_object"), *status_cols)
    return (with_status.select("*", F.inline(F.array(F.struct(F.expr(errors).alias("errors")))))
            .withColumn("is_valid", F.size("errors") == 0)
            .drop("_is_object", *staged))


def validate_events(feed: DataFrame) -> DataFrame:
    """One row per record: topic, log position, is_valid and its error codes."""
    return (with_errors(parse(feed))
            .select("topic", "kafka_partition", "kafka_offset", "is_valid", "errors"))


def decode_fields(doc: str, fields, plain: str | None = None) -> list[Column]:
    """Typed wire fields of an event read from the VARIANT column ``doc``, or from the column ``plain`` if it has them."""
    found = [(name, _typed(_at(doc, name), dtype)) for name, dtype in fields]
    return [F.expr(f"CASE WHEN {plain} IS NOT NULL THEN {plain}.{name} ELSE {sql} END" if plain else sql).alias(name)
            for name, sql in found]


def decode(parsed: DataFrame, topic: str) -> DataFrame:
    """Typed events of one topic, one row per record, with the record's log position.

    A field that is absent, null or of the wrong JSON type is NULL; a value
    that is not a JSON object gives a row of NULL fields.
    """
    fields = schemas.ACTIVITY_FIELDS if topic == schemas.TOPIC_ACTIVITY else schemas.PURCHASE_FIELDS
    extra = [c for c in ("errors", "is_valid", "broker_ts") if c in parsed.columns]
    return (_with_plain(parsed).where(F.col("topic") == topic)
            .select(*decode_fields("doc", fields, PLAIN[topic]), "kafka_partition", "kafka_offset", *extra))


def dead_letters(validated: DataFrame) -> DataFrame:
    """Invalid records with their original text and the reason, stamped when written."""
    return (validated.where(~F.col("is_valid"))
            .select("topic", "kafka_partition", "kafka_offset",
                    F.col("value_text").alias("original_event"),
                    F.array_join("errors", "; ").alias("error"),
                    F.current_timestamp().alias("dlq_timestamp")))


def ingest_counts(validated: DataFrame) -> DataFrame:
    """Valid activity, valid purchases and invalid records; total leaves errors out."""
    valid, topic = F.col("is_valid"), F.col("topic")
    counts = validated.agg(
        F.count_if(valid & (topic == schemas.TOPIC_ACTIVITY)).alias("activity"),
        F.count_if(valid & (topic == schemas.TOPIC_PURCHASES)).alias("purchases"),
        F.count_if(~valid).alias("errors"))
    return counts.withColumn("total", F.col("activity") + F.col("purchases"))


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Records of either topic whose decoded event carries an event_id (no other check)."""
    ident = decode_fields("doc", [(n, T.StringType()) for n in ("event_id", "event_type", "user_id")])
    known = F.col("topic").isin(schemas.TOPIC_ACTIVITY, schemas.TOPIC_PURCHASES)
    return (parsed.where(known)
            .select("topic", "kafka_partition", "kafka_offset", *ident)
            .where(F.col("event_id").isNotNull()))
