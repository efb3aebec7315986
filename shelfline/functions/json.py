"""Schemaless parsing of relaxed JSON snapshot bodies inside the JVM.

A record is a struct of three parallel arrays: `keys`, `texts` and `kinds` (JSON types). They are
stored in reverse order, so lookups return the last occurrence of a duplicate key. Unlike a fixed
schema, this preserves unknown keys and both spellings of a key. Numbers with a fraction or an
exponent keep their source text.

Spark's variant type is not a substitute: it fails on nested duplicate keys, and it decodes strings
with the JVM's default charset, which corrupts Korean text unless that charset is UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.reviews import REVIEW_FIELDS

# Non-standard JSON syntax that the crawlers emit.
RELAXED_SYNTAX_OPTIONS = {
    "allowComments": "true",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowNumericLeadingZeros": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}
PARSER_OPTIONS = {**RELAXED_SYNTAX_OPTIONS, "allowNonNumericNumbers": "false"}
STRING_MAP_TYPE = "map<string,string>"

COMMENT_PATTERN = r"//[^\r\n]*+|/\*.*?\*/"
DOUBLE_QUOTED_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
SINGLE_QUOTED_TAIL_PATTERN = r"(?:[^'\\]++|\\.)*+'"
STRING = f"\"{DOUBLE_QUOTED_TAIL_PATTERN}|'{SINGLE_QUOTED_TAIL_PATTERN}"

# Matches an unquoted number with a fraction or an exponent, used as a value rather than a key.
FLOAT_LITERAL_PATTERN = (
    r"-?[0-9]++(?:\.[0-9]++(?:[eE][-+]?[0-9]++)?+|[eE][-+]?[0-9]++)"
    rf"(?![\w$.+-]|(?:\s|{COMMENT_PATTERN})*+:)"
)

# Two pre-checks that let most bodies skip a slow step that would be a no-op for them. The first
# matches any number the parser would reformat: one with an exponent, more than three decimals, a
# redundant zero or more than seven integer digits. The second matches any flag list that is not
# clearly an array, null or a plain string.
REFORMATTED_NUMBER_PATTERN = (
    r"[.eE](?<=[0-9].)(?<![a-zA-Z][0-9]{1,3}.)(?=[-+]?[0-9]++[\s,\]}/])"
    r"(?:(?<!\.)|[0-9]{4}|[0-9]+0(?![0-9])|(?<=[0-9]{8}\.)|(?<=(?<![0-9])0[0-9]{1,6}\.))"
)
AMBIGUOUS_FLAGS_PATTERN = (
    r"""[fF](?i:laglist)["']?+(?!\s*+:\s*+(?:\[|null|["'][^\[\\]))"""
)


def _quote_float_literals(text: Column) -> Column:
    other_token = rf"""[^"'/\w$.+-]++|{STRING}|{COMMENT_PATTERN}|(?!{FLOAT_LITERAL_PATTERN})[\w$.+-]++"""
    return F.regexp_replace(
        text, rf"(?s)\G((?:{other_token})*+)({FLOAT_LITERAL_PATTERN})", '$1"$2"'
    )


def preserve_number_literals(text: Column) -> Column:
    """Rewrite JSON text so that numbers keep their source formatting when read as strings."""
    return F.when(
        text.rlike(REFORMATTED_NUMBER_PATTERN), _quote_float_literals(text)
    ).otherwise(text)


def _mark_strings(body: Column) -> Column:
    """Prefix every string value with a space, so `"1"` and `1` still differ when read as text."""
    comment_or_key = rf"{COMMENT_PATTERN}|(?:{STRING})(?=(?:\s|{COMMENT_PATTERN})*+:)"
    pattern = f"(?s)({comment_or_key})|(\")({DOUBLE_QUOTED_TAIL_PATTERN})|(')({SINGLE_QUOTED_TAIL_PATTERN})"
    return F.regexp_replace(body, pattern, "$1$2$4 $3$5")


def _infer_json_kind(marked: Column) -> Column:
    return (
        F.when(marked.startswith(" "), "string")
        .when(marked.isNull(), "null")
        .when(marked.startswith("["), "array")
        .when(marked.startswith("{"), "object")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _unmark_strings(marked: Column) -> Column:
    key_string_or_number = f'("{DOUBLE_QUOTED_TAIL_PATTERN}:)|(") ({DOUBLE_QUOTED_TAIL_PATTERN})|"([^"]*+)"'
    is_nested = marked.startswith("[") | marked.startswith("{")
    return (
        F.when(marked.startswith(" "), F.substr(marked, F.lit(2)))
        .when(is_nested, F.regexp_replace(marked, key_string_or_number, "$1$2$3$4"))
        .otherwise(marked)
    )


def _record(members: Column, ignore_case: bool = True, marked: bool = False) -> Column:
    keys = F.reverse(F.map_keys(members))
    values = F.reverse(F.map_values(members))
    null_kinds = F.lit(None).cast("array<string>")
    return F.struct(
        (F.transform(keys, lambda key: F.lower(key)) if ignore_case else keys).alias(
            "keys"
        ),
        (F.transform(values, _unmark_strings) if marked else values).alias("texts"),
        (F.transform(values, _infer_json_kind) if marked else null_kinds).alias(
            "kinds"
        ),
    )


def text_maps(body: Column) -> Column:
    """Parse a body into an array of string maps, which contains a null if the body is corrupt."""
    single_object = F.array(F.from_json(body, STRING_MAP_TYPE, PARSER_OPTIONS))
    return F.coalesce(
        F.from_json(body, f"array<{STRING_MAP_TYPE}>", PARSER_OPTIONS), single_object
    )


def is_single_json_value(body: Column) -> Column:
    """Return whether a body parses as one JSON value with no trailing content."""
    with_sentinel = F.concat(F.lit("["), body, F.lit('\n,"end of body"]'))
    values = F.from_json(with_sentinel, "array<string>", PARSER_OPTIONS)
    return F.slice(values, 2, 2).eqNullSafe(F.lit(["end of body"]))


def marked_members(body: Column) -> Column:
    """Return the original `key` and the `value` of every record member, or null if corrupt.

    Values are text, marked so that their JSON type can be recovered. At any depth, strings are
    prefixed with a space, and float literals become strings without that prefix.
    """
    objects = F.transform(
        F.array(_quote_float_literals(_mark_strings(body))), text_maps
    )[0]
    return F.flatten(F.transform(objects, lambda members: F.map_entries(members)))


def parse_records(
    body: Column, ignore_case: bool = True, with_kinds: bool = False
) -> Column:
    """Parse a body's first JSON value into records, if it is an object or an array of objects.

    Any other body returns null. Text after the first value is ignored. Computing `kinds` makes
    parsing several times slower, so unless `with_kinds` is set they are null wherever cleaning does
    not need them. A record's `texts` never depend on the other records in the body.
    """

    def parse(text: Column, marked: bool) -> Column:
        def to_records(objects: Column) -> Column:
            all_are_objects = F.forall(objects, lambda members: members.isNotNull())
            records = F.transform(
                objects, lambda members: _record(members, ignore_case, marked)
            )
            return F.when(all_are_objects, records)

        # A one-element array binds each result to a lambda variable, so it is evaluated only once.
        return F.transform(F.transform(F.array(text), text_maps), to_records)[0]

    typed_records = parse(_quote_float_literals(_mark_strings(body)), marked=True)
    if with_kinds:
        return typed_records
    needs_marking = body.rlike(AMBIGUOUS_FLAGS_PATTERN) | body.rlike(
        REFORMATTED_NUMBER_PATTERN
    )
    return F.when(needs_marking, typed_records).otherwise(parse(body, marked=False))


def _lookup_field(record: Column, array_name: str, key: str | Column) -> Column:
    return F.get(
        record[array_name], F.array_position(record["keys"], key).cast("int") - 1
    )


def get_field_text(record: Column, key: str | Column) -> Column:
    """Return a field's decoded string, or JSON text for other types; null if missing or null."""
    return _lookup_field(record, "texts", key)


def get_field_kind(record: Column, key: str | Column) -> Column:
    """Return a field's JSON type: `string`, `number`, `boolean`, `array`, `object` or `null`.

    A quoted number is a string.
    """
    return _lookup_field(record, "kinds", key)


def extract_flag_labels(record: Column) -> Column:
    """Return a record's flag list. A string value is split on commas without trimming."""
    text = get_field_text(record, "flaglist")
    is_list = F.coalesce(
        get_field_kind(record, "flaglist") == "array", text.startswith("[")
    )
    elements = F.from_json(preserve_number_literals(text), "array<string>")
    return F.when(is_list, elements).otherwise(F.split(text, ","))


def parse_review_items(text: Column) -> Column:
    """Parse a JSON review list into `(type, value, gauge)` string structs, skipping null items.

    Null input returns null.
    """

    def select_review_fields(item: Column) -> Column:
        return F.struct(
            *(get_field_text(item, name).alias(name) for name in REVIEW_FIELDS)
        )

    preserved_text = preserve_number_literals(text)
    # Item-by-item parsing is only needed when the list contains non-object values.
    raw_items = F.array_compact(
        F.from_json(preserved_text, "array<string>", PARSER_OPTIONS)
    )
    items = F.coalesce(
        F.array_compact(
            F.from_json(preserved_text, f"array<{STRING_MAP_TYPE}>", PARSER_OPTIONS)
        ),
        F.transform(raw_items, lambda item: F.from_json(item, STRING_MAP_TYPE)),
        F.when(text.isNotNull(), F.array()),
    )
    return F.transform(
        F.transform(items, lambda members: _record(members)), select_review_fields
    )
