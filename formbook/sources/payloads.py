"""JSON payload format for match events, and strict validation against it."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.numbers import is_finite
from formbook.functions.records import make_struct
from formbook.functions.text import parse_iso_date
from formbook.schemas import ALL_ODDS, MATCH_EVENTS_SCHEMA

# Rejection reasons in order of precedence. If several apply, the first is reported.
EMPTY = "empty"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
BAD_DATE = "bad_date"


def _to_camel_case(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(word.title() for word in rest)


# Maps each event column to its JSON field name. The log position (seq) is not part of the payload.
FIELDS = {
    name: _to_camel_case(name) for name in MATCH_EVENTS_SCHEMA.names if name != "seq"
}
REQUIRED_COLUMNS = (
    "event_id",
    "match_date",
    "match_time",
    "country",
    "league",
    "home_team",
    "away_team",
)
STRING_COLUMNS = (*REQUIRED_COLUMNS, "result")
INTEGER_COLUMNS = ("season", "home_goals", "away_goals")

# By default, Spark's parser accepts non-standard JSON and rejects very long numbers.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": "100000",
}


def get_validation_error(payload: Column) -> Column:
    """Validate a payload's syntax, field names and values, returning the rejection reason or null.

    Duplicate fields are allowed. Every occurrence must be valid, so their order never affects validation,
    and the last one supplies the value. A number that overflows a double is reported as the wrong type.

    Field-by-field validation is authoritative. A regex fast path, several times faster, matches payloads
    in the producer's own layout, for which the only possible error is a bad date. Date validation for
    those payloads is left to the caller, which parses the date anyway.
    """
    return F.when(
        ~payload.rlike(_build_fast_path_pattern()), validate_nonblank_payload(payload)
    )


def validate_nonblank_payload(payload: Column) -> Column:
    """Return the highest-precedence rejection reason for a non-blank payload, or null if it is valid."""
    required_fields = F.lit([FIELDS[name] for name in REQUIRED_COLUMNS])

    def get_first_error(results: Column) -> Column:
        def has_error(reason: str) -> Column:
            return F.array_contains(results["verdict"], reason)

        return (
            F.when(results.isNull(), MALFORMED)
            .when(has_error(UNKNOWN_FIELD), UNKNOWN_FIELD)
            .when(
                has_error(MISSING_FIELD)
                | (F.size(F.array_except(required_fields, results["field"])) > 0),
                MISSING_FIELD,
            )
            .when(has_error(WRONG_TYPE), WRONG_TYPE)
            .when(has_error(BAD_DATE), BAD_DATE)
        )

    def validate_member(member: Column) -> Column:
        return make_struct(
            field=member["key"], verdict=_validate_field(member["key"], member["value"])
        )

    # Wrapping the field results in a single-element array evaluates them once for all checks.
    return F.transform(
        F.array(F.transform(_parse_json_members(payload), validate_member)),
        get_first_error,
    )[0]


def _build_fast_path_pattern() -> str:
    """Build a regex for a flat object of required and optional fields: unique, in order and correctly typed."""
    whitespace = r"[ \t\n\r]*+"
    integer = r"-?(?:0|[1-9][0-9]{0,8}+)"
    number = integer + r"(?:\.[0-9]{1,20}+)?"
    string = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'

    def build_member_pattern(name: str) -> str:
        value = (
            string
            if name in STRING_COLUMNS
            else integer if name in INTEGER_COLUMNS else number
        )
        prefix = f',{whitespace}"{FIELDS[name]}":{whitespace}'
        return (
            prefix + value
            if name in REQUIRED_COLUMNS
            else f"(?:{prefix}(?:{value}|null))?+"
        )

    return rf"\A\{{{''.join(map(build_member_pattern, FIELDS)).removeprefix(',')}{whitespace}\}}\z"


def _parse_json_members(payload: Column) -> Column:
    """Return the payload's key-value pairs, including duplicates, or null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the payload is
    parsed as the first element of an array whose second element must be a sentinel holding the payload's hash.
    """
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"'), sentinel, F.lit('":0}]'))
    parsed = F.from_json(wrapped, "array<map<string, variant>>", STRICT_JSON_OPTIONS)

    def extract_members(objects: Column) -> Column:
        return F.when(
            F.map_keys(F.get(objects, 1)) == F.array(sentinel),
            F.map_entries(objects[0]),
        )

    return F.transform(F.array(parsed), extract_members)[0]


def _validate_field(field: Column, value: Column) -> Column:
    def is_field_in(columns: Iterable[str]) -> Column:
        return field.isin([FIELDS[name] for name in columns])

    value_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    has_valid_type = (
        F.when(
            is_field_in(INTEGER_COLUMNS),
            (value_type == "BIGINT") & value.try_cast("int").isNotNull(),
        )
        .when(
            is_field_in(ALL_ODDS),
            value_type.isin("BIGINT", "DECIMAL", "DOUBLE")
            & is_finite(value.try_cast("double")),
        )
        .otherwise(value_type == "STRING")
    )
    return (
        F.when(~is_field_in(FIELDS), UNKNOWN_FIELD)
        .when(
            value.isNull() | F.is_variant_null(value),
            F.when(is_field_in(REQUIRED_COLUMNS), MISSING_FIELD).otherwise("sound"),
        )
        .when(~has_valid_type, WRONG_TYPE)
        .when(
            is_field_in(["match_date"])
            & parse_iso_date(value.try_cast("string")).isNull(),
            BAD_DATE,
        )
        .otherwise("sound")
    )
