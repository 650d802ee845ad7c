"""Parse and validate JSON Lines files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import parse_finite_number, is_bad_number
from starcast.operators.columns import with_columns_once
from starcast.sources import outcomes

# Accept standard JSON only. The parser may continue after an error, which it flags in `_misfit`.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}
# Matches the text of a non-string JSON value that was read as a string.
_NON_STRING_PATTERN = r"""^(?:["\[{]|(?:true|false|-?[0-9][0-9.eE+-]*)\z)"""


@dataclass(frozen=True)
class JsonFile:
    """The declared schema of a JSON Lines file. Undeclared and nested fields are ignored.

    `ids` must be non-empty strings. `numbers` may be missing, null, numbers or quoted numbers,
    and `count_maps` are objects of such values. `texts`, `times` and `flags` are optional and
    never invalidate a line. Each mapping is from JSON field name to table column name.
    """

    name: str
    table: str
    ids: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    count_maps: Mapping[str, str] = field(default_factory=dict)
    flags: Mapping[str, str] = field(default_factory=dict)
    times: Mapping[str, str] = field(default_factory=dict)
    texts: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The typed columns that `parse` adds."""
        renamed = (
            *self.count_maps.values(),
            *self.flags.values(),
            *self.times.values(),
        )
        return (*self.ids, *self.numbers, *renamed, *self.texts)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse `raw_line`, adding `outcome` and the typed `columns`."""
        line = F.col("raw_line")
        map_columns = {
            f"_{name}": _object_field(line, name) for name in self.count_maps
        }
        parsed = with_columns_once(
            lines,
            {"_sealed": _parse_with_sentinel(line, self._fields()), **map_columns},
        )
        typed = with_columns_once(
            parsed, dict(zip(self.columns, self._values(), strict=True))
        )
        return typed.select(
            *lines.columns, self._outcome().alias("outcome"), *self.columns
        )

    def _fields(self) -> list[str]:
        names = (*self.ids, *self.flags, *self.numbers, *self.times, *self.texts)
        return [f"`{name}` string" for name in names]

    def _values(self) -> list[Column]:
        record = _parsed_element(1)
        return [
            *map(_string_field, self.ids),
            *(parse_finite_number(record[name]) for name in self.numbers),
            *(F.col(f"_{name}")[name] for name in self.count_maps),
            *map(_boolean_field, self.flags),
            *(record[name].try_cast("timestamp_ntz") for name in self.times),
            *(record[name] for name in self.texts),
        ]

    def _outcome(self) -> Column:
        line = F.col("raw_line")
        record = _parsed_element(1)
        has_start_sentinel, has_end_sentinel = (
            _parsed_element(index)["_seal"].eqNullSafe(_sentinel(line))
            for index in (0, 2)
        )
        is_well_formed = (
            has_start_sentinel & has_end_sentinel & F.isnull("_sealed._misfit")
        )
        outcome = F.when(F.ltrim(line, F.lit(" \t")) == "", outcomes.BLANK)
        outcome = outcome.when(record.isNull() | ~is_well_formed, outcomes.MALFORMED)
        for name in self.ids:
            outcome = outcome.when(
                F.coalesce(name, F.lit("")) == "", outcomes.MISSING_ID
            )
        for name in self.numbers:
            outcome = outcome.when(
                record[name].isNotNull() & F.isnull(name), outcomes.BAD_NUMBER
            )
        for name, column in self.count_maps.items():
            has_invalid_count = F.exists(F.map_values(column), is_bad_number)
            outcome = outcome.when(
                F.isnotnull(f"_{name}._misfit") | has_invalid_count, outcomes.BAD_NUMBER
            )
        return outcome.otherwise(outcomes.LOADED)


def _parse_with_sentinel(line: Column, fields: list[str]) -> Column:
    """Parse a line between two sentinels to detect whether it is exactly one JSON object.

    Spark's parser ignores anything after the first value, so the line is wrapped in an array
    between two sentinel elements containing its hash. The sentinels end up at indices 0 and 2
    only if the line is a single complete value.
    """
    sentinel_json = F.concat(F.lit('{"_seal":"'), _sentinel(line), F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"parts":['),
        sentinel_json,
        F.lit(","),
        line,
        F.lit(","),
        sentinel_json,
        F.lit("]}"),
    )
    schema = f"parts array<struct<{', '.join(fields)}, _seal string>>, _misfit string"
    return F.from_json(wrapped_json, schema, _PARSER_OPTIONS)


def _sentinel(line: Column) -> Column:
    return F.xxhash64(line).cast("string")


def _parsed_element(index: int) -> Column:
    return F.get("_sealed.parts", index)


def _object_field(line: Column, name: str) -> Column:
    """Return a struct of the field as a map and `_misfit`, set unless it is an object or null."""
    return F.from_json(
        line, f"`{name}` map<string,string>, _misfit string", _PARSER_OPTIONS
    )


def _string_field(name: str) -> Column:
    text = _parsed_element(1)[name]
    return F.when(~text.rlike(_NON_STRING_PATTERN) | _has_type(name, "STRING"), text)


def _boolean_field(name: str) -> Column:
    text = _parsed_element(1)[name]
    return F.when(text.isNotNull() & _has_type(name, "BOOLEAN"), text == "true")


def _has_type(name: str, json_type: str) -> Column:
    """Check a field's JSON type (7 vs. "7", false vs. "false") by reparsing it as a variant.

    This is separate from the main parse because variants reject objects with duplicate keys,
    which do not make a line malformed.
    """
    value = F.from_json("raw_line", f"`{name}` variant")[name]
    return F.schema_of_variant(value) == json_type
