"""Regex matches with character offsets, using only built-in Spark functions.

Spark returns matches and the gaps between them but not their offsets, so these are computed as
prefix sums of the match and gap lengths. No operation is quadratic in text length or match count.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48


def find_matches(text: Column, pattern: str) -> Column:
    """Return an array of the leftmost non-overlapping matches, or an empty array for null text.

    Each match has `number` (zero-based), `start` and `end` (code points, end exclusive), `value`,
    and the context `before` and `after` it. The pattern must not match the empty string.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = F.concat_ws("", F.get(gaps, i - 1), F.get(values, i - 1), gaps[i])
            after = F.concat_ws(
                "", gaps[i + 1], F.get(values, i + 1), F.get(gaps, i + 2)
            )
            return F.struct(
                i.alias("number"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(after, F.lit(CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(_let(lengths, _prefix_sums), build_span)

    def build_spans_or_empty(values: Column) -> Column:
        spans = _let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)


def replace_matches(
    text: Column, pattern: str, indices: Column, replacement: str
) -> Column:
    """Replace the matches selected by `indices`, an array column of ascending match numbers."""

    def pad_replacement(match_index: Column, i: Column) -> Column:
        n_skipped = match_index - F.coalesce(F.get(indices, i - 1), F.lit(-1)) - 1
        return F.array_append(
            F.array_repeat(F.lit(None).cast("string"), n_skipped), replacement
        )

    values = F.zip_with(
        F.flatten(F.transform(indices, pad_replacement)),
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda new, old: F.coalesce(new, old),
    )
    parts = F.zip_with(
        F.split(text, pattern), values, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(parts, "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by doubling: add the array shifted by 1, then by 2, 4 and so on."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        shift = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - shift), F.lit(0))
        )

    exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
    return F.aggregate(exponents, values.cast("array<int>"), add_shifted)
