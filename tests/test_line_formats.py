"""Test raw line validation and rejection reasons. All input lines are synthetic."""

import json
import math
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from starcast.features.sides import count_checkins, get_latest_businesses
from starcast.functions.numbers import parse_finite_number
from starcast.session import create_local_df
from starcast.sources import delivery, queries
from starcast.sources.delivery import BadLineError, parse_delivery
from starcast.sources.tables import SCHEMAS
from tests.support import collect_sorted

USER_LINES = {
    '{"user_id":"a"}': "loaded",
    ' { "fans" : null , "user_id" : " a\\u0041 " }\t': "loaded",
    '{"user_id":"a","fans":" +1.5e2 ","cool":".5","funny":"5.","useful":-0.0}': "loaded",
    '{"user_id":"","user_id":"a","friends":[{"fans":"many"}],"Fans":"many"}': "loaded",
    '{"user_id":"a","_seal":"1"}': "loaded",
    "": "blank",
    " \t ": "blank",
    '{"user_id":"a"': "malformed",
    '{"user_id":"a"}{"user_id":"b"}': "malformed",
    '{"user_id":"a"},{"user_id":"b"}': "malformed",
    '{"user_id":"a"}]': "malformed",
    '{"user_id":"a"}],"parts":[{"user_id":"b"}': "malformed",
    '{"user_id":"a"}],"parts":[{},{"user_id":"b"}': "malformed",
    '{"user_id":"a"} x': "malformed",
    '{"user_id":"a",}': "malformed",
    '[{"user_id":"a"}]': "malformed",
    "{'user_id':'a'}": "malformed",
    '{"user_id":"a","other":NaN}': "malformed",
    '{"user_id":"a","other":"\\q"}': "malformed",
    '{"user_id":"a","fans":01}': "malformed",
    "null": "malformed",
    '"a"': "malformed",
    "{}": "missing_id",
    '{"user_id":null,"fans":"many"}': "missing_id",
    '{"user_id":""}': "missing_id",
    '{"user_id":7}': "missing_id",
    '{"user_id":true}': "missing_id",
    '{"user_id":-1e999}': "missing_id",
    '{"user_id":{"a":1,"a":2}}': "missing_id",
    '{"user_id":"7"}': "loaded",
    '{"user_id":"{}"}': "loaded",
    '{"user_id":["a"]}': "missing_id",
    '{"USER_ID":"a"}': "missing_id",
    '{"profile":{"user_id":"a"}}': "missing_id",
    **{
        f'{{"user_id":"a","fans":{value}}}': "bad_number"
        for value in (
            '""',
            '"4,5"',
            '"NaN"',
            '"1d"',
            '"0x1p3"',
            '"1e999"',
            '"1\\n"',
            "true",
            "[1]",
        )
    },
}

CHECKIN_LINES = {
    '{"business_id":"a","time":{"x":4.9,"y":"-1.5","z":null,"":"1e1"}}': "loaded",
    '{"business_id":"b","time":null}': "loaded",
    '{"business_id":"c","time":{}}': "loaded",
    '{"business_id":"a","time":{"x":1}': "malformed",
    '{"time":"closed"}': "missing_id",
    **{
        f'{{"business_id":"a","time":{value}}}': "bad_number"
        for value in (
            '"closed"',
            '""',
            '"{}"',
            "[]",
            "3",
            '{"x":"many"}',
            '{"x":{"y":1}}',
        )
    },
}

# Expected outcomes for each line: (label required, label optional).
PAIR_LINES = {
    "who,where,stars": ("header", "header"),
    "who,where,stars ": ("bad_number", "bad_number"),
    "u,b,4": ("loaded", "loaded"),
    '\t"u", b , -1e1 ,more ': ("loaded", "loaded"),
    "u,b": ("missing_label", "loaded"),
    "u,b,,more": ("missing_label", "loaded"),
    "u,b, ": ("missing_label", "loaded"),
    "u,b, ,more": ("bad_number", "bad_number"),
    'u,b,"4"': ("bad_number", "bad_number"),
    "u,b,Infinity": ("bad_number", "bad_number"),
    "u;b;4": ("missing_id", "missing_id"),
    ",b,five": ("missing_id", "missing_id"),
    ",": ("missing_id", "missing_id"),
    " \t": ("blank", "blank"),
}


def parse(spark, file, lines):
    rows = [(line_no, file.name, line) for line_no, line in enumerate(lines)]
    return parse_delivery(
        create_local_df(spark, rows[::-1], SCHEMAS["delivery_lines"]), [file]
    )


def collect_outcomes(parsed):
    return [
        outcome
        for _, outcome in collect_sorted(parsed.lines.select("line_no", "outcome"))
    ]


@pytest.mark.parametrize(
    ("file", "expected"),
    [(delivery.USER_FILE, USER_LINES), (delivery.CHECKIN_FILE, CHECKIN_LINES)],
)
def test_json_outcomes(spark, file, expected):
    assert (
        dict(zip(expected, collect_outcomes(parse(spark, file, expected)), strict=True))
        == expected
    )


def test_malformed_json_detection_matches_stdlib_on_fuzzed_input(spark):
    rng, lines = random.Random(3), []
    for _ in range(3_000):
        chars = list(
            '{"business_id":"b\\"1","tags":[1.5e3,true,{"k":null}],"note":"é"}'
        )
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(chars) + 1)
            noise = rng.choices("{}[]\",:\\ 0'", k=rng.randint(0, 2))
            chars[start : start + rng.randint(0, 3)] = noise
        lines.append("".join(chars))

    def is_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    actual = zip(
        lines, collect_outcomes(parse(spark, delivery.PHOTO_FILE, lines)), strict=True
    )
    assert [
        line for line, outcome in actual if (outcome == "malformed") == is_object(line)
    ] == []


def test_non_boolean_optional_flag_is_loaded_as_null(spark):
    values = {
        '{"a":1,"a":2}': None,
        '"false"': None,
        "0": None,
        "false": False,
        "true": True,
    }
    lines = [f'{{"business_id":"b","GoodForKids":{value}}}' for value in values]
    records_df = parse(spark, delivery.BUSINESS_FILE, lines).records(
        delivery.BUSINESS_FILE
    )
    assert collect_sorted(records_df.select("line_no", "good_for_kids")) == list(
        enumerate(values.values())
    )


def test_parse_finite_number_matches_decimal_grammar(spark):
    texts = [
        "".join(text)
        for size in range(6)
        for text in product("7.+-eEd \t", repeat=size)
    ]
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    parsed_df = df.select(
        "text", parse_finite_number(F.col("text")).alias("number")
    ).dropna()
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    numbers = {text: float(text) for text in texts if decimal_pattern.fullmatch(text)}
    assert dict(parsed_df.collect()) == {
        text: n for text, n in numbers.items() if math.isfinite(n)
    }


def test_json_values_are_typed_and_ids_untrimmed(spark):
    records = collect_sorted(
        parse(spark, delivery.USER_FILE, USER_LINES).records(delivery.USER_FILE)
    )
    assert records[1] == (1, " aA ", *[None] * 6)
    assert records[2] == (2, "a", None, None, 150.0, 0.0, 5.0, 0.5)


def test_checkin_counts_are_truncated_before_summing(spark):
    records_df = parse(spark, delivery.CHECKIN_FILE, CHECKIN_LINES).records(
        delivery.CHECKIN_FILE
    )
    assert collect_sorted(count_checkins(records_df)) == [("a", 13), ("b", 0), ("c", 0)]


def test_good_for_kids_is_true_unless_top_level_value_is_false(spark):
    values = ["false", '"false"', "0", "null", "true", '{"GoodForKids":false}']
    lines = [
        f'{{"business_id":"{n}","GoodForKids":{value}}}'
        for n, value in enumerate(values)
    ]
    records_df = parse(spark, delivery.BUSINESS_FILE, lines).records(
        delivery.BUSINESS_FILE
    )
    assert [row[-1] for row in collect_sorted(get_latest_businesses(records_df))] == [
        False,
        *[True] * 5,
    ]


@pytest.mark.parametrize(
    ("file", "side"), [(delivery.TRAINING_FILE, 0), (delivery.REQUEST_FILE, 1)]
)
def test_pair_outcomes(spark, file, side):
    parsed = parse(spark, file, [*PAIR_LINES, "who,where,stars"])
    assert collect_outcomes(parsed) == [
        *(expected[side] for expected in PAIR_LINES.values()),
        "header",
    ]
    assert collect_sorted(parsed.records(file))[:2] == [
        (2, "u", "b", 4.0),
        (3, '"u"', " b ", -10.0),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.read_user_file,
        queries.read_business_file,
        queries.read_tip_file,
        queries.read_photo_file,
        queries.read_checkin_file,
        queries.read_training_pairs,
        queries.read_scoring_pairs,
    ],
)
def test_every_reader_has_a_strict_mode(spark, awkward_tables, query):
    with pytest.raises(BadLineError):
        query(spark, awkward_tables, strict=True)


def test_strict_mode_reports_first_bad_line_and_allows_blank_lines(spark):
    lines = ['{"business_id":"b"}', " ", "{}", "{"]
    parse(spark, delivery.PHOTO_FILE, lines[:2]).strict()
    with pytest.raises(BadLineError, match="photo.json, line 2: missing_id"):
        parse(spark, delivery.PHOTO_FILE, lines).strict()
