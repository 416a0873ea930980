"""Edge-case tests for column functions. Malformed inputs are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, LongType

from reelstream.functions import cells, formats, json_text, labels, numbers, times
from tests.building import INF, NAN, evaluate_expression, make_df
from tests.comparing import assert_rows, collect_rows


def assert_cases(spark, data_type, column_fn, cases):
    assert (
        dict(
            zip(
                cases, evaluate_expression(spark, data_type, cases, column_fn(col("x")))
            )
        )
        == cases
    )


def test_splits_csv_record_into_fields(spark):
    cases = {
        "a,b": ["a", "b"],
        "a,,": ["a", None, None],
        '"x,""y""\r\nz",\\': ['x,"y"\r\nz', "\\"],
        '"""","",NA,"null", NA': ['"', None, None, None, " NA"],
        '"' + 'ab""' * 50_000 + '"': ['ab"' * 50_000],
    }
    assert_cases(spark, "string", cells.split_record, cases)


def test_to_flag_matches_only_case_insensitive_true(spark):
    cases = {
        "True": True,
        "tRUE": True,
        " true": False,
        "yes": False,
        "1": False,
        None: False,
    }
    assert_cases(spark, "string", cells.to_flag, cases)


def test_to_date_rejects_invalid_and_partial_dates(spark):
    invalid = [
        "1995",
        "1995-1-2",
        "1995-02-30",
        "1995-10-30 ",
        "1995-10-30\n",
        "0000-01-01",
        None,
    ]
    assert_cases(
        spark,
        "string",
        cells.to_date,
        {"1996-02-29": date(1996, 2, 29), **dict.fromkeys(invalid)},
    )
    cases = {"30/10/1995": date(1995, 10, 30), "10/30/1995": None}
    assert_cases(spark, "string", lambda x: cells.to_date(x, ["dd/MM/yyyy"]), cases)


def test_to_number_accepts_only_finite_decimals(spark):
    valid = {"1.5": 1.5, " -.5 ": -0.5, "+2.": 2.0, "1E3": 1000.0}
    invalid = ["inf", "Infinity", "1e999", "1d", "0x10", "1,5", "1_0", "\t1", ".", ""]
    assert_cases(spark, "string", cells.to_number, valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_exact_integers_in_range(spark):
    valid = {
        "12": 12,
        "0012": 12,
        " 12 ": 12,
        "12.0": 12,
        "1.2e1": 12,
        "-0.0": 0,
        "1200e-2": 12,
    }
    limits = {"9223372036854775807.0": 2**63 - 1, "-9223372036854775808": -(2**63)}
    invalid = [
        "12.5",
        "0.4",
        "12." + "0" * 40 + "1",
        "9223372036854775808",
        "1e-999999999",
        "x",
    ]
    parse_long = lambda x: cells.parse_integer(x, LongType())
    int_type = IntegerType()
    assert_cases(spark, "string", parse_long, valid | limits | dict.fromkeys(invalid))
    cases = {"2147483647": 2**31 - 1, "2147483648": None}
    assert_cases(spark, "string", lambda x: cells.parse_integer(x, int_type), cases)


def test_rounded_mean_rounds_half_away_from_zero(spark):
    pairs = [(Decimal(n) / 100, Decimal(n + 1) / 100) for n in range(-300, 900, 7)]
    pairs.append((Decimal("1e15"), Decimal("3e15")))
    rows = [(group, float(value)) for group, pair in enumerate(pairs) for value in pair]
    grouped = make_df(spark, "g int, x double", [*rows, (0, None), (-1, None)]).groupBy(
        "g"
    )
    exact_means = [
        float((sum(pair) / 2).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for pair in pairs
    ]
    expected = [(-1, None), *enumerate(exact_means)]
    assert_rows(grouped.agg(numbers.rounded_mean("x", 2)), expected, tolerance=0)


def test_integer_mean_does_not_overflow(spark):
    df = make_df(spark, "x bigint", [(2**63 - 1,), (2**63 - 2,), (None,)])
    assert_rows(df.agg(numbers.integer_mean("x")), [(2**63 - 1,)])


def test_division_follows_ieee_754(spark):
    pairs = [
        (6.0, 3.0),
        (1.0, 0.0),
        (1.0, -0.0),
        (0.0, 0.0),
        (INF, INF),
        (None, 0.0),
        (1.0, None),
    ]
    quotients_df = make_df(spark, "a double, b double", pairs).select(
        numbers.ieee_divide(col("a"), col("b"))
    )
    assert_rows(
        quotients_df,
        [(q,) for q in (2.0, INF, -INF, NAN, NAN, None, None)],
        ordered=True,
    )


def test_ieee_greater_than_is_false_for_nan(spark):
    flags = evaluate_expression(
        spark, "double", [NAN, INF, 5.0, 6.0], numbers.ieee_greater_than(col("x"), 5)
    )
    assert flags == [False, True, False, True]


def test_formats_chart_labels(spark):
    assert_cases(
        spark,
        "bigint",
        formats.millions_label,
        {12_500_000: "$13M", 1_499_999_999: "$1500M"},
    )
    assert_cases(
        spark,
        "bigint",
        formats.thousands_label,
        {999: "999", 2**53 + 1: f"{2**53 + 1:,}"},
    )
    assert_cases(spark, "double", formats.percent_label, {12.0: "12.0%", 0.1: "0.1%"})
    assert_cases(spark, "int", formats.month_name, {5: "May      ", 9: "September"})


def test_iso_timestamps_default_to_utc(spark):
    valid = {
        "1970-01-02T00:00:01.999Z": 86401,
        "1970-01-02T00:00:01": 86401,
        "1970-01-02T02:00+02:00": 86400,
        "1970-01-02T00:00:00-0130": 91800,
    }
    invalid = [
        "1970-01-02",
        "1970-02-30T00:00:00Z",
        "1970-01-02T25:00:00Z",
        "now",
        "",
        None,
    ]
    assert_cases(
        spark, "string", times.iso_to_epoch_seconds, valid | dict.fromkeys(invalid)
    )


def test_top_level_items_requires_single_strict_json_value(spark):
    valid = {
        " [] ": [],
        '[1,{"a":1,"a":2},null]': ["1", '{"a":1,"a":2}', None],
        "null": [None],
    }
    invalid = [
        "",
        " ",
        "[1,",
        "[1]]",
        "[1] x",
        "[1],[2]",
        "1,2",
        "{}}",
        "['a']",
        "[NaN]",
        "[1,]",
        None,
    ]
    assert_cases(
        spark,
        "string",
        json_text.top_level_items,
        valid | {"{}": ["{}"]} | dict.fromkeys(invalid),
    )


def test_extract_array_field_returns_one_value_per_element(spark):
    cases = {
        '[{"name":"\\u00e9"},7,[{"name":"x"}]]': ["é", None, None],
        '[null,{"name":null},{"name":5}]': [None, None, "5"],
        '[{"name":"a","name":"b"}]': ["b"],
        '{"name":"a"}': None,
        '"[]"': None,
    }
    names = json_text.extract_array_field(col("x"), "name").cast("array<string>")
    assert evaluate_expression(spark, "string", cases, names) == list(cases.values())


def test_label_key_normalizes_json_and_escapes_separators(spark):
    json_strings = [
        '{"a":"1","b":"2"}',
        '{ "b": "\\u0032", "a": "1" }',
        '{"a":"1,b=2"}',
        '{"a1":"%2C","a":"x"}',
    ]
    keys_df = make_df(
        spark, "labels string", [(text,) for text in json_strings]
    ).select(labels.label_key())
    result_df = keys_df.select("label_key", labels.labels_text(), labels.key_label("b"))
    canonical, reformatted, with_separators, shared_prefix = collect_rows(result_df)
    assert canonical == reformatted == ("a=1,b=2", "a=1,b=2", "2")
    assert with_separators[0] != canonical[0] and with_separators[1:] == ("a=1,b=2", "")
    assert shared_prefix[1] == "a=x,a1=%2C"


def test_conflicting_labels_are_prefixed_until_unique(spark):
    source_labels = [{"job": "a", "exported_job": "b"}, {}]
    merged_labels = labels.with_target_labels(col("x"), {"job": lit("j")})
    assert list(
        map(
            dict,
            evaluate_expression(
                spark, "map<string,string>", source_labels, merged_labels
            ),
        )
    ) == [
        {"job": "j", "exported_job": "b", "exported_exported_job": "a"},
        {"job": "j"},
    ]
