"""Unit tests for column expressions. All phones, cards and names are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from afterdesk.functions import free_text, identifiers, times
from tests.support.tables import at

TEXT_CASES = {
    identifiers.normalize_phone: {
        "+70005550001": "0005550001",
        "+7 (000) 555-00-01": " 555-00-01",
        "4812": "4812",
        "": "",
    },
    identifiers.phone_digits: {"+7 (000) 555-00-01": "0005550001", "555-00-01": None},
    identifiers.is_full_phone: {
        "0005550001": True,
        "000555000\n": False,
        "000555000": False,
    },
    identifiers.strip_agent_prefix: {
        "101 Тестова": "Тестова",
        "IVR": "",
        "📞01 А": "А",
    },
    identifiers.comparable_name: {"ТЁСТОВА А. Б.": "тестовааб"},
    identifiers.card_digits_from_mask: {
        "000000***1234": "1234",
        "***1234": "1234",
        "****1234": "*1234",
        "123456789": "",
    },
    identifiers.parse_txn_id: {
        " 00000000012 ": 12,
        "+12": None,
        "12.0": None,
        "12\n": None,
        "١٢": None,
        "": None,
        "9" * 20: None,
    },
    times.parse_timestamp_lenient: {
        " 05.03.2023 10:00:01 ": at("10:00:01"),
        "2023-03-05 10:00:01": at("10:00:01"),
        "10.03.2024 02:30:00": at("2024-03-10 02:30"),
        "01.01.0001 00:00:00": datetime.min,
        "01.01.0000 00:00:00": None,
        "29.02.2023 10:00:00": None,
        "05.03.2023 24:00:00": None,
        "5.03.2023 10:00:00": None,
        "05.03.2023 10:00": None,
        "05x03x2023 10:00:00": None,
    },
    free_text.card_digits_from_text: {
        "Сумма 250, карта *0001": "250",
        "без цифр": None,
    },
    free_text.message_template: {"Карта *0001 от 05.03": "Карта *# от #.#"},
    free_text.extract_datetime_text: {
        "1 05.03\xa010:00:00, 06.03.2023 10:00:00": "05.03\xa010:00:00",
        "105.03.2023 10:00:001": "05.03.2023 10:00:00",
        "05.03  10:00:00": None,
    },
    free_text.complete_year: {
        "05.03 10:00:00": "05.03.2023 10:00:00",
        "05.03.2024 10:00:00": "05.03.2024 10:00:00",
    },
    free_text.parse_message_time: {
        "05.03\n10:00:00": at("10:00"),
        "29.02 10:00:00": None,
    },
    free_text.parse_callback_time: {
        "Перезвонить в 14:30, за рулём": 870,
        "Перезвонить в 9:05 утра": 545,
        "Перезвонить в 9:05, утром": None,
        "Перезвонить в 99:99": 6039,
        "Перезвонить после 14:30": None,
        "Перезвонить": None,
    },
    free_text.mentioned_minute: {
        "Просит набрать в 9:05, за рулём": 545,
        "после 21.30.": 1290,
        "до 05.03.2023, в 14:30": 870,
        "Сумма 123.45": None,
        "в 24:00": None,
    },
    free_text.comment_wording: {" Набрать в 14:30! 📞": "набрать в # #"},
    free_text.last_cited_id: {
        "00000000001, №00000000002, 100000000003": 2,
        "100000000003": None,
    },
}

TIME_CASES = {
    times.hour_start: {at("2024-03-10 02:59:59.999999"): at("2024-03-10 02:00")},
    times.week_start: {at("2023-03-05 23:59"): date(2023, 2, 27)},
    times.month_start: {at("2024-02-29 23:59"): date(2024, 2, 1)},
    times.add_grace: {at("2024-03-10 01:45"): at("2024-03-10 02:15")},
    times.just_before: {at("10:00"): at("09:59:59.999999")},
    times.to_micros: {at("1970-01-01 00:00:01.000001"): 1_000_001},
}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def session(request, spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.ansi.enabled", request.param)
    isolated_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return isolated_session


def evaluate(session, function, values, data_type="string"):
    df = session.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize(
    "function", [*TEXT_CASES, *TIME_CASES], ids=lambda f: f.__name__
)
def test_returns_expected_values(session, function):
    expected = {**(TEXT_CASES | TIME_CASES)[function], None: None}
    data_type = "string" if function in TEXT_CASES else "timestamp_ntz"
    assert evaluate(session, function, expected, data_type) == expected


def test_microseconds_round_trip_over_full_timestamp_range(session):
    def round_trip(ts):
        return times.from_micros(times.to_micros(ts))

    timestamps = [datetime.min, at("1969-12-31 23:59:59.999999"), datetime.max]
    assert evaluate(session, round_trip, timestamps, "timestamp_ntz") == {
        ts: ts for ts in timestamps
    }


def test_close_time_defaults_to_next_midnight(session):
    def get_close_time(handled_at):
        return times.default_close_time(times.timestamp_ntz_literal(None), handled_at)

    expected = {
        at("00:00"): at("2023-03-06"),
        at("23:59:59"): at("2023-03-06"),
        None: None,
    }
    assert evaluate(session, get_close_time, expected, "timestamp_ntz") == expected


def test_minute_of_day_distance_ignores_seconds_and_does_not_wrap_at_midnight(session):
    def compute_distance(ts):
        return times.minute_of_day_distance(ts, F.lit(23 * 60 + 58))

    expected = {at("23:48:59"): 10, at("00:02"): 1436}
    assert evaluate(session, compute_distance, expected, "timestamp_ntz") == expected


def test_timestamp_formats_are_configurable(session):
    def parse(text):
        return times.parse_timestamp_lenient(text, ["MM/dd/yyyy", "yyyyMMddTHHmm"])

    expected = {
        "03/05/2023": at("00:00"),
        "20230305T1001": at("10:01"),
        "2023-03-05 10:00:00": None,
    }
    assert evaluate(session, parse, expected) == expected
    with pytest.raises(ValueError, match="must contain"):
        times.parse_timestamp_lenient(F.lit(""), ["HH:mm"])


def test_strict_parsing_preserves_null_and_raises_on_malformed_input(session):
    expected = {"05.03.2023 10:00:00": at("10:00"), None: None}
    assert evaluate(session, times.parse_timestamp_strict, expected) == expected
    with pytest.raises(PySparkException, match="unreadable time: ####"):
        evaluate(session, times.parse_timestamp_strict, ["####"])
