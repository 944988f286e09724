import json
import re
from calendar import monthrange
from datetime import datetime, timedelta, timezone
from itertools import chain, product

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import bag, make_df, hour_at
from viewtally import schemas
from viewtally.functions.clock import DATE_PATTERN
from viewtally.plans.requests import (
    hour_slots,
    requested_hours,
    resolve_ranges,
    create_single_request,
)

NOW = datetime(2021, 5, 2, 7, 30)


def conf(start_date=20210501, start_hour=1, end_date=20210501, end_hour=2) -> str:
    return json.dumps(
        dict(
            start_date=start_date,
            start_hour=start_hour,
            end_date=end_date,
            end_hour=end_hour,
        )
    )


def resolve(spark, confs):
    requests = (
        (request_id, NOW, conf_json) for request_id, conf_json in enumerate(confs)
    )
    return resolve_ranges(make_df(spark, schemas.REQUESTS_SCHEMA, requests))


def test_invalid_requests_report_first_validation_error(spark):
    end_hour_template = conf().removesuffix("2}") + "%s}"
    expected = {
        **dict.fromkeys(
            [None, "{}", " {} ", '{"note": {"start_date": 1}}', '{"end_hour": null}']
        ),
        **dict.fromkeys(
            [conf(), conf("20200229", "00"), conf(end_hour=0), '{"START_DATE": 1}']
        ),
        end_hour_template % '99, "end_hour": 3': None,
        end_hour_template % '"\\u0037"': None,
        **dict.fromkeys(
            ["", "null", "3", "[]", "[{}]", "{", "{} x", "{}{}", "{},{}"], "bad_json"
        ),
        **dict.fromkeys(
            ["{}]", "{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"a": 01}'], "bad_json"
        ),
        '{},{"digest": "0"}]': "bad_json",
        '{"start_date": "nonsense"}': "missing_field",
        end_hour_template % '3, "end_hour": null': "missing_field",
        **{
            conf(date, 99): "bad_date"
            for date in (20210230, 2021051, "", " 20210501", "00000101")
        },
        **{
            conf(date): "bad_date"
            for date in (20210501.0, "20210501\n", "２０２１０５０１", 20211301)
        },
        **{
            conf(end_hour=hour): "bad_hour"
            for hour in (24, -1, "007", 1.5, True, "", " 7", [1])
        },
        **{
            end_hour_template % number: "bad_hour" for number in ("-0", "1e1", "9" * 30)
        },
    }
    rows = resolve(spark, expected).collect()
    assert {row.conf: row.error for row in rows} == expected
    assert all(
        (row.start_ts is None) == (row.end_ts is None) == bool(row.error)
        for row in rows
    )


def test_date_pattern_matches_exactly_the_valid_dates():
    candidate_dates = product((0, 1, 2023, 2024), range(14), range(33))
    leap_days = product(range(10_000), [2], [29])
    for year, month, day in chain(candidate_dates, leap_days):
        is_valid = (
            year > 0 and 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]
        )
        assert (
            bool(re.fullmatch(DATE_PATTERN, f"{year:04}{month:02}{day:02}")) == is_valid
        )


def test_empty_request_defaults_to_last_24_complete_hours(spark):
    now_tokyo = datetime(2021, 5, 2, 16, 30, tzinfo=timezone(timedelta(hours=9)))
    for now in (NOW, now_tokyo):
        hours_df = requested_hours(
            resolve_ranges(create_single_request(spark, now=now))
        )
        assert bag(hours_df) == bag(hour_at(offset) for offset in range(7, 31))


def test_empty_and_reversed_ranges_are_valid_and_yield_no_slots(spark):
    ranges_df = resolve(
        spark, [conf(end_hour=1), conf(end_hour=0), conf(end_date=20200101)]
    )
    assert bag(ranges_df, "error") == {(None,): 3}
    assert hour_slots(ranges_df).isEmpty()


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1500, 1, 1), datetime(9000, 1, 1)),
            st.integers(-30, 90),
        ),
        max_size=20,
    )
)
def test_hour_slots_include_start_and_exclude_end(spark, generated_spans):
    edge_cases = [(datetime(2020, 2, 28, 23), 26), (datetime(1969, 12, 31, 22), 4)]
    dst_transition = (datetime(2024, 3, 10), 24)
    spans = [*edge_cases, dst_transition, *generated_spans]
    ranges_df = resolve(
        spark, [conf(*hour_at(0, start), *hour_at(n, start)) for start, n in spans]
    )
    expected = [
        (request_id, offset + 1, *hour_at(offset, start))
        for request_id, (start, length) in enumerate(spans)
        for offset in range(length)
    ]
    assert bag(hour_slots(ranges_df), "request_id", "slot_no", "date", "hour") == bag(
        expected
    )
    assert bag(requested_hours(ranges_df)) == bag({slot[2:] for slot in expected})
