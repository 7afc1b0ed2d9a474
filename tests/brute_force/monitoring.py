"""Reference implementations of the scraper monitoring jobs."""

from tests.brute_force import formats as f
from tests.brute_force.documents import request_failure_reason
from tests.brute_force.records import FACILITY_COLUMNS, MEASURES

FORM_LOGS = ["futures_pages", "export_pages"]
OTHER_LOGS = [
    *("fuel_reports", "bulletin_pages", "csv_files", "refinery_books"),
    *("api_responses", "listing_pages", "filings"),
]


def last_success_time(fetches):
    return max(
        (fetch.fetched_at for fetch in fetches if f.is_good(fetch)), default=None
    )


def request_of(fetch):
    names = "report_year product report frequency contract trade_label from_value to_value kind"
    parameters = (getattr(fetch, name, None) for name in [*names.split(), "file_name"])
    return fetch.site_id, fetch.url, *parameters


def fetch_retry_list(folder):
    for source in FORM_LOGS + OTHER_LOGS:
        for key, attempts in f.group_by(
            f.sort_fetches(f.table(folder, source)), request_of
        ).items():
            if failure := request_failure_reason(latest := attempts[-1]):
                state = (
                    latest.fetched_at,
                    latest.http_status,
                    failure,
                    last_success_time(attempts),
                )
                yield source, *key, sum(
                    not f.is_good(fetch) for fetch in attempts
                ), *state


def source_freshness(folder):
    for source in FORM_LOGS + OTHER_LOGS:
        past_fetches = [
            fetch
            for fetch in f.table(folder, source)
            if fetch.fetched_at.date() < f.TODAY
        ]
        for site, attempts in f.group_by(
            past_fetches, lambda fetch: fetch.site_id
        ).items():
            last_success = last_success_time(attempts)
            success_rate = sum(map(f.is_good, attempts)) / len(attempts)
            yield source, site, len(
                attempts
            ), success_rate, last_success, last_success and (
                f.TODAY - last_success.date()
            ).days


def report_layouts(folder):
    futures_header = "Month,Open,High,Low,Last,Change,Settle,Estimated Volume,Prior Day Open Interest"
    refinery_columns = [
        *FACILITY_COLUMNS,
        *(f"{process} ({unit})" for process, unit in MEASURES),
    ]
    for source, expected, parse_grid in [
        (
            "futures_pages",
            futures_header.split(","),
            lambda body: f.page(body).table(2),
        ),
        ("refinery_books", refinery_columns, lambda body: f.sheet(body, "Refineries")),
    ]:
        parseable = [
            fetch
            for fetch in f.read_successful_fetches(folder, source)
            if parse_grid(fetch.body)
        ]
        layouts = f.group_by(
            parseable, lambda fetch: (fetch.site_id, tuple(parse_grid(fetch.body)[0]))
        )
        for (site, header), fetches in layouts.items():
            missing = [name for name in expected if name not in header]
            extra = [
                name for name in dict.fromkeys(header) if name and name not in expected
            ]
            fetch_stats = len(fetches), fetches[0].fetched_at, fetches[-1].fetched_at
            yield source, site, header, missing, extra, *fetch_stats
