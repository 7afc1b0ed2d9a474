"""Expected output of each streaming job after all input rows have been processed."""

from collections import Counter
from datetime import timedelta

from tests.brute_force import formats as f
from tests.brute_force.monitoring import FORM_LOGS, OTHER_LOGS
from tests.brute_force.records import latest_quotes
from tests.brute_force.reports import parse_fuel_report, read_price_history


def stream_landed_files(folder):
    fetches = sorted(
        f.read_successful_fetches(folder, "csv_files", kind="assay"),
        key=lambda fetch: fetch.fetch_id,
    )
    for key, (first_fetch, *_) in f.group_by(
        fetches, lambda r: (r.site_id, r.file_name)
    ).items():
        records = f.parse_csv_records(first_fetch.body)
        if records and max(map(len, records)) == len(records[0]):
            yield *key, first_fetch.fetch_id, "loaded", len(records[0]), len(
                records
            ) - 1
        else:
            yield *key, first_fetch.fetch_id, "rejected", None, None


def stream_new_rows(folder):
    first_batch_by_row = dict.fromkeys(read_price_history(folder))
    for r in sorted(f.table(folder, "fuel_batches"), key=lambda row: row.batch_id):
        values = f.day((r.date_text or "").strip(), "us", "iso"), f.number(r.price_text)
        row = (
            r.site_id,
            r.region,
            *values,
            r.report_year,
            r.product,
            r.report,
            r.frequency,
            r.url,
        )
        if first_batch_by_row.setdefault(row, r.batch_id) == r.batch_id:
            yield r.batch_id, *row


def stream_fuel_reports(folder):
    fetches = f.read_successful_fetches(folder, "fuel_reports")
    events = [
        (row, fetch.fetched_at)
        for fetch in fetches
        for row in set(parse_fuel_report(fetch))
    ]
    for row, occurrences in f.group_by(events, lambda event: event[0]).items():
        yield *row, occurrences[0][1], occurrences[-1][1], len(occurrences)


def stream_weekly_bars(folder):
    def get_week_key(quote):
        return (
            quote.site_id,
            quote.ticker,
            quote.quote_date - timedelta(quote.quote_date.weekday()),
        )

    def aggregate(agg_func, quotes, column):
        values = [
            value for quote in quotes if (value := getattr(quote, column)) is not None
        ]
        return agg_func(values) if values else None

    valid_quotes = [
        quote for quote in latest_quotes(folder) if quote.close_price is not None
    ]
    for key, daily_quotes in f.group_by(
        sorted(valid_quotes, key=lambda quote: quote.quote_date), get_week_key
    ).items():
        high_low = aggregate(max, daily_quotes, "high_price"), aggregate(
            min, daily_quotes, "low_price"
        )
        ohlc = daily_quotes[0].open_price, *high_low, daily_quotes[-1].close_price
        yield *key, len(daily_quotes), *ohlc, aggregate(sum, daily_quotes, "volume")


def stream_fetch_health(folder):
    attempts = Counter()
    successes = Counter()
    no_responses = Counter()
    for source in FORM_LOGS + OTHER_LOGS:
        for fetch in f.table(folder, source):
            for window_start in f.days(
                fetch.fetched_at.date() - timedelta(6), fetch.fetched_at.date()
            ):
                attempts[source, window_start] += 1
                successes[source, window_start] += f.is_good(fetch)
                no_responses[source, window_start] += fetch.http_status is None
    return [
        (*k, n, successes[k], no_responses[k], successes[k] / n)
        for k, n in attempts.items()
    ]
