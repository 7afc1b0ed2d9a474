"""Reference implementations of the jobs that process hourly electricity reports."""

from datetime import timedelta
from itertools import dropwhile
from statistics import mean

from tests.brute_force import formats as f
from tests.brute_force.documents import report_links


def parse_valid_files(folder):
    responses = f.latest(f.table(folder, "report_files"))
    for site, url in {(row[0], row[3]) for row in report_links(folder)}:
        if (fetch := responses.get((site, url))) and f.is_good(fetch):
            records = f.parse_csv_records(fetch.body)
            header, *rows = list(
                dropwhile(lambda row: (row[0] or "")[:1] == "\\", records)
            ) or [[]]
            if {"Date", "Hour"} <= set(header) and all(
                len(row) <= len(header) for row in rows
            ):
                yield site, url.partition("/public/")[2].split("/")[
                    0
                ], url, header, rows


def report_download(folder):
    for *file_key, header, rows in parse_valid_files(folder):
        time_indices = header.index("Date"), header.index("Hour")
        for row_number, row in enumerate(rows, start=1):
            row = row + [None] * len(header)
            day = f.day((row[time_indices[0]] or "").strip(), "iso")
            hour = f.number(row[time_indices[1]])
            date_hour = day, int(hour) if hour in range(1, 25) else None
            for column_index, (measure, text) in enumerate(zip(header, row)):
                if column_index not in time_indices:
                    yield *file_key, row_number, *date_hour, measure, text, f.number(
                        text
                    )


def report_daily_peaks(folder):
    rows = [row for row in report_download(folder) if None not in row]
    rows.sort(key=lambda row: (row[2:4], row[8]))
    readings = {(*row[:2], row[6], row[4], row[5]): row[8] for row in rows}
    for *series_key, day in {key[:4] for key in readings}:
        hourly_values = [
            readings.get((*series_key, day, hour)) for hour in range(1, 25)
        ]
        lagged_values = [
            readings.get((*series_key, day - timedelta(1), 24)),
            *hourly_values,
        ]
        ramps = [
            abs(a - b)
            for a, b in zip(hourly_values, lagged_values)
            if None not in (a, b)
        ]
        observed = [value for value in hourly_values if value is not None]
        missing_hours = [
            hour for hour, value in enumerate(hourly_values, start=1) if value is None
        ]
        stats = (
            min(observed),
            mean(observed),
            max(observed),
            hourly_values.index(max(observed)) + 1,
        )
        yield *series_key, day, missing_hours, *stats, max(ramps, default=None)
