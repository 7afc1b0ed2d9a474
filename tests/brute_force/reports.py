"""Reference implementations of the price and trade report jobs."""

import re
from datetime import date, timedelta
from itertools import product
from statistics import mean, median

from tests.brute_force import formats as f
from tests.brute_force.records import place_names_load

HOLIDAYS = {date(2019, 1, 1), date(2019, 2, 18), date(2019, 4, 19), date(2019, 5, 20)}
PRICE_COLUMNS = (
    "site_id region price_date price report_year product report frequency url".split()
)


def read_price_history(folder):
    rows = f.table(folder, "fuel_history")
    return [tuple(getattr(row, name) for name in PRICE_COLUMNS) for row in rows]


def parse_fuel_report(fetch):
    year = fetch.report_year
    if year <= 2014:
        grid = f.page(fetch.body.decode(errors="replace")).table(0)
    else:
        grid = f.sheet(fetch.body, "Prices") if year > 2015 else None
    if not (grid := (grid or [])[0 if year == 2016 else 2 :]):
        return []
    header, *rows = grid
    columns = [c for c in range(1, len(header)) if header[c] != "Average"]
    rows = [
        row
        for row in rows
        if row[0] is None
        or not (row[0] == header[0] or str(row[0]).startswith("S-Simple"))
    ]
    if fetch.report != "Wholesale" and fetch.frequency != "Monthly":
        rows = [row for row in rows if any(row[c] is not None for c in [0, *columns])]
        columns = [c for c in columns if any(row[c] is not None for row in rows)]
    records = []
    for row, c in product(rows, columns):
        if (fetch.report, fetch.frequency) == ("Wholesale", "Daily"):
            if row[0] is None or row[c] is None:
                continue
            region = header[c]
            day = f.day(row[0], "us", "iso")
        elif fetch.frequency == "Monthly":
            region = row[0]
            day = f.day(f"{str(header[c]).split('/')[0]}/1/{year}", "us")
        else:
            region = row[0]
            day = f.day(f"{header[c]}/{year}", "us")
        metadata = (year, fetch.product, fetch.report, fetch.frequency, fetch.url)
        records.append(
            (
                fetch.site_id,
                region,
                day,
                f.number(row[c], commas=year <= 2014),
                *metadata,
            )
        )
    return records


def fuel_prices_backfill(folder):
    return [
        row
        for fetch in f.current(folder, "fuel_reports")
        for row in parse_fuel_report(fetch)
    ]


def fuel_prices_incremental(folder):
    existing_rows = set(read_price_history(folder))
    loaded_sites = {row[0] for row in existing_rows}
    incoming_rows = fuel_prices_backfill(folder)
    return [
        r
        for r in incoming_rows
        if r[0] not in loaded_sites or (r[4] == 2019 and r not in existing_rows)
    ]


def fuel_report_work_list(folder):
    loaded_sites = {row[0] for row in read_price_history(folder)}
    sites = loaded_sites | {fetch.site_id for fetch in f.table(folder, "fuel_reports")}
    fetched_keys = {
        (r.site_id, r.product, r.report, r.frequency, r.report_year)
        for r in f.read_successful_fetches(folder, "fuel_reports")
    }
    encoded_names = {
        "Retail": "Retail%20(Incl.%20Tax)",
        "Retail excl tax": "Retail%20(Excl.%20Tax)",
        "Wholesale": "Wholesale",
    }
    fuels = ["Unleaded", "Midgrade", "Premium", "Diesel"]
    for key in product(
        sites, fuels, encoded_names, ["Daily", "Weekly", "Monthly"], range(2000, 2020)
    ):
        site, fuel, report, frequency, year = key
        starts_in_2016 = (report, fuel) == ("Wholesale", "Midgrade") or (
            report != "Wholesale" and frequency == "Daily"
        )
        if (site in loaded_sites and year < 2019) or (year < 2016 and starts_in_2016):
            continue
        extension = "htm" if year < 2015 else "xls" if year == 2015 else "xlsx"
        parts = [fuel, encoded_names[report], frequency, str(year)]
        path = f"{'/'.join(parts)}/{'_'.join(parts)}.{extension}"
        yield *key, extension, (
            0 if year in (2015, 2016) else 2
        ), path, key in fetched_keys


def fuel_prices_geocoded(folder):
    valid_places = [
        p for p in place_names_load(folder) if None not in (p[1], p[6], p[7])
    ]
    places_by_name = f.group_by(valid_places, lambda place: place[1].strip().lower())
    for (site, region), rows in f.group_by(
        read_price_history(folder), lambda row: row[:2]
    ).items():
        candidates = (
            [] if region is None else places_by_name.get(region.strip().lower(), [])
        )
        best = min(
            candidates,
            key=lambda p: (p[0] != site, p[11], p[0], p[6], p[7]),
            default=None,
        )
        yield from (
            row + ((best[11], best[6], best[7]) if best else (None,) * 3)
            for row in rows
        )


def fuel_crude_spread(folder):
    quotes = [
        row
        for row in daily_bulletin_load(folder)
        if row[1] == "Benchmark Crude" and row[2] is not None and row[5]
    ]
    crude_prices = {
        d: median(r[2] for r in rows)
        for d, rows in f.group_by(quotes, lambda r: r[5]).items()
    }
    daily_prices = [
        r
        for r in read_price_history(folder)
        if r[6:8] == ("Wholesale", "Daily") and None not in r
    ]
    for key, rows in f.group_by(
        daily_prices, lambda row: (row[0], row[1], row[5], row[2])
    ).items():
        price = max(row[3] for row in rows)
        crude_date = max(
            crude_prices.keys() & f.days(key[3] - timedelta(7), key[3]), default=None
        )
        crude_per_litre = crude_date and crude_prices[crude_date] * 100 / 158.987
        yield *key, price, crude_date, crude_per_litre, crude_date and price - crude_per_litre


def business_days(run_date):
    calendar_days = f.days(date(2019, 1, 1), run_date - timedelta(1))
    return [day for day in calendar_days if day.weekday() < 5 and day not in HOLIDAYS]


def bulletin_path(day):
    return f"/report/{day.year}/{day.month}/{day.day}/"


def parse_bulletin(fetch):
    page = f.page(fetch.body)
    timestamp = (page.times[0].attrs.get("datetime") or "") if page.times else ""
    for row in (page.table(0) or [])[1:]:
        cells = [re.sub(r"[$*]", "", cell or "").strip() or None for cell in row] + [
            None
        ] * 4
        label = cells[0] or ""
        if any(row) and label != "Expressed as a basis to WTI":
            if not label.endswith("Today @ 10:00 AM MST"):
                values = (
                    cells[0],
                    f.number(cells[1], True),
                    cells[2],
                    f.number(cells[3], True),
                )
                yield fetch.site_id, *values, f.day(timestamp[:10], "iso"), fetch.url


def daily_bulletin_load(folder, run_dates=(f.LAST_RUN, f.TODAY)):
    loaded_rows = []
    for run_date in run_dates:
        loaded_keys = {(row[0], row[5]) for row in loaded_rows} | {
            (row[0], row[6]) for row in loaded_rows
        }
        for fetch in f.current(folder, "bulletin_pages", before=run_date):
            days = [
                day
                for day in business_days(run_date)
                if bulletin_path(day) in fetch.url
            ]
            if (fetch.site_id, fetch.url) not in loaded_keys:
                if any((fetch.site_id, day) not in loaded_keys for day in days):
                    loaded_rows += parse_bulletin(fetch)
    return loaded_rows


def bulletin_missing_days(folder):
    for site, fetches in f.group_by(
        f.table(folder, "bulletin_pages"), lambda r: r.site_id
    ).items():
        days = business_days(f.TODAY)
        attempts_by_day = {
            day: [r for r in fetches if bulletin_path(day) in r.url] for day in days
        }
        missing_days = [
            day
            for day, attempts in attempts_by_day.items()
            if not any(map(f.is_good, attempts))
        ]
        for day in missing_days:
            yield site, day, bulletin_path(day), len(
                attempts_by_day[day]
            ), day in missing_days[-5:]


def trade_label(label):
    def extract_between(left, right):
        start = (label or "").find(left)
        end = (label or "").find(right)
        return label[start + 1 : end] if 0 <= start < end else ""

    return f.day(extract_between(",", "(").strip(), "trade"), extract_between("(", ")")


def settlement_rows(fetch):
    grid = f.page(fetch.body).table(2) or []
    numeric_columns = "Open,High,Low,Last,Change,Settle,Estimated Volume,Prior Day Open Interest".split(
        ","
    )
    rows = []
    for row in grid[2:]:
        cells = dict(reversed(list(zip(grid[0], row))))
        month = cells.get("Month") and re.sub("^JLY", "JUL", cells["Month"]).replace(
            " ", "_"
        )
        values = [f.number(cells.get(name), True) for name in numeric_columns]
        metadata = fetch.site_id, fetch.contract, *trade_label(fetch.trade_label)
        rows.append((*metadata, month, *values))
    return rows


def futures_settlements_load(folder):
    return f.simulate_incremental_append(
        map(settlement_rows, f.read_successful_fetches(folder, "futures_pages"))
    )


def futures_final_upsert(folder):
    rows_by_key = {}
    for fetch in f.read_successful_fetches(folder, "futures_pages"):
        for row in settlement_rows(fetch):
            key = (*row[:3], row[4])
            if row[2] and row[4] not in (None, "Total"):
                if (
                    row[3] == "Final"
                    or key not in rows_by_key
                    or rows_by_key[key][3] != "Final"
                ):
                    rows_by_key[key] = (*row, fetch.fetch_id)
    return list(rows_by_key.values())


def futures_revisions(folder):
    initial_prices = {}
    for fetch in reversed(f.read_successful_fetches(folder, "futures_pages")):
        initial_prices.update(
            {(*row[:3], row[4]): row[10] for row in settlement_rows(fetch)}
        )
    for row in futures_final_upsert(folder):
        old = initial_prices[*row[:3], row[4]]
        new = row[10]
        if old != new:
            yield *row[:3], row[4], old, new, row[3], (
                None if None in (old, new) else new - old
            )


def futures_forward_curve(folder):
    points = []
    for row in futures_final_upsert(folder):
        month = f.day(row[4].title().replace("_", "-20"), "month")
        if month and row[4].isupper() and "_" in row[4] and row[10] is not None:
            points.append((*row[:3], month, row[10]))
    points_by_month = f.group_by(sorted(points), lambda point: (*point[:2], point[3]))
    for curve in f.group_by(sorted(points), lambda point: point[:3]).values():
        for tenor, (*key, price) in enumerate(curve, start=1):
            prior_prices = [
                p[4] for p in points_by_month[key[0], key[1], key[3]] if p[2] < key[2]
            ]
            spread_to_next = curve[tenor][4] - price if tenor < len(curve) else None
            price_change = price - prior_prices[-1] if prior_prices else None
            yield *key, tenor, price, price - curve[0][4], spread_to_next, price_change


def futures_continuous_series(folder):
    for contract, rows in f.group_by(
        futures_forward_curve(folder), lambda row: row[:2]
    ).items():
        rows_by_day = f.group_by(rows, lambda row: row[2])
        curves = [
            {row[3]: row[5] for row in day_rows} for day_rows in rows_by_day.values()
        ]
        rolls = []
        for prev_curve, curve in zip([curves[0], *curves], curves):
            prev_front, front = min(prev_curve), min(curve)
            gaps = [
                c[front] - c[prev_front]
                for c in (prev_curve, curve)
                if {prev_front, front} <= c.keys()
            ]
            rolls.append((front, curve[front], prev_front != front, [*gaps, 0.0][0]))
        for n, (day, roll) in enumerate(zip(rows_by_day, rolls)):
            yield *contract, day, *roll, roll[1] + sum(
                later_roll[3] for later_roll in rolls[n + 1 :]
            )


def futures_trade_dates(folder):
    fetches = f.read_successful_fetches(folder, "futures_pages")
    fetched_keys = {(r.site_id, r.contract, r.trade_label) for r in fetches}
    for r in fetches:
        for position, label in enumerate(f.page(r.body).options("tradeDate")):
            key = r.site_id, r.contract, label
            yield r.fetch_id, position, *key, *trade_label(label), key in fetched_keys


def parse_form_month(fetch):
    return f.day(fetch.from_value[:10], "form")


def unpivot_grid(grid):
    for row in (grid or [])[1:]:
        for region, cell in zip(grid[0][1:], row[1:]):
            if row[0] and cell:
                yield row[0], region, f.number(cell, True)


def exports_by_transport_load(folder, run_dates=(f.LAST_RUN, f.TODAY)):
    loaded_rows = []
    for run_date in run_dates:
        watermarks = {
            row[0]: row[1] for row in sorted(loaded_rows, key=lambda row: row[1])
        }
        fetches = f.read_successful_fetches(
            folder, "export_pages", before=run_date, report="transport"
        )
        for key, fetch in f.latest(
            fetches, lambda r: (r.site_id, r.product, parse_form_month(r))
        ).items():
            site, product_name, month = key
            if month and month > watermarks.get(site, date(1989, 12, 31)):
                cells = unpivot_grid(f.page(fetch.body).table(1))
                loaded_rows += [
                    (site, month, month, *cell, product_name, "m³ at 15ºC")
                    for cell in cells
                ]
    return loaded_rows


def export_months_due(folder):
    prior_fetches = f.read_successful_fetches(
        folder, "export_pages", before=f.LAST_RUN, report="transport"
    )
    fetches = f.read_successful_fetches(folder, "export_pages", report="transport")
    for (site, product_name), fetch in f.latest(
        fetches, lambda r: (r.site_id, r.product)
    ).items():
        loaded_months = [
            parse_form_month(r) for r in prior_fetches if r.site_id == site
        ]
        watermark = max(filter(None, loaded_months), default=None)
        for month in {
            f.day(label, "month") for label in f.page(fetch.body).options("ddlFrom")
        }:
            if (
                month
                and month.year >= 1990
                and (watermark is None or month > watermark)
            ):
                mode = "append" if watermark else "replace"
                yield site, product_name, month, f"{month:%d/%m/%Y} 12:00:00 AM", watermark, mode


def exports_by_period_refresh(folder):
    latest_fetches = f.latest(
        f.read_successful_fetches(folder, "export_pages"),
        lambda r: (r.site_id, r.product, r.report),
    )
    for (site, product_name, report), fetch in latest_fetches.items():
        if report in ("padd", "volume", "price") and (
            grid := f.page(fetch.body).table(1)
        ):
            rows = [
                row
                for row in grid[1:]
                if row[0] not in (None, "Total", "Average Price")
            ]
            units = grid[0][0] and grid[0][0].replace("Units:", "").strip()
            if all(f.day(row[0], "month") for row in rows):
                for label, region, amount in unpivot_grid([grid[0], *rows]):
                    yield site, report, f.day(
                        label, "month"
                    ), region, amount, product_name, units


def monthly_amounts(folder, report):
    rows = [
        row
        for row in exports_by_period_refresh(folder)
        if row[1] == report and row[4] is not None and row[3] not in (None, "Total")
    ]
    groups = f.group_by(rows, lambda row: (row[0], row[5], row[2], row[3]))
    return {key: [row[4] for row in group] for key, group in groups.items()}


def export_volume_reconcile(folder):
    rows = [
        row
        for row in exports_by_transport_load(folder)
        if row[5] is not None and row[3] != "Total" and row[4] not in (None, "Total")
    ]
    transport_groups = f.group_by(rows, lambda row: (row[0], row[6], row[1], row[4]))
    report_volumes = monthly_amounts(folder, "volume")
    for key in transport_groups.keys() | report_volumes.keys():
        transport_total = (
            sum(row[5] for row in transport_groups[key])
            if key in transport_groups
            else None
        )
        report_total = sum(report_volumes[key]) if key in report_volumes else None
        if transport_total is None or report_total is None:
            yield *key, transport_total, report_total, (
                "report_only" if transport_total is None else "transport_only"
            )
        else:
            yield *key, transport_total, report_total, (
                "match" if abs(transport_total - report_total) <= 0.55 else "differs"
            )


def export_value_by_year(folder):
    volumes = monthly_amounts(folder, "volume")
    prices = monthly_amounts(folder, "price")
    for key, months in f.group_by(
        volumes, lambda k: (k[0], k[1], k[3], k[2].year)
    ).items():
        volume_price_pairs = [
            (sum(volumes[m]), mean(prices[m])) for m in months if m in prices
        ]
        volume = sum((v for v, _ in volume_price_pairs), 0.0)
        weighted_sum = sum(v * p for v, p in volume_price_pairs)
        value = weighted_sum * 10 if volume_price_pairs else None
        avg_price = weighted_sum / volume if volume else None
        yield *key, sum(sum(volumes[m]) for m in months), volume, value, avg_price
