"""Reference implementations of the assay, refinery, place, index member and game jobs."""

import re
from collections import Counter
from datetime import date
from statistics import mean

import numpy as np

from tests.brute_force import formats as f

CONDENSATES = ["CHN", "CRW", "CFT", "CPR", "CPM", "CRL", "SLD"]
FACILITY_COLUMNS = [
    *("Country", "Latitude", "Longitude", "Facility Name", "Owner Name (Company)"),
    *("State / Province / Territory", "Type"),
]
PROCESSES = [
    *("Atmospheric Distillation", "Vacuum Distillation", "Catalytic Disintegration"),
    *("Viscosity Reduction", "Catalytic Reformation", "Alkylation and Isomerization"),
    *("Hydrodesulphurization", "Coking", "Asphalt Production"),
]
MEASURES = [(process, unit) for process in PROCESSES for unit in ("Mb/d", "km³/d")]


def grades(folder):
    pages = f.latest(
        f.read_successful_fetches(folder, "listing_pages", kind="grades"),
        lambda r: r.site_id,
    )
    for site, fetch in pages.items():
        grid = f.page(fetch.body).table(0)
        if grid and "Acronym" in grid[0]:
            column = grid[0].index("Acronym")
            acronyms = dict.fromkeys(row[column] for row in grid[1:] if row[column])
            for position, acronym in enumerate([*acronyms, *CONDENSATES], start=1):
                yield site, position, acronym, (
                    "condensate" if acronym in CONDENSATES else "crude"
                )


def latest_assay_files(folder):
    return f.latest(
        f.read_successful_fetches(folder, "csv_files", kind="assay"),
        lambda r: (r.site_id, r.file_name),
    )


def assay_work_list(folder):
    files = latest_assay_files(folder)
    for site, position, acronym, kind in grades(folder):
        name = f"{acronym}.CSV"
        path = f"/{kind}s/index.php?acr={acronym}"
        yield site, position, acronym, name, path, (site, name) not in files


def crude_assays_combine(folder, files=None):
    files = files or latest_assay_files(folder)
    for site, _, acronym, kind in grades(folder):
        fetch = files.get((site, f"{acronym}.CSV"))
        records = f.parse_csv_records(fetch.body) if fetch else []
        if all(len(record) <= len(records[0]) for record in records):
            for row_no, record in enumerate(records[1:], start=1):
                fields = [
                    pair for pair in zip(records[0], record) if pair[1] is not None
                ]
                yield from ((site, kind, acronym, row_no, *pair) for pair in fields)


def assay_grade_profile(folder):
    rows = set(crude_assays_combine(folder))
    sample_dates = {
        row[:4]: f.day(row[5].strip(), "iso") for row in rows if row[4] == "Sample Date"
    }

    def get_measure_key(row):
        match = re.match(r"([^()]*)\(([^)]*)\)", row[4] or "")
        return match and (row[0], row[2], match[1].strip(), match[2].strip(), row[1])

    for key, fields in f.group_by(
        filter(get_measure_key, rows), get_measure_key
    ).items():
        readings = [
            (sample_dates.get(row[:4]), row[3], f.number(row[5])) for row in fields
        ]
        values = [value for _, _, value in readings if value is not None]
        latest_value = max(
            (entry for entry in readings if None not in entry), default=[None]
        )[-1]
        summary = (min(values), max(values), mean(values)) if values else (None,) * 3
        yield *key, len(values), len(fields) - len(values), *summary, latest_value


def refinery_capacity_load(folder):
    for fetch in f.current(folder, "refinery_books"):
        header, *rows = f.sheet(fetch.body, "Refineries") or [[]]
        if {
            *FACILITY_COLUMNS,
            *(f"{process} ({unit})" for process, unit in MEASURES),
        } <= set(header):
            for row in (row for row in rows if any(cell is not None for cell in row)):
                facility = [row[header.index(name)] for name in FACILITY_COLUMNS]
                facility[1:3] = map(f.number, facility[1:3])
                for process, unit in MEASURES:
                    capacity = f.number(row[header.index(f"{process} ({unit})")])
                    yield fetch.site_id, *facility, process, capacity, unit


def refinery_distillation_export(folder):
    filter_values = ("Canada", "Refinery", "Atmospheric Distillation")
    return [
        row
        for row in refinery_capacity_load(folder)
        if (row[1], row[7], row[8]) == filter_values
    ]


def refinery_capacity_rollup(folder):
    counts, sums = Counter(), Counter()
    for row in {row for row in refinery_capacity_load(folder) if row[9] is not None}:
        for area in (
            ("province", row[1], row[6]),
            ("country", row[1], None),
            ("all", None, None),
        ):
            counts[row[8], row[10], *area] += 1
            sums[row[8], row[10], *area] += row[9]
    for key, count in counts.items():
        grand_total = sums[*key[:2], "all", None, None]
        yield *key, count, sums[key], sums[key] / grand_total if grand_total else None


def find_nearest_targets(points, targets):
    """Yield each point with its nearest target's first two fields and haversine distance in km."""
    targets = sorted(targets)
    lats, lons = (np.radians([target[axis] for target in targets]) for axis in (-2, -1))
    for point in points:
        lat, lon = np.radians(point[-2:])
        haversine = (
            np.sin((lats - lat) / 2) ** 2
            + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
        )
        distances_km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
        yield point + (
            (*targets[distances_km.argmin()][:2], float(distances_km.min()))
            if targets
            else (None,) * 3
        )


def nearest_refinery(folder):
    def filter_valid_locations(rows):
        return {
            row
            for row in rows
            if None not in row and abs(row[2]) <= 90 and abs(row[3]) <= 180
        }

    places = filter_valid_locations(
        (p[0], p[1], p[6], p[7]) for p in place_names_load(folder)
    )
    rows = refinery_capacity_load(folder)
    refineries = [(r[0], r[4], r[2], r[3]) for r in rows if r[7] == "Refinery"]
    return find_nearest_targets(places, filter_valid_locations(refineries))


def provinces(folder):
    latest_fetches = f.latest(
        f.read_successful_fetches(folder, "api_responses", kind="provinces"),
        lambda r: r.site_id,
    )
    return {
        site: f.extract_json_array(fetch.body, "definitions")
        for site, fetch in latest_fetches.items()
    }


def field(element, *path):
    for name in path:
        element = element.get(name) if isinstance(element, dict) else None
    return element


def place_names_load(folder, fetches=None):
    definitions = provinces(folder)
    paths = "name status.code concise.code location province.code latitude longitude".split()
    for fetch in fetches or f.current(folder, "api_responses", kind="places"):
        province_rows = [
            [field(entry, name) for name in ("code", "term", "description")]
            for entry in definitions.get(fetch.site_id) or []
        ]
        for item in f.extract_json_array(fetch.body, "items") or []:
            place = [field(item, *path.split(".")) for path in paths]
            priority = {"MUN1": 1, "CITY": 2, "UTM": 3, "LTM": 4, "TOWN": 5}.get(
                place[2], 6
            )
            for province in [
                entry for entry in province_rows if entry[0] == place[4]
            ] or [[None] * 3]:
                yield fetch.site_id, *place, *province, priority


def place_request_list(folder):
    fetches = f.read_successful_fetches(folder, "api_responses", kind="places")
    fetched_keys = {(r.site_id, r.url.partition("?")[2]) for r in fetches}
    searches = [
        f"q={name}" for name in "quenmarth dorvelay tarnwick ulsmere vrelton".split()
    ]
    for site, definitions in provinces(folder).items():
        if definitions is not None:
            requests = dict.fromkeys(
                f"province={code}&num=1000{'' if code == '12' else '&concise=' + kind}&theme=985"
                for entry in definitions
                if (code := field(entry, "code")) is not None
                for kind in ("CITY", "TOWN", "UTM", "LTM", "MUN1")
            )
            for position, request in enumerate([*requests, *searches], start=1):
                yield site, position, request, (site, request) in fetched_keys


def place_page_cap_check(folder):
    for r in f.read_successful_fetches(folder, "api_responses", kind="places"):
        items = f.extract_json_array(r.body, "items")
        page_stats = (None, None) if items is None else (len(items), len(items) >= 1000)
        yield r.fetch_id, r.site_id, r.url, *page_stats


def index_members_scan(folder):
    for fetch in f.current(folder, "csv_files", kind="members"):
        header, *records = f.parse_csv_records(fetch.body)[3:] or [[]]
        for row_no, record in enumerate(records, start=1):
            if {"Symbol", "Constituent Name"} <= set(header) and len(record) <= len(
                header
            ):
                fields = record + [None] * len(header)
                symbol, company = (
                    fields[header.index(h)] for h in ("Symbol", "Constituent Name")
                )
                ticker = symbol and symbol + ".TO"
                yield fetch.fetch_id, row_no, fetch.site_id, symbol, company, ticker


def latest_quotes(folder):
    def sort_key(q):
        values = (
            q.close_price,
            q.adj_close,
            q.open_price,
            q.high_price,
            q.low_price,
            q.volume,
        )
        return q.received_at, *[(value is not None, value or 0) for value in values]

    quotes = sorted(f.table(folder, "equity_quotes"), key=sort_key)
    return {(q.site_id, q.ticker, q.quote_date): q for q in quotes}.values()


def quotes_in_range(folder):
    quotes_by_ticker = {}
    for q in latest_quotes(folder):
        if date(2015, 1, 1) <= q.quote_date <= f.TODAY:
            values = (
                q.open_price,
                q.high_price,
                q.low_price,
                q.close_price,
                q.adj_close,
                q.volume,
            )
            quotes_by_ticker.setdefault((q.site_id, q.ticker), {})[
                q.quote_date
            ] = values
    return quotes_by_ticker


def equity_panel(folder):
    quotes = quotes_in_range(folder)
    for ticker_key, rows in f.group_by(
        index_members_scan(folder), lambda row: (row[2], row[5])
    ).items():
        company = min(filter(None, (row[4] for row in rows)), default=None)
        for day in f.days(date(2015, 1, 1), f.TODAY) if ticker_key in quotes else []:
            yield ticker_key[0], rows[0][3], company, day, *quotes[ticker_key].get(
                day, (None,) * 6
            )


def equity_fetch_report(folder):
    quotes = quotes_in_range(folder)
    file_names = {
        fetch.fetch_id: fetch.file_name for fetch in f.table(folder, "csv_files")
    }
    for key, rows in f.group_by(
        index_members_scan(folder), lambda row: (row[0], row[2])
    ).items():
        matched = sorted(row[3] for row in rows if (row[2], row[5]) in quotes)
        unmatched = sorted(row[3] for row in rows if row[3] and row[3] not in matched)
        yield *key, file_names[key[0]], len(rows), len(matched), len(matched) / len(
            rows
        ), matched, unmatched


def game_records(folder):
    field_names = (
        "gameId team opponent venue goalsFor goalsAgainst shotsFor wins points".split()
    )
    for fetch in f.sort_fetches(f.current(folder, "api_responses", kind="games")):
        elements = f.extract_json_array(fetch.body, "data") or []
        games = [game for game in elements if field(game, "gameDate") is not None]
        times = [f.parse_time(game["gameDate"]) for game in games]
        for game, time in zip(games, times) if all(times) else []:
            in_season = date(2018, 10, 4) <= time.date() <= date(2019, 5, 16)
            if in_season and game.get("gameTypeId") == 2:
                yield fetch.site_id, time, *map(game.get, field_names)


def deduplicated_games(folder):
    valid_rows = [row for row in game_records(folder) if None not in row[2:4]]
    return {(row[0], row[2], row[3]): row for row in valid_rows}.values()


def team_standings(folder):
    teams = [
        (*key, len(rows), *(sum(row[i] or 0 for row in rows) for i in (9, 10, 6, 7)))
        for key, rows in f.group_by(
            deduplicated_games(folder), lambda row: (row[0], row[3])
        ).items()
    ]
    for team in teams:
        yield *team, 1 + sum(
            t[0] == team[0] and (t[4], t[3]) > (team[4], team[3]) for t in teams
        )


def team_ratings(folder):
    valid_games = [
        row
        for row in deduplicated_games(folder)
        if None not in (row[4], row[6], row[7])
    ]
    games_by_team = f.group_by(valid_games, lambda row: (row[0], row[3]))
    ratings = dict.fromkeys(games_by_team, 100.0)
    max_delta = 1.0
    while max_delta > 1e-12:
        max_delta = 0.0
        for team, rows in games_by_team.items():
            total = 100 + sum(
                ratings.get((r[0], r[4]), 100.0) + r[6] - r[7] for r in rows
            )
            max_delta = max(max_delta, abs(total / (len(rows) + 1) - ratings[team]))
            ratings[team] = total / (len(rows) + 1)
    return [(*team, len(rows), ratings[team]) for team, rows in games_by_team.items()]
