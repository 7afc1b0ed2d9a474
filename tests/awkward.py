"""Edge-case test dataset. All documents, valid or malformed, are synthetic."""

import json
import math
from datetime import date, datetime, timedelta

from tests.brute_force.records import FACILITY_COLUMNS, MEASURES
from tests.builders import make_dropdown, html, make_links, pdf, workbook

MARCH = datetime(2019, 3, 1)
MAY = datetime(2019, 5, 1)
JUNE = datetime(2019, 6, 1)
# This time falls in the North American DST gap, so it exposes any time zone conversion.
DST_GAP_TIMESTAMP = datetime(2019, 3, 10, 2, 30, 0, 123456)
SIGN_IN_PAGE = "<p>Please sign in.</p>"
NAVIGATION_TABLE = [["Home", "Contact"]]
EDGE_CASE_TEXTS = [
    "",
    " A ",
    "a,b",
    'say "b"',
    "two\r\nlines",
    "\\N",
    "Québec",
    "#1",
    "a\\",
    None,
]


def make_failed_fetches(body, **columns):
    """Return one fetch per failure mode: no response, HTTP error, null body and empty body."""
    return [
        {**columns, "http_status": None, "body": None},
        {**columns, "http_status": 503, "body": body},
        {**columns, "body": None},
        {**columns, "body": body[:0]},
    ]


def fuel_reports():
    def report(year, report_type, frequency, body, **columns):
        body = body.encode() if isinstance(body, str) else body
        tags = {
            "report_year": year,
            "product": "Diesel",
            "report": report_type,
            "frequency": frequency,
        }
        return {"site_id": 9, **tags, "body": body, **columns}

    title = [["Prices"], []]
    city_rows = [
        ["City", "1/5", "02/30", "Average", "3/1", None, "13/1"],
        ["A", "1,098.5", "n/a", "99", None, "7", " +.5 "],
        [None, None, None, "1"],
        ["City", None, None, None, "3/1"],
        [None, "1e2"],
        ["A", "1,098.5"],
        ["S-Simple V-Volume Weighted", "1", "1", "1", "1"],
    ]
    date_rows = [
        ["Date", "A", None, "Average"],
        ["1/2/2014", "1", "2", "3"],
        ["2014-02-30", "junk"],
        [None, "4"],
        ["2014-1-3", "1e999", "NaN"],
    ]
    typed_rows = [
        ["Date", "A"],
        [date(2019, 1, 2), 98.4],
        ["2019-01-03", "98.50"],
        ["1/4/2019", 0],
    ]
    layouts = [
        (report_type, freq)
        for report_type in ("Retail", "Wholesale")
        for freq in ("Weekly", "Monthly")
    ]
    stored_site = {"site_id": 1, "url": "u"}
    return [
        *(report(2014, *layout, html(title + city_rows)) for layout in layouts),
        *(
            report(2016, *layout, workbook(Notes=title, Prices=city_rows))
            for layout in layouts
        ),
        report(2014, "Wholesale", "Daily", html(title + date_rows)),
        report(2014, "Retail", "Weekly", html(title)),
        report(2014, "Retail", "Weekly", "<table></table>"),
        report(
            2014,
            "Retail",
            "Weekly",
            html(title + city_rows).encode().replace(b">A<", b">\xe9<"),
        ),
        report(2014, "Retail", "Weekly", SIGN_IN_PAGE),
        report(2015, "Retail", "Weekly", workbook(Prices=city_rows)),
        report(2017, "Retail", "Weekly", workbook(prices=title + city_rows)),
        report(2017, "Retail", "Weekly", workbook(Prices=[])),
        report(2018, "Retail", "Weekly", workbook(Prices=title + city_rows), url="cut"),
        report(
            2018,
            "Retail",
            "Weekly",
            workbook(Prices=title + city_rows)[:300],
            url="cut",
        ),
        report(
            2019,
            "Wholesale",
            "Daily",
            workbook(Prices=title + typed_rows),
            **stored_site,
        ),
        report(
            2019,
            "Wholesale",
            "Daily",
            workbook(Prices=title + typed_rows * 2),
            **stored_site,
        ),
        report(
            2018, "Wholesale", "Daily", workbook(Prices=title + typed_rows), site_id=1
        ),
        *make_failed_fetches(
            **report(2014, "Retail", "Weekly", html(title + city_rows))
        ),
    ]


def price(region, day, value, report="Wholesale", frequency="Daily", site_id=1):
    tags = {
        "report_year": 2019,
        "product": "Diesel",
        "report": report,
        "frequency": frequency,
    }
    row = {"site_id": site_id, "region": region, "price_date": day, "price": value}
    return {**row, **tags, "url": "u"}


def fuel_history():
    weeks = [date(2019, 1, 1) + timedelta(weeks=n) for n in range(12)]
    values = (
        98.4,
        math.nan,
        -0.0,
        99.0,
        1000.0,
        math.inf,
        97.0,
        96.5,
        -5.0,
        96.5,
        96.5,
    )
    return [
        *(price("A", date(2019, 1, 2 + n), value) for n, value in enumerate(values)),
        *(price(region, date(2019, 1, 2), 0.1 + 0.2) for region in EDGE_CASE_TEXTS * 2),
        *(
            price("A", day, 95.0)
            for day in (date(1969, 12, 26), date(2019, 2, 3), None)
        ),
        price("A", date(2019, 1, 2), 98.0),
        *(
            price("A", date(2019, m, d), 90.0, frequency="Monthly")
            for m in (1, 5)
            for d in (1, 9)
        ),
        *(
            price("Z", date(2019, 1, 1), 0.0, frequency=freq)
            for freq in ("Daily", "Monthly")
        ),
        *(
            price("A", day, 90.0 + n % 5, frequency="Weekly")
            for n, day in enumerate(weeks)
        ),
        *(price("B", day, 90.1, frequency="Weekly", site_id=2) for day in weeks),
        *(
            price(
                region,
                day,
                1e3 if n == 9 else 99.0 + n % 4,
                "Retail excl tax",
                "Weekly",
                site,
            )
            for n, day in enumerate(weeks)
            for region, site in (("A", 1), ("B", 2))
        ),
    ]


def fuel_batches():
    def batch_row(batch_id, scraped_at, region, date_text, price_text, site_id=1):
        raw_fields = {"date_text": date_text, "price_text": price_text}
        row = price(region, None, None, site_id=site_id)
        return {**row, **raw_fields, "batch_id": batch_id, "scraped_at": scraped_at}

    dates = [
        "\xa01/2/2019\t",
        "2019-01-03",
        "01/04/2019",
        "2/30/2019",
        "1/2/19",
        " ",
        "",
        None,
    ]
    prices = ["\xa098.40\n", "junk", "0", "1,000", "1e999", "+.5", "1d", None]
    observations = [
        (MARCH, "1"),
        (DST_GAP_TIMESTAMP, "1"),
        (MAY, "2"),
        (MAY, "x"),
        (JUNE, "1"),
    ]
    return [
        *(batch_row(1, MARCH, "A", day, value) for day in dates for value in prices),
        *(
            batch_row(2, MAY, region, "1/2/2019", "0.3")
            for region in EDGE_CASE_TEXTS * 2
        ),
        *(batch_row(3, MARCH, region, "1/2/2019", "0.3") for region in EDGE_CASE_TEXTS),
        *(
            batch_row(9 - n, ts, "A", "1/5/2019", value)
            for n, (ts, value) in enumerate(observations)
        ),
        batch_row(3, JUNE, "A", "1/2/2019", None, site_id=7),
    ]


def futures_pages():
    def page(
        label,
        *rows,
        fetched_at=MARCH,
        header=("Month", "Settle", "Open", "Open"),
        **columns,
    ):
        dropdowns = make_dropdown("other", "x") + make_dropdown(
            "tradeDate", label, "", "a) (b", label
        )
        body = dropdowns + html(
            NAVIGATION_TABLE, NAVIGATION_TABLE, [list(header), ["(lots)"], *rows]
        )
        return {
            "contract": "CL",
            "trade_label": label,
            "fetched_at": fetched_at,
            "body": body,
            **columns,
        }

    final = "Friday, 08 Mar 2019 (Final)"
    preliminary = "Friday, 8 Mar 2019 (Preliminary)"
    rows = [
        ["JLY 19", "1,050.5", "UNCH"],
        ["JLY 19", "51"],
        ["DEC 99", "-.5"],
        [None, "1"],
        [],
    ]
    return [
        page(final, *rows, ["Total", "9"], ["Jan 20", "3"], ["JAN 2020", "3"]),
        page(final, *rows, fetched_at=MAY),
        page(preliminary, ["JLY 19", "60"], ["AUG 19", "61"], fetched_at=JUNE),
        page("Monday, 11 Mar 2019", ["JLY 19", "60"]),
        page("Monday, 11 Mar 2019 (Final", ["JLY 19", "62"]),
        page("Monday, 31 Feb 2019 (Final)", ["JLY 19", "60"]),
        page("Tuesday, 12 MAR 2019 (Final)", ["5"], header=["Settle"]),
        page(final, body=SIGN_IN_PAGE),
        *make_failed_fetches(**page(final, *rows)),
    ]


def bulletin_pages():
    rows = [
        ["Close Last Trade Day", None, None, "Implied Values"],
        ["Benchmark Crude *", "$1,060.5*", "US$/bbl", "-$ 2"],
        ["Benchmark Crude", "-$3"],
        ["*"],
        [None, None, None, None, "fifth"],
        [None, None],
        ["$Expressed as a basis to WTI"],
        ["Any Today @ 10:00 AM MST"],
    ]

    def page(path, published_at=None, fetched_at=MARCH, **columns):
        time_tag = f"<time datetime={published_at}>" if published_at else "<time>"
        body = time_tag + "<time datetime=2019-01-30>" + html(rows)
        url = f"https://b.example/report/{path}/"
        return {"url": url, "fetched_at": fetched_at, "body": body, **columns}

    return [
        page("2019/1/2", "2019-01-03T07:00"),
        page("2019/1/2", "2019-01-02", MAY),
        page("2019/1/3", "2019-01-03", MAY),
        page("2019/1/4"),
        page("2019/1/7", "2019-02-30"),
        page("2019/1/8", body=SIGN_IN_PAGE),
        page("2019/1/8", "2019-01-08", MAY),
        page("2019/1/9/report/2019/1/10", "2019-01-09"),
        page("2019/4/1", "2019-04-01"),
        page("2019/4/2", "2019-04-02", datetime(2019, 6, 15)),
        *(
            page(day, "2019-01-20")
            for day in ("2019/01/11", "2019/1/5", "2019/2/18", "2019/2/30")
        ),
        page("latest", site_id=2),
        *make_failed_fetches(**page("2019/6/14"))[:3],
    ]


def export_pages():
    def page(report, period, *rows, fetched_at=MARCH, **columns):
        labels = "Apr-2019", "Apr-2019", "APR-2018", "Dec-1989", "Jan-2019", ""
        dropdown = make_dropdown("ddlFrom", *labels)
        body = dropdown + html(
            NAVIGATION_TABLE, [["Units: m³", "East", "Total", None], *rows]
        )
        form = {
            "report": report,
            "product": "Butane",
            "from_value": period,
            "to_value": period,
        }
        return {**form, "fetched_at": fetched_at, "body": body, **columns}

    modes = [
        ["Rail", "1,000.2", "9", "9"],
        ["Rail", "Confidential"],
        [None, "5"],
        ["Total", "7"],
    ]
    months = [
        ["Jan-2019", "1,000.7", "1", "2"],
        ["Feb-2019", "0"],
        ["Total", "1"],
        [None, "1"],
    ]
    return [
        page("transport", "01/01/2019 12:00:00 AM", *modes),
        page("transport", "01/02/2019", body=SIGN_IN_PAGE),
        page("transport", "01/02/2019", *modes, fetched_at=MAY),
        page("transport", "01/12/2018", *modes, fetched_at=MAY, product="Propane"),
        *(
            page("transport", day, *modes, fetched_at=MAY, site_id=2)
            for day in ("01/12/1989", "1/1/2019")
        ),
        page(
            "volume",
            "",
            *months,
            ["Mar-2018", "0"],
            ["Mar-2017", "4"],
            ["Mar-2017", "4"],
        ),
        page("price", "", ["Jan-2019", "20"], ["Jan-2019", "30"], ["Mar-2018", "1"]),
        page("padd", "", *months),
        page("padd", "", *months, ["Sept-2018"], fetched_at=MAY),
        page("volume", "", body=SIGN_IN_PAGE, site_id=2),
        *make_failed_fetches(**page("volume", "", *months, site_id=3)),
    ]


def csv_files():
    def csv_file(name, body, kind="assay", **columns):
        return {"kind": kind, "file_name": name, "body": body, **columns}

    header = "\N{BOM}Sample Date,Density (kg/m³),Sulphur ( wt% ),a)b(c,site_id,,a.b`c,batch\r\n"
    records = ' 2019-01-02 ,900,2,"x, ""y""\nz", 1,u\r\n\r\n2019-01-02,910,ND\n2019-02-30,920\n""\n'
    members_header = 'Index\n\n"As of,\ntoday"\nNote\nConstituent Name,Symbol,Symbol\n'
    return [
        csv_file("AAA.CSV", "old\n1\n"),
        csv_file("AAA.CSV", header + records),
        csv_file("CHN.CSV", "Batch,Sulphur (wt%),Density (kg/m³),Batch\nb,0.1,700,c"),
        csv_file("BBB.CSV", "Batch,x\n1,2,\n"),
        csv_file("DDD.CSV", "Batch,Salt (ptb),Salt (ptb)\n1,<0.1,<0.1\n"),
        csv_file("CRW.CSV", "\n\n"),
        csv_file("CFT.CSV", "only,a,header"),
        csv_file(
            "m.csv",
            members_header + "Z,AA\nAlpha,AA\n,NA\nLong,L,1,2\nShort\nPad, BB\nB,BB",
            "members",
        ),
        csv_file("n.csv", "a\nb\nc\nSymbol\nAA", "members"),
        csv_file("o.csv", "a\nb", "members"),
        csv_file("CFT.CSV", "a,later,header"),
        *make_failed_fetches(**csv_file("SLD.CSV", "a\n1")),
    ]


def refinery_books():
    header = [
        "Notes",
        *(f"{process} ({unit})" for process, unit in MEASURES),
        *FACILITY_COLUMNS,
    ]

    def facility(
        country, latitude, longitude, name, facility_type="Refinery", province="Québec"
    ):
        capacities = [1.5, " 2 ", "1,000", None, 0, *[None] * 13]
        return [
            None,
            *capacities,
            country,
            latitude,
            longitude,
            name,
            'A, "B"',
            province,
            facility_type,
        ]

    facilities = [
        *[facility("Canada", 50, "179.9", "East")] * 2,
        facility("Canada", 50, 179.9, "Beside East", province=None),
        facility("canada", 89.9, 0, "North"),
        facility(None, 91, 0, "Nowhere"),
        facility("Canada", "n/a", None, None),
        facility("Canada", 0, 0, "Upgrader", facility_type="refinery"),
        [],
        ["only a note"],
    ]
    return [
        {"body": workbook(Refineries=[header, *facilities])},
        {"body": workbook(Refineries=[header, facilities[0]]), "site_id": 2},
        {"body": workbook(Refineries=[header[:-1], *facilities])},
        {"body": workbook(Other=[header, *facilities])},
        {"body": SIGN_IN_PAGE.encode()},
        *make_failed_fetches(workbook(Refineries=[header, *facilities])),
    ]


def api_responses():
    def response(kind, body, **columns):
        text = body if isinstance(body, str) else json.dumps(body)
        return {"kind": kind, "body": text, **columns}

    def place(name, latitude, longitude, place_type="CITY", province="10"):
        codes = {
            "concise": {"code": place_type},
            "province": {"code": province},
            "extra": [1],
        }
        return {"name": name, "latitude": latitude, "longitude": longitude, **codes}

    def game(game_id, day, team, opponent, goals, wins=0, points=0, game_type=2):
        matchup = {
            "team": team,
            "opponent": opponent,
            "goalsFor": goals,
            "goalsAgainst": 2,
        }
        result = {"wins": wins, "points": points}
        return {
            "gameId": game_id,
            "gameDate": day,
            "gameTypeId": game_type,
            **matchup,
            **result,
        }

    codes = [
        {"code": code, "term": f"T{n}"}
        for n, code in enumerate(["10", "12", None, "10"])
    ]
    places = [
        place("\xa0a ", 50.0, -179.9),
        place("A", 90.0, 180.0, "MUN1", "12"),
        place("QUÉBEC", -90.0, -180.0, "city", None),
        place("Off", 0.0, 181.0, None, "99"),
        {},
        None,
    ]
    games = [
        game(1, "2018-10-04", "A", "B", 3, 1, 2),
        game(1, "2018-10-04", "A", "B", 5, 1, 2),
        game(2, "2019-05-16T23:59:59Z", "B", "Gone", 1, 1, 2),
        game(3, "2019-03-10T02:30:00Z", "C", "C", 4, 0, 2),
        game(4, "2019-01-01", "D", None, None, None, None),
        game(None, "2019-01-01", "A", "B", 1),
        *(
            game(5, day, "A", "B", 1)
            for day in ("2018-10-03T23:59:59Z", "2019-05-17", None)
        ),
        game(6, "2019-01-01", "A", "B", 1, game_type=3),
        None,
    ]
    invalid_bodies = [
        '{"items": [{}',
        '{"items": []} x',
        '[{"items": []}]',
        "{'items': []}",
        "null",
    ]
    bodies_without_array = [
        '{"items": {}}',
        '{"items": null}',
        '{"items": ""}',
        '{"Items": []}',
        "7",
    ]
    invalid_dates = [
        "2019-02-30",
        "2019-01-01 10:00:00",
        "2019-01-01T25:00:00Z",
        "",
        20190101,
    ]
    return [
        response("provinces", {"definitions": codes}),
        response("provinces", {"definitions": []}, site_id=2),
        response("provinces", "{", site_id=3),
        response(
            "places", {"items": places}, url="places?province=12&num=1000&theme=985"
        ),
        response("places", {"items": [place("B", 1.0, 1.0, "TOWN")] * 1000}, site_id=2),
        response("places", {"items": [place("B", 2.0, 2.0, "MUN1")]}, site_id=3),
        response("places", ' {"items": []}\n'),
        *(response("places", body) for body in invalid_bodies + bodies_without_array),
        response("games", {"data": games}),
        *(
            response("games", {"data": [*games, game(7, day, "E", "A", 1)]})
            for day in invalid_dates
        ),
        *make_failed_fetches(**response("games", {"data": games})),
    ]


def listing_pages():
    def page(kind, path, body, **columns):
        return {
            "kind": kind,
            "url": f"https://l.example{path}",
            "body": body,
            **columns,
        }

    file_links = (
        "<!-- <a href=hidden.csv> --><script>'<a href=s.csv>'</script>"
        "<A HREF='a&amp;b.csv'>x</A><a href=a_v2.csv>x<a href=a.CSV>x<a>csv</a>"
        '<a href="n.txt" title="a > b">&#99;sv <b>files</b>&nbsp;</a><abbr title="<a href=t.csv>">'
        '<a data-href="d" href=" p.csv" href="q">&lt;b&gt; &amp;amp; &unknown; &#x1F600;<a href="">'
    )
    letter_paths = [f"/x/{n}_LetterofComment.pdf" for n in (1, 1, 2, 3, 4)]
    grades = [
        ["Name", "Acronym"],
        *([None, acronym] for acronym in ("BBB", None, "AAA", "BBB", "CHN", "DDD")),
    ]
    return [
        page(
            "directory",
            "/public",
            make_links("/public/a/", "/public/", "/other/", "/public/f.csv"),
        ),
        page("directory", "/public/a/", make_links("/public/old/")),
        page(
            "directory",
            "/public/a",
            make_links("/public/b/", "/public/a/", "/public/c/") + file_links,
        ),
        page("directory", "/public/b/", make_links("/public/c/", "/public/a/")),
        page(
            "directory",
            "/public/Load 1%/",
            make_links(*(f"{n}.csv" for n in (1, *range(9)))),
        ),
        page("directory", "/public/lost/", make_links("/public/x/"), site_id=2),
        page(
            "proceeding",
            "/p?id=1",
            make_links(*letter_paths, "https://a.example/2_LetterofComment.pdf"),
        ),
        page(
            "proceeding",
            "/p?id=2",
            make_links("/LetterofComment/", "/letterofcomment.pdf"),
        ),
        page("grades", "/grades", html(grades, [["Acronym"], ["ZZZ"]])),
        page("grades", "/grades", html([["Name"], ["x"]]), site_id=2),
        page("grades", "/grades", html([["Acronym"]]), site_id=3),
        page("grades", "/grades", SIGN_IN_PAGE, site_id=4),
        *make_failed_fetches(**page("directory", "/public/c/", file_links))[:3],
    ]


def report_files():
    def report_file(number, body, **columns):
        return {
            "url": f"https://l.example/public/Load 1%/{number}.csv",
            "body": body,
            **columns,
        }

    first_csv = "\\note,a,b,c,d\n\\more\nDate,Hour,Load\n2019-01-01,23,5\n 2019-01-01 ,24.0,-7\n\\x,1,1"
    second_csv = (
        'Load,Hour,,Date,Load,url,Date\n1,1,2,2019-01-02,3,"two\n""lines""",x\n9,24,,2019-01-01\n'
        "3,2,,2019-01-02\n4,25,,2019-01-02\n4,1.5,,2019-02-30\nn/a,4,,2019-01-02\n8,1,,2019-01-04"
    )
    return [
        report_file(0, first_csv),
        report_file(1, second_csv),
        report_file(2, "Date,Hour,Load\n2019-01-05,1,1,extra"),
        report_file(3, "Day,Hour,Load\n2019-01-05,1,1"),
        report_file(4, "\\only a preamble"),
        report_file(5, "Date,Hour,Unused"),
        report_file(6, first_csv),
        report_file(6, "busy", http_status=503),
        report_file(99, first_csv),
        {
            "url": "https://l.example/public/a/a&b.csv",
            "body": "Hour,Date,Price\n1,2019-01-01,2",
        },
    ]


def filings():
    def letter(name, text, **columns):
        body = text if isinstance(text, bytes) else text.encode()
        return {
            "kind": "letter",
            "url": f"https://l.example/x/{name}",
            "body": body,
            **columns,
        }

    def quarterly_report(name, body, **columns):
        url = f"https://q.example/{name}.pdf"
        return {"kind": "quarterly", "url": url, "body": body, **columns}

    comment_text = (
        "THE Car's cars' 'tis ''s x's's 2019 ١٢ a1 É_é it’s ΟΔΟΣ é "
        + "fuel tax, " * 40
    )
    file_names = [
        "",
        ".",
        "..",
        "_a",
        ".a",
        "a b+c%20:*?=",
        "a.gz",
        "é" * 300,
        "A",
        "a",
    ]
    return [
        letter(
            "1_LetterofComment.pdf",
            f"Form\r\n \xa0Comment: \r\n{comment_text}\r\nmore\r\n\t\r\nEnd",
        ),
        letter(
            "2_LetterofComment.pdf", "Comment:\na\nComment:\x0cb\n\nz", fetched_at=MAY
        ),
        letter(
            "3_LetterofComment.pdf",
            b"Comment:\n\nComment:\n\xe9t\xc3\n\nx",
            fetched_at=MAY,
        ),
        letter("4_LetterofComment.pdf", "Comment:\nnever closed\n\n", fetched_at=MAY),
        letter("4_LetterofComment.pdf", "", fetched_at=JUNE, http_status=404),
        *(letter(name, "comment:\nx\n\nComment: x\n\ny") for name in file_names),
        letter("empty", ""),
        quarterly_report("2019_MDA_q2", pdf(b"BT (Old) Tj ET")),
        quarterly_report("2019_MDA_q2", pdf(b"BT (New) Tj ET"), fetched_at=MAY),
        quarterly_report("2019_MDA_q2", b"gone", fetched_at=JUNE, http_status=404),
        quarterly_report("2010_MDA_q1", b"gone", http_status=404),
        quarterly_report("2009_MDA_q4", SIGN_IN_PAGE.encode(), site_id=2),
    ]


def equity_quotes():
    def quote(ticker, day, adj_close, received_at=DST_GAP_TIMESTAMP, **columns):
        prices = {
            "open_price": 1.0,
            "high_price": 3.0,
            "close_price": 2.0,
            "adj_close": adj_close,
        }
        quote_key = {"site_id": 1, "ticker": ticker, "quote_date": day}
        return {
            **quote_key,
            **prices,
            "volume": 10,
            "received_at": received_at,
            **columns,
        }

    days = [date(2019, 1, 1) + timedelta(n) for n in range(45) if n != 20]
    sine_prices = [10 + math.sin(n) for n in range(45)]
    return [
        *(quote("AA.TO", day, value) for day, value in zip(days, sine_prices)),
        *(quote("CC.TO", day, value**2) for day, value in zip(days, sine_prices)),
        *(
            quote("DD.TO", day, 30 - value)
            for day, value in zip(days[:31], sine_prices)
        ),
        *(quote("EE.TO", day, value) for day, value in zip(days[:30], sine_prices)),
        *(quote("FLAT", day, 5.0, volume=None) for day in days),
        quote("FLAT", date(2019, 6, 1), 50.0),
        quote("AA.TO", days[0], 9.0, MAY, open_price=None),
        quote("AA.TO", days[3], math.nan, MAY, close_price=None),
        quote("AA.TO", days[5], 0.0, MAY, high_price=math.inf),
        quote("AA.TO", days[7], 99.0, close_price=math.nan),
        quote("BB.TO", date(2014, 12, 31), 1.0),
        quote("BB.TO", date(2014, 12, 31), 1.0, JUNE, close_price=None),
        quote("NA.TO", date(2019, 6, 15), None, datetime(2019, 6, 15)),
    ]


def tables():
    builders = [
        *(
            fuel_reports,
            fuel_history,
            fuel_batches,
            futures_pages,
            bulletin_pages,
            export_pages,
        ),
        *(
            csv_files,
            refinery_books,
            api_responses,
            listing_pages,
            filings,
            equity_quotes,
        ),
        report_files,
    ]
    documents = zip(
        ["fr", "fr", None, "en", "en"],
        ["Été été l'été", "ÉTÉ 7", "the été's", None, ""],
    )
    return {
        **{builder.__name__: builder() for builder in builders},
        "documents": [
            {"doc_id": n, "lang": lang, "text": text}
            for n, (lang, text) in enumerate(documents)
        ],
        "pages": [
            {"page_id": 1, "html": None},
            {"page_id": 2, "html": "<a href=/a/>b &amp"},
        ],
    }
