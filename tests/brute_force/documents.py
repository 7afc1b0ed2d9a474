"""Reference implementations of the jobs that process links, letters and raw payloads."""

import math
from collections import Counter
from datetime import date
from hashlib import sha256
from itertools import groupby, pairwise

from tests.brute_force import formats as f

STOP_WORDS = set(
    "a an and are as at be for i in is it of on that the this to we with".split()
)


def page_anchors(folder):
    pages = [
        ("listing_pages", r.fetch_id, r.body)
        for r in f.read_successful_fetches(folder, "listing_pages")
    ]
    pages += [("pages", r.page_id, r.html or "") for r in f.table(folder, "pages")]
    for source, page_id, html in pages:
        for index, anchor in enumerate(f.page(html).anchors):
            href = anchor.attrs.get("href")
            yield source, page_id, index, href, f.normalize_whitespace(
                anchor.pieces
            ), href and f.file_name(href)


def report_links(folder):
    for fetch in f.current(folder, "listing_pages", kind="directory"):
        base_url = f"{f.origin(fetch.url)}/public/{f.file_name(fetch.url.rstrip('/'))}/"
        for index, anchor in enumerate(f.page(fetch.body).anchors):
            search_text = "\n".join(
                filter(
                    None,
                    [*anchor.attrs.values(), f.normalize_whitespace(anchor.pieces)],
                )
            )
            if (
                "href" in anchor.attrs
                and "csv" in search_text
                and "_v" not in search_text
            ):
                yield fetch.site_id, fetch.url, index, base_url + anchor.attrs["href"]


def extract_hrefs(fetch):
    return [anchor.attrs.get("href") or "" for anchor in f.page(fetch.body).anchors]


def listing_crawl(folder):
    def directory_key(fetch):
        path = fetch.url.removeprefix(f.origin(fetch.url))
        return fetch.site_id, path if path.endswith("/") else path + "/"

    listings = f.latest(
        f.read_successful_fetches(folder, "listing_pages", kind="directory"),
        directory_key,
    )
    depths = {(site, "/public/"): 0 for site, _ in listings}
    for site, path in (queue := list(depths)):
        for href in (
            extract_hrefs(listings[site, path]) if (site, path) in listings else []
        ):
            if (
                href.startswith("/public/")
                and href.endswith("/")
                and (site, href) not in depths
            ):
                depths[site, href] = depths[site, path] + 1
                queue.append((site, href))
    return [(*key, depth, key in listings) for key, depth in depths.items()]


def latest_by_file_name(fetches):
    return f.latest(fetches, lambda fetch: (fetch.site_id, f.file_name(fetch.url)))


def letter_download(folder):
    links = [
        (fetch.site_id, f.origin(fetch.url) + href if href.startswith("/") else href)
        for fetch in f.current(folder, "listing_pages", kind="proceeding")
        for href in extract_hrefs(fetch)
        if "LetterofComment" in href
    ]
    archive = latest_by_file_name(
        f.read_successful_fetches(folder, "filings", kind="letter", before=f.LAST_RUN)
    )
    responses = f.latest(f.table(folder, "filings"))
    for key, file_links in f.group_by(
        links, lambda link: (link[0], f.file_name(link[1]))
    ).items():
        response = responses.get(min(file_links))
        state = ("failed", None)
        if key in archive:
            state = "present", len(archive[key].body)
        elif response and f.is_good(response):
            state = "downloaded", len(response.body)
        yield *key, min(file_links)[1], len(file_links), *state


def fingerprint(fetch):
    return len(fetch.body), sha256(fetch.body).hexdigest()


def quarterly_archive(folder):
    attempted = latest_by_file_name(
        r for r in f.table(folder, "filings") if r.kind == "quarterly"
    )
    successful = latest_by_file_name(
        f.read_successful_fetches(folder, "filings", kind="quarterly")
    )
    quarters = [
        (year, quarter) for year in range(2010, 2020) for quarter in (1, 2, 3, 4)
    ][:-2]
    for site in {site for site, _ in attempted}:
        for year, quarter in quarters:
            name = f"{year}_MDA_q{quarter}.pdf"
            state = (
                "failed" if (site, name) in attempted else "missing",
                None,
                None,
                None,
            )
            if fetch := successful.get((site, name)):
                state = "archived", fetch.url, *fingerprint(fetch)
            yield site, year, quarter, name, *state


def quarterly_work_list(folder):
    fetches = [
        fetch for fetch in f.table(folder, "filings") if fetch.kind == "quarterly"
    ]
    latest_by_site = f.latest(fetches, lambda fetch: fetch.site_id)
    for site, year, quarter, name, outcome, *_ in quarterly_archive(folder):
        if outcome != "archived":
            url = f"{f.origin(latest_by_site[site].url)}/quarterly-result/{year}/{name}"
            yield site, year, quarter, name, url, "quarterly"


def letter_files(folder):
    for key, fetch in latest_by_file_name(
        f.read_successful_fetches(folder, "filings", kind="letter")
    ).items():
        if key[1]:
            yield *key, len(fetch.body), fetch.body.decode(errors="replace")


def sections(text):
    lines = [line.strip() for line in text.strip().splitlines()]
    starts = [
        i + 1 for i, line in enumerate(lines) if line == "Comment:" and "" in lines[i:]
    ]
    return [" ".join(lines[start : lines.index("", start)]) for start in starts]


def letters(folder):
    fetches = f.current(folder, "filings", kind="letter")
    return [(fetch, sections(fetch.body.decode(errors="replace"))) for fetch in fetches]


def comment_sections(folder):
    for fetch, texts in letters(folder):
        yield from (
            (fetch.fetch_id, n, fetch.site_id, text) for n, text in enumerate(texts, 1)
        )


def comment_text_by_letter(folder):
    for fetch, texts in letters(folder):
        text = " ".join(texts).lower() if texts else None
        yield fetch.fetch_id, fetch.site_id, f.file_name(fetch.url), len(texts), text


def tokenize(text):
    runs = groupby(text.lower(), lambda c: c.isalpha() or c.isdecimal() or c in "_'")
    words = (
        "".join(run).lstrip("'").removesuffix("'s") for is_word, run in runs if is_word
    )
    return [word for word in words if word]


def is_term(token):
    return token not in STOP_WORDS and not token.isdecimal()


def count_terms(texts):
    return Counter(
        token for text in texts for token in tokenize(text) if is_term(token)
    )


def comment_top_terms(folder):
    for site, rows in f.group_by(comment_sections(folder), lambda row: row[2]).items():
        ranked = sorted(
            count_terms(row[3] for row in rows).items(), key=lambda t: (-t[1], t[0])
        )
        for rank, (term, n) in enumerate(ranked[:100], start=1):
            yield site, term, n, rank, n / ranked[0][1]


def letter_archive_terms(folder):
    archive = latest_by_file_name(
        f.read_successful_fetches(folder, "filings", kind="letter", before=f.LAST_RUN)
    )
    responses = f.latest(f.table(folder, "filings"))
    for site, name, url, _, outcome, _ in letter_download(folder):
        if outcome == "downloaded":
            archive[site, name] = responses[site, url]
    for site, files in f.group_by(
        archive.values(), lambda fetch: fetch.site_id
    ).items():
        utf8_bodies = [
            r.body for r in files if r.body.decode(errors="ignore").encode() == r.body
        ]
        counts_per_letter = [
            count_terms(sections(body.decode())) for body in utf8_bodies
        ]
        ranked = sorted(
            sum(counts_per_letter, Counter()).items(), key=lambda t: (-t[1], t[0])
        )
        file_counts = len(files), len(files) - len(utf8_bodies)
        for rank, (term, n) in enumerate(ranked[:100], start=1):
            n_letters = sum(term in counts for counts in counts_per_letter)
            yield site, term, n, n_letters, rank, n / ranked[0][1], *file_counts


def comment_phrases(folder):
    bigrams = (
        pair for row in comment_sections(folder) for pair in pairwise(tokenize(row[3]))
    )
    pairs = [pair for pair in bigrams if all(map(is_term, pair))]
    left_counts = Counter(a for a, _ in pairs)
    right_counts = Counter(b for _, b in pairs)
    total = len(pairs)
    for pair, n in Counter(pairs).items():
        a, b = left_counts[pair[0]], right_counts[pair[1]]
        observed = n, a - n, b - n, total - a - b + n
        expected = a * b, a * (total - b), (total - a) * b, (total - a) * (total - b)
        score = 2 * sum(
            o * math.log(o * total / e) for o, e in zip(observed, expected) if o
        )
        if score > 30 and n * total > a * b:
            yield *pair, n, score


def term_frequencies(folder):
    term_counts = Counter()
    document_counts = Counter()
    for document in f.table(folder, "documents"):
        for term, n in count_terms([document.text or ""]).items():
            term_counts[document.lang, term] += n
            document_counts[document.lang, term] += 1
    return [(*key, n, document_counts[key]) for key, n in term_counts.items()]


def request_failure_reason(fetch):
    if fetch.http_status != 200:
        return "no_answer" if fetch.http_status is None else "http_error"
    return "no_body" if fetch.body is None else None


def fetch_work_list(folder):
    for key, fetch in f.latest(f.table(folder, "fuel_reports")).items():
        failure = request_failure_reason(fetch)
        state = (failure, None, None) if failure else ("landed", *fingerprint(fetch))
        yield *key, fetch.http_status, *state


def content_failure_reason(source, fetch):
    year = getattr(fetch, "report_year", None)
    if not fetch.body:
        return "no_body"
    if year == 2015:
        return "legacy_format"
    if source == "api_responses":
        array_key = {"provinces": "definitions", "places": "items", "games": "data"}[
            fetch.kind
        ]
        return (
            "bad_json" if f.extract_json_array(fetch.body, array_key) is None else None
        )
    if source == "refinery_books" or (year and year > 2015):
        if (sheets := f.workbook(fetch.body)) is None:
            return "bad_workbook"
        return None if ("Prices" if year else "Refineries") in sheets else "no_sheet"
    html = fetch.body.decode(errors="replace") if year else fetch.body
    table_index = {"futures_pages": 2, "export_pages": 1}.get(source, 0)
    return "no_table" if f.page(html).table(table_index) is None else None


def rejected_payloads(folder):
    sources = "fuel_reports futures_pages bulletin_pages export_pages refinery_books api_responses"
    for source in sources.split():
        for fetch in f.table(folder, source):
            if reason := request_failure_reason(fetch) or content_failure_reason(
                source, fetch
            ):
                yield source, fetch.fetch_id, fetch.site_id, fetch.url, reason


def payload_changes(folder):
    sources = "fuel_reports bulletin_pages csv_files refinery_books api_responses listing_pages"
    for source in [*sources.split(), "filings"]:
        for key, fetches in f.group_by(
            f.read_successful_fetches(folder, source), lambda r: (r.site_id, r.url)
        ).items():
            yield source, fetches[0].fetch_id, *key, None, "first", (version := 1)
            for previous, fetch in pairwise(fetches):
                version += previous.body != fetch.body
                change_type = "same" if previous.body == fetch.body else "changed"
                yield source, fetch.fetch_id, *key, previous.fetch_id, change_type, version


def html_table_cells(folder):
    for source in ("futures_pages", "bulletin_pages", "export_pages"):
        for fetch in f.read_successful_fetches(folder, source):
            for table_index, grid in enumerate(f.page(fetch.body).tables):
                header_rows = 2 if (source, table_index) == ("futures_pages", 2) else 1
                for r, row in enumerate(grid[header_rows:]):
                    for c, cell in enumerate(row):
                        yield source, fetch.fetch_id, table_index, r, c, grid[0][
                            c
                        ], row[0], cell


def workbook_cells(folder):
    for source in ("fuel_reports", "refinery_books"):
        for fetch in f.read_successful_fetches(folder, source):
            for sheet_name, cells in (f.workbook(fetch.body) or {}).items():
                for position, value in cells.items():
                    typed_values = [
                        value if type(value) is t else None for t in (str, float, date)
                    ]
                    yield source, fetch.fetch_id, sheet_name, *position, *typed_values
