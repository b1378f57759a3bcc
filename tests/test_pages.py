"""Page parsing, flattening and the distributed chain walk against a plain walk."""

from __future__ import annotations

import datetime as dt
import json
import random

from rocznik.operators.chains import chain_audit, open_jumps, successors
from rocznik.plans.extract import dataset_path, extract, page_links, write_landing
from rocznik.sources import pages as page_src
from rocznik.tables import load_catalog
from tests.support import data_dir

PAGE_SCHEMA = "page_id bigint, variable_id int, page_no int, url string, body string, fetched_at timestamp"
T0 = dt.datetime(2025, 12, 17, 1, 0)


def _url(crawl, n):
    return f"https://stats.example.invalid/api/v1/data/by-variable/1?format=json&crawl={crawl}&page={n}"


def test_flatten_keeps_values_as_written(spark):
    # made-up page body with the shapes the API is known to send
    body = ('{"results": [{"id": "000200008021", "name": "\\u0141\\u0105kowo", "values": ['
            '{"year": "2022", "val": 2000}, {"year": 2023, "val": 1900.0}, {"year": 2024, "val": 12000000.50},'
            '{"year": 2021, "val": "4267,00"}, {"year": 2020, "val": null}, {"year": 2019, "val": -0.5e3}]},'
            '{"id": "000200008072", "name": "Beta", "values": []}, {"id": "001400005043", "name": null}],'
            ' "links": {"next": "p2"}}')
    pages = spark.createDataFrame([(1, 1, 1, _url(0, 1), body, T0), (2, 1, 2, _url(0, 2), "{bad", T0),
                                   (3, 1, 3, _url(0, 3), "{}", T0)], PAGE_SCHEMA)
    rows = page_src.flatten(page_src.parse_pages(pages)).collect()
    assert [(r.unit_id, r.unit_name, r.year, r.value) for r in rows] == [
        ("000200008021", "Łąkowo", 2022, "2000"), ("000200008021", "Łąkowo", 2023, "1900.0"),
        ("000200008021", "Łąkowo", 2024, "12000000.50"), ("000200008021", "Łąkowo", 2021, "4267,00"),
        ("000200008021", "Łąkowo", 2020, None), ("000200008021", "Łąkowo", 2019, "-0.5e3"),
    ]
    scan = {r.page_id: r for r in page_src.scan(pages).collect()}
    assert (scan[1].readable, scan[1].results_count, scan[1].value_count, scan[1].next_url) == (True, 3, 6, "p2")
    assert (scan[2].readable, scan[2].results_count, scan[2].next_url) == (False, 0, None)
    assert (scan[3].readable, scan[3].results_count, scan[3].value_count) == (True, 0, 0)


def _random_crawls(seed: int, crawls: int):
    """Crawls of random shapes: complete, dangling, looping, unreadable pages, repeats, no page 1."""
    rng = random.Random(seed)
    pages, page_id = [], 0
    for crawl in range(crawls):
        n = rng.randint(1, 9)
        order = list(range(1, n + 1))
        nxt = {i: i + 1 for i in order}
        nxt[n] = None
        shape = rng.choice(["complete", "dangling", "loop", "bad", "no_first", "junction"])
        if shape == "dangling":
            nxt[rng.randint(1, n)] = n + 5
        elif shape == "loop":
            nxt[n] = rng.randint(1, n)
        elif shape == "junction" and n > 2:
            nxt[rng.randint(2, n)] = 2
        bad = {rng.randint(1, n)} if shape == "bad" else set()
        for i in order:
            if shape == "no_first" and i == 1:
                continue
            if nxt[i] is None:
                links = rng.choice([{}, {"next": None}, {"next": ""}])
            else:
                links = {"next": _url(crawl, nxt[i])}
            body = "{bad" if i in bad else json.dumps({"results": [], "links": links})
            for _ in range(rng.choice([1, 1, 2])):
                pages.append((page_id, crawl % 3, i, _url(crawl, i), body, T0 + dt.timedelta(seconds=page_id)))
                page_id += 1
    return pages


def _plain_walk(pages):
    by_url = {}
    for pid, var, no, url, body, _ in sorted(pages):
        by_url.setdefault(url, (pid, var, no, body))
    crawls = {}
    for url, (pid, var, no, body) in by_url.items():
        crawls.setdefault(int(url.split("crawl=")[1].split("&")[0]), {})[url] = (pid, var, no, body)
    out = {}
    for crawl, urls in crawls.items():
        firsts = sorted((pid, url) for url, (pid, _, no, _) in urls.items() if no == 1)
        visited, verdict = [], "truncated"
        cur = firsts[0][1] if firsts else None
        while cur is not None:
            visited.append(cur)
            body = urls[cur][3]
            try:
                doc = json.loads(body)
            except ValueError:
                verdict = "truncated"
                break
            link = (doc.get("links") or {}).get("next")
            if not link:
                verdict = "complete"
                break
            if link not in urls:
                verdict = "truncated"
                break
            if link in visited:
                verdict = "looped"
                break
            cur = link
        out[crawl] = (len(urls), len(visited), verdict, {u: i + 1 for i, u in enumerate(visited)})
    return out


def test_chain_walk_matches_plain_walk(spark):
    raw = _random_crawls(seed=7, crawls=60)
    pages = spark.createDataFrame(raw, PAGE_SCHEMA)
    audit, positions = chain_audit(page_links(page_src.parse_pages(pages)))
    want = _plain_walk(raw)
    got = {r.crawl: (r.pages, r.walked, r.verdict) for r in audit.collect()}
    assert got == {c: w[:3] for c, w in want.items()}
    got_pos = {}
    for r in positions.collect():
        got_pos.setdefault(r.crawl, {})[r.url] = r.position
    assert {c: got_pos.get(c, {}) for c in want} == {c: w[3] for c, w in want.items()}


def test_only_a_whole_json_document_is_readable(spark):
    """Broken bodies are made up for the test."""
    bodies = {'{"results":[]}]': False, "{}] junk": False, "1],[2": False, '{"a":1,"a":2}': True, "{}": True, " [1, 2] ": True,
              "": False, "1, 2": False, '{"results":[]} {}': False, "null": True, '{"results": [}': False}
    pages = spark.createDataFrame([(i, 1, 1, _url(0, i), b, T0) for i, b in enumerate(bodies)], PAGE_SCHEMA)
    assert [r.readable for r in page_src.scan(pages).orderBy("page_id").collect()] == list(bodies.values())


def test_pages_whose_walk_has_ended_leave_the_joins(spark):
    chain = [(0, _url(0, i), True, _url(0, i + 1) if i < 6 else None) for i in range(1, 7)]
    succ = successors(spark.createDataFrame(chain, "crawl bigint, url string, readable boolean, next_url string"))
    assert [jump.count() for jump in open_jumps(succ, 9)] == [5, 4, 2, 0]


def test_every_page_of_a_complete_crawl_is_extracted(spark, tmp_path):
    """A page that no link reaches belongs to its crawl; a complete crawl without rows in scope empties its dataset."""
    catalog = load_catalog(spark, data_dir("sf0.001"))
    body = lambda year: json.dumps({"results": [{"id": "000200008021", "name": "A", "values": [{"year": year, "val": 1}]}]})
    ids = catalog.variable_ids
    pages = spark.createDataFrame([(1, ids[0], 1, _url(0, 1), body(2020), T0), (2, ids[0], 2, _url(0, 2), body(2021), T0),
                                   (3, ids[1], 1, _url(1, 1), body(1990), T0)], PAGE_SCHEMA)
    rows, audit = extract(spark, pages, catalog, str(tmp_path / "run"))
    assert sorted((r.variable_id, r.year) for r in rows.collect()) == [(ids[0], 2020), (ids[0], 2021)]
    stems = write_landing(rows, audit, catalog, str(tmp_path / "landing"))
    assert stems == sorted(catalog.by_variable(v).file_stem for v in ids[:2])
    assert spark.read.parquet(dataset_path(str(tmp_path / "landing"), catalog.by_variable(ids[1]).file_stem)).count() == 0
