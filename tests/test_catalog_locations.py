"""Catalogue quality jobs against SQL; location pages against a plain JSON parse."""

from __future__ import annotations

import hashlib
import json
import os
import uuid

import pytest

from dunlin.plans import catalog, locations
from dunlin.session import fresh_path
from dunlin.sources.files import read_table
from dunlin.sources.json_pages import flatten_pages, read_saved_pages
from dunlin.sources.manifest import manifest_from_folder
from tests.oracle import check_against_sql

EXACT = [
    (catalog.quality_report_job, catalog.QUALITY_REPORT_SQL),
    (catalog.duplicate_ids_job, catalog.DUPLICATE_IDS_SQL),
    (catalog.rule_violations_job, catalog.RULE_VIOLATIONS_SQL),
    (catalog.quality_by_type_job, catalog.QUALITY_BY_TYPE_SQL),
    (catalog.type_counts_job, catalog.TYPE_COUNTS_SQL),
    (catalog.price_by_label_job, catalog.PRICE_BY_LABEL_SQL),
    (locations.manifest_job, locations.MANIFEST_SQL),
    (locations.flatten_job, locations.FLATTEN_SQL),
    (locations.by_dimension_job, locations.BY_DIMENSION_SQL),
    (locations.top_residents_job, locations.TOP_RESIDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__module__ + "." + j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    check_against_sql(job(spark, data_dir), data_dir, sql, rel=1e-9)


def test_quality_report_on_empty_table(spark, sf0001):
    empty = read_table(spark, sf0001, "products").limit(0)
    report = {(r.instance, r.name): r.value for r in catalog.quality_report(empty).collect()}
    assert len(report) == 15
    assert report[("*", "Size")] == 0
    assert report[("id", "Completeness")] is None
    assert report[("discount great  than 100", "Compliance")] is None


def test_quality_report_missing_column_fails(spark, sf0001):
    with pytest.raises(ValueError):
        catalog.quality_report(read_table(spark, sf0001, "products").drop("price"))


def _records(pages):
    out = []
    for page, body in pages:
        doc = json.loads(body)
        for pos, rec in enumerate(doc.get("results") or [], start=1):
            res = rec.get("residents")
            out.append((page, pos, (page - 1) * 20 + pos, rec.get("name"), rec.get("type"), rec.get("dimension"),
                        None if res is None else len(res), rec.get("created")))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_and_ranking_match_plain_parse(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pages = [(r.page, r.body) for r in read_table(spark, data_dir, "location_pages").collect()]
    want = _records(pages)
    got = [tuple(r) for r in locations.flatten_job(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    ranked = sorted(want, key=lambda r: (r[6] is None, -(r[6] or 0), r[2]))[:3]
    top = locations.top_residents_job(spark, data_dir).collect()
    assert [tuple(r) for r in top] == [(r[2], r[3], r[4], r[5], r[6]) for r in ranked] or \
        sorted(tuple(r) for r in top) == sorted((r[2], r[3], r[4], r[5], r[6]) for r in ranked)
    dims = {}
    for r in want:
        d = dims.setdefault(r[5], [0, 0, 0])
        d[0] += 1
        d[1] += r[6] or 0
        d[2] = max(d[2], r[6] or 0)
    got_dims = {r.dimension: [r.locations, r.total_residents, r.max_residents]
                for r in locations.by_dimension_job(spark, data_dir).collect()}
    assert got_dims == dims


def test_made_up_pages_edge_cases(spark):
    # Pages made up for the test: a missing residents key, an empty list, an apostrophe, a tie.
    body = json.dumps({"info": {"next": None, "prev": None}, "results": [
        {"id": 9, "name": "O'Hara Belt", "type": "", "dimension": "D1", "residents": ["a", "b"]},
        {"id": 3, "name": "Nowhere", "type": "unknown", "dimension": None},
        {"id": 4, "name": "Empty", "type": "Planet", "dimension": "D1", "residents": []},
        {"id": 5, "name": "Twin", "type": "Planet", "residents": ["x", "y"]},
    ]})
    pages = spark.createDataFrame([(2, body)], "page bigint, body string")
    rows = flatten_pages(pages).collect()
    assert [(r.id, r.resident_cnt) for r in rows] == [(21, 2), (22, None), (23, 0), (24, 2)]
    top = locations.top_residents(flatten_pages(pages)).collect()
    assert [r.id for r in top] == [21, 24, 23]
    assert top[0].name == "O'Hara Belt"


def test_refresh_replaces_content(spark, sf0001):
    name = "refresh_check_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {name} LOCATION '{fresh_path(spark, name)}'")
    first = locations.top_residents_job(spark, sf0001, f"{name}.t").collect()
    again = locations.top_residents_job(spark, sf0001, f"{name}.t").collect()
    assert sorted(first) == sorted(again) and len(again) == 3


def test_manifest_of_folder(spark, scratch):
    # File contents made up for the test, one with non-ASCII letters.
    files = {"page-1.json": '{"a": 1}', "page-2.json": '{"name": "Café"}', "sub/page-3.json": "x", "sub/été.json": "y"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as out:
            out.write(text)
    got = {r.path: (r.md5, r.size) for r in manifest_from_folder(spark, scratch).collect()}
    want = {n: (hashlib.md5(t.encode()).hexdigest(), len(t.encode())) for n, t in files.items()}
    assert got == want
    piecewise = manifest_from_folder(spark, scratch, max_row_bytes=0)
    assert {r.path: (r.md5, r.size) for r in piecewise.collect()} == want
    pages = read_saved_pages(spark, scratch).collect()
    assert sorted(r.page for r in pages) == [1, 2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_outliers_follow_their_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    products = read_table(spark, data_dir, "products").collect()
    flagged = catalog.price_outliers_job(spark, data_dir).collect()
    bounds = {r.type: (r.q1, r.q3) for r in flagged}
    for r in flagged:
        q1, q3 = bounds[r.type]
        assert r.price < q1 - 1.5 * (q3 - q1) or r.price > q3 + 1.5 * (q3 - q1)
    # every priced row of a flagged type outside the bounds is flagged, once per copy
    want = [r for r in products if r.price is not None and r.price > 0 and r.type in bounds
            and not (bounds[r.type][0] - 1.5 * (bounds[r.type][1] - bounds[r.type][0]) <= r.price
                     <= bounds[r.type][1] + 1.5 * (bounds[r.type][1] - bounds[r.type][0]))]
    assert len(flagged) == len(want)
    # the quartiles are actual prices of the type near the exact ranks
    for t, (q1, q3) in bounds.items():
        prices = sorted(r.price for r in products if r.type == t and r.price is not None and r.price > 0)
        n = len(prices)
        for q, v in ((0.25, q1), (0.75, q3)):
            assert v in prices
            assert sum(1 for x in prices if x < v) - 0.01 * n - 1 <= q * n <= sum(1 for x in prices if x <= v) + 0.01 * n + 1
