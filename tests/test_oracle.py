"""Every job with reference SQL gives the same rows as that SQL, on the
regular tables and on the small tables full of nulls and repeats."""

import pytest

from pricelens import jobs
from pricelens.oracle import oracle_queries

from tests.support import data_dir, diff, duck_rows, normalize, spark_rows

ORACLE = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE))
def test_job_matches_oracle(spark, name, folder):
    d = data_dir(folder)
    df = getattr(jobs, name)(spark, d)
    cols, got = spark_rows(df)
    ocols, want = duck_rows(d, ORACLE[name])
    assert cols == list(ocols), f"columns {cols} != {ocols}"
    g, w = normalize(got), normalize(want)
    assert g == w, diff(g, w)


def test_approximate_coverage_is_within_five_percent(spark):
    d = data_dir("sf0.01")
    approx = {r.kodpost: (r.approx_codes, r.latest) for r in jobs.approx_source_coverage(spark, d).collect()}
    exact = {r.kodpost: (r.codes, r.latest) for r in jobs.source_coverage(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for k, (codes, latest) in exact.items():
        assert abs(approx[k][0] - codes) <= 0.05 * codes, k
        assert approx[k][1] == latest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_report_counts_match_feed_sql(spark, folder):
    d = data_dir(folder)
    report = jobs.ingest_report(spark, d)
    got: dict[tuple[str, str], int] = {}
    for r in report.collect():
        got[(r.path, r.format)] = got.get((r.path, r.format), 0) + r.staged
    fmts = {f for _, f in got}
    want: dict[tuple[str, str], int] = {(p, f): 0 for p, f in got}
    for fmt in fmts:
        sql = ORACLE.get(f"feed_{fmt}")
        if sql is None:
            continue
        _, rows = duck_rows(d, f"select path, count(*) from ({sql}) group by path")
        for path, n in rows:
            want[(path, fmt)] = want.get((path, fmt), 0) + n
    checked = {k: v for k, v in got.items() if ORACLE.get(f"feed_{k[1]}") is not None}
    assert checked == {k: want[k] for k in checked}
    assert report.count() == report.select("path", "modified").distinct().count()
