"""Jobs with approximate or open results, checked against exact values within their stated bounds."""

from __future__ import annotations

import math

import pytest
from assay.plans import envelope_checks, envelope_metrics, records

from sqlcompare import duck

NUM = ("CASE WHEN regexp_matches(trim(payload.balance), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
       "THEN CAST(trim(payload.balance) AS DOUBLE) END")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_count_distinct_within_five_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r["instance"]: r["value"] for r in envelope_metrics.metric_approx_count_distinct(spark, folder).collect()}
    con = duck(folder)
    for instance in got:
        exact = con.execute(f"SELECT count(DISTINCT {instance}) FROM envelopes").fetchone()[0]
        assert abs(got[instance] - exact) <= 0.05 * exact, instance


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_quantiles_within_one_percent_rank(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    xs = sorted(v for (v,) in duck(folder).execute(f"SELECT {NUM} FROM envelopes").fetchall() if v is not None)
    n = len(xs)
    for r in envelope_metrics.metric_approx_quantile(spark, folder).collect():
        target = math.ceil(r["quantile"] * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
        assert any(abs(i - target) <= 0.01 * n for i in ranks), r


def test_quarantine_rows_match_routing_rules(spark, data_root):
    folder = f"{data_root}/odd"
    got = sorted(tuple(r) for r in records.quarantine_rows(spark, folder).drop("payload").collect())
    want = sorted(duck(folder).execute(records.QUARANTINE_KEYS_SQL).fetchall())
    assert got == want


def test_drop_columns_remove_the_configured_sets(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = records.entity_drop_columns(spark, folder).collect()
    by_entity = {}
    for r in rows:
        by_entity.setdefault(r["entity"], set()).update(r["kept_columns"])
    assert "tax_rate" not in by_entity["coverage"] and "agreement_number" in by_entity["coverage"]
    assert "pendingTransactions" not in by_entity["holding_account_fund"]
    assert "currency_code" not in by_entity["holding_account"]
    total = sum(getattr(records, f"entity_{e}")(spark, folder).count() for e in by_entity)
    assert len(rows) == total


def test_approx_band_checks_agree_with_exact_bounds(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r["constraint"]: r for r in envelope_checks.check_approx_bands(spark, folder).collect()}
    exact = duck(folder).execute("SELECT count(DISTINCT transactionId) FROM envelopes").fetchone()[0]
    distinct = got["hasApproxCountDistinct(transactionId,1000,1000000000)"]
    assert abs(distinct["value"] - exact) <= 0.05 * exact
    assert distinct["status"] == ("Success" if 1000 < distinct["value"] < 1e9 else "Failure")
