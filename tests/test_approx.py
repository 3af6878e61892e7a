"""Approximate and order-dependent jobs checked against exact answers."""

import pytest
from riskline.plans import records as plans_records


def test_quantiles_are_actual_values_within_rank_tolerance(spark, tables_dir, duck):
    got = plans_records.approx_numeric_quantiles(spark, tables_dir).collect()
    assert len(got) == 21
    for r in got:
        col = r["column"]
        expr = col if col != "bmi" else plans_records.PARSED_BMI_SQL
        vals = [v for (v,) in duck.execute(
            f"SELECT v FROM (SELECT {expr} AS v FROM patient_records) WHERE v IS NOT NULL AND NOT isnan(v) ORDER BY v"
        ).fetchall()]
        n = len(vals)
        assert r["n"] == n
        assert r["value"] in vals
        lo = sum(1 for v in vals if v < r["value"])
        hi = sum(1 for v in vals if v <= r["value"])
        target = r["q"] * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n, (col, r["q"])
