"""Physical plans: no Python in the data path, pruned scans, bounded broadcasts."""

from __future__ import annotations

import pytest

from spendscope import schema as S
from spendscope.operators import spikes
from spendscope.operators.ordering import first_places
from spendscope.operators.previous import WHOLE_KEYS
from spendscope.plans import jobs, reports

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                    "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = sorted(n for n, f in vars(reports).items()
                 if callable(f) and not n.startswith("_") and getattr(f, "__module__", "")
                 == reports.__name__)


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, str(data_dir / "sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_dedup_limits_each_id_before_the_shuffle(spark, data_dir):
    plan = _plan(reports.dedup_keep_first(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_merchant_lookup_is_broadcast(spark, data_dir):
    plan = _plan(reports.fact_transaction(spark, str(data_dir / "sf0.001")))
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan


def test_status_audit_reads_one_column(spark, data_dir):
    plan = _plan(reports.status_domain_audit(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<status:string>" in plan


def test_first_places_are_found_without_sorting_all_rows(spark):
    # Made-up rows; a missing line number comes first.
    data = [("b.csv", 2, "x"), ("a.csv", 9, "x"), ("a.csv", 3, "x"), ("a.csv", 4, None), ("a.csv", None, "y")]
    feed = spark.createDataFrame(data, "source_file string, source_line long, merchant_type string")
    places = first_places(feed, "merchant_type", ("source_file", "source_line"))
    assert "HashAggregate" in _plan(places)
    found = places.orderBy("_first_seen").select("merchant_type").collect()
    assert [r[0] for r in found] == ["y", "x", None]


def test_spike_rate_reads_its_rows_once(spark):
    rate = spikes.customer_spike_rate(spark.createDataFrame([], S.CARD_TXN), segments=WHOLE_KEYS)
    assert "Join" not in _plan(rate)


def test_review_signals_are_searched_for_once(spark, data_dir, monkeypatch):
    plans, in_cases = [], jobs.alerts.in_cases
    monkeypatch.setattr(jobs.alerts, "in_cases", lambda found: plans.append(_plan(found)) or in_cases(found))
    jobs.fraud_review_cases(spark, str(data_dir / "odd"))
    # Cases read the alerts more than once, so these must be stored rows by then.
    assert len(plans) == 1 and "Window" not in plans[0] and "Aggregate" not in plans[0]
