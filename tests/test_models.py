"""Tests for the ML jobs: accuracy on held-out data and no leakage of future data."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from afterdesk import jobs
from afterdesk.schemas import BLOCKS, CALLS, CASES, CHANGES
from tests.support.tables import (
    assert_same_rows,
    at,
    query,
    collect_dicts,
    run_sql_spec,
    collect_sorted_tuples,
    write_tables,
)

CUTOFF_TIME = datetime(2024, 1, 1)


def read_table_rows(data_dir, table):
    return query(data_dir, f"SELECT * FROM {table}").to_pylist()


def assert_predictive(scores, labels, min_auc, output_dir):
    positives = labels.sum()
    negatives = (~labels).sum()
    auc = (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert auc >= min_auc
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)
    metrics = json.loads((output_dir / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert metrics["rows"] == len(labels)


def test_sla_risk_is_predictive_without_label_leakage(spark, sample_dir, tmp_path):
    risks = jobs.sla_breach_risk(spark, sample_dir, tmp_path / "out").toPandas()
    blocks = read_table_rows(sample_dir, BLOCKS)
    holdout_rows = [
        row for row in blocks if row["blocked_at"] and row["blocked_at"] >= CUTOFF_TIME
    ]
    assert len(risks) == len(holdout_rows) and risks.risk.between(0, 1).all()
    labelled = risks.dropna(subset="breached")
    assert_predictive(
        labelled.risk, labelled.breached.astype(bool), 0.63, tmp_path / "out"
    )
    assert PipelineModel.load(str(tmp_path / "out" / "model")).stages

    for row in holdout_rows:
        row["handled_at"] = row["blocked_at"] + timedelta(days=1)
    perturbed = jobs.sla_breach_risk(
        spark, write_tables(tmp_path, blocked_operations=blocks)
    )
    assert sorted(perturbed.toPandas().risk) == pytest.approx(
        sorted(risks.risk), abs=1e-6
    )


def test_call_risk_is_predictive_without_label_leakage(spark, sample_dir, tmp_path):
    risks = jobs.call_failure_risk(spark, sample_dir, tmp_path / "out").toPandas()
    assert risks.src_order.is_unique and risks.risk.between(0, 1).all()
    labelled = risks[risks.failed.isin([0, 1])]
    assert_predictive(labelled.risk, labelled.failed == 1, 0.65, tmp_path / "out")

    is_last = risks.started_at == risks.groupby("phone").started_at.transform("max")
    last_calls = set(risks.src_order[is_last])
    calls = [
        (
            {**row, "failed": int(not row["failed"])}
            if row["src_order"] in last_calls
            else row
        )
        for row in read_table_rows(sample_dir, CALLS)
    ]
    perturbed = jobs.call_failure_risk(
        spark, write_tables(tmp_path, call_attempts=calls)
    )
    expected = pytest.approx(dict(zip(risks.src_order, risks.risk)), abs=1e-6)
    assert dict(collect_sorted_tuples(perturbed, "src_order", "risk")) == expected


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir, tmp_path):
    blocks = read_table_rows(sample_dir, BLOCKS)
    arrivals = (
        pd.DataFrame(blocks)
        .groupby("operation_id")
        .blocked_at.min()
        .dropna()
        .dt.floor("h")
    )
    training_hours = (CUTOFF_TIME - arrivals.min()) / timedelta(hours=1)
    baseline = (arrivals < CUTOFF_TIME).sum() / training_hours

    result = jobs.block_volume_forecast(spark, sample_dir, tmp_path / "out")
    hourly = result.toPandas().set_index("hour_start").sort_index()
    assert list(hourly.index) == list(pd.date_range(CUTOFF_TIME, periods=336, freq="h"))
    assert list(hourly.actual) == list(
        arrivals.value_counts().reindex(hourly.index, fill_value=0)
    )
    errors = [
        ((hourly.actual - prediction) ** 2).mean()
        for prediction in (hourly.forecast, baseline)
    ]
    assert (hourly.forecast >= 0).all() and errors[0] <= 0.75 * errors[1]
    metrics = json.loads((tmp_path / "out" / "quality.json").read_text())
    assert list(metrics.values()) == pytest.approx(errors)

    train_rows = [
        row for row in blocks if row["blocked_at"] and row["blocked_at"] < CUTOFF_TIME
    ]
    train_only = jobs.block_volume_forecast(
        spark, write_tables(tmp_path, blocked_operations=train_rows)
    )
    train_only_forecast = [
        forecast
        for _, forecast in collect_sorted_tuples(train_only, "hour_start", "forecast")
    ]
    assert train_only_forecast == pytest.approx(list(hourly.forecast))


def test_agent_clusters_are_compact_and_deterministic(
    spark, crowded_spark, sample_dir, tmp_path
):
    result = jobs.agent_behaviour_clusters(spark, sample_dir, tmp_path)
    totals = pd.DataFrame(run_sql_spec(sample_dir, "agent_scorecard"))
    totals = totals.groupby("agent").sum(numeric_only=True)
    totals = totals.query("first_calls_due > 0 and calls > 0")
    rates = pd.DataFrame(
        {
            "breach_rate": totals.sla_breaches / totals.blocks,
            "missed_rate": totals.missing_first_calls / totals.first_calls_due,
            "cancel_rate": totals.cancelled_calls / totals.calls,
        }
    )
    assert_same_rows(
        collect_dicts(result.drop("cluster")), rates.reset_index().to_dict("records")
    )

    clusters = dict(collect_sorted_tuples(result, "agent", "cluster"))
    z_scores = (rates - rates.mean()) / rates.std(ddof=0)
    residuals = z_scores - z_scores.groupby(clusters).transform("mean")
    assert set(clusters.values()) == {0, 1, 2, 3}
    assert np.sum(residuals.values**2) <= 0.5 * np.sum(z_scores.values**2)
    profiles = spark.read.parquet(str(tmp_path / "cluster_profiles"))
    assert dict(collect_sorted_tuples(profiles, "cluster", "agents")) == Counter(
        clusters.values()
    )
    rerun = jobs.agent_behaviour_clusters(crowded_spark, sample_dir)
    assert dict(collect_sorted_tuples(rerun, "agent", "cluster")) == clusters


@pytest.mark.parametrize("different_points", [1, 4])
def test_one_cluster_per_distinct_feature_vector(spark, tmp_path, different_points):
    breaches_by_agent = {
        f"agent {n}": max(0, different_points - 1 - n) for n in range(40)
    }
    base_fields = {"fraud_status": "L", "blocked_at": at("10:00")}
    blocks = [
        {
            **base_fields,
            "agent": agent,
            "handled_at": at("12:00" if n < breaches else "10:01"),
        }
        for agent, breaches in breaches_by_agent.items()
        for n in range(3)
    ]
    calls = [{"agent": f"101 {agent}"} for agent in breaches_by_agent]
    data_dir = write_tables(tmp_path, blocked_operations=blocks, call_attempts=calls)
    pairs = set(
        collect_sorted_tuples(
            jobs.agent_behaviour_clusters(spark, data_dir), "breach_rate", "cluster"
        )
    )
    assert len(pairs) == len({cluster for _, cluster in pairs}) == different_points


def test_detects_unmarked_promises_even_without_callback(spark, tmp_path):
    # Synthetic comment templates, labelled by whether they promise a callback.
    templates = {
        "Перезвонить в {}": True,
        "презвонить после {}": True,
        "Просит набрать в {}, за рулём": True,
        "Клиент перезвонил сам в {}": False,
        "Не перезванивать, вопрос снят": False,
    }
    blocks, calls, expected = [], [], []
    for i, (template, is_promise) in enumerate(list(templates.items()) * 40):
        phone, minute = f"{i:010}", 540 + i
        comment = template.format(f"{minute // 60}{':.'[i % 2]}{minute % 60:02}")
        key_fields = {"operation_id": phone, "phone": phone}
        blocks.append({**key_fields, "handled_at": at("08:00"), "comment": comment})
        called_back = is_promise and i % 7 > 0
        if called_back:
            calls.append(
                {"phone": phone, "started_at": at("00:03") + timedelta(minutes=minute)}
            )
        if is_promise and not template.startswith("Перезвонить"):
            expected.append((phone, minute, called_back))
    data_dir = write_tables(tmp_path, blocked_operations=blocks, call_attempts=calls)
    result = jobs.unmarked_callback_promises(spark, data_dir)
    assert (
        collect_sorted_tuples(result, "operation_id", "promised_minute", "called_back")
        == expected
    )


def test_record_linkage_recovers_links_with_masked_ids(spark, sample_dir, tmp_path):
    pairs = run_sql_spec(sample_dir, "match_status_to_cases")
    true_ids = {row["pan"]: row["txn_id"] for row in pairs}
    holdout_pans = set(sorted(true_ids)[::10])
    changes = [
        {**row, "comment": None} if row["pan"] in holdout_pans else row
        for row in read_table_rows(sample_dir, CHANGES)
    ]
    cases = read_table_rows(sample_dir, CASES)
    data_dir = write_tables(tmp_path, status_changes=changes, crm_cases=cases)
    links = collect_sorted_tuples(
        jobs.orphan_status_case_linkage(spark, data_dir), "pan", "case_txn_id"
    )

    is_correct = [
        true_ids[pan] == txn_id for pan, txn_id in links if pan in holdout_pans
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) and sum(is_correct) >= 0.9 * len(
        holdout_pans
    )
    cards_by_case = defaultdict(list)
    for pan, txn_id in links:
        cards_by_case[txn_id or pan].append(pan)
    assert len(dict(links)) == len(cards_by_case) == len(links)
