"""Whole jobs: re-runs change nothing, outputs are written, laws between outputs hold."""

import os

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import normalize
from trafficlens.plans.link_analysis import run_link_analysis
from trafficlens.plans.model_training import read_metrics, read_predictions, run_model_training
from trafficlens.plans.normalization import read_normalized, run_log_normalization
from trafficlens.plans.request_logging import run_request_logging
from trafficlens.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _counts(spark, out, tables):
    return {t: spark.read.parquet(f"{out}/{t}").count() for t in tables}


def test_request_job_rerun_adds_nothing(spark, small, scratch):
    raw, objects = read_table(spark, small, "http_requests"), read_table(spark, small, "site_objects")
    log = run_request_logging(spark, raw, objects, scratch)
    tables = ["request_logs", "error_logs", "alerts", "severity_logs"]
    first = _counts(spark, scratch, tables)
    run_request_logging(spark, raw, objects, scratch)
    assert _counts(spark, scratch, tables) == first
    assert first["request_logs"] == raw.select("id").distinct().count() == log.count()
    assert first["error_logs"] == log.where("status_code <> 200").count() == first["severity_logs"]
    assert first["alerts"] == log.where("status_code = 400").count()


def test_migration_rerun_changes_nothing_and_keeps_keys(spark, small, scratch):
    log, known = read_table(spark, small, "logged_requests"), read_table(spark, small, "known_ips")
    run_log_normalization(spark, log, known, scratch)
    dim1, facts1 = (df.collect() for df in read_normalized(spark, scratch))
    run_log_normalization(spark, log, known, scratch)
    dim2, facts2 = (df.collect() for df in read_normalized(spark, scratch))
    assert sorted(dim1) == sorted(dim2) and sorted(facts1) == sorted(facts2)
    dim_ips = {r.client_ip for r in dim2}
    assert len(dim_ips) == len(dim2)
    assert {r.client_ip for r in facts2} <= dim_ips
    assert len({r.id for r in facts2}) == len(facts2) == log.count()
    known_rows = {tuple(r) for r in known.collect()}
    assert known_rows <= {tuple(r) for r in dim2}


def test_model_job_writes_predictions_and_metrics(spark, small, scratch):
    log, known = read_table(spark, small, "logged_requests"), read_table(spark, small, "known_ips")
    dim = normalize.load_ip_addresses(log, known)
    training = normalize.training_set(normalize.load_requests(log, dim), dim)
    run = run_model_training(spark, training, scratch)
    acc = {r.model: r for r in run.accuracy.collect()}
    n = training.count()
    assert acc["country"].rows == acc["income"].rows == n
    assert all(0 <= r.accuracy <= 1 for r in acc.values())
    assert acc["country"].test_rows == acc["income"].test_rows == -(-n // 5)
    metrics = dict((r.name, r.value) for r in read_metrics(spark, scratch + "/metrics").collect())
    assert list(metrics) == ["country_model_accuracy", "country_model_rows", "income_model_accuracy",
                             "income_model_rows"]
    assert metrics["country_model_rows"] == str(n)
    preds = read_predictions(spark, scratch)
    assert preds.where("model = 'country'").count() == acc["country"].test_rows
    written = sorted((r.client_ip, r.actual_country, r.predicted_country) for r in run.country_predictions.collect())
    back = sorted((r.client_ip, r.actual, r.predicted) for r in preds.where("model = 'country'").collect())
    assert back == written
    # A test row whose IP occurs in the training part is predicted correctly.
    country = run.country_predictions
    train_ips = training.join(country.select("id"), "id", "left_anti").select("client_ip").distinct()
    wrong_seen = country.where("actual_country <> predicted_country").join(train_ips, "client_ip", "left_semi")
    assert wrong_seen.count() == 0


def test_model_job_refuses_too_few_rows(spark, small, scratch):
    log, known = read_table(spark, small, "logged_requests"), read_table(spark, small, "known_ips")
    dim = normalize.load_ip_addresses(log, known)
    training = normalize.training_set(normalize.load_requests(log, dim), dim).orderBy("id").limit(4)
    with pytest.raises(ValueError, match="at least 5"):
        run_model_training(spark, training, scratch)


def test_link_job_writes_every_table(spark, small, scratch):
    pages = read_table(spark, small, "web_pages")
    res = run_link_analysis(spark, pages, scratch)
    for t in ["edges", "degrees", "degree_summary", "degree_quintiles", "ranks", "top_pages"]:
        assert os.path.isdir(os.path.join(scratch, t))
    deg = res.degrees.agg(F.sum("out_degree"), F.sum("in_degree")).first()
    assert deg[0] == deg[1] == res.edges.count()
    assert res.ranks.count() == pages.count()
    assert [r.place for r in res.top.collect()] == list(range(1, min(5, pages.count()) + 1))
