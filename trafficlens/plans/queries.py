"""Runnable queries: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the Parquet tables (``web_pages.parquet``,
``http_requests.parquet``, ...).  Queries that write tables or logs do so in
a new folder below the session's checkpoint root and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import requests as rf
from trafficlens.functions.text import grouping_key, header_lookup, header_names, header_value
from trafficlens.operators import degree_stats, graph, normalize, responses, site_audit, timings
from trafficlens.operators import requests as rq
from trafficlens.operators.alerts import audit_lines as _audit_lines
from trafficlens.operators.alerts import duplicate_json_keys_last_wins
from trafficlens.operators.pagerank import pagerank as _pagerank
from trafficlens.operators.pagerank import top_pages as _top_pages
from trafficlens.plans import model_training as mt
from trafficlens.plans.link_analysis import run_link_analysis
from trafficlens.plans.normalization import read_normalized, run_log_normalization
from trafficlens.plans.request_logging import run_request_logging
from trafficlens.schemas import REQUEST_LOGS, TABLES
from trafficlens.session import new_run_dir
from trafficlens.sources.tables import read_table


# ---------------------------------------------------------------- link graph

def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def _links_edges(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    pages = _pages(spark, data_dir)
    links = graph.extract_links(pages)
    return pages, links, graph.build_edges(links, pages)


def _staged_edges(spark: SparkSession, data_dir: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Edges written once to a run folder, so iterative queries re-read them instead of re-parsing HTML."""
    pages, _links, edges = _links_edges(spark, data_dir)
    path = new_run_dir(spark, label) + "/edges"
    edges.write.parquet(path)
    return pages.select("page_id"), spark.read.parquet(path)


def link_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole link job over the page corpus; returns the five best pages."""
    out = new_run_dir(spark, "link_analysis")
    return run_link_analysis(spark, _pages(spark, data_dir), out).top


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, position, target): every numeric href target of each page, in text order, repeats kept."""
    return graph.extract_links(_pages(spark, data_dir))


def build_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst): links whose target is a page of the corpus; repeats and self-links stay."""
    return _links_edges(spark, data_dir)[2]


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, weight): one row per ordered page pair with its number of edges."""
    pages, links, _ = _links_edges(spark, data_dir)
    return graph.edge_weights(links, pages)


def backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, sources): sorted sources of every edge into each page, repeats kept, [] when none."""
    pages, links, _ = _links_edges(spark, data_dir)
    return graph.backlinks(links, pages)


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, out_degree, in_degree) for every page, zeros included."""
    pages, _, edges = _links_edges(spark, data_dir)
    return graph.degrees(edges, pages)


def degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(direction, mean_degree, median_degree, max_degree, min_degree) for 'out' and 'in'."""
    return degree_stats.degree_summary(spark, degrees(spark, data_dir))


def degree_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(direction, quintile, cut): exclusive-method quintile cut points of the degrees."""
    return degree_stats.degree_quintiles(degrees(spark, data_dir))


def approx_degree_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(direction, quintile, cut): quintile cut points from a mergeable quantile sketch."""
    return degree_stats.approx_degree_quintiles(degrees(spark, data_dir))


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, in_degree) of pages that link to no page of the corpus."""
    return graph.dangling_pages(degrees(spark, data_dir))


def external_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """(target, link_count, source_pages) for link targets that are not pages of the corpus."""
    pages, links, _ = _links_edges(spark, data_dir)
    return graph.external_links(links, pages)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks by the total-mass stopping rule (returns the iterate before the stop)."""
    pages, edges = _staged_edges(spark, data_dir, "pagerank")
    return _pagerank(spark, edges, pages, convergence="mass").ranks


def pagerank_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks by the L1 stopping rule (returns the newest iterate)."""
    pages, edges = _staged_edges(spark, data_dir, "pagerank_l1")
    return _pagerank(spark, edges, pages, convergence="l1").ranks


def pagerank_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-step total mass, relative mass change and L1 change up to the mass-rule stop."""
    pages, edges = _staged_edges(spark, data_dir, "pagerank_trace")
    trace = _pagerank(spark, edges, pages, convergence="mass").trace
    schema = "step int, total_mass double, mass_change double, l1_change double"
    return spark.createDataFrame(trace, schema)


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page pairs that link to each other, with the number of links each way."""
    return graph.reciprocal_links(_links_edges(spark, data_dir)[1])


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, clicks): fewest clicks from the start page to every page, null where no links lead."""
    pages, edges = _staged_edges(spark, data_dir, "click_depth")
    return site_audit.click_depth(edges, pages)


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's stored file, clicks from the start page, links to it, rank, requests and failures."""
    pages, edges = _staged_edges(spark, data_dir, "page_audit")
    return site_audit.page_audit(edges, pages, _objects(spark, data_dir), _log(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(place, page_id, rank): the five best pages by PageRank (mass rule)."""
    return _top_pages(pagerank(spark, data_dir))


# ---------------------------------------------------------------- requests

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "http_requests")


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_objects")


def _classified(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Outcome of every distinct request, with these columns of its metadata."""
    return rq.classified_requests(_raw(spark, data_dir), _objects(spark, data_dir), columns=columns)


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored metadata record of every distinct request."""
    return rq.enrich_requests(_raw(spark, data_dir))


def _distinct_requests(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    return _raw(spark, data_dir).select("id", *cols).distinct()


def normalize_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, requested_file, invalid_name) of every distinct request."""
    return _distinct_requests(spark, data_dir, rf.requested_file(F.col("path")).alias("requested_file"),
                              rf.invalid_name(F.col("path")).alias("invalid_name"))


def parse_request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, request_time): the client time when it parses strictly, else the arrival time."""
    return rq.request_metadata(_raw(spark, data_dir), columns=["request_time"])


def bucket_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, time_of_day) from the hour of the request time."""
    return rq.request_metadata(_raw(spark, data_dir), columns=["time_of_day"])


def flag_banned(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, country, is_banned): the trimmed country header and whether it is denylisted."""
    country = header_value("headers", "X-country")
    return _distinct_requests(spark, data_dir, country.alias("country"), rf.is_banned(country).alias("is_banned"))


def resolve_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, requested_file, found, object_length): case-sensitive match against the stored objects."""
    meta = rq.request_metadata(_raw(spark, data_dir), columns=["requested_file", "invalid_name"])
    return rq.resolve_objects(meta, _objects(spark, data_dir)).select(
        "id", "requested_file", "found", "object_length")


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, status_code, status_text, content_type) by the service's precedence of rules."""
    return rq.outcomes(_classified(spark, data_dir))


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, status_code, status_text, content_type, content_length, body): the answer to every distinct request."""
    return responses.responses(_classified(spark, data_dir), responses.from_table(_objects(spark, data_dir)))


def error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, request_time, requested_file, error_code) for every request that did not succeed."""
    return rq.error_log_rows(_classified(spark, data_dir, "request_time"))


def severity_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, status_code, severity, message, country, requested_file) per failed request."""
    return rq.severity_records(_classified(spark, data_dir, "country"))


def forbidden_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, country, path, object_name, timestamp, payload) per request refused for its country."""
    return rq.forbidden_events(_classified(spark, data_dir, "country", "path", "received_at"))


def request_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(status_code, request_count): distinct requests per outcome."""
    return _classified(spark, data_dir).groupBy("status_code").agg(F.count(F.lit(1)).alias("request_count"))


def request_logging_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole request job in batch; returns the request log it wrote."""
    out = new_run_dir(spark, "request_logging")
    return run_request_logging(spark, _raw(spark, data_dir), _objects(spark, data_dir), out)


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- alerts

def audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(message_id, line): one audit line per distinct alert message that yields one."""
    return _audit_lines(spark, read_table(spark, data_dir, "alert_messages"))


# ---------------------------------------------------------------- reports

def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logged_requests")


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client IPs per country group, from mergeable HyperLogLog sketches.

    One sketch per exact country spelling is built map-side; the sketches of
    a group's spellings are then merged.  Copies of a request share their IP,
    so no de-duplication pass is needed.
    """
    raw = _raw(spark, data_dir)
    names = raw.select("headers", header_names("headers").alias("_names"))
    pairs = names.select(header_lookup("headers", "_names", "X-country").alias("country"),
                         header_lookup("headers", "_names", "X-client-IP").alias("client_ip"))
    # The sketch skips empty strings, but '' is an IP value like any other: sketch a prefixed form.
    sketches = pairs.groupBy("country").agg(
        F.hll_sketch_agg(F.concat(F.lit("ip:"), F.col("client_ip")), 14).alias("sketch"))
    merged = sketches.groupBy(grouping_key("country").alias("_k")).agg(
        F.min("country").alias("country"), F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("country", F.hll_sketch_estimate("sketch").alias("distinct_ips"))


def approx_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five busiest country groups of the raw requests.

    Copies of a request count once: each exact spelling gets a sketch of its
    distinct ids, and the sketches of a group's spellings are merged.  With
    2^21 registers the standard error is below 0.1% of a group's count, and no
    id is shuffled.
    """
    raw = _raw(spark, data_dir).select("id", header_value("headers", "X-country").alias("country"))
    per_spelling = raw.groupBy("country").agg(F.hll_sketch_agg("id", 21).alias("ids"))
    counts = per_spelling.groupBy(grouping_key("country").alias("_k")).agg(
        F.min("country").alias("country"), F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("request_count"))
    order = [F.col("request_count").desc(), F.col("country").asc_nulls_first()]
    best = counts.orderBy(*order).limit(5)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"),
                       "country", "request_count")


# ---------------------------------------------------------------- timings

def _timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_timings")


def timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stage, request_count, total_seconds, mean_seconds) over all requests."""
    return timings.timing_summary(_timings(spark, data_dir))


def timing_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """(requests_seen, stage, total_seconds, mean_seconds) after every 1000th request and at the end."""
    return timings.timing_checkpoints(_timings(spark, data_dir), every=1000)


def timing_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """(status_code, stage, request_count, total_seconds, mean_seconds) per request outcome."""
    statuses = _classified(spark, data_dir).select("id", "status_code")
    return timings.timing_by_status(_timings(spark, data_dir), statuses)


def slow_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests slower than 99% of all, with their outcome and requested file."""
    return timings.slow_requests(_timings(spark, data_dir), _classified(spark, data_dir))


def approx_stage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stage, quantile, seconds): sketch-based median, 90th and 99th percentile per stage."""
    return timings.approx_stage_quantiles(_timings(spark, data_dir))


# ---------------------------------------------------------------- normalisation

def _known_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "known_ips")


def ip_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(client_ip, country_count, countries, first_country) for IPs logged with several countries."""
    return normalize.ip_country_conflicts(_log(spark, data_dir))


def load_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """(client_ip, country): the IP dimension after loading the log's new IPs."""
    return normalize.load_ip_addresses(_log(spark, data_dir), _known_ips(spark, data_dir))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request fact rows loaded from the log into an empty fact table."""
    log = _log(spark, data_dir)
    return normalize.load_requests(log, normalize.load_ip_addresses(log, _known_ips(spark, data_dir)))


def log_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole migration job into a new folder; returns the fact table it wrote."""
    out = new_run_dir(spark, "log_normalization")
    return run_log_normalization(spark, _log(spark, data_dir), _known_ips(spark, data_dir), out)


def _training_df(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    dimension = normalize.load_ip_addresses(log, _known_ips(spark, data_dir))
    return normalize.training_set(normalize.fact_rows(log), dimension)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model training rows: fact rows with their IP's dimension country."""
    return _training_df(spark, data_dir)


def _stage_df(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def _staged_training(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """The training set written once to a run folder, for queries that read it several times."""
    path = new_run_dir(spark, label) + "/training_set"
    _training_df(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- models

_TARGETS = ("country", "income")


def predict_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, client_ip, actual_country, predicted_country) for the country model's test rows."""
    out = new_run_dir(spark, "predict_country")
    training = _stage_df(spark, _training_df(spark, data_dir), f"{out}/training_set")
    return mt.country_predictions(spark, training, split_path=f"{out}/split")


def predict_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income model test rows with their features, actual and predicted income."""
    out = new_run_dir(spark, "predict_income")
    training = _stage_df(spark, _training_df(spark, data_dir), f"{out}/training_set")
    return mt.income_predictions(spark, training, split_path=f"{out}/split")


def _model_run(spark: SparkSession, data_dir: str, label: str) -> tuple[mt.ModelRun, str]:
    out = new_run_dir(spark, label)
    return mt.run_model_training(spark, _training_df(spark, data_dir), out), out


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, accuracy, rows) for the country and income models."""
    run, _ = _model_run(spark, data_dir, "model_accuracy")
    return run.accuracy.select("model", "accuracy", "rows")


def model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole model job: normalise the log, train and score both models, export CSVs and metrics."""
    out = new_run_dir(spark, "model_training")
    run_log_normalization(spark, _log(spark, data_dir), _known_ips(spark, data_dir), f"{out}/tables")
    dimension, facts = read_normalized(spark, f"{out}/tables")
    run = mt.run_model_training(spark, normalize.training_set(facts, dimension), f"{out}/models")
    return run.accuracy.select("model", "accuracy", "rows")


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, client_ip, actual, predicted) read back from the two prediction CSV folders."""
    _, out = _model_run(spark, data_dir, "export_predictions")
    return mt.read_predictions(spark, out)


def export_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, value) read back from the four metric lines."""
    _, out = _model_run(spark, data_dir, "export_metrics")
    return mt.read_metrics(spark, f"{out}/metrics")


def income_feature_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """(left_out, test_rows, correct_rows, accuracy) of the income tree with all features and without each one."""
    return mt.income_feature_study(spark, _training_df(spark, data_dir), new_run_dir(spark, "income_feature_study"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, client_ip, predicted_country, predicted_income) of every raw request, by models fitted on the stored log."""
    requests = rq.enrich_requests(_raw(spark, data_dir))
    return mt.score_requests(spark, _training_df(spark, data_dir), requests, new_run_dir(spark, "score_requests"))
