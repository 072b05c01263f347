"""Test models and approximations against dense linear algebra, exact counts and held-out data."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from macrofeeds.models.decomposition import (
    hodrick_prescott_trend,
    pmi_common_factor,
    pmi_trend,
)
from macrofeeds.models.feed_classifier import capture_feed_classifier, with_terms
from macrofeeds.models.forecasting import pmi_next_reading, reservoir_level_forecast
from macrofeeds.models.seasons import reservoir_season_clusters
from macrofeeds.models.selector_repair import redesign_selectors, selector_repair
from macrofeeds.operators.markup import parse
from macrofeeds.operators.selectors import ByPath, Elements
from macrofeeds.plans.histories.levels import approx_level_percentiles
from macrofeeds.plans.monitoring.volume import approx_distinct_versions
from macrofeeds.workspace import Workspace
from tests.sample_pages import anchors, forecast_page, fuel_page, minutes_page
from tests.support import assert_rows, capture, sample_dir, run_reference_sql

CODES = ("829", "1062", "173", "176", "594", "831")


def month(index: int) -> date:
    return date(2000 + index // 12, index % 12 + 1, 1)


def with_entry_ids(rows) -> list[tuple]:
    return [(entry_id, *row) for entry_id, row in enumerate(rows)]


def solve_dense_trend(values: np.ndarray) -> np.ndarray:
    second_diff = np.diff(np.eye(len(values)), 2, axis=0)
    system = np.diag(~np.isnan(values)) + 14_400 * second_diff.T @ second_diff
    return np.linalg.solve(system, np.nan_to_num(values))


def load_sample_levels() -> list[tuple]:
    """Return the sample reservoir readings as (url, subsystem, day, level) tuples."""
    return [
        row[:4]
        for row in run_reference_sql("reservoir_daily_series", sample_dir())[1]
        if row[4] == 0
    ]


@pytest.mark.parametrize("length", [3, 4, 5, 400])
def test_banded_trend_matches_dense_solution(length):
    values = 50 + np.random.default_rng(length).normal(size=length).cumsum()
    values[3 : length // 2] = np.nan
    np.testing.assert_allclose(
        hodrick_prescott_trend(values, 14_400), solve_dense_trend(values), atol=1e-6
    )


def test_trend_preserves_linear_series_across_long_gap():
    line = 40 + np.arange(1500) / 100
    values = np.where((line == 40) | (line > 54), line, np.nan)
    np.testing.assert_allclose(hodrick_prescott_trend(values, 14_400), line, atol=1e-7)


def test_trend_fills_missing_months_and_skips_short_series(inputs):
    values = {0: 50.0, 1: 55.0, 4: 47.0, 13: 52.0}
    rows = [("a", month(1), 99.0), *[("a", month(n), v) for n, v in values.items()]]
    rows += [
        ("a", month(20), float("nan")),
        ("a", None, 1.0),
        ("b", month(0), 1.0),
        ("b", month(9), 2.0),
    ]
    trend = solve_dense_trend(np.array([values.get(n, np.nan) for n in range(14)]))
    expected = [("a", month(n), values.get(n), float(trend[n])) for n in range(14)]
    assert_rows(
        inputs.add("pmi_history", with_entry_ids(rows)).run(pmi_trend), expected
    )


def test_common_factor_matches_svd(inputs):
    rng = np.random.default_rng(1)
    panel = 50 + rng.normal(size=(24, 6)) + rng.normal(size=(24, 1))
    constant = np.column_stack([panel[:, :5], np.full(24, 50.1)])
    rows = [
        (f"https://{host}/{code}.json", month(n), float(value))
        for host, months in (
            ("good", panel),
            ("short", panel[:23]),
            ("constant", constant),
        )
        for n, values in enumerate(months)
        for code, value in zip(CODES, values)
    ]
    inputs.add(
        "pmi_history",
        with_entry_ids([*rows, ("https://good/829.json", month(30), 80.0)]),
    )
    standardized = (panel - panel.mean(axis=0)) / panel.std(axis=0, ddof=1)
    _, singular_values, components = np.linalg.svd(standardized)
    weights = components[0] * np.sign(components[0].sum())
    variance_ratio = float(singular_values[0] ** 2 / (singular_values**2).sum())
    expected = [
        ("good", month(n), float(50 + s), variance_ratio)
        for n, s in enumerate(standardized @ weights)
    ]
    assert_rows(inputs.run(pmi_common_factor), expected)
    weights_df = inputs.spark.read.parquet(
        inputs.space.path("pmi_common_factor/weights/*")
    )
    assert_rows(weights_df, [("good", *weights.tolist())])


@pytest.mark.parametrize(
    ("job", "power", "limit"),
    [(pmi_next_reading, 2, 0.98), (reservoir_level_forecast, 1, 0.8)],
)
def test_forecasts_beat_last_value_baseline(spark, tmp_path, job, power, limit):
    rows = job(spark, sample_dir(), str(tmp_path)).toPandas()
    error, baseline_error = (
        np.linalg.norm(rows[c] - rows.actual, power) for c in ("predicted", "baseline")
    )
    assert len(rows) >= 300 and error <= limit * baseline_error
    assert (
        Workspace(spark, sample_dir(), str(tmp_path)).latest_model(job.__name__).stages
    )


def test_held_out_month_only_affects_later_predictions(inputs):
    values = 50 + np.random.default_rng(2).normal(size=60)
    inputs.add(
        "pmi_history",
        with_entry_ids(("u", month(n), float(values[n])) for n in range(60) if n != 55),
    )
    before = dict(inputs.run(pmi_next_reading).select("month", "predicted").collect())
    inputs.add("pmi_history", [(99, "u", month(48), 90.0)])
    after = dict(inputs.run(pmi_next_reading).select("month", "predicted").collect())
    assert sorted(after) == [month(n) for n in range(48, 60) if n not in (55, 56)]
    assert [day for day in after if after[day] == before[day]] == [month(48)]


def test_held_out_level_only_affects_predictions_after_30_days(inputs):
    days = [date(2020, 1, 1) + timedelta(days=n) for n in range(580)]
    levels = (
        50
        + 20 * np.sin(np.arange(580) / 58)
        + np.random.default_rng(3).normal(size=580)
    )
    inputs.add(
        "reservoir_history",
        with_entry_ids(
            ("u", f"{d:%d/%m/%Y}", "s", f"{v:.2f}%") for d, v in zip(days, levels)
        ),
    )
    before = dict(
        inputs.run(reservoir_level_forecast).select("day", "predicted").collect()
    )
    inputs.add(
        "reservoir_history", [(-1, "u", f"{days[490]:%d/%m/%Y}", "s", "999.00%")]
    )
    after = inputs.run(reservoir_level_forecast).orderBy("day").collect()
    assert [row.day for row in after] == days[500:]
    assert (
        next(row.day for row in after if row.predicted != before[row.day]) == days[520]
    )
    assert after[20].baseline == 999


def test_prediction_falls_back_to_baseline_without_prior_years(inputs):
    inputs.add(
        "pmi_history", with_entry_ids([("u", month(0), 51.0), ("u", month(1), 52.0)])
    )
    assert_rows(inputs.run(pmi_next_reading), [("u", month(1), 52.0, 51.0, 51.0)])


def test_saved_classifier_predicts_held_out_captures(spark, tmp_path):
    predictions_df = capture_feed_classifier(spark, sample_dir(), str(tmp_path))
    rows = predictions_df.toPandas()
    labeled = rows.dropna(subset="feed")
    assert rows.predicted_feed.notna().all() and 100 <= len(labeled) < len(rows)
    assert (labeled.doc_id % 5 == 0).all() and (
        labeled.feed == labeled.predicted_feed
    ).mean() >= 0.9
    bodies_df = spark.read.parquet(f"{sample_dir()}/captures.parquet").select(
        "doc_id", "body"
    )
    model = Workspace(spark, sample_dir(), str(tmp_path)).latest_model(
        "capture_feed_classifier"
    )
    rescored_df = model.transform(
        with_terms(bodies_df.where(col("doc_id").isin(rows.doc_id.tolist())))
    )
    assert_rows(
        rescored_df.select("doc_id", "predicted_feed").distinct(),
        predictions_df.drop("feed").collect(),
    )


def test_classifier_handles_single_label_and_bodies_without_markup(inputs):
    rows = [
        capture(1, "pmi", "{}"),
        capture(2, None, "texto"),
        capture(-5, "new", "<p>"),
        capture(10, "x", "\xa0"),
    ]
    predictions_df = inputs.add("captures", rows * 2).run(capture_feed_classifier)
    assert_rows(predictions_df, [(2, None, "pmi"), (-5, "new", "pmi")])


def test_profiles_are_assigned_to_nearest_centroid(spark, tmp_path):
    monthly_levels = defaultdict(lambda: defaultdict(list))
    for url, subsystem, day, level in load_sample_levels():
        monthly_levels[url, subsystem][day.month].append(level)
    means = {
        key: np.array([np.mean(m[n + 1]) for n in range(12)])
        for key, m in monthly_levels.items()
        if len(m) == 12
    }
    rows = reservoir_season_clusters(spark, sample_dir(), str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == sorted(means)
    profiles = np.array([means[row[:2]] - means[row[:2]].mean() for row in rows])
    clusters = np.array([row.cluster for row in rows])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_array_equal(distances.argmin(axis=1), clusters)
    np.testing.assert_allclose(
        [row.distance for row in rows], distances.min(axis=1), atol=1e-9
    )
    np.testing.assert_allclose([row.swing for row in rows], np.ptp(profiles, axis=1))
    centroids_df = spark.read.parquet(
        f"{tmp_path}/reservoir_season_clusters/centres/*"
    ).orderBy("cluster")
    np.testing.assert_allclose(
        [row.centre for row in centroids_df.collect()], centroids, atol=1e-9
    )


@pytest.mark.parametrize(
    ("peaks", "n_clusters"), [([0], 1), ([0, 0, 5], 2), ([0] * 200 + [1, 2, 3], 4)]
)
def test_cluster_count_matches_distinct_profile_count(inputs, peaks, n_clusters):
    rows = [
        (f"u{series}", f"{month(n):%d/%m/%Y}", "s", "50.01%" if n == peak else "50.00%")
        for series, peak in enumerate(peaks)
        for n in range(12)
    ]
    actual = (
        inputs.add("reservoir_history", with_entry_ids(rows))
        .run(reservoir_season_clusters)
        .collect()
    )
    assert {row.cluster for row in actual} == set(range(n_clusters))


def test_approx_distinct_counts_are_within_five_percent(spark):
    distinct_values = defaultdict(lambda: (set(), set()))
    for row in pq.read_table(f"{sample_dir('sf0.1')}/captures.parquet").to_pylist():
        if row["status"] == 200 and row["body"] is not None:
            for period in (f"{row['fetched_at']:%Y%m}", "all"):
                bodies, urls = distinct_values[row["feed"] or "unknown", period]
                bodies.add(row["body"])
                urls.add(row["url"])
    estimates = approx_distinct_versions(spark, sample_dir("sf0.1")).collect()
    assert sorted(row[:2] for row in estimates) == sorted(distinct_values)
    for row in estimates:
        assert row[2:] == pytest.approx(
            [len(values) for values in distinct_values[row[:2]]], rel=0.05
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark):
    groups = defaultdict(list)
    for _, subsystem, day, level in load_sample_levels():
        groups[subsystem, day.month].append(level)
    rows = approx_level_percentiles(spark, sample_dir()).collect()
    assert {row[:2]: row.n_readings for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        ranked, n = list(enumerate(sorted(groups[row[:2]]), 1)), row.n_readings
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            assert any(
                v == estimate and abs(rank - quantile * n) <= 0.01 * n + 1
                for rank, v in ranked
            )


def test_repairs_selectors_for_moved_links_and_renamed_classes(inputs):
    decoy = "<nav><a href='/ata_1.pdf'>Baixar</a></nav>"
    moved_page = decoy + minutes_page("/ata_9.pdf", wrappers="div/div/div")
    renamed_class_page = decoy + anchors("botao", "/base_8.xlsx", "/base_9.xlsx")
    pages = [
        *[("policy_minutes", decoy + minutes_page(f"/ata_{n}.pdf")) for n in (2, 3)],
        ("policy_minutes", moved_page),
        ("policy_minutes", decoy),
        ("household_debt", decoy + anchors("download", "/base_1.xlsx", "/base_2.xlsx")),
        ("household_debt", renamed_class_page),
    ]
    rows = [capture(n, feed, page) for n, (feed, page) in enumerate(pages)]
    inputs.add(
        "captures",
        [
            *rows,
            *rows,
            capture(9, "policy_minutes", moved_page, url="https://new.example"),
        ],
    )
    results = inputs.run(selector_repair).orderBy("example_doc_id").collect()
    assert [row.example_doc_id for row in results if not row.proposal] == [3, 9]
    proposals = [row for row in results if row.proposal]
    assert [(row.example_doc_id, row.n_pages) for row in proposals] == [(2, 1), (5, 1)]
    assert Elements(ByPath(proposals[0].proposal)).read(parse(moved_page)) == [
        ("Baixar", "/ata_9.pdf")
    ]
    assert proposals[1].proposal == "a.botao"


def test_repairs_sample_redesigns_without_false_positives(spark):
    proposals = (
        selector_repair(spark, sample_dir("sf0.1")).dropna(subset="proposal").collect()
    )
    assert {(row.feed, row.proposal.replace("[1]", "")) for row in proposals} == {
        ("employment", "h2.outstanding-titles"),
        ("fiscal_forecasts", "div.linha-simples-dado col-xs-1"),
        ("household_debt", "a.Download"),
        (
            "inflation_targets",
            "/html/body/app-root/app-root/div/div/main/dynamic-comp/div/div[6]/div/div/table",
        ),
        (
            "policy_minutes",
            "/html/body/app-root/div/div/div/div/div/div/div[2]/download/div/div/div/a",
        ),
    }


def test_repairs_grids_versioned_links_and_paths_matching_wrong_element(inputs):
    grid = forecast_page(("Produto", "1,5", "2,5"), ("Juros", "9", "8"))
    link = "<p><a href='/wp-content/uploads/proxy-funds-rate-data.xlsx?1'>Dados</a>"
    card = fuel_page("/quadro-1.png", "Paridade - 02/05/2024")
    pages = {
        "fiscal_forecasts": (grid, grid.replace("col-xs", "grid")),
        "proxy_rate": (link, link.replace("wp-content", "files")),
        "fuel_report": (
            card,
            fuel_page("/cartaz.png", "Encontro") + card.replace("page", "other"),
        ),
    }
    bodies = [(feed, body) for feed, versions in pages.items() for body in versions]
    inputs.add("captures", [capture(n, *page) for n, page in enumerate(bodies)])
    proposals_df = inputs.run(selector_repair)
    assert_rows(
        proposals_df.where("feed = 'fiscal_forecasts'").select("proposal"),
        [("div.grid-8 linha-simples-titulo",), ("div.grid-1 linha-simples-dado",)],
    )
    assert_rows(
        proposals_df.where("feed <> 'fiscal_forecasts'").select("target", "example"),
        [
            ("link", "/files/uploads/proxy-funds-rate-data.xlsx?1"),
            ("link", "/quadro-1.png"),
            ("date", "Paridade - 02/05/2024"),
        ],
    )


def test_proposals_for_held_out_redesigns_match_old_layout_values(spark):
    proposals_df = redesign_selectors(spark, sample_dir("sf0.1"))
    n_confirmed, n_checked = (
        proposals_df.groupBy().sum("n_confirmed", "n_checked").first()
    )
    assert n_checked > 1000 and n_confirmed > 0.9 * n_checked
