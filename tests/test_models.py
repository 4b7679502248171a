"""The models beat simple baselines on held-out data, avoid data leakage, and handle dirty input."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderlens import read_order_book
from orderlens.functions.dates import order_day, ship_day
from orderlens.models import customer_outlook, order_volume, recommender
from orderlens.models.clusters import ClusteringError, cluster_accounts
from orderlens.models.shipping_time import ShippingTimeModel
from orderlens.models.unusual_orders import order_deviations, find_unusual_orders
from orderlens.plans.joins import BROADCAST_BYTES_SETTING
from orderlens.plans.literals import create_literal_df
from orderlens.queries import predictions
from tests import samples
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.samples import header

CUTOFF = date(2023, 12, 4)

SHIPPED_BY_CUTOFF_SQL = """
    FROM order_headers
    WHERE order_date::DATE <= (SELECT max(order_date)::DATE - 180 FROM order_headers)
      AND shipped_date::DATE <= (SELECT max(order_date)::DATE - 180 FROM order_headers)
"""
PURCHASES_SQL = """
    SELECT DISTINCT customer_id, product_id,
           order_date::DATE > (SELECT max(order_date)::DATE - 90 FROM order_headers) AS is_later
    FROM order_headers JOIN order_details USING (order_id)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
"""


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return read_order_book(spark, messy_dir)


@pytest.fixture(params=["medium_dir", "large_dir"])
def book_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def round_doubles(df):
    return df.select(
        *(F.round(c, 5) if dtype == "double" else c for c, dtype in df.dtypes)
    )


def test_late_shipment_auc_beats_country_baseline(spark, book_dir):
    is_late_sql = "coalesce(shipped_date > required_date, false)::INT"
    late_rates = dict(
        fetch_sql_rows(
            f"SELECT ship_country, avg({is_late_sql}) {SHIPPED_BY_CUTOFF_SQL} GROUP BY 1",
            book_dir,
        )
    )
    pdf = (
        predictions.late_shipment_model(spark, book_dir)
        .dropna(subset="is_late")
        .toPandas()
    )
    baseline_auc = area_under_roc(
        pdf.ship_country.map(late_rates).fillna(0), pdf.is_late
    )
    assert area_under_roc(pdf.late_probability, pdf.is_late) > baseline_auc + 0.1


def test_days_to_ship_model_beats_median_baseline(spark, book_dir):
    sql = (
        f"SELECT median(shipped_date::DATE - order_date::DATE) {SHIPPED_BY_CUTOFF_SQL}"
    )
    ((median,),) = fetch_sql_rows(sql, book_dir)
    pdf = predictions.days_to_ship_model(spark, book_dir).toPandas()
    error = (pdf.actual_days - pdf.predicted_days).abs().mean()
    assert error < 0.92 * (pdf.actual_days - median).abs().mean()


def test_shipping_model_ignores_post_cutoff_shipments_and_survives_save_and_load(
    spark, messy, tmp_path
):
    headers = messy.order_headers
    masked_headers = headers.withColumn(
        "shipped_date", when(ship_day() <= CUTOFF, col("shipped_date"))
    )
    ShippingTimeModel.fit(masked_headers, CUTOFF).save(str(tmp_path))
    edge_cases = [
        header(1),
        header(2, 1, "2030-01-01", "2030-01-03", None, "Unseen", 9),
    ]
    orders = headers.union(samples.make_df(spark, "order_headers", edge_cases)).drop(
        "shipped_date"
    )
    predicted = ShippingTimeModel.load(spark, str(tmp_path)).predict(orders)
    assert_same_rows(
        round_doubles(predicted),
        round_doubles(ShippingTimeModel.fit(headers, CUTOFF).predict(orders)),
    )
    assert all(
        0 <= r.predicted_days < 99 and 0 <= r.late_probability <= 1
        for r in predicted.collect()
    )


def test_shipping_model_predicts_with_empty_training_set(messy):
    model = ShippingTimeModel.fit(messy.order_headers, date(2000, 1, 1))
    rows = model.predict(messy.order_headers).collect()
    assert all(
        row.predicted_days == 0 and 0 <= row.late_probability <= 1 for row in rows
    )


def test_churn_probabilities_beat_base_rate(spark, book_dir):
    sql = """
        SELECT customer_id, cutoff - max(day) FILTER (day <= cutoff) AS recency,
               count(DISTINCT order_id) FILTER (day <= cutoff), max(day) <= cutoff
        FROM (SELECT *, order_date::DATE AS day, max(day) OVER () - 90 AS cutoff FROM order_headers)
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id, cutoff
        HAVING recency IS NOT NULL
    """
    result = predictions.customer_lapse_model(spark, book_dir)
    assert_same_rows(result.drop("lapse_probability"), fetch_sql_rows(sql, book_dir))
    pdf = result.toPandas()
    assert ((pdf.lapse_probability - pdf.lapsed) ** 2).mean() < 0.7 * pdf.lapsed.var(
        ddof=0
    )


def test_spend_forecast_beats_previous_period_baseline(spark, book_dir):
    sql = """
        SELECT customer_id, coalesce(sum(amount) FILTER (age BETWEEN 90 AND 179), 0)::DOUBLE,
               coalesce(sum(amount) FILTER (age < 90), 0)::DOUBLE
        FROM (SELECT *, max(order_date::DATE) OVER () - order_date::DATE AS age FROM order_headers)
        JOIN (SELECT *, unit_price * quantity * (1 - discount) AS amount FROM order_details)
            USING (order_id)
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id
        HAVING max(age) >= 90
    """
    result = predictions.customer_spend_forecast(spark, book_dir)
    assert_same_rows(result.drop("predicted_spend"), fetch_sql_rows(sql, book_dir))
    pdf = result.toPandas()
    error = (pdf.actual_spend - pdf.predicted_spend).abs().sum()
    assert error < 0.98 * (pdf.actual_spend - pdf.previous_spend).abs().sum()


@pytest.mark.parametrize(
    "predict",
    [
        lambda headers, _: customer_outlook.predict_churn(headers, CUTOFF),
        lambda *tables: customer_outlook.forecast_spend(
            customer_outlook.daily_spend(*tables), CUTOFF
        ),
        lambda headers, _: order_volume.forecast_orders(
            order_volume.weekly_orders(headers), CUTOFF
        ),
    ],
    ids=["lapse", "spend", "volume"],
)
def test_forecasts_ignore_post_cutoff_orders(messy, predict):
    full_data_rows = round_doubles(
        predict(messy.order_headers, messy.order_details)
    ).collect()
    cutoff_forecast = predict(
        messy.order_headers.where(order_day() <= CUTOFF), messy.order_details
    )
    assert_same_rows(full_data_rows, round_doubles(cutoff_forecast))
    assert full_data_rows and all(0 <= row[-1] < float("inf") for row in full_data_rows)


def test_volume_forecast_beats_recent_mean_baseline(spark, large_dir):
    rows = predictions.country_order_forecast(spark, large_dir).collect()
    sql = """
        SELECT ship_country, date_trunc('week', order_date)::DATE, count(*)
        FROM order_headers
        GROUP BY ALL
    """
    counts = {(country, week): n for country, week, n in fetch_sql_rows(sql, large_dir)}
    weeks = [
        max(week for _, week in counts if week) - timedelta(weeks=n)
        for n in range(1, 17)
    ]
    assert {row.week_start for row in rows} == set(weeks[:8])
    assert all(row.actual_orders == counts.get(row[:2], 0) for row in rows)

    def compute_recent_mean(country):
        return sum(counts.get((country, week), 0) for week in weeks[8:]) / 8

    error = sum(abs(row.actual_orders - row.predicted_orders) for row in rows)
    assert error < 0.95 * sum(
        abs(row.actual_orders - compute_recent_mean(row.ship_country)) for row in rows
    )


@pytest.mark.parametrize(
    ("data", "least_gain"), [("medium_dir", 1.3), ("large_dir", 1.3), ("messy_dir", 0)]
)
def test_recommendations_are_unpurchased_complete_and_beat_popularity(
    spark, request, data, least_gain
):
    data_dir = request.getfixturevalue(data)
    purchases = pd.DataFrame(
        fetch_sql_rows(PURCHASES_SQL, data_dir),
        columns=["customer", "item", "is_later"],
    )
    history = purchases[~purchases.is_later]
    holdout_pairs = set(map(tuple, purchases[purchases.is_later].values[:, :2]))
    items_by_popularity = list(
        history.groupby("item").size().sort_values(ascending=False, kind="stable").index
    )
    pdf = predictions.product_recommendations(spark, data_dir).toPandas()
    assert list(pdf.bought_later) == [
        pair in holdout_pairs for pair in zip(pdf.customer_id, pdf.product_id)
    ]

    baseline_hits = 0
    recommendations_by_customer = pdf.groupby("customer_id")
    for customer, purchased in history.groupby("customer").item.agg(set).items():
        eligible = [item for item in items_by_popularity if item not in purchased]
        recommended = recommendations_by_customer.get_group(customer)
        assert sorted(recommended.position) == [1, 2, 3, 4, 5][: len(eligible)]
        assert recommended.product_id.is_unique and set(recommended.product_id) <= set(
            eligible
        )
        baseline_hits += sum((customer, item) in holdout_pairs for item in eligible[:5])
    assert pdf.bought_later.sum() >= least_gain * baseline_hits


def test_co_purchased_product_ranks_above_best_seller(spark):
    orders = [(1, [1, 2]), (2, [1, 2]), (3, [9]), (4, [9]), (5, [9]), (6, [1])]
    rows = [
        (customer, customer, product)
        for customer, products in orders
        for product in products
    ]
    purchases = create_literal_df(
        spark, rows, "customer_id bigint, order_id bigint, product_id bigint"
    )
    assert_same_rows(
        recommender.recommend(purchases).where("customer_id = 6"),
        [(6, 1, 2), (6, 2, 9)],
    )


def test_early_termination_does_not_change_recommendations(spark, small_dir):
    book = read_order_book(spark, small_dir)
    purchases = recommender.build_purchase_log(book.order_headers, book.order_details)
    full_scan_df = recommender.recommend(purchases, block_growth=10**6)
    assert_same_rows(recommender.recommend(purchases, block_growth=4), full_scan_df)


def generate_random_orders(customers, orders_each, products):
    """Return (customer, basket) pairs with up to four products each, skewed towards low IDs."""
    draws = np.random.default_rng(7).random((customers * orders_each, 4))
    baskets = (products * draws**2).astype(int).tolist()
    return [(order % customers, set(basket)) for order, basket in enumerate(baskets)]


def make_purchases_df(spark, orders):
    rows = [
        (customer, order, item)
        for order, (customer, items) in enumerate(orders)
        for item in items
    ]
    return spark.createDataFrame(
        rows, "customer_id bigint, order_id bigint, product_id bigint"
    )


def test_shuffled_candidates_per_purchased_product_are_bounded(spark, monkeypatch):
    purchases = make_purchases_df(
        spark, generate_random_orders(customers=100, orders_each=20, products=300)
    )
    original_best_new = recommender._best_new
    candidate_counts = []

    def record_candidate_count(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_best_new(candidates, *args)

    monkeypatch.setattr(recommender, "_best_new", record_candidate_count)
    assert recommender.recommend(purchases).count() == 500
    assert sum(candidate_counts) < 4 * purchases.drop("order_id").distinct().count()


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_recommendations_match_brute_force_scoring(spark, settings, broadcast_bytes):
    settings({BROADCAST_BYTES_SETTING: broadcast_bytes})
    orders = generate_random_orders(customers=30, orders_each=3, products=60)
    # One customer bought nearly everything, one has no co-purchase candidates, and one has only ties.
    orders += [(30, {item}) for item in [*range(3, 60), *range(100, 121)]]
    orders += [(31, {99}), (32, set(range(100, 121))), (33, {110})]
    order_counts = Counter(item for _, items in orders for item in items)
    pair_counts = Counter(
        pair for _, items in orders for pair in permutations(items, 2)
    )
    purchases_by_customer = defaultdict(Counter)
    for customer, items in orders:
        purchases_by_customer[customer].update(items)
    customer_counts = Counter(
        item for weights in purchases_by_customer.values() for item in weights
    )

    expected, prior = [], recommender.PRIOR_ORDERS
    for customer, weights in purchases_by_customer.items():
        scores = {
            item: -1 / count
            for item, count in customer_counts.items()
            if item not in weights
        }
        for (source, item), pair_count in pair_counts.items():
            if source in weights and item in scores:
                popularity_penalty = (
                    order_counts[item] + prior
                ) ** recommender.BEST_SELLER_DISCOUNT
                affinity = (
                    pair_count / (order_counts[source] + prior) / popularity_penalty
                )
                scores[item] = max(scores[item], weights[source] * affinity)
        ranked = sorted((-score, item) for item, score in scores.items())[:5]
        expected += [(customer, rank, item) for rank, (_, item) in enumerate(ranked, 1)]
    assert_same_rows(
        recommender.recommend(make_purchases_df(spark, orders), block_growth=4),
        expected,
    )


@pytest.mark.parametrize("copies", [10, 11])
def test_purchase_log_ignores_duplicates_of_unrelated_header(spark, messy, copies):
    duplicate_headers = samples.make_df(spark, "order_headers", [header(-77)] * copies)
    assert_same_rows(
        recommender.build_purchase_log(
            messy.order_headers.union(duplicate_headers), messy.order_details
        ),
        recommender.build_purchase_log(messy.order_headers, messy.order_details),
    )


def test_seasonal_amplitude_grows_smoothly_with_history_length(spark):
    def compute_amplitude_ratio(weeks):
        """Return the fraction of the seasonal decline forecast when orders peak at the cutoff."""
        rows = [
            (
                "AA",
                CUTOFF - timedelta(weeks=n),
                int(1000 * np.exp(np.cos(n * 2 * np.pi / 52.18))),
            )
            for n in range(1, weeks + 1)
        ]
        weekly_df = create_literal_df(
            spark, rows, "ship_country string, week_start date, orders bigint"
        )
        predicted = [
            row[-1]
            for row in order_volume.forecast_orders(weekly_df, CUTOFF, 27).collect()
        ]
        return np.log(predicted[0] / predicted[-1]) / 2

    ratio_3_weeks, ratio_51_weeks, ratio_52_weeks = map(
        compute_amplitude_ratio, (3, 51, 52)
    )
    assert (
        abs(ratio_3_weeks) < 0.05
        and 0.8 < ratio_51_weeks < ratio_52_weeks < ratio_51_weeks + 0.02
    )


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("orderlens.models.clusters.MAX_ITERATIONS", 1)
    monkeypatch.setattr("orderlens.models.clusters.MAX_STARTS", 1)
    accounts = spark.range(1, 200).selectExpr(
        "id recency", "id frequency", "double(id) monetary"
    )
    with pytest.raises(ClusteringError):
        cluster_accounts(accounts)


def test_clusters_converge_with_lower_inertia_than_segments(spark, book_dir):
    pdf = predictions.rfm_clusters(spark, book_dir).toPandas()
    features = pd.DataFrame(
        {"r": pdf.recency, "f": np.log(pdf.frequency), "m": np.log(pdf.monetary)}
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(groups):
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(pdf.cluster).mean().to_numpy()
    nearest_cluster = (
        np.linalg.norm(features.to_numpy()[:, None] - centroids, axis=2).argmin(axis=1)
        + 1
    )
    assert len(centroids) == 5 and (nearest_cluster == pdf.cluster).mean() > 0.98
    assert compute_inertia(pdf.cluster) < compute_inertia(pdf.segment)
    assert pdf.groupby("cluster").monetary.mean().is_monotonic_increasing


def test_cluster_count_is_capped_by_distinct_accounts(spark):
    rows = [(3, 1, 50.0), (3, 1, 50.0), (3, 1, 7.0), (None, 1, 7.0), (3, 1, 0.0)]
    accounts = create_literal_df(
        spark, rows, "recency bigint, frequency bigint, monetary double"
    )
    clusters = cluster_accounts(accounts).select("monetary", "cluster")
    assert_same_rows(clusters, [(7.0, 1), (50.0, 2), (50.0, 2)])
    single_cluster_df = cluster_accounts(accounts.where("monetary = 50"))
    assert_same_rows(single_cluster_df.select("cluster"), [(1,), (1,)])


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    """Customer 0 always orders in bulk, so the same order size is anomalous only for customer 1."""
    normal_lines = [
        (n, n % 3, 10, (1000 if n % 20 == 0 else 10) + n % 7, 0) for n in range(1200)
    ]
    anomalies = {
        2001: ("size", [(0, 10, 1000, 0)]),
        2002: ("price", [(0, 20, 6, 0)]),
        2003: ("discount", [(0, 10, 12, 0.9)]),
        2004: ("mix", [(3, 10, 12, 0)]),
        2005: ("lines", [(0, 10, 1, 0)] * 12),
    }
    anomalous_lines = [
        (order, *line) for order, (_, lines) in anomalies.items() for line in lines
    ]
    book = samples.book(
        spark,
        products=[(product, "Item", product // 3, None, 10) for product in range(4)],
        order_headers=[
            header(order, order % 20) for order in [*range(1200), *anomalies, 2006]
        ],
        order_details=[*normal_lines, *anomalous_lines, (2006, 0)],
    )
    flagged = find_unusual_orders(book).select("order_id", "reason")
    assert dict(flagged.collect()) == {
        order: reason for order, (reason, _) in anomalies.items()
    }


def test_new_category_deviation_depends_on_history_length(spark):
    """Customers with IDs of 100 or more have two orders in different categories, which is normal for them."""
    long_history_orders = [(n, n % 5, 0) for n in range(400)] + [(400, 0, 1)]
    short_history_orders = [(n, n // 2, n % 2) for n in range(1000, 1020)]
    book = samples.book(
        spark,
        products=[(product, "Item", product) for product in range(2)],
        order_headers=[
            header(order, customer)
            for order, customer, _ in long_history_orders + short_history_orders
        ],
        order_details=[
            (order, product, 1, 1, 0)
            for order, _, product in long_history_orders + short_history_orders
        ],
    )
    deviations = dict(
        order_deviations(book).select("order_id", "mix_deviation").collect()
    )
    assert deviations[400] > 4 and deviations[1000] == pytest.approx(0)


def test_flags_all_invalid_discounts_with_low_overall_flag_rate(spark, medium_dir):
    sql = """
        SELECT order_id, max(discount) > 1
        FROM order_headers JOIN order_details USING (order_id)
        WHERE customer_id IS NOT NULL
        GROUP BY order_id
    """
    orders = dict(fetch_sql_rows(sql, medium_dir))
    flagged = {
        row.order_id
        for row in predictions.unusual_order_detection(spark, medium_dir).collect()
    }
    assert {
        order for order, has_invalid_discount in orders.items() if has_invalid_discount
    } <= flagged
    assert 0 < len(flagged) < 0.03 * len(orders)
