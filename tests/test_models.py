"""Model tests: holdout accuracy, data leakage checks, and detection of injected patterns."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bucketlens.duckdb_sql import build_statement
from bucketlens.models import (
    abuse,
    demand,
    key_templates,
    latency,
    learning,
    root_causes,
    segments,
    upload_failures,
)
from bucketlens.plans.parsing import read_downloads
from bucketlens.schemas import IP_NETWORK
from tests.comparison import run_duckdb
from tests.logs import (
    DAY,
    HOUR,
    START,
    multiset,
    download,
    make_downloads_df,
    collect_rows,
    table,
    upload,
)


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def load_download_requests(input_dir):
    return run_duckdb(build_statement("download_requests"), input_dir).to_pandas()


def values(df, column):
    return sorted(row[column] for row in df.collect())


class TestResponseTimes:
    def test_outperforms_median_baseline(self, spark, data_dir):
        valid_pdf = load_download_requests(data_dir).query(
            "method == 'GET' and respcode == 200 and fsize > 0 and resptime > 0"
        )
        is_holdout = valid_pdf.date == valid_pdf.date.max()
        scored_pdf = latency.query_response_time_model(spark, data_dir).toPandas()
        assert sorted(scored_pdf.resptime) == sorted(valid_pdf[is_holdout].resptime)
        baseline_error = (
            np.log(valid_pdf[~is_holdout].resptime.median() / scored_pdf.resptime)
            .abs()
            .mean()
        )
        assert (
            np.log(scored_pdf.predicted_ms / scored_pdf.resptime).abs().mean()
            <= 0.35 * baseline_error
        )

    def test_scores_edge_cases_without_leaking_holdout_times(self, spark):
        train_rows = [
            download(offset, uid=uid, resptime=ms)
            for offset in range(30)
            for uid, ms in [("1", 50), ("2", 800)]
        ]

        def predict(resptime):
            cases = [
                {},
                {"uid": "2"},
                {"uid": None, "client": None, "timestamp": None, "fsize": 2**62},
            ]
            holdout_rows = [
                download(DAY, resptime=resptime, **overrides) for overrides in cases
            ]
            return values(
                latency.response_time_model(
                    make_downloads_df(spark, train_rows + holdout_rows)
                ),
                "predicted_ms",
            )

        fast_ms, slow_ms, edge_case_ms = predict(10)
        assert (fast_ms, slow_ms) == pytest.approx((50, 800), rel=0.25)
        assert 0 < edge_case_ms < np.inf
        assert predict(90_000) == pytest.approx([fast_ms, slow_ms, edge_case_ms])

    def test_predicts_with_single_date_input(self, spark):
        assert (
            latency.response_time_model(make_downloads_df(spark, [download()]))
            .first()
            .predicted_ms
            > 0
        )


@pytest.mark.parametrize("extract", ["data_dir", "awkward_dir"])
def test_speed_effects_match_closed_form_ridge_solution(spark, request, extract):
    input_dir = request.getfixturevalue(extract)
    requests_pdf = load_download_requests(input_dir).query(
        "method == 'GET' and respcode == 200 and fsize > 100000 and resptime > 0 and uid != '' and has_client"
    )
    design_pdf = pd.concat(
        {
            "account": pd.get_dummies(requests_pdf.uid),
            "client": pd.get_dummies(requests_pdf.client),
        },
        axis=1,
    )
    matrix = design_pdf.to_numpy(float)
    target = np.log(requests_pdf.fsize / requests_pdf.resptime).to_numpy()
    effects = np.linalg.solve(
        matrix.T @ matrix + 10 * np.eye(matrix.shape[1]),
        matrix.T @ (target - target.mean()),
    )

    actual_pdf = (
        latency.query_speed_effects(spark, input_dir)
        .toPandas()
        .set_index(["kind", "name"])
    )
    assert actual_pdf.requests.to_dict() == design_pdf.sum().to_dict()
    assert actual_pdf.factor.to_dict() == pytest.approx(
        dict(zip(design_pdf.columns, np.exp(effects))), rel=0.005
    )


class TestUploadFailures:
    def test_failures_rank_above_successes(self, spark, data_dir):
        scored_pdf = upload_failures.query_upload_failure_model(
            spark, data_dir
        ).toPandas()
        assert area_under_roc(scored_pdf.failed, scored_pdf.probability) >= 0.7
        assert scored_pdf.probability.mean() == pytest.approx(
            scored_pdf.failed.mean(), abs=0.05
        )

    def test_scores_edge_cases_without_leaking_holdout_responses(self, spark):
        faulty_headers = {"User-Agent": "Faulty/0.1"}
        train_rows = [upload(), upload(request=faulty_headers, respcode=500)] * 100

        def predict(**response_fields):
            cases = [
                {},
                {"request": faulty_headers},
                {"reqheader": None, "path": None, "method": None},
            ]
            holdout_rows = [
                upload(DAY, **overrides, **response_fields) for overrides in cases
            ] + [upload(DAY, respcode=None)]
            return values(
                upload_failures.upload_failure_model(
                    table(spark, train_rows + holdout_rows)
                ),
                "probability",
            )

        healthy_prob, unseen_prob, faulty_prob = predict(respcode=200)
        assert healthy_prob < 0.2 < unseen_prob < 0.8 < faulty_prob
        assert predict(respcode=503, resptime=1, respheader=None) == pytest.approx(
            [healthy_prob, unseen_prob, faulty_prob]
        )

    def test_predicts_low_probability_without_training_failures(self, spark):
        scored_df = upload_failures.upload_failure_model(
            table(spark, [upload()] * 8 + [upload(DAY)])
        )
        assert values(scored_df, "probability") == [0.1]


class TestDemand:
    def test_reread_objects_rank_above_other_objects(self, spark, data_dir):
        scored_pdf = (
            demand.query_object_reread_model(spark, data_dir)
            .toPandas()
            .set_index(["uid", "key"])
        )
        assert area_under_roc(scored_pdf.read_again, scored_pdf.probability) >= 0.68

        reads_pdf = load_download_requests(data_dir).query(
            "served and uid != '' and key != ''"
        )
        cutoff = pd.Timestamp(reads_pdf.date.max()).timestamp()
        past_counts = (
            reads_pdf[reads_pdf.seconds < cutoff].groupby(["uid", "key"]).size()
        )
        holdout_counts = (
            reads_pdf[reads_pdf.seconds.between(cutoff, cutoff + DAY - 1)]
            .groupby(["uid", "key"])
            .size()
        )
        assert scored_pdf.past_requests.to_dict() == past_counts.to_dict()
        assert set(scored_pdf.index[scored_pdf.read_again]) == set(
            past_counts.index
        ) & set(holdout_counts.index)

    def test_forecast_outperforms_mean_baseline(self, spark, data_root):
        forecast_pdf = demand.query_account_traffic_forecast(
            spark, f"{data_root}/sf0.1"
        ).toPandas()
        forecast_pdf["flat"] = forecast_pdf.actual.mean()
        for group_col, max_error_ratio in [("uid", 0.7), ("hour_start", 0.45)]:
            totals = forecast_pdf.groupby(group_col)[
                ["actual", "forecast", "flat"]
            ].sum()
            assert (totals.forecast - totals.actual).abs().mean() <= max_error_ratio * (
                totals.flat - totals.actual
            ).abs().mean()

    def test_forecasts_steady_traffic_exactly(self, spark):
        rows = [
            download(day * DAY + 9 * HOUR) for day in range(3) for _ in range(5)
        ] + [download(0, uid=None)]
        rows += [
            download(3 * DAY + HOUR),
            download(3 * DAY, uid="new"),
            download(4 * DAY, filed=3 * DAY),
        ]
        rows += [download(-START, filed=0, uid="from 1970")]
        forecast_df = demand.account_traffic_forecast(
            make_downloads_df(spark, rows)
        ).withColumn("forecast", F.round("forecast", 9))
        assert collect_rows(forecast_df, "uid") == {("1",): 24, ("from 1970",): 24}
        assert collect_rows(
            forecast_df.where("actual <> 0 OR forecast <> 0")
        ) == multiset(
            ("1", START + 3 * DAY + HOUR, 1, 0.0),
            ("1", START + 3 * DAY + 9 * HOUR, 0, 5.0),
        )

    @pytest.mark.parametrize(
        ("model", "column"),
        [
            (demand.object_reread_model, "probability"),
            (demand.account_traffic_forecast, "forecast"),
        ],
    )
    def test_holdout_day_does_not_leak(self, spark, data_root, model, column):
        downloads_df = read_downloads(spark, f"{data_root}/sf0.001")
        cutoff = downloads_df.agg(
            F.unix_date(F.max("date")).cast("long") * DAY
        ).first()[0]
        masked_df = downloads_df.withColumn(
            "uid", F.when(F.col("timestamp") < cutoff, F.col("uid")).otherwise("")
        )
        assert values(model(masked_df), column) == pytest.approx(
            values(model(downloads_df), column)
        )


class TestSegments:
    def test_clusters_are_compact_and_converged(self, spark, data_dir):
        accounts_pdf = (
            segments.query_account_segments(spark, data_dir)
            .toPandas()
            .set_index("uid")
            .sort_index()
        )
        served_pdf = load_download_requests(data_dir).query(
            "served and fsize > 0 and uid != ''"
        )
        request_features = [
            np.log(served_pdf.fsize),
            served_pdf.x_from_cdn != "",
            served_pdf.respcode == 206,
        ]
        account_features = [
            np.log(served_pdf.groupby("uid").size()),
            *[feature.groupby(served_pdf.uid).mean() for feature in request_features],
        ]
        points = np.column_stack(account_features)
        assert accounts_pdf.drop(columns="segment").to_numpy() == pytest.approx(points)

        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = np.array(
            [points[accounts_pdf.segment == label].mean(axis=0) for label in range(5)]
        )
        assert ((points - centroids[accounts_pdf.segment]) ** 2).sum() <= 0.45 * (
            points**2
        ).sum()
        assert (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == accounts_pdf.segment
        ).mean() >= 0.98

    @pytest.mark.parametrize(("sizes", "kinds"), [([7, 7, 7], 1), ([7, 7, 7_000], 2)])
    def test_accounts_with_identical_features_share_segment(self, spark, sizes, kinds):
        rows = [download(uid=uid, fsize=size) for uid, size in enumerate(sizes)]
        assert (
            len(
                collect_rows(
                    segments.account_segments(make_downloads_df(spark, rows)), "segment"
                )
            )
            == kinds
        )


def test_distinguishes_abusive_clients_from_high_traffic_gateway(spark):
    user_headers = [{"User-Agent": f"Viewer/{n % 40}"} for n in range(2_000)]
    downloads = [
        download(
            n,
            client="gateway",
            key=f"k{n}",
            request=headers,
            respcode=404 if n % 30 == 0 else 200,
        )
        for n, headers in enumerate(user_headers)
    ]
    downloads += [download(n, client="scraper", key=f"k{n}") for n in range(100)]
    downloads += [
        download(n * 90, client="guesser", key=f"{n}.bak", respcode=404)
        for n in range(40)
    ]
    downloads += [download(n, client="retrier", respcode=404) for n in range(100)]
    downloads += [
        download(client="unlucky", respcode=403),
        download(client="unknown"),
        download(reqheader=None),
    ]
    # Synthetic tokens with different account IDs in the request and the response.
    uploads = [
        upload(n, address="forger", request={"Token": {"uid": f"victim{n}"}})
        for n in range(40)
    ]
    scores_df = abuse.abusive_client_detection(
        make_downloads_df(spark, downloads), table(spark, uploads)
    )
    assert dict(scores_df.select("client", "verdict").collect()) == {
        "gateway": "ordinary",
        "retrier": "ordinary",
        "unlucky": "ordinary",
        "scraper": "scraping",
        "guesser": "key_guessing",
        "forger": "token_abuse",
    }


class TestRootCauses:
    def test_detects_injected_causes_without_false_positives(self, spark):
        rng = random.Random(3)
        slowdown_predicates = {
            4: lambda uid, cdn, network: True,
            9: lambda uid, cdn, network: cdn == "big" or (uid == "a" and network == 2),
        }
        rows = []
        for slot in range(16):
            for _ in range(200):
                route = (
                    rng.choice("abc"),
                    rng.choice(["big", "big", "big", "small", None]),
                    rng.choice([1, 2]),
                )
                factor = (
                    12
                    if slot in slowdown_predicates and slowdown_predicates[slot](*route)
                    else 1
                )
                uid, cdn, network = route
                resptime = int(100 * factor * rng.lognormvariate(0, 0.3))
                headers = {"X-From-Cdn": cdn}
                rows.append(
                    download(
                        slot * 600,
                        uid=uid,
                        client=f"10.{network}.0.1",
                        request=headers,
                        resptime=resptime,
                    )
                )
        networks_df = table(
            spark,
            [("10.1.0.0/16", "one", None), ("10.2.0.0/16", "two", None)],
            IP_NETWORK,
        )
        causes_df = root_causes.slowdown_root_causes(
            make_downloads_df(spark, rows), networks_df
        )
        assert collect_rows(
            causes_df, "start_time", "cause", *root_causes.ATTRIBUTES
        ) == multiset(
            (START + 4 * 600, 1, None, None, None, None, None),
            (START + 9 * 600, 1, None, "big", None, None, None),
            (START + 9 * 600, 2, "a", None, "two", None, None),
        )
        assert all(
            row.usual_speed / row.speed == pytest.approx(12, rel=0.25)
            for row in causes_df.collect()
        )

    def test_detects_cause_with_four_attributes(self, spark):
        def make_request(offset, uid, cdn, network, storage):
            resptime = (
                2_000
                if (offset, uid, cdn, network, storage) == (0, "a", "big", 1, 1)
                else 100
            )
            headers = {
                "request": {"X-From-Cdn": cdn},
                "response": {"FileType": storage},
            }
            return download(
                offset,
                uid=uid,
                client=f"10.{network}.0.1",
                resptime=resptime,
                **headers,
            )

        routes = product(range(0, HOUR, 600), "ab", ["big", "small"], [1, 2], [0, 1])
        rows = [make_request(*route) for route in routes] + [
            make_request(0, "a", "big", 1, 1)
        ] * 20
        networks_df = table(
            spark,
            [("10.1.0.0/16", "one", None), ("10.2.0.0/16", "two", None)],
            IP_NETWORK,
        )
        causes_df = root_causes.slowdown_root_causes(
            make_downloads_df(spark, rows), networks_df
        )
        assert collect_rows(causes_df, *root_causes.ATTRIBUTES) == multiset(
            ("a", "big", "one", "1", None)
        )

    def test_explains_every_slow_period_in_dataset(self, spark, data_dir):
        causes_pdf = root_causes.query_slowdown_root_causes(spark, data_dir).toPandas()
        periods_pdf = run_duckdb(build_statement("slow_periods"), data_dir).to_pandas()
        assert set(zip(causes_pdf.start_time, causes_pdf.end_time)) == set(
            zip(periods_pdf.start_time, periods_pdf.end_time)
        )
        assert (
            causes_pdf.groupby("start_time")[["request_share", "explained_share"]]
            .sum()
            .max()
            .max()
            <= 1 + 1e-9
        )


class TestKeyTemplates:
    def test_replaces_variable_tokens_and_preserves_literals(self, spark):
        names = ["ann", "bo b", 'say "hi"', "照片", "eve"]
        keys = [
            f"{prefix}/2024/02/{name}-{n}.mp4"
            for prefix in ("clips", "films")
            for name in names
            for n in (1, 22)
        ]
        keys += [f"logs/app-2024-02-2{day}.tar.gz" for day in range(3)]
        keys += [
            "blob/9f86d081884c7d65",
            "blob/123e4567-e89b-12d3-a456-426614174000",
            "index.html",
            "index.html",
        ]
        rows = [download(key=key) for key in keys] + [
            download(uid="2", key="clips/2024/02/ann-1.mp4", fsize=5)
        ]
        templates_df = key_templates.key_template_mining(make_downloads_df(spark, rows))
        assert collect_rows(
            templates_df, "uid", "template", "objects", "requests", "mean_speed"
        ) == multiset(
            ("1", "clips/<date>/<name>-<n>.mp4", 10, 10, 2_000.0),
            ("1", "films/<date>/<name>-<n>.mp4", 10, 10, 2_000.0),
            ("1", "logs/app-<date>.tar.gz", 3, 3, 2_000.0),
            ("1", "blob/<id>", 2, 2, 2_000.0),
            ("1", "index.html", 1, 2, 2_000.0),
            ("2", "clips/<date>/ann-<n>.mp4", 1, 1, None),
        )

    def test_each_request_maps_to_exactly_one_template(self, spark, awkward_dir):
        templates_pdf = key_templates.query_key_template_mining(
            spark, awkward_dir
        ).toPandas()
        keys_by_uid = (
            load_download_requests(awkward_dir)
            .query("served and uid != '' and key != ''")
            .groupby("uid")
            .key
        )
        assert (
            templates_pdf.groupby("uid").requests.sum().to_dict()
            == keys_by_uid.size().to_dict()
        )
        assert (
            templates_pdf.groupby("uid").objects.sum().to_dict()
            == keys_by_uid.nunique().to_dict()
        )


def test_raises_when_fit_does_not_converge(spark, data_dir, monkeypatch):
    monkeypatch.setattr(learning, "HOPELESS_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        upload_failures.query_upload_failure_model(spark, data_dir)
