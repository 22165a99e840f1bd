"""Evaluate models on held-out rows, against simple baselines or an exact solution."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from taktline.config import DEFAULT_SPLIT_DAY
from taktline.plans import analytics, models
from tests.messy_plant import generate_messy_tables
from tests.support import (
    assert_rows_equal,
    collect_rows,
    run_reference_sql,
    write_input_tables,
)


def check_reason_classifier(spark, folder, realistic):
    stops = run_reference_sql("kept_stops", folder).assign(
        label=lambda df: df.reason.str.upper()
    )
    is_training = (stops.label != "") & (stops.day < DEFAULT_SPLIT_DAY)
    result = models.classify_blank_stop_reasons(spark, folder).toPandas()
    non_training_rows = stops[~is_training].itertuples()
    expected = [
        (row.row_seq, "test" if row.label else "blank", row.label or None)
        for row in non_training_rows
    ]
    assert_rows_equal(
        result[["row_seq", "subset", "actual"]].itertuples(index=False), expected
    )
    assert (
        result.predicted.isin(stops.label[is_training]).all()
        and result.confidence.between(0, 1).all()
    )
    if realistic:
        test_set = result[result.subset == "test"]
        accuracy = (test_set.predicted == test_set.actual).mean()
        assert (
            accuracy
            >= (test_set.actual == stops.label[is_training].mode()[0]).mean() + 0.25
        )
        assert test_set.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def check_oee_forecast(spark, folder, realistic):
    days = run_reference_sql("running_days", folder).assign(
        actual=lambda df: df.oee.clip(0, 1)
    )
    result = models.forecast_machine_oee(spark, folder).toPandas()
    columns = ["machine", "day", "actual"]
    assert_rows_equal(
        result[columns].values, days[days.day >= DEFAULT_SPLIT_DAY][columns].values
    )
    assert np.allclose(
        result.baseline, days.actual[days.day < DEFAULT_SPLIT_DAY].median(), rtol=1e-12
    )
    assert result.forecast.between(0, 1).all()
    if realistic:
        assert (result.forecast - result.actual).abs().mean() <= 0.92 * (
            result.baseline - result.actual
        ).abs().mean()


def check_long_stop_risk(spark, folder, realistic):
    stops = run_reference_sql("kept_stops", folder)
    test_stops = stops[(stops.machine_key != "") & (stops.day >= DEFAULT_SPLIT_DAY)]
    expected = (
        test_stops.groupby(["machine_key", "day"]).stop_s.max() >= 3600
    ).reset_index()
    result = models.predict_long_stops(spark, folder).toPandas()
    assert_rows_equal(result.drop(columns="risk").values, expected.values)
    assert result.risk.between(0, 1).all()
    if realistic:
        positive_scores = result.risk[result.had_long_stop].to_numpy()
        negative_scores = result.risk[~result.had_long_stop].to_numpy()
        assert (
            np.sign(positive_scores[:, None] - negative_scores).mean() + 1
        ) / 2 >= 0.66


def check_downtime_clusters(spark, folder, realistic):
    stops = run_reference_sql("kept_stops", folder).query(
        "machine_key != '' and reason != ''"
    )
    counts = pd.crosstab(stops.machine_key, stops.reason.str.upper()).loc[
        lambda df: df.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        models.cluster_downtime_profiles(spark, folder)
        .toPandas()
        .set_index("machine_key")
        .sort_index()
    )
    assert result.n_stops.to_dict() == counts.sum(axis=1).to_dict()
    assert result.top_reason.to_dict() == counts.idxmax(axis=1).to_dict()
    assert result.cluster_no.between(0, 3).all()
    centroids = profiles.groupby(result.cluster_no).transform("mean")
    assert np.allclose(
        result.distance, np.linalg.norm(profiles - centroids, axis=1), rtol=0, atol=1e-7
    )
    if realistic:
        assert (result.distance**2).sum() <= 0.4 * (
            (profiles - profiles.mean()) ** 2
        ).to_numpy().sum()


def check_rate_estimates(spark, folder, realistic):
    lot_counts = run_reference_sql("kept_lots", folder).standard_key.value_counts()
    usable_standards = run_reference_sql("dedupe_standards", folder).query("usable")
    rates = {
        row.standard_key: row.gph * row.mul for row in usable_standards.itertuples()
    }
    result_df = models.estimate_missing_standards(spark, folder)
    expected = [
        (key, "test" if key in rates else "missing", count, rates.get(key))
        for key, count in lot_counts.items()
        if key not in rates or count % 5 == 0
    ]
    rows = collect_rows(result_df)
    assert_rows_equal((row[:-1] for row in rows), expected)
    assert all(0 < row[-1] < np.inf for row in rows)
    if realistic:
        assert (
            np.mean(
                [
                    abs(predicted / rated - 1) <= 0.11
                    for *_, rated, predicted in rows
                    if rated
                ]
            )
            >= 0.6
        )


def check_reject_rates(spark, folder, realistic):
    entries = run_reference_sql("kept_entries", folder).query(
        "log_qty > 0 and 0 <= log_rejects <= log_qty"
    )
    training_set = entries[entries.day < DEFAULT_SPLIT_DAY]
    result = models.reject_rate_model(spark, folder).toPandas()
    columns = ["row_seq", "log_qty", "log_rejects"]
    assert_rows_equal(
        result[columns].values, entries.drop(training_set.index)[columns].values
    )
    assert np.allclose(
        result.baseline_rate,
        training_set.log_rejects.sum() / training_set.log_qty.sum(),
    )
    assert result.predicted_rate.between(0, 1).all()
    if realistic:
        errors = (
            result[["predicted_rate", "baseline_rate"]]
            .mul(result.log_qty, axis=0)
            .sub(result.log_rejects, axis=0)
        )
        assert (
            errors.predicted_rate.abs().sum() <= 0.7 * errors.baseline_rate.abs().sum()
        )


def check_speed_effects(spark, folder, realistic):
    keyed_lots = run_reference_sql("kept_lots", folder).query(
        "machine_key != '' and part_key != ''"
    )
    rated_lots = keyed_lots.merge(
        run_reference_sql("dedupe_standards", folder).query("usable"), on="standard_key"
    )
    grouped = rated_lots.assign(
        ideal_h=rated_lots.qty / rated_lots["mul"] / rated_lots.gph
    ).groupby(["machine_key", "part_key"])
    pairs = (
        np.log(grouped.ideal_h.sum() / (grouped.net_s.sum() / 3600))
        .rename("y")
        .reset_index()
    )
    design = pd.get_dummies(
        pairs[["machine_key", "part_key"]], prefix=["machine", "part"], dtype=float
    )
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (pairs.y - pairs.y.mean()),
    )
    result = analytics.machine_part_effects(spark, folder).toPandas()
    result.index = result.kind + "_" + result.entity_key
    assert result.n_pairs.to_dict() == design.sum().to_dict()
    assert np.allclose(
        result.factor[design.columns], np.exp(effects), rtol=6e-4, atol=0
    )
    assert np.allclose(result.baseline, np.exp(pairs.y.mean()))


def check_unusual_days(spark, folder, realistic):
    result = models.unusual_machine_days(spark, folder).toPandas()
    assert_rows_equal(
        result[["machine", "day"]].values,
        run_reference_sql("machine_day_oee", folder)[["machine", "day"]].values,
    )
    assert np.isfinite(result.score).all()
    if realistic:
        assert 0.005 < result.is_unusual.mean() < 0.2


MODEL_CHECKS = [
    check_reason_classifier,
    check_oee_forecast,
    check_long_stop_risk,
    check_downtime_clusters,
    check_rate_estimates,
    check_reject_rates,
    check_speed_effects,
    check_unusual_days,
]


@pytest.mark.parametrize("realistic", [True, False], ids=["factory", "messy"])
@pytest.mark.parametrize("check", MODEL_CHECKS)
def test_model(spark, medium_factory, messy_plant, side_by_side, check, realistic):
    """Check that each model returns the expected rows on both datasets and is accurate on the realistic one."""
    side_by_side(
        lambda check, realistic: check(
            spark, medium_factory if realistic else messy_plant, realistic
        )
    )


# Per model: source tab, reference SQL step, label column, and the output columns that must not depend on the label.
PREDICTION_SPECS = {
    "classify_blank_stop_reasons": (
        "stops",
        "typed_stops",
        "reason",
        ["row_seq", "predicted", "confidence"],
    ),
    "predict_long_stops": (
        "stops",
        "kept_stops",
        "stop_s",
        ["machine_key", "day", "risk"],
    ),
    "forecast_machine_oee": (
        "lots",
        "kept_lots",
        "qty",
        ["machine", "day", "forecast"],
    ),
    "reject_rate_model": (
        "injection_log",
        "kept_entries",
        "log_rejects",
        ["row_seq", "predicted_rate"],
    ),
}


@pytest.mark.parametrize("name", PREDICTION_SPECS)
def test_predictions_have_no_label_leakage(
    spark, messy_plant, tmp_path_factory, side_by_side, name
):
    def check(name):
        tab, sql_step, label_column, columns = PREDICTION_SPECS[name]
        tables = generate_messy_tables()
        rows = run_reference_sql(sql_step, messy_plant).dropna(subset="day")
        held_out_seqs = set(rows.row_seq[rows.day >= DEFAULT_SPLIT_DAY])
        modified_rows = [
            row | {label_column: "7"} if row["row_seq"] in held_out_seqs else row
            for row in tables[tab].to_pylist()
        ]
        tables[tab] = pa.Table.from_pylist(modified_rows, tables[tab].schema)

        def get_predictions(folder):
            result_df = getattr(models, name)(spark, folder)
            # Daily predictions may use all earlier days, so only the first held-out day must be unchanged.
            if "day" in columns:
                result_df = result_df.where(result_df.day == DEFAULT_SPLIT_DAY)
            return {row[0]: row for row in collect_rows(result_df, *columns)}

        before = get_predictions(messy_plant)
        after = get_predictions(
            write_input_tables(tmp_path_factory.mktemp(name), **tables)
        )
        assert before
        assert_rows_equal(before.values(), (after[key] for key in before))

    side_by_side(check)


@pytest.mark.parametrize("name", PREDICTION_SPECS)
def test_models_handle_empty_training_set(spark, tiny_plant, side_by_side, name):
    def check(name):
        predictions = [
            value
            for (value,) in collect_rows(
                getattr(models, name)(spark, tiny_plant), PREDICTION_SPECS[name][-1][-1]
            )
        ]
        assert predictions
        if name == "classify_blank_stop_reasons":
            assert set(predictions) == {None}
        else:
            assert all(0 <= value <= 1 for value in predictions)

    side_by_side(check)


def test_injected_anomalies_are_flagged_with_main_signal(spark, tmp_path):
    days = [
        day
        for day in (date(2024, 1, 1) + timedelta(days=offset) for offset in range(28))
        if day.weekday() < 5
    ]
    low_availability_day = days[4]
    breakdown_day = days[11]
    lots, stops = [], []
    for day in days:
        lots += [
            (
                f"{day:%d/%m/%Y}",
                "B 1",
                "P1",
                str(400 + day.day),
                "18000",
                "32000" if day == low_availability_day else "19000",
            )
        ]
        stops += [
            (
                f"{day} 9:00",
                "B 1",
                "P1",
                "60",
                "Rotura" if day == breakdown_day else "Ajuste",
            )
        ] * 6
    standards = [("B 1", "P1", "Base", "100", "1", "1")]
    folder = write_input_tables(
        tmp_path, lots=lots, stops=stops, standards=standards, roster=[("B 1", "B", 1)]
    )
    flagged_df = models.unusual_machine_days(spark, folder).where("is_unusual")
    assert sorted(collect_rows(flagged_df, "day", "main_signal")) == [
        (low_availability_day, "availability"),
        (breakdown_day, "stop_mix"),
    ]


def test_identical_profiles_form_a_single_cluster(spark, tmp_path):
    stops = [
        ("5/1/2024", machine, "P1", "60", "Ajuste")
        for machine in ["B 1"] * 20 + ["B 2"] * 31 + ["B 3"] * 19
    ]
    result_df = models.cluster_downtime_profiles(
        spark, write_input_tables(tmp_path, stops=stops)
    )
    assert_rows_equal(
        collect_rows(result_df),
        [("B1", 20, "AJUSTE", 0, 0), ("B2", 31, "AJUSTE", 0, 0)],
    )


@pytest.mark.parametrize(("n_profiles", "n_shared"), [(2, 30), (3, 6), (3, 200)])
def test_clustering_separates_profiles_differing_only_in_rare_reasons(
    spark, tmp_path, n_profiles, n_shared
):
    stops = [
        ("5/1/2024", f"M{profile}-{machine_no}", "P1", "60", reason)
        for profile in range(n_profiles)
        for machine_no in range(5)
        for reason in [*(f"Common {n}" for n in range(n_shared)), f"Rare {profile}"] * 4
    ]
    rows = collect_rows(
        models.cluster_downtime_profiles(
            spark, write_input_tables(tmp_path, stops=stops)
        )
    )
    assignments = {(machine[:2], cluster_no) for machine, _, _, cluster_no, _ in rows}
    assert (
        len(assignments)
        == len({cluster_no for _, cluster_no in assignments})
        == n_profiles
    )
    assert max(distance for *_, distance in rows) < 1e-6


def test_rate_estimates_do_not_leak_held_out_standards(spark, small_factory, tmp_path):
    before_df = models.estimate_missing_standards(spark, small_factory)
    held_out_keys = {key for (key,) in collect_rows(before_df, "standard_key")}
    rows = run_reference_sql("typed_standards", small_factory)
    doubled_gph = {
        row.row_seq: str(2 * row.gph)
        for row in rows.itertuples()
        if row.standard_key in held_out_keys
    }
    lots, standards = (
        pq.read_table(f"{small_factory}/{name}.parquet")
        for name in ("lots", "standards")
    )
    modified_standards = [
        row | {"gph": doubled_gph.get(row["row_seq"], row["gph"])}
        for row in standards.to_pylist()
    ]
    after_df = models.estimate_missing_standards(
        spark, write_input_tables(tmp_path, lots=lots, standards=modified_standards)
    )
    assert set(collect_rows(before_df, "rated_per_h")) != set(
        collect_rows(after_df, "rated_per_h")
    )
    assert_rows_equal(
        *(
            collect_rows(df, "standard_key", "predicted_per_h")
            for df in (before_df, after_df)
        )
    )
