"""Tests for model training, persistence, scoring and explanations. Forty trees are enough to fit these datasets."""

import json
from dataclasses import replace
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwright.ml import delay_features, registry, training
from stockwright.ml.baseline import BaselineModel
from stockwright.ml.preparation import TrainingData
from stockwright.ml.tasks import DELAY, STOCKOUT
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import BROADCAST_LIMIT_SETTING
from stockwright.plans import models
from stockwright.plans.plain_sql import load_sql
from stockwright.sources.extracts import read_tables
from tests.exact import average_precision, fit_reference_logistic, roc_auc
from tests.support import (
    assert_same_table,
    day,
    make_extracts,
    run_duckdb,
    values,
    write_folder,
)

PARAMETRIZE_TASKS = pytest.mark.parametrize(
    "task", [DELAY, STOCKOUT], ids=lambda task: task.name
)


def log_odds(probability):
    return np.log(probability / (1 - probability))


@pytest.fixture(scope="module")
def trained(spark, small_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    tables = read_tables(spark, small_folder)
    tasks = [
        replace(task, boosting=replace(task.boosting, trees=40))
        for task in (DELAY, STOCKOUT)
    ]
    runs = {run.task.name: run for run in training.train_models(tasks, tables, folder)}
    open_orders = delay_features.serving_features(
        tables["purchase_orders"], tables["parts"], tables["suppliers"]
    )
    return SimpleNamespace(
        folder=folder, runs=runs, open_orders=materialize(open_orders)
    )


@pytest.fixture(scope="module")
def ask(spark, small_folder, trained):
    """Return a function that runs a named query with the saved models and caches the result."""

    @cache
    def run_query(query):
        spark.conf.set(registry.MODEL_FOLDER_SETTING, trained.folder)
        try:
            return query(spark, small_folder).toPandas()
        finally:
            spark.conf.unset(registry.MODEL_FOLDER_SETTING)

    return run_query


@PARAMETRIZE_TASKS
def test_baseline_matches_reference_and_is_fitted_once(
    spark, tiny_folder, task, monkeypatch
):
    data = TrainingData.prepare(task, read_tables(spark, tiny_folder))
    train = data.train.toPandas()
    query = getattr(models, f"{task.name}_baseline_scores")
    scored = query(spark, tiny_folder).toPandas().merge(data.test.toPandas())
    reference = fit_reference_logistic(task, train)
    assert len(scored) == data.split.test_rows
    assert np.abs(scored.probability - reference(scored)).mean() < 0.002

    monkeypatch.delattr(BaselineModel, "fit")
    contributions = (
        registry.get_saved_baseline(spark, task, tiny_folder)
        .contributions(data.train)
        .toPandas()
    )
    assert np.allclose(
        contributions.groupby("feature").contribution.mean(), 0, atol=1e-9
    )
    assert contributions.base_value[0] == pytest.approx(
        log_odds(reference(train)).mean(), rel=0.01, abs=0.01
    )


def test_max_train_rows_does_not_downsample_test_set(spark, tiny_folder):
    tables = read_tables(spark, tiny_folder)
    data = TrainingData.prepare(replace(DELAY, max_train_rows=300), tables)
    assert data.train.count() == data.split.train_rows == pytest.approx(300, rel=0.2)
    assert (
        data.test.count()
        == DELAY.training_rows(tables)
        .where(F.col(DELAY.date) > data.split.cutoff)
        .count()
    )


def test_baseline_matches_reference_when_levels_exceed_broadcast_limit(
    spark, awkward_folder, settings
):
    data = TrainingData.prepare(DELAY, read_tables(spark, awkward_folder))
    settings({BROADCAST_LIMIT_SETTING: "0"})
    scored = BaselineModel.fit(data).score(data.test).toPandas()
    assert (
        np.abs(
            scored.probability
            - fit_reference_logistic(DELAY, data.train.toPandas())(scored)
        ).mean()
        < 0.002
    )


@PARAMETRIZE_TASKS
def test_baseline_contributions_sum_to_log_odds(spark, awkward_folder, task):
    contributions = getattr(models, f"{task.name}_baseline_contributions")(
        spark, awkward_folder
    ).toPandas()
    by_key = contributions.groupby(task.key[0])
    assert (
        set(by_key.size()) == {len(task.categorical + task.numeric)}
        and contributions.base_value.nunique() == 1
    )
    reconstructed = 1 / (
        1 + np.exp(-by_key.contribution.sum() - by_key.base_value.first())
    )
    assert np.allclose(reconstructed, by_key.probability.first(), atol=1e-9)


@PARAMETRIZE_TASKS
def test_saved_metrics_match_holdout_and_meet_heuristic_benchmark(ask, trained, task):
    holdout = ask(getattr(models, f"{task.name}_boosted_holdout_scores"))
    saved_metrics = json.loads(
        Path(trained.folder, f"{task.name}_metrics.json").read_text()
    )
    labels = holdout[task.label]
    predicted = holdout.probability >= 0.5
    assert saved_metrics["boosted"]["roc_auc"] == pytest.approx(
        roc_auc(labels, holdout.probability)
    )
    assert saved_metrics["boosted"]["pr_auc"] == pytest.approx(
        average_precision(labels, holdout.probability)
    )
    assert saved_metrics["boosted"]["confusion_matrix"] == [
        [sum((labels == a) & (predicted == b)) for b in (0, 1)] for a in (0, 1)
    ]
    if task is DELAY:
        min_auc = roc_auc(labels, holdout.supplier_prior_delay_rate) - 0.03
    else:
        min_auc = roc_auc(labels, -holdout.safety_stock_gap.fillna(np.inf))
    assert (
        min(saved_metrics["baseline"]["roc_auc"], saved_metrics["boosted"]["roc_auc"])
        >= min_auc
    )


@PARAMETRIZE_TASKS
def test_metadata_and_summary_match_training_run(trained, task):
    run = trained.runs[task.name]
    metadata = json.loads(
        Path(trained.folder, f"{task.name}_metadata.json").read_text()
    )
    assert (metadata["target"], metadata["cutoff"]) == (
        task.label,
        run.split.cutoff.isoformat(),
    )
    assert metadata["categorical_features"] + metadata["numeric_features"] == [
        *task.categorical,
        *task.numeric,
    ]
    levels = metadata["tree_levels"].values()
    assert sum(counts["kept"] for counts in levels) == len(
        run.model.inputs.common_levels
    )
    assert (
        sum(counts["kept"] + counts["dropped"] for counts in levels)
        == run.baseline.levels.slot_count
    )
    checks_df = run.summary().selectExpr(
        "model", "tp + fp + fn + tn = test_rows", "tp + fn = test_positives"
    )
    assert values(checks_df) == [("baseline", True, True), ("boosted", True, True)]


def test_reloaded_model_scores_match_in_memory_model(ask, trained):
    reloaded = ask(models.open_order_delay_scores)
    in_memory = trained.runs["delay"].model.score(trained.open_orders)
    assert dict(zip(reloaded.po_id, reloaded.delay_probability, strict=True)) == dict(
        values(in_memory, "po_id", "probability")
    )
    assert (
        reloaded.delay_probability.rank().corr(
            reloaded.supplier_prior_delay_rate.rank()
        )
        >= 0.4
    )


def test_scoring_handles_null_inputs_and_unseen_levels(trained):
    nulls = {
        name: F.lit(None).cast(trained.open_orders.schema[name].dataType)
        for name in (*DELAY.numeric, "category")
    }
    unseen_df = trained.open_orders.withColumns(
        {**nulls, "supplier_id": F.lit("new"), "part_id": F.lit("new")}
    )
    (probability,) = set(
        values(trained.runs["delay"].model.score(unseen_df), "probability")
    )
    assert 0 < probability < 1


def test_stockout_risk_reflects_safety_stock_and_rolls_up_to_products(
    ask, small_folder
):
    scores = ask(models.stockout_risk_scores)
    low = scores.query("closing_stock <= safety_stock")
    high = scores.query("closing_stock > 2 * safety_stock")
    assert low.risk_probability.mean() - high.risk_probability.mean() >= 0.3

    sql = f"""
        SELECT DISTINCT root_part_id, part_id FROM ({load_sql("bom_requirements")})
        WHERE root_part_id IN (SELECT part_id FROM parts WHERE part_type = 'finished_good')
    """
    components = (
        run_duckdb(small_folder, sql).to_pandas().merge(scores).sort_values("part_id")
    )
    expected = [
        (
            product_id,
            len(group),
            sum(group.closing_stock <= group.safety_stock),
            sum(group.risk_probability >= 0.5),
            group.risk_probability.max(),
            group.part_id[group.risk_probability.idxmax()],
        )
        for product_id, group in components.groupby("root_part_id")
    ]
    assert (
        sorted(ask(models.products_at_stockout_risk).itertuples(index=False))
        == expected
    )


@pytest.mark.parametrize(
    "query", [models.delay_score_factors, models.stockout_score_factors]
)
def test_top_ten_shap_values_and_remainder_sum_to_log_odds(ask, query):
    factors = ask(query).sort_values("factor_rank")
    by_key = factors.groupby(factors.columns[0])
    probability_col = factors.columns[-1]
    assert set(by_key.factor_rank.agg(tuple)) == {tuple(range(1, 11))}
    assert (
        by_key.abs_shap.is_monotonic_decreasing.all()
        and factors.base_value.nunique() == 1
    )
    total = (
        by_key.shap_value.sum() + by_key.rest_value.first() + by_key.base_value.first()
    )
    assert np.abs(total - log_odds(by_key[probability_col].first())).max() < 1e-9


@pytest.mark.parametrize(
    "query", [models.delay_score_factors, models.stockout_score_factors]
)
def test_factors_for_selected_ids_match_full_result(
    spark, small_folder, settings, trained, ask, query
):
    full = ask(query)
    key = full.columns[0]
    columns = [
        full.columns[0],
        "factor_rank",
        "feature",
        "shap_value",
        full.columns[-1],
    ]
    ids = sorted(set(full[key]))[::50]
    settings({registry.MODEL_FOLDER_SETTING: trained.folder})
    actual = (
        query(spark, small_folder, [*ids, "unknown"], top_n=3).select(columns).toArrow()
    )
    expected = full[full[key].isin(ids) & (full.factor_rank <= 3)]
    assert_same_table(actual, pa.Table.from_pandas(expected[columns], actual.schema))


@pytest.mark.parametrize(
    ("task", "strongest"), [(DELAY, "supplier"), (STOCKOUT, "safety_stock_gap")]
)
def test_feature_importance_accounts_for_mean_log_odds(ask, task, strongest):
    ranked = ask(getattr(models, f"{task.name}_feature_importance")).sort_values(
        "list_rank"
    )
    factors = ask(getattr(models, f"{task.name}_score_factors"))
    assert sorted(ranked.feature) == sorted(task.categorical + task.numeric)
    assert (
        ranked.feature.iloc[0].startswith(strongest)
        and ranked.mean_abs_shap.is_monotonic_decreasing
    )
    assert set(ranked.iloc[:, 1]) == {factors[task.key[0]].nunique()}
    assert ranked.mean_shap.sum() == pytest.approx(
        (log_odds(factors.iloc[:, -1]) - factors.base_value).mean()
    )


def test_calibration_bins_holdout_scores(ask):
    holdout = ask(models.delay_boosted_holdout_scores)
    bands = holdout.groupby((holdout.probability * 10).astype(int) + 1)
    expected = np.column_stack(
        [
            list(bands.groups),
            bands.size(),
            bands.probability.mean(),
            bands.delay_flag.mean(),
        ]
    )
    assert np.allclose(
        ask(models.delay_score_calibration).sort_values("band"), expected
    )


def test_saved_model_is_not_retrained(spark, trained):
    assert (
        training.load_or_train(spark, DELAY, {}, trained.folder).cutoff
        == trained.runs["delay"].split.cutoff
    )


def test_model_folder_changes_with_input_data(spark, tmp_path):
    folder = write_folder(tmp_path, {"parts": [{}]})
    before = registry.model_folder(spark, DELAY, folder)
    assert registry.model_folder(spark, DELAY, folder) == before
    assert (
        registry.model_folder(
            spark, DELAY, write_folder(tmp_path, {"parts": [{}, {"part_id": "P2"}]})
        )
        != before
    )


@PARAMETRIZE_TASKS
def test_training_requires_both_labels(spark, task):
    with pytest.raises(ValueError, match="both labels"):
        training.fit_and_evaluate(task, make_extracts(spark))


def test_empty_test_set_reports_zero_metrics_for_both_models(spark):
    single_day_tables = make_extracts(
        spark, purchase_orders=[{"actual_delivery_date": day(11)}]
    )
    run = training.fit_and_evaluate(
        replace(DELAY, boosting=replace(DELAY.boosting, trees=1)), single_day_tables
    )
    assert values(run.summary(), "model", "test_rows", "tp", "f1", "pr_auc") == [
        ("baseline", 0, 0, 0, 0),
        ("boosted", 0, 0, 0, 0),
    ]


def test_serving_as_trained_reproduces_holdout_scores(ask):
    served = ask(models.stockout_risk_scores_as_trained)
    joined = served.merge(ask(models.stockout_boosted_holdout_scores))
    assert (
        sum(joined.risk_probability == joined.probability)
        == len(served)
        == len(ask(models.stockout_risk_scores))
    )
