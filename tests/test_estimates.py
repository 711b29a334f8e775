"""Test sketches against exact results and models against held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import pytest

from quayside.queries import profiles, scripts
from tests.expected import profiles as exact
from tests.expected.data import group_by, load, real_day
from tests.expected.scripts import field_examples
from tests.helpers import bag
from tests.odd_data import generate_edge_case_tables, write_table, write_tables


@pytest.fixture(params=["large", "odd"])
def varied_dir(request, data_root, odd_dir):
    return f"{data_root}/sf0.1" if request.param == "large" else odd_dir


@pytest.fixture(params=["sf0.01", "sf0.1"])
def training_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_estimates_are_within_five_percent(spark, varied_dir):
    values = dict(exact.period_values(load(varied_dir)))
    for *key, count, estimate in profiles.approx_field_cardinality(
        spark, varied_dir
    ).collect():
        distinct_count = len(set(values.pop(tuple(key))))
        assert 1 <= estimate <= count
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
    assert not values


def test_incremental_sketch_update_matches_full_recompute(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    sketch_dir = str(tmp_path / "sketches")
    data_dir = write_tables(tmp_path, tables)
    for is_new in (False, True, True):
        write_table(
            tmp_path,
            "landed_lines",
            [line for line in tables["landed_lines"] if (line[5] == "31") == is_new],
        )
        incremental_df = profiles.approx_field_cardinality(spark, data_dir, sketch_dir)
    assert bag(incremental_df.collect()) == bag(
        profiles.approx_field_cardinality(spark, odd_dir).collect()
    )


def test_finds_all_dominant_values_with_counts_within_tolerance(spark, varied_dir):
    estimates_by_field = group_by(
        profiles.approx_dominant_values(spark, varied_dir).collect(),
        lambda row: (*row[:3], row.field_name),
    )
    for field, rows in exact.fields(load(varied_dir)):
        counts = Counter(value for _, value in rows if value is not None)
        estimates, total = estimates_by_field.pop(field, []), counts.total()
        assert {value for value in counts if counts[value] >= 0.02 * total} <= {
            row.field_value for row in estimates
        }
        for row in estimates:
            assert row.value_count == total
            assert (
                counts[row.field_value]
                >= 0.01 * total
                >= abs(row.count_estimate - counts[row.field_value])
            )
    assert not estimates_by_field


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, varied_dir):
    groups = exact.sorted_amounts(load(varied_dir))
    for row in profiles.approx_amount_quantiles(spark, varied_dir).collect():
        amounts = groups.pop((row.interface, row.exec_date))
        assert row.p05 <= row.p50 <= row.p95
        for quantile, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.01 * len(amounts) + 1
            )
    assert not groups


def test_forecasts_are_comparable_to_weekday_mean_baseline_on_held_out_dates(
    spark, training_dir
):
    training_volumes = {
        key: count
        for key, count in exact.volumes(load(training_dir)).items()
        if key[1] < "20220124"
    }

    def weekday_mean(row):
        daily_counts = {
            real_day(day): count
            for (interface, day), count in training_volumes.items()
            if interface == row.interface
        }
        return mean(
            [
                daily_counts[day]
                for day in daily_counts
                if day.weekday() == real_day(row.exec_date).weekday()
            ]
            or daily_counts.values()
        )

    rows = profiles.forecast_daily_volumes(spark, training_dir).collect()
    absolute_error = sum(abs(row.expected_lines - row.actual_lines) for row in rows)
    assert len(rows) >= 50
    assert absolute_error <= 1.1 * sum(
        abs(weekday_mean(row) - row.actual_lines) for row in rows
    )


def test_forecasts_have_no_leakage_from_held_out_dates(spark, odd_dir, tmp_path):
    lines = generate_edge_case_tables()["landed_lines"]
    extra_lines = [
        (line[0] + 1000, *line[1:])
        for line in lines
        if "".join(line[3:6]) >= "20220124"
    ]
    changed_dir = write_tables(tmp_path, {"landed_lines": lines + extra_lines})
    before_df, after_df = (
        profiles.forecast_daily_volumes(spark, path).drop("actual_lines")
        for path in (odd_dir, changed_dir)
    )
    assert bag(before_df.collect()) == bag(after_df.collect()) != Counter()


def test_encryption_scores_are_comparable_to_suffix_baseline_on_held_out_interfaces(
    spark, training_dir
):
    training_examples = [
        example
        for example in field_examples(load(training_dir))
        if example[0][-1] not in "05"
    ]
    examples_by_suffix = group_by(
        training_examples, lambda example: example[1].split("_", 1)[-1]
    )

    def suffix_encryption_rate(field_name):
        return mean(
            encrypted
            for _, _, encrypted in examples_by_suffix[field_name.split("_", 1)[-1]]
            or training_examples
        )

    rows = scripts.predict_encrypted_fields(spark, training_dir).collect()
    assert len(rows) >= 200
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.field_name, row.score) for row in rows}) == len(
        {row.field_name for row in rows}
    )
    brier_score = mean((row.score - row.was_encrypted) ** 2 for row in rows)
    assert (
        brier_score
        <= mean(
            (suffix_encryption_rate(row.field_name) - row.was_encrypted) ** 2
            for row in rows
        )
        + 0.005
    )
