"""Test the physical plan properties that let jobs scale to large, skewed inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, md5, nullif, substring, when, xxhash64

from footfall.catalog import JOBS
from footfall.defaults import HOLDOUT_HORIZON, NEXT_HOURS_HORIZON
from footfall.operators.checks import checks_with_area, with_next_departure
from footfall.operators.deliveries import (
    summarize_incoming_slots,
    merge_readings,
    deduplicate_new_readings,
)
from footfall.operators.features import add_gate_count
from footfall.operators.joins import fan_out_to_requests, flag_possible_matches
from footfall.operators.ordering import with_group_row_index
from footfall.operators.readings import compute_slot_totals
from footfall.operators.requests import forecast_accepted_runs, validate_runs
from footfall.operators.rules import rule_forecast
from footfall.sources.inputs import read_table
from footfall.sources.schemas import CHECKS, FLIGHTS, GATES, READINGS, RUNS, SCHEMAS
from footfall.sources.tables import AppendTable
from footfall.sources.workspace import materialize_table
from tests.helpers import (
    assert_meets_specification,
    assert_same_rows,
    largest_partition_fraction,
    physical_plan,
)

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def hot(spark):
    """Build skewed tables: one reading, (flight, time) pair, gate and area each account for a third of the rows."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    skewed_df = spark.range(60_000, numPartitions=8).select(
        md5(key.cast("string")).alias("key"), xxhash64("id").alias("noise")
    )
    keys_df = skewed_df.select("key").distinct()
    noise = col("noise").cast("string")
    return SimpleNamespace(
        readings=skewed_df.select("key", "noise", lit("2016-09-24-15-00")).toDF(
            *SCHEMAS[READINGS].names
        ),
        checks=skewed_df.select(noise, lit("2016-09-24 15:00"), "key").toDF(
            *SCHEMAS[CHECKS].names
        ),
        flights=keys_df.select("key", lit("2016/9/24 9:00:00"), lit(""), "key").toDF(
            *SCHEMAS[FLIGHTS].names
        ),
        gates=keys_df.select("key", substring("key", 1, 2))
        .toDF(*SCHEMAS[GATES].names)
        .repartition(2),
    )


ROW_LEVEL_JOINS = {
    "gate count": lambda tables: add_gate_count(tables.readings, tables.gates),
    "checks with area": lambda tables: checks_with_area(
        tables.checks, tables.flights, tables.gates
    ),
    "next departure": lambda tables: with_next_departure(tables.checks, tables.flights),
    "group starts": lambda tables: with_group_row_index(
        tables.checks, ["flight_id"], ["passenger_id"], "number", 1000
    ),
    "resent readings": lambda tables: merge_readings(
        tables.readings, tables.readings
    ).filter("origin <> 'kept'"),
}


@pytest.mark.parametrize("join", ROW_LEVEL_JOINS)
def test_row_level_joins_split_skewed_keys(hot, set_conf, join):
    set_conf(NO_BROADCAST_SETTINGS)
    assert largest_partition_fraction(ROW_LEVEL_JOINS[join](hot)) < 0.15


def test_fan_out_is_distributed_across_partitions(spark, set_conf):
    set_conf(NO_BROADCAST_SETTINGS)
    replicated_df = fan_out_to_requests(
        spark.range(2000), spark.range(2).toDF("request"), spread_by="id"
    )
    assert_same_rows(
        replicated_df,
        [(row_id, request_id) for row_id in range(2000) for request_id in range(2)],
    )
    assert largest_partition_fraction(replicated_df) < 0.2
    assert not re.search("Cartesian|Broadcast", physical_plan(replicated_df))


def test_requested_runs_share_one_scan_and_use_broadcast_join(spark, sample, set_conf):
    set_conf(NO_BROADCAST_SETTINGS)
    runs_df = validate_runs(read_table(spark, sample, RUNS))
    plan = physical_plan(
        forecast_accepted_runs(read_table(spark, sample, READINGS), runs_df)
    )
    assert len(re.findall("FileScan parquet .ap_tag", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_merge_shuffles_only_candidate_matches_and_only_once(spark, set_conf):
    set_conf(NO_BROADCAST_SETTINGS)
    stored_df = (
        spark.range(50_000)
        .select(lit("a"), "id", col("id").cast("string"))
        .toDF(*SCHEMAS[READINGS].names)
    )
    updates_df = spark.createDataFrame(
        [("a", 0, "7"), ("b", 0, "7")], SCHEMAS[READINGS]
    )
    captured_dfs = []

    def capture_and_materialize(df):
        captured_dfs.append(df)
        return materialize_table(df)

    unchanged_df = merge_readings(
        stored_df, updates_df, capture_and_materialize
    ).filter("origin = 'kept'")
    (candidates_df,) = captured_dfs
    assert (
        physical_plan(candidates_df).count("Range (0, 50000") == 1
        and candidates_df.count() == 1
    )
    plan_above_scan, _ = physical_plan(unchanged_df).split("Range (0, 50000")
    assert "Exchange" not in plan_above_scan and unchanged_df.count() == 49_999


def test_match_flags_have_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).select(nullif("id", lit(0)).alias("id"))
    flagged_df = flag_possible_matches(
        df, df.filter("id IS NULL OR id % 100 = 0"), ["id"], "flag"
    ).filter("flag")
    assert flagged_df.filter("id IS NULL OR id % 100 = 0").count() == 1000
    assert flagged_df.count() < 1010


def test_main_forecast_filters_and_aggregates_before_first_shuffle(spark, sample):
    plan = physical_plan(
        rule_forecast(
            read_table(spark, sample, READINGS), NEXT_HOURS_HORIZON, "tod_mean"
        )
    )
    *later_stages, first_stage = plan.split("Exchange")
    assert len(later_stages) == 2
    assert "partial_sum" in first_stage and "17-5" in first_stage
    assert "RLIKE" not in first_stage
    assert "Join" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    readings_df = read_table(spark, sample, READINGS)
    assert "time_stamp" not in physical_plan(
        rule_forecast(readings_df, NEXT_HOURS_HORIZON, "ap_mean")
    )
    holdout_plan = physical_plan(
        compute_slot_totals(readings_df.filter(HOLDOUT_HORIZON.covers("time_stamp")))
    )
    assert "GreaterThanOrEqual(time_stamp,2016-09-25-12-0)" in holdout_plan


@pytest.mark.parametrize(
    "name", ["model_matrix", "checks_next_departure", "resolve_gate_changes"]
)
def test_results_match_specification_with_auto_broadcast_disabled(
    spark, awkward, set_conf, name
):
    set_conf(NO_BROADCAST_SETTINGS)
    result_df = JOBS[name](spark, awkward)
    assert_meets_specification(result_df, awkward, name)
    assert not re.search("Cartesian|NestedLoop|EvalPython", physical_plan(result_df))


def test_deduplicates_within_and_across_batches_in_one_shuffle(
    spark, awkward, set_conf, monkeypatch
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_append, plans = AppendTable.append, []

    def capture_plan_and_append(table, batch, df):
        if table.partition_by == "date_hour":
            plans.append(physical_plan(df))
        original_append(table, batch, df)

    monkeypatch.setattr(AppendTable, "append", capture_plan_and_append)
    assert_meets_specification(
        JOBS["stream_dedupe_readings"](spark, awkward),
        awkward,
        "stream_dedupe_readings",
    )
    assert [
        len(re.findall("Exchange hashpartitioning.*time_stamp", plan)) for plan in plans
    ] == [1, 1, 1]
    assert not any("SortMergeJoin" in plan for plan in plans)


def test_readings_that_cannot_be_duplicates_bypass_shuffle(spark):
    unique, duplicate, existing = (
        ("a", None, f"2016-09-24-15-{minute}") for minute in ("00", "10", "20")
    )
    different_count = ("a", 1, "2016-09-24-15-10")
    different_time = ("a", None, "2016-09-24-15-21")
    df = spark.createDataFrame(
        [unique, duplicate, duplicate, different_count, existing, different_time],
        SCHEMAS[READINGS],
    )
    deduped_df = deduplicate_new_readings(
        df,
        summarize_incoming_slots(df),
        spark.createDataFrame([existing], SCHEMAS[READINGS]),
    )
    assert "Exchange" not in physical_plan(deduped_df).split("Scan")[0]
    assert_same_rows(deduped_df, [unique, duplicate, different_count, different_time])


@pytest.mark.parametrize("bytes_per_task", ["100", "1g"])
def test_export_assigns_row_numbers_without_shuffle_for_any_split_size(
    spark, awkward, set_conf, bytes_per_task
):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    export_df = JOBS["sorted_readings_export"](spark, awkward)
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": bytes_per_task,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    assert "Exchange" not in physical_plan(export_df)
    assert_meets_specification(export_df, awkward, "sorted_readings_export")
