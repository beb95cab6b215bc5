"""Merge a new delivery of readings into the stored readings, slots and profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    lit,
    some,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from footfall.functions.numbers import sum_or_zero
from footfall.functions.slots import minute_digit, slot_from_text, time_of_day
from footfall.functions.times import has_minute_digit
from footfall.operators.joins import flag_possible_matches, join_lookup_table
from footfall.operators.readings import has_tag, filter_valid_slots
from footfall.sources.workspace import Store, materialize_table

READING_KEY = ["ap_tag", "time_stamp"]
_SLOT_KEY = ["ap_tag", "slot"]


def compute_fingerprint(delivery: DataFrame) -> str:
    """Return a content fingerprint for a delivery that is independent of row order."""
    row_hash = xxhash64(to_json(struct(*delivery.columns))).cast("decimal(28,0)")
    n_rows, digest = delivery.agg(count("*"), sum_or_zero(row_hash)).first()
    return f"{n_rows}-{int(digest) % 2**64:016x}"


def merge_readings(
    existing: DataFrame, delivery: DataFrame, store: Store = materialize_table
) -> DataFrame:
    """Upsert a delivery into the existing readings, keyed on tag and full timestamp.

    The new rows for a key replace all of its existing rows. ``origin`` is ``kept`` for an existing row, ``replaced``
    for a new row with an existing key and ``added`` otherwise. Existing rows are shuffled only if they may match, once.
    """
    flagged = flag_possible_matches(
        existing.select(*delivery.columns), delivery, READING_KEY, "may_match"
    )
    incoming_keys = delivery.select(
        *READING_KEY, lit(True).alias("is_resent")
    ).distinct()
    candidates = store(
        join_lookup_table(flagged.filter("may_match"), incoming_keys, READING_KEY)
    )
    false_positives = candidates.filter(col("is_resent").isNull()).drop("is_resent")
    unchanged = (
        flagged.filter(~col("may_match")).unionByName(false_positives).drop("may_match")
    )
    matched_keys = candidates.filter("is_resent").select(*READING_KEY).distinct()
    upserts = join_lookup_table(
        delivery, matched_keys.withColumn("origin", lit("replaced")), READING_KEY
    ).fillna({"origin": "added"})
    return unchanged.withColumn("origin", lit("kept")).unionByName(upserts)


def summarize_incoming_slots(readings: DataFrame) -> DataFrame:
    """Return each ``ap_tag`` and ``slot`` with valid readings. ``repeats_a_minute`` flags possible duplicates."""
    minute_mask = bit_or(
        call_function("shiftleft", lit(1), minute_digit("time_stamp").try_cast("int"))
    )
    groups = _with_slot(
        readings.filter(has_tag() & has_minute_digit("time_stamp"))
    ).groupBy(*_SLOT_KEY)
    return filter_valid_slots(
        groups.agg((count("*") > bit_count(minute_mask)).alias("repeats_a_minute"))
    )


def deduplicate_new_readings(
    incoming: DataFrame, slots: DataFrame, existing: DataFrame
) -> DataFrame:
    """Deduplicate valid incoming readings and drop those that already exist. Null counts compare as equal.

    ``slots`` is their :func:`summarize_incoming_slots` output. Only slots with a repeated minute or existing rows can
    contain duplicates. Rows in those slots are compared in one shuffle, and the rest pass through.
    """
    existing_candidates = flag_possible_matches(
        _with_slot(existing), slots, _SLOT_KEY, "may_match"
    ).filter("may_match")
    candidate_slots = (
        slots.filter("repeats_a_minute")
        .select(*_SLOT_KEY)
        .union(existing_candidates.select(*_SLOT_KEY))
    )
    flagged = flag_possible_matches(
        _with_slot(incoming), candidate_slots, _SLOT_KEY, "may_match"
    )
    new_candidates = flagged.filter("may_match").select(
        *incoming.columns, lit(False).alias("is_stored")
    )
    groups = new_candidates.union(
        existing_candidates.select(*incoming.columns, lit(True))
    ).groupBy(*incoming.columns)
    deduplicated = (
        groups.agg(some("is_stored").alias("is_stored"))
        .filter(~col("is_stored"))
        .drop("is_stored")
    )
    return (
        flagged.filter(~col("may_match")).select(*incoming.columns).union(deduplicated)
    )


def _with_slot(readings: DataFrame) -> DataFrame:
    return readings.withColumn("slot", slot_from_text("time_stamp"))


def with_old_totals(slots: DataFrame, old_slots: DataFrame) -> DataFrame:
    """Add each slot's previous total as ``old_total``, which is null for a new slot."""
    return slots.join(
        old_slots.select("ap_tag", "slot", col("total").alias("old_total")),
        ["ap_tag", "slot"],
        "left",
    )


def compute_profile_increments(slots: DataFrame) -> DataFrame:
    """Compute profile increments from ``total`` and ``old_total``. Corrected slots do not increase the day count."""
    changed = slots.filter(~col("total").eqNullSafe(col("old_total")))
    return changed.groupBy("ap_tag", time_of_day("slot").alias("tod")).agg(
        (F.sum("total") - sum_or_zero("old_total")).alias("added_total"),
        count_if(col("old_total").isNull()).alias("added_days"),
    )


def apply_profile_increments(profile: DataFrame, increments: DataFrame) -> DataFrame:
    """Apply :func:`compute_profile_increments` output, keeping previous values as ``old_total`` and ``old_n_days``."""
    old_profile = profile.select(
        "ap_tag",
        "tod",
        col("total").alias("old_total"),
        col("n_days").alias("old_n_days"),
    )
    return old_profile.join(increments, ["ap_tag", "tod"], "full").select(
        *old_profile.columns,
        (zeroifnull("old_total") + zeroifnull("added_total")).alias("total"),
        (zeroifnull("old_n_days") + zeroifnull("added_days")).alias("n_days"),
    )
