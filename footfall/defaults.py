"""Default dates for jobs, chosen for readings that end at 14:59 on 25 September 2016."""

from footfall.periods import DaySelection, Horizon

# The three hours after the last reading, and the same hours a day later.
NEXT_HOURS_HORIZON = Horizon.parse("20160925150000", "20160925175959")
NEXT_DAY_HORIZON = Horizon.parse("20160926150000", "20160926175959")

# Holdout period for backtests and models: the last three hours of readings.
HOLDOUT_HORIZON = Horizon.parse("20160925120000", "20160925145959")
HOLDOUT_HOURS = ("2016-09-25-12", "2016-09-25-13", "2016-09-25-14")

# The first day is incomplete, so it is excluded from training.
TRAINING_DAYS = DaySelection(drop_dates=("2016-09-10",))

# Model comparisons train on the days before this date and validate on the rest.
FIRST_VALIDATION_DATE = "2016-09-24"

# Alternative day selections for comparing variants of the main forecast.
DAY_SELECTIONS = {
    "without_first_date": TRAINING_DAYS,
    "without_11th": DaySelection(drop_days_of_month=(11,)),
    "listed_dates": DaySelection(only_dates=("2016-09-12", "2016-09-13", "2016-09-14")),
}

# Each target date's profile uses data from the first complete day through the day before the target.
FIRST_PROFILE_DATE = "2016-09-11"
PROFILE_TARGET_DATES = ("2016-09-12", "2016-09-13", "2016-09-14")
