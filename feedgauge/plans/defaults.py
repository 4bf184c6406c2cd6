"""Default dates for jobs called from Python without date arguments.

The dates are fixed so that these calls are reproducible. The CLI never uses them.
"""

from datetime import date, datetime

TODAY = date(2025, 4, 4)
CLOCK = datetime(2025, 4, 4, 19, 32)
# Incremental merges treat rows that arrived at or after this timestamp as new.
ARRIVED_FROM = datetime(2025, 4, 1)

# Date range and groups of the feed A/B test.
TEST_START = date(2025, 1, 31)
TEST_END = date(2025, 2, 6)
CONTROL_GROUP, TEST_GROUP = 1, 2
# Baseline week before the test, used for power analysis.
PLANNING_START = date(2025, 1, 24)
PLANNING_END = date(2025, 1, 30)
# Date of the campaign that caused a spike in new users.
CAMPAIGN_DAY = date(2025, 3, 25)

# Forecast training range, and the start of the holdout period used for model comparison.
HISTORY_START = date(2025, 1, 10)
HISTORY_END = date(2025, 3, 14)
HOLDOUT_START = date(2025, 3, 7)
