"""Models trained on the cleaned tables. Each is evaluated on held-out data."""

from datetime import date

# Models train on orders before this date; orders on or after it are held out.
HOLDOUT_START = date(2025, 10, 1)
