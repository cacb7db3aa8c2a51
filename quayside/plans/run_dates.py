"""Default run times of the scheduled jobs.

Jobs take ``as_of`` explicitly so results are repeatable; these defaults are
the times the jobs run for the landing window the tables describe, which
closes at midnight on 1 April 2024. Pass another ``as_of`` for other runs.
"""

from datetime import datetime

# Close of the landing window: registration and planning run at this instant.
WINDOW_CLOSE = datetime(2024, 4, 1, 0, 0, 0)
# A day after the close: every upload of the window has settled by then.
DAY_AFTER_CLOSE = datetime(2024, 4, 2, 0, 0, 0)
