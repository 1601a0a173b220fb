"""Deployment parameters of the plant capture, used as job defaults.

These describe the data a deployment works on, not the algorithms; every
job function accepts them as keyword arguments.
"""

from datetime import date, timedelta

#: Feed position of the snapshot tables: changes up to and including this seq
#: are already contained in them (source time 2024-01-01 00:00:00.000).
SNAPSHOT_SEQ = 218120601600127

#: Default point for the as-of reconstructions (source time 2024-02-15 00:00:00.000).
AS_OF_SEQ = 218618265600127

#: Release type that marks a drawing's first issue ("首次", first issue).
FIRST_ISSUE = "首次"

#: Database of the second capture, read from raw capture records.
EAST_DATABASE = "plant_east"

#: Tables the capture takes from a database.
CAPTURED_TABLE_NAMES = ("project", "project_plan", "plm_lable", "military_draw", "project_station")

#: Topic names the mapped router sends chosen tables to.
TOPIC_MAPPING = {
    "project": "ods_project",
    "plm_lable": "ods_plm_lable",
    "military_draw": "ods_military_draw",
    "project_station": "ods_project_station",
}

#: Local time at which unissued stations with an earlier planned acceptance count as overdue.
PROGRESS_DUE = "2024-04-01 00:00:00"

#: Mondays for which the weekly trend of the projects is reported.
TREND_WEEKS = tuple(date(2024, 1, 1) + timedelta(weeks=n) for n in range(14))
