"""A record-at-a-time model of the two reports, for checking the Spark changelogs.

Entries are applied one at a time; after each, the report is recomputed from
scratch over every image seen so far and compared with the previous result
as multisets.  Deliberately naive: it is the definition, not an algorithm.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from zoneinfo import ZoneInfo

ZONE = ZoneInfo("Asia/Shanghai")
FIRST = "首次"


def fmt(ms, shift=0):
    if ms is None:
        return None
    seconds = ms // 1000 - shift
    return (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)).astimezone(ZONE).strftime(
        "%Y-%m-%d %H:%M:%S"
    )


def decode(after, ints):
    row = dict(after)
    for k in ints:
        row[k] = row.get(k) or 0
    return row


def drawing_details(plans, releases):
    out = Counter()
    keyed = {}
    for r in releases:
        if r.get("type") == FIRST:
            key = f"{r.get('project_num') or 'null'}-{r.get('workcode') or 'null'}"
            keyed.setdefault(key, []).append(r.get("send_drawing_time"))
    for p in plans:
        matches = keyed.get(p.get("position_code"), []) if p.get("position_code") is not None else []
        head = (p["id"], p.get("project_num"), p.get("position_code"), p.get("mission"), p["plan_number"], p["actual_number"], fmt(p.get("mc_plan_accept_time")))
        for m in matches or [None]:
            out[head + (fmt(m),)] += 1
    return out


def station_progress(stations, projects, releases, plans):
    out = Counter()
    for a in stations:
        ds = [d for d in projects if d["id"] == a["project_id"]] or [None]
        for d in ds:
            pnum = d.get("project_num") if d else None
            bs = [
                b for b in releases
                if b.get("type") == FIRST and pnum is not None and a.get("station_num") is not None
                and b.get("project_num") == pnum and b.get("workcode") == a.get("station_num")
            ] or [None]
            key = "-".join(x for x in (pnum, a.get("station_num")) if x is not None)
            cs = [c for c in plans if c["deleted"] == 0 and c.get("position_code") is not None and c.get("position_code") == key] or [None]
            for b in bs:
                for c in cs:
                    out[(
                        a["id"], pnum, a.get("station_num"), a.get("station_name"), a["drawings"], a["real_drawings"],
                        fmt(c.get("mc_plan_accept_time") if c else None, 28800),
                        fmt(b.get("send_drawing_time") if b else None, 28800),
                    )] += 1
    return out


def changelog(entries, report, tables):
    """``entries``: ordered (seq, table, after) tuples.  Returns a Counter of (seq, is_add, row)."""
    images = {t: [] for t in tables}
    ints = {
        "military_draw": ("id", "plan_number", "reuse_number", "actual_number", "design_drawing_number", "create_time", "modify_time", "deleted", "deleted_time", "military_id"),
        "plm_lable": ("id",),
        "project": ("id",),
        "project_station": ("id", "project_id", "drawings", "real_drawings"),
    }
    log = Counter()
    before = Counter()
    for seq, table, after in entries:
        images[table].append(decode(after, ints[table]))
        now = report(*[images[t] for t in tables])
        for row, n in (now - before).items():
            log[(seq, True, row)] += n
        for row, n in (before - now).items():
            log[(seq, False, row)] += n
        before = now
    return log, before
