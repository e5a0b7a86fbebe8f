"""Messages assembled from made-up pages: content, JSON round trip, newest page wins, quarantine."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from courtline.plans import ingest
from courtline.schemas import TOPIC_DDL
from courtline.sources import messages
from tests.test_html import TEAM_PAGE

PAGE_DDL = ("page_id bigint, kind string, source_url string, gender string, season string, entity_key string, "
            "html string, scraped_at timestamp")
TS = datetime.datetime(2026, 1, 5, 12, 0, 0)

RECORD_ONLY = """<html><body><p>League: MCC West</p>
<table><tr><th>Conference Record</th><th>National Record</th><th>Overall Record</th></tr><tr><td>x</td></tr>
<tr><td>{w}-{l}</td><td>{pct}</td><td>10-20</td><td>1.0</td><td></td><td></td><td></td><td></td><td>9-9</td>
<td>.500</td><td>1-2</td><td>3.0</td></tr></table></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_DDL)


def test_standings_from_newest_pages(spark):
    dims = spark.createDataFrame([("Northfield", "MBB", "MCC", "West", "Northfield Owls")],
                                 "team_key string, gender string, league string, division string, display_name string")
    p = pages(spark, [
        (1, "team_season", "u", "MBB", "2025-26", "Northfield", RECORD_ONLY.format(w=1, l=2, pct=".333"), TS),
        (2, "team_season", "u", "MBB", "2025-26", "Northfield", RECORD_ONLY.format(w=7, l=1, pct=".875"),
         TS + datetime.timedelta(days=1)),
        (3, "team_season", "u", "MBB", "2025-26", "Northfield", "", TS + datetime.timedelta(days=2))])
    rows = ingest.standings_from_pages(p, dims, F.lit("MCC"), "MBB", "2025-26", "MCC").collect()
    assert [(r.ordinal, r.conf_wins, float(r.conf_pct), r.division) for r in rows] == [(1, 7, 0.875, "West")]


def test_page_ingest_sets_bad_pages_apart(spark):
    p = pages(spark, [(1, "team_season", "u1", "MBB", "2025-26", "Northfield", TEAM_PAGE, TS),
                      (2, "team_season", "u2", "MBB", None, "X", TEAM_PAGE, TS),
                      (3, "player_profile", "u3", "MBB", None, "p", "", TS),
                      (4, "game", "u4", "MBB", "2025-26", None, "<table><tr><td>date<td>x<td><td>winner<td>"
                       "<td>opponent</tr><tr><td>TBA<td>Gym<td><a href='b.php?Gameid=7'>b</a><td>A<td>1<td>B<td>0"
                       "</table>", TS)])
    root = tempfile.mkdtemp(prefix="quarantine-")
    recs = ingest.page_ingest(p, F.lit("MCC"), quarantine_root=os.path.join(root, "q"))
    assert sorted((r.topic, r.msg_key) for r in recs.collect()) == [("game", "7"), ("team_season", "MBB:Northfield:2025-26")]
    q = spark.read.parquet(os.path.join(root, "q"))
    assert sorted((r.page_id, r.status, r.error) for r in q.collect()) == [(2, "failed", "season"), (3, "empty", None)]
