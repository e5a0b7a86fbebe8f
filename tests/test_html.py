"""Page reading and extraction on hand-built pages (all names and pages are made up for the tests)."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from courtline.functions.html import LOT_BYTES, read_page, read_pages_arrow

TEAM_PAGE = """<html><head><title>Northfield Owls 2025-26</title><script>var t = "</p>";</script>
<style>b{color:red}</style></head><body><!-- nav -->
<div class="nav"><b>Search</b> <b>League Hub</b></div>
<p>Head Coach: Ann Smith, Assistant Coach: Bo Li League: MCC East Website: x.example</p>
<table><tr><td><table><tr><th>Conference Record</th><th>Overall Record</th></tr>
<tr><td>W-L</td></tr><tr><td>5-6<td>.455<td>709-739<td>64.5<td><td><td><td><td>12-4<td>.750<td>1026-1288<td>64.1
</table></td></tr></table>
<table><tr><th>#</th><th>Player</th><th>Pos</th><th>Ht</th><th>Elig</th><th>Hometown</th><th>High School</th></tr>
<tr><td>10</td><td><a href="person.php?Gender=MBB&amp;Person=ann-a1">Ann A</a></td><td>G</td><td>6-1</td><td>So</td>
<td>Oaks, ON</td><td>Oak CI</td></tr>
<tr><td>2</td><td>No Link</td><td>F</td><td>6'1</td><td></td><td>X, ON</td><td>Y</td></tr>
<tr><td>3</td><td>Short Row</td><td>F</td><td>6-0</td><td>Fr</td><td>Z, ON</td></tr>
</table>
<table><tr><td>Date</td><td>Location</td><td>Opponent</td><td>Result</td><td>Score</td><td>Stats</td><td>Comment</td></tr>
<tr><td>Tue Oct 21, 2025</td><td>Home</td><td>Elm</td><td>L</td><td>58-95</td><td>x</td><td></td></tr>
<tr><td>--- Non-Conference Games ---</td></tr>
<tr><td>Sun Oct 26, 2025</td><td>Away</td><td>Pine</td><td>W</td><td>60-50</td></tr>
<tr><td>Date</td><td>Location</td><td>Opponent</td><td>Result</td><td>Score</td></tr>
<tr><td>--- Playoff Games ---</td></tr>
<tr><td>Wed Dec 10, 2025</td><td>Home</td><td>Ash</td><td>W</td><td>55-53 OT</td><td>s</td><td>OT</td></tr>
<tr><td>too short</td></tr>
</table>
<table><tr><th>Player</th><th>GP</th><th>Min</th><th>MPG</th><th>3P</th><th>3P%</th><th>FG</th><th>FG%</th><th>FT</th>
<th>FT%</th><th>O-D</th><th>Reb</th><th>RPG</th><th>PF</th><th>A</th><th>TO</th><th>Blk</th><th>Stl</th><th>Pts</th>
<th>PPG</th></tr>
<tr><td>Ann A</td><td>7</td><td>193</td><td>27.6</td><td>1-9</td><td>11.1%</td><td>25-49</td><td>51.0</td><td>20-31</td>
<td>64.5</td><td>14-28</td><td>42</td><td>6.0</td><td>15</td><td>24</td><td>13</td><td>1</td><td>2</td><td>71</td>
<td>10.1</td></tr>
<tr><td>Totals</td><td>11</td></tr>
<tr><td></td><td>1</td></tr>
</table></body></html>"""

PLAYER_PAGE = """<html><head><title>Ann A</title></head><body><div><b>Search</b></div>
<h2>Ann A</h2>
<p>from Oak Hill, ON, PG/SG 6-1</p>
<p>Highschool: Oak Collegiate,; Awards received: none</p>
<p><b>Player of the Week<p>Playing career:</p>
<table><tr><th>Season</th><th>Team</th><th>Num</th><th>Elig</th><th>Finish</th></tr>
<tr><td>2024-25</td><td><a href="teamseason.php?Gender=MBB&amp;Season=2024-25&amp;Team=North+Tech">North Tech Owls</a></td>
<td>10</td><td>1</td><td>2nd</td></tr>
<tr><td></td><td>No link</td><td>11</td><td>2</td></tr>
<tr><td>short</td></tr>
</table>
<table><tr><th>Season</th><th>GP-GS</th><th>Min</th></tr>
<tr><td>2024-25</td><td>22-6</td><td>662</td></tr><tr><td>Totals</td><td>22-6</td></tr></table>
<table><tr><th>Season</th><th>GP-GS</th></tr><tr><td>2024-25</td><td>3-0</td></tr></table>
<table><tr><th>season</th><th>gp</th></tr></table>
<table><tr><th>Season</th><th>GP</th></tr><tr><td>2024-25</td><td>5</td></tr></table>
<table><tr><th>Season</th><th>GP</th></tr><tr><td>2023-24</td><td>9</td></tr></table>
</body></html>"""


def test_read_page_text_rules():
    p = read_page(TEAM_PAGE)
    assert p["text"].startswith("Northfield Owls 2025-26 Search League Hub Head Coach:")
    assert "var t" not in p["text"] and "color" not in p["text"] and "nav" not in p["text"]
    assert p["bold"] == ["Search", "League Hub"]
    assert read_page("") == {"text": "", "lines": "", "bold": [], "tables": []}


def test_nested_table_rows_belong_to_outer_table():
    tables = read_page(TEAM_PAGE)["tables"]
    outer, inner = tables[0], tables[1]
    assert len(outer) == 4 and len(inner) == 3
    assert outer[1]["cells"] == ["Conference Record", "Overall Record"]
    assert inner[2]["cells"][:4] == ["5-6", ".455", "709-739", "64.5"]


def test_unclosed_bold_closes_at_next_paragraph():
    assert read_page(PLAYER_PAGE)["bold"] == ["Search", "Player of the Week"]


def test_text_with_a_less_than_sign_stays_whole():
    assert read_page("<table><tr><td>5<6</td></tr></table>")["tables"][0][0]["cells"] == ["5<6"]
    assert read_page("<p>a<!-- x -->b</p>")["text"] == "a b"


def test_stray_end_tags_stay_within_their_cell_or_table():
    page = "<b>x<table><tr><td>1</b></td><td>2</td></tr><tr><td><table><tr><td>in</td></td></tr></table></td><td>3</td></tr></table>"
    outer = read_page(page)["tables"][0]
    assert [r["cells"] for r in outer] == [["1", "2"], ["in", "3"], ["in"]]


def test_malformed_declaration_is_a_comment_and_the_rest_is_read():
    page = "<p>a</p><![foo x]><table><tr><td>1</td></tr></table>"
    assert read_page(page)["text"] == "a 1" and read_page("a<![")["text"] == "a<!["


def test_pages_are_read_a_lot_at_a_time():
    pages = [TEAM_PAGE + " " * 200_000] * 12 + [None, "", "<p>" + "x " * 2_000_000, "<b>last</b>"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(pages)), pa.int64()), pa.array(pages, pa.string())], names=["page_id", "html"])
    read = list(read_pages_arrow(iter([batch, batch.slice(0, 0), batch.slice(13, 1)])))
    assert len(read) > 4 and max(sum(len(pages[i] or "") for i in part["page_id"].to_pylist()[1:]) for part in read if part.num_rows) <= LOT_BYTES
    rows = [row for part in read for row in part.to_pylist()]
    assert rows == [{"page_id": i, **read_page(pages[i])} for i in (*range(len(pages)), 13)]


def test_a_long_page_takes_a_few_times_its_markup():
    row = "<tr><td>Mon Jan 5, 2026</td><td><a href='game?id=1'>Box</a></td><td>North</td><td>70</td><td>South</td><td>68</td></tr>"
    page = "<table>" + row * 5_000 + "</table>"
    batch = pa.RecordBatch.from_pydict({"page_id": [1], "html": [page]})
    tracemalloc.start()
    try:
        read = next(read_pages_arrow(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(read["tables"][0][0]) == 5_000 and peak < 8 * len(page)


def test_a_long_page_is_let_go_before_the_next_one_is_read():
    page = "<table>" + f"<tr><td>{'North 70 South 68 ' * 60}</td></tr>" * 1_000 + "</table>"
    batch = pa.RecordBatch.from_pydict({"page_id": [1, 2, 3], "html": [page] * 3})
    tracemalloc.start()
    try:
        peaks = []
        for part in read_pages_arrow(iter([batch])):  # holds each part until the next one, as Spark's worker does
            peaks += [tracemalloc.get_traced_memory()[1]] * bool(part.num_rows)
            tracemalloc.reset_peak()
    finally:
        tracemalloc.stop()
    assert len(peaks) == 3 and max(peaks[1:]) < 1.05 * peaks[0]
