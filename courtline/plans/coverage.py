"""Gaps in what was collected: pages never or no longer fetched, and rostered players without a link.

A page that fails again and again, or a roster entry whose name carries no link, costs rows in every table
built later. These jobs name such pages and find out who such players are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.latest import first_per_key
from courtline.plans import curate, ingest

ROSTER_KEYS = ("team_key", "gender", "season")
# Any white space, no-break spaces included.
NOT_BLANK = r"(?U)\S"


# --- pages ----------------------------------------------------------------------------

def fetches_by_page(pages: DataFrame) -> DataFrame:
    """Per address: when it was last fetched well (NULL if never), and the failed fetches since.

    Fetches are reduced day by day before an address's days meet, so a page polled all season
    never stands in one task as a whole. The stored markup is read once and isn't shuffled.
    """
    fetches = pages.select(F.col("source_url").alias("url"), "scraped_at", F.to_date("scraped_at").alias("day"),
                           F.coalesce(F.col("html") == "", F.lit(False)).alias("is_failed"))
    is_since = F.coalesce(F.col("scraped_at") > F.col("good"), F.col("good").isNull())
    good_that_day = F.max(F.when(~F.col("is_failed"), F.col("scraped_at"))).over(Window.partitionBy("url", "day"))
    days = (fetches.withColumn("good", good_that_day).groupBy("url", "day")
            .agg(F.max("good").alias("good"), F.count_if(F.col("is_failed") & is_since).alias("failed")))
    last_good = F.max("good").over(Window.partitionBy("url"))
    counts = F.col("last_good").isNull() | (F.col("day") >= F.to_date("last_good"))
    return (days.withColumn("last_good", last_good).groupBy("url")
            .agg(F.max("last_good").alias("last_good"), F.sum(F.when(counts, F.col("failed")).otherwise(0)).alias("failed_since")))


def crawl_coverage(pages: DataFrame, league_teams: DataFrame, season_calendar: DataFrame, team_msgs: DataFrame,
                   base: str) -> DataFrame:
    """Every page that should be held, with its last good fetch and the failures since.

    These are the schedule pages of every league and the pages of every seeded team, for each season, and the
    profile page of every player on any roster. Pages never fetched have no last fetch and no failures.
    """
    wanted = ingest.season_targets(league_teams, season_calendar, base).select("url", "kind").unionByName(
        ingest.profile_targets(team_msgs, base).select("url", F.lit("player_profile").alias("kind")))
    held = wanted.where("url is not null").groupBy("url").agg(F.min("kind").alias("kind"))
    return held.join(fetches_by_page(pages), "url", "left").select(
        "url", "kind", "last_good", F.coalesce("failed_since", F.lit(0)).alias("failed_since"))


# --- players --------------------------------------------------------------------------

def known_names(team_msgs: DataFrame, profile_msgs: DataFrame) -> DataFrame:
    """Distinct (team_key, gender, full_name, person_key) that any roster or profile with that team states."""
    has_key = "person_key <> '' and full_name is not null and team_key is not null"
    listed = team_msgs.select("team_key", "gender", F.explode(F.array_distinct(F.transform(
        "roster", lambda e: F.struct(e["full_name"].alias("full_name"), e["person_key"].alias("person_key"))))).alias("e"))
    careers = profile_msgs.select(F.explode(F.array_distinct("career.team_key")).alias("team_key"), "gender", "full_name", "person_key")
    return listed.select("team_key", "gender", "e.*").unionByName(careers).where(has_key).distinct()


def _entries_without_key(latest: DataFrame) -> DataFrame:
    """Named roster entries without a player link, with the players the same roster does link."""
    entries = latest.select(*ROSTER_KEYS, F.array_distinct(F.filter("roster.person_key", lambda k: k.isNotNull())).alias("linked"),
                            F.posexplode("roster").alias("line", "e"))
    return entries.where(F.col("e.person_key").isNull() & F.col("e.full_name").rlike(NOT_BLANK)).withColumn("full_name", F.col("e.full_name"))


def roster_links(team_msgs: DataFrame, profile_msgs: DataFrame) -> DataFrame:
    """Who the entries without a link on each newest roster are.

    A candidate has the same name and gender and was with the team in some version or season, but isn't on
    this roster under their own key. ``person_key`` is given only when there is exactly one candidate.
    """
    names = _entries_without_key(curate.latest_team_seasons(team_msgs)).select(*ROSTER_KEYS, "full_name", "linked").distinct()
    found = names.join(known_names(team_msgs, profile_msgs), ["team_key", "gender", "full_name"], "left")
    candidate = F.when(~F.array_contains("linked", F.col("person_key")), F.col("person_key"))
    return (found.groupBy(*ROSTER_KEYS, "full_name")
            .agg(F.count(candidate).cast("int").alias("candidates"), F.min(candidate).alias("person_key"))
            .withColumn("person_key", F.when(F.col("candidates") == 1, F.col("person_key"))))


def with_found_players(team_msgs: DataFrame, links: DataFrame) -> DataFrame:
    """The curated rosters with the players that ``roster_links`` found.

    A player found under two names on one roster is added once, by the entry listed first.
    """
    entries = _entries_without_key(curate.latest_team_seasons(team_msgs)).join(
        links.where("person_key is not null").select(*ROSTER_KEYS, "full_name", "person_key"), [*ROSTER_KEYS, "full_name"])
    firsts = first_per_key(entries, [*ROSTER_KEYS, "person_key"], [F.col("line")])
    added = firsts.select("person_key", "gender", "team_key", "season", *[F.col("e." + c).alias(c) for c in curate.ROSTER_COLUMNS],
                          F.lit(None).cast("string").alias("prior_team"))
    return curate.fact_roster(team_msgs).unionByName(added)


# --- DuckDB statements of what the jobs return ----------------------------------------------

CRAWL_COVERAGE_SQL = """
WITH wanted AS (
  SELECT DISTINCT 'game' AS kind, @base@ || '/seasongames.php?Gender=' || g || '&Season=' || season || '&League=' || league AS url
  FROM (VALUES ('MBB'), ('WBB')) v(g), season_calendar, league_teams
  UNION
  SELECT 'team_season', @base@ || '/teamseason.php?Gender=' || gender || '&Season=' || season || '&Team=' || team_key
  FROM season_calendar, league_teams WHERE gender IN ('MBB', 'WBB')
  UNION
  SELECT 'player_profile', @base@ || '/person.php?Gender=' || gender || '&Person=' || u.k
  FROM team_season_msgs, (SELECT unnest(team_season_msgs.roster).person_key AS k) u WHERE u.k <> ''),
good AS (SELECT source_url, max(scraped_at) AS last_good FROM web_pages WHERE html IS DISTINCT FROM '' GROUP BY source_url)
SELECT url, kind, timezone('UTC', last_good) AS last_good,
  (SELECT count(*) FROM web_pages p WHERE p.source_url = url AND p.html = '' AND (last_good IS NULL OR p.scraped_at > last_good)) AS failed_since
FROM wanted LEFT JOIN good ON source_url = url WHERE url IS NOT NULL
"""

ROSTER_LINKS_SQL = f"""
WITH entries AS (
  SELECT team_key, gender, season, roster, unnest(roster) AS e FROM ({curate.LATEST_TEAM_SEASONS_SQL})
  WHERE team_key IS NOT NULL AND gender IS NOT NULL AND season IS NOT NULL),
names AS (
  SELECT DISTINCT team_key, gender, season, e.full_name AS full_name, list_transform(roster, lambda x: x.person_key) AS linked
  FROM entries WHERE e.person_key IS NULL AND trim(e.full_name, ' \t\n ') <> ''),
known AS (
  SELECT team_key, gender, e.full_name AS full_name, e.person_key AS person_key
  FROM (SELECT team_key, gender, unnest(roster) AS e FROM team_season_msgs)
  UNION SELECT c.team_key, gender, full_name, person_key
  FROM (SELECT gender, full_name, person_key, unnest(career) AS c FROM player_profile_msgs)),
counted AS (
  SELECT n.team_key, n.gender, n.season, n.full_name, count(DISTINCT k.person_key) AS candidates, min(k.person_key) AS found
  FROM names n LEFT JOIN known k ON k.team_key = n.team_key AND k.gender = n.gender AND k.full_name = n.full_name
    AND k.person_key <> '' AND NOT coalesce(list_contains(n.linked, k.person_key), false)
  GROUP BY ALL)
SELECT team_key, gender, season, full_name, CAST(candidates AS INTEGER) AS candidates, CASE WHEN candidates = 1 THEN found END AS person_key
FROM counted
"""
