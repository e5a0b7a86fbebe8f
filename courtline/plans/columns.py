"""Column-cleaning jobs: every table cell, link, height and game date run through the cleaners.

These apply the cleaners of ``functions.cleaning`` to whole columns of stored data:
each cell of every page table, each distinct link, each distinct height text and
each distinct raw game date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.cleaning import (
    clean_float, clean_int, game_date, height_display, height_inches, split_pair, url_param,
)
from courtline.plans import extract
from courtline.plans.curate import GAME_DATE_SQL_EXPR

CELL_KEYS = ("page_id", "table_pos", "row_pos", "cell_pos", "raw")


def clean_int_columns(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL_KEYS, clean_int("raw").alias("value"))


def clean_float_columns(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL_KEYS, clean_float("raw").alias("value"))


def split_pair_columns(cells: DataFrame) -> DataFrame:
    a, b = split_pair("raw")
    return cells.select(*CELL_KEYS, a.alias("first"), b.alias("second"))


def link_key_columns(structure: DataFrame) -> DataFrame:
    """Person, team, gender and game keys of every distinct link in the page tables."""
    hrefs = extract.table_rows(structure).select(F.explode("links").alias("href")).distinct()
    return hrefs.select("href", url_param("href", "Person", fallback="person").alias("person"),
                        url_param("href", "Team").alias("team"), url_param("href", "Gender").alias("gender"),
                        url_param("href", "Gameid").alias("gameid"))


def height_columns(team_msgs: DataFrame, profile_msgs: DataFrame) -> DataFrame:
    """Each distinct height text of rosters and bios, in inches and back in display form."""
    roster = team_msgs.select(F.explode("roster.height_raw").alias("height_raw"))
    bio = profile_msgs.select(F.col("bio.height_raw").alias("height_raw"))
    h = roster.unionByName(bio).where(F.col("height_raw").isNotNull()).distinct()
    return h.select("height_raw", height_inches("height_raw").alias("inches")).withColumn("display", height_display("inches"))


def game_date_column(game_msgs: DataFrame) -> DataFrame:
    """Each distinct raw game date text, parsed."""
    d = game_msgs.select("date_raw").where(F.col("date_raw").isNotNull()).distinct()
    return d.select("date_raw", game_date("date_raw").alias("game_date"))


_PAIR_RE = r"^\s*([0-9]+)\s*-\s*([0-9]+)\s*$"

HEIGHT_COLUMNS_SQL = f"""
WITH h AS (
  SELECT DISTINCT height_raw FROM (
    SELECT u.e.height_raw AS height_raw FROM team_season_msgs, (SELECT unnest(team_season_msgs.roster) AS e) u
    UNION ALL SELECT bio.height_raw FROM player_profile_msgs) WHERE height_raw IS NOT NULL),
p AS (SELECT height_raw, TRY_CAST(regexp_extract(height_raw, '{_PAIR_RE}', 1) AS INTEGER) AS a,
        TRY_CAST(regexp_extract(height_raw, '{_PAIR_RE}', 2) AS INTEGER) AS b FROM h),
i AS (SELECT height_raw, CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN TRY_CAST(CAST(a AS BIGINT) * 12 + b AS INTEGER)
      END AS inches FROM p)
SELECT height_raw, inches, CASE WHEN inches IS NULL OR inches = 0 THEN '—'
  ELSE CAST(inches // 12 AS VARCHAR) || '-' || CAST(inches % 12 AS VARCHAR) END AS display FROM i
"""

GAME_DATE_COLUMN_SQL = f"""
SELECT date_raw, {GAME_DATE_SQL_EXPR.format(x="date_raw")} AS game_date
FROM (SELECT DISTINCT date_raw FROM game_msgs WHERE date_raw IS NOT NULL)
"""
