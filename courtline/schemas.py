"""Explicit schemas of the three message types and of the serving tables.

Messages are never read with schema inference: a field that is absent from every
message must still exist (as NULL) and keep its declared type.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Per-player statistics shared by team and player stat tables, in message order.
STATS_FIELDS = (
    "games_played int, minutes int, minutes_per_game double, three_made int, three_attempted int, "
    "three_pct double, fg_made int, fg_attempted int, fg_pct double, ft_made int, ft_attempted int, "
    "ft_pct double, offensive_reb int, defensive_reb int, total_rebounds int, rebounds_pg double, "
    "personal_fouls int, assists int, turnovers int, blocks int, steals int, points int, points_pg double"
)

RECORD_BLOCK = "struct<wins:int, losses:int, pct:double, points_for:int, points_against:int, ppg_raw:string>"

ROSTER_ENTRY = ("struct<jersey_number:string, full_name:string, person_key:string, position:string, "
                "height_raw:string, height_inches:int, eligibility:string, hometown:string, high_school:string>")

SCHEDULE_ENTRY = ("struct<section:string, date_raw:string, location:string, opponent_raw:string, result:string, "
                  "team_score:int, opponent_score:int, score_raw:string, comment:string>")


def _struct_of(fields: str) -> str:
    return ", ".join(f.strip().replace(" ", ":", 1) for f in fields.split(","))


TEAM_STAT_ROW = f"struct<player_name:string, {_struct_of(STATS_FIELDS)}>"
PLAYER_STAT_ROW = f"struct<season:string, stat_type:string, games_started:int, {_struct_of(STATS_FIELDS)}>"
CAREER_ENTRY = ("struct<season:string, team_display:string, team_key:string, gender:string, jersey_number:string, "
                "eligibility:string, team_finish:string, league_record:string, overall_record:string>")
BIO = "struct<hometown:string, position:string, height_raw:string, height_inches:int, high_school:string>"

ENVELOPE = "schema string, schema_version int, source_url string, scraped_at timestamp"

TEAM_SEASON_DDL = (
    f"{ENVELOPE}, team_key string, gender string, season string, league string, division string, "
    f"head_coach string, record struct<conference:{RECORD_BLOCK}, national:{RECORD_BLOCK}, overall:{RECORD_BLOCK}>, "
    f"roster array<{ROSTER_ENTRY}>, schedule array<{SCHEDULE_ENTRY}>, "
    f"season_stats_overall array<{TEAM_STAT_ROW}>, season_stats_league array<{TEAM_STAT_ROW}>"
)

PLAYER_PROFILE_DDL = (
    f"{ENVELOPE}, person_key string, gender string, full_name string, bio {BIO}, "
    f"career array<{CAREER_ENTRY}>, season_stats array<{PLAYER_STAT_ROW}>"
)

GAME_DDL = (
    f"{ENVELOPE}, gender string, season string, game_id string, date_raw string, location string, "
    "winner_display string, winner_score int, loser_display string, loser_score int, comment string"
)

TOPIC_DDL = {"team_season": TEAM_SEASON_DDL, "player_profile": PLAYER_PROFILE_DDL, "game": GAME_DDL}

# Natural key of each message type: the identity that "latest version" is taken over.
TOPIC_KEYS = {
    "team_season": ("team_key", "gender", "season"),
    "player_profile": ("person_key", "gender"),
    "game": ("game_id",),
}

# Landed message tables by topic.
TOPIC_TABLES = {"team_season": "team_season_msgs", "player_profile": "player_profile_msgs", "game": "game_msgs"}

FACT_TEAM_SEASON_DDL = (
    "team_key string, gender string, season string, league string, division string, head_coach string, "
    "conf_wins int, conf_losses int, conf_pct decimal(6,3), conf_points_for int, conf_points_against int, "
    "overall_wins int, overall_losses int, overall_pct decimal(6,3), overall_points_for int, "
    "overall_points_against int"
)
SERVING_TEAM_SEASON_DDL = FACT_TEAM_SEASON_DDL + ", scraped_at timestamp"

DIM_TEAM_DDL = "team_key string, gender string, league string, division string, display_name string"
DIM_SEASON_DDL = "season string, start_year int, end_year int"

# Serving column order and types of a player stat line (rates as fixed decimals).
STAT_LINE_SERVING = (
    ("games_played", "int"), ("games_started", "int"), ("minutes", "int"), ("minutes_per_game", "decimal(5,2)"),
    ("fg_made", "int"), ("fg_attempted", "int"), ("fg_pct", "decimal(6,3)"),
    ("three_made", "int"), ("three_attempted", "int"), ("three_pct", "decimal(6,3)"),
    ("ft_made", "int"), ("ft_attempted", "int"), ("ft_pct", "decimal(6,3)"),
    ("offensive_reb", "int"), ("defensive_reb", "int"), ("total_rebounds", "int"),
    ("rebounds_pg", "decimal(5,2)"), ("personal_fouls", "int"), ("assists", "int"),
    ("assists_pg", "decimal(5,2)"), ("turnovers", "int"), ("blocks", "int"), ("steals", "int"),
    ("points", "int"), ("points_pg", "decimal(5,2)"),
)


def struct_type(ddl: str) -> StructType:
    """Parse a Spark DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


GENDERS = ("MBB", "WBB")
STAT_TYPES = ("regular", "playoff", "national", "overall")
