"""courtline: a Spark-native pipeline for college basketball league data.

Stored web pages become typed messages, messages land in an append-only raw log, the
newest version of every record is curated into a star schema, and the serving tables
answer standings, leaderboard, roster, player and game queries. Every stage is a
DataFrame or Structured Streaming job; see the README for the module map.
"""
