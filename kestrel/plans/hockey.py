"""Hockey: shot audits, skater leaderboards, same-game team measures and pre-game form features.

Game rows are team statistics of regular-season games from 2010 on, in the 'all' situation, joined to
the game results for the win label. A game whose (game, side, label) repeats after that join is
removed entirely, since its label is ambiguous.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.correlation import pairwise_correlation
from kestrel.operators.profile import approx_quartiles, describe_numeric, duplicate_keys
from kestrel.operators.sampling import assign_folds, sample_exact, split_by_period, split_random
from kestrel.operators.windows import positions_within, trailing_mean
from kestrel.session import materialize, shared_dir
from kestrel.sources.snapshots import write_snapshot
from kestrel.sources.tables import read_table

ATTEMPTS = ["Shot", "Missed Shot", "Blocked Shot"]
SKATER_MEASURES = ["timeOnIce", "assists", "goals", "shots", "hits", "powerPlayGoals", "powerPlayAssists",
                   "penaltyMinutes", "faceOffWins", "faceoffTaken", "takeaways", "giveaways", "shortHandedGoals",
                   "shortHandedAssists", "blocked", "plusMinus", "evenTimeOnIce", "shortHandedTimeOnIce",
                   "powerPlayTimeOnIce"]
STEMS = ["xGoals", "shotsOnGoal", "missedShots", "blockedShotAttempts", "shotAttempts", "goals", "rebounds",
         "freeze", "penalties", "penaltyMinutes", "faceOffsWon", "hits", "takeaways", "giveaways",
         "lowDangerShots", "highDangerShots"]
GAME_MEASURES = ["xGoalsPercentage", "corsiPercentage", *[f"{s}Ratio" for s in STEMS]]
WINDOW_LENGTHS = (1, 3, 5, 10)
FIRST_SEASON = 2010
TEST_SEASON = 2018


# ---------------------------------------------------------------- plays

def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plays")


def shot_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shot type with a goal: goals, attempts and 100 × goals / attempts rounded half-even to 4 places."""
    plays = _plays(spark, tables_dir).where(F.col("secondaryType").isNotNull())
    per_type = plays.groupBy(F.col("secondaryType").alias("secondary_type")).agg(
        F.count_if(F.col("event") == "Goal").alias("goals"),
        F.count_if(F.col("event").isin(ATTEMPTS)).alias("attempts"))
    return (per_type.where(F.col("goals") > 0)
            .withColumn("pct_conversion", F.bround(F.try_divide(F.col("goals") * F.lit(100.0),
                                                                F.col("attempts").cast("double")), 4)))


def shot_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all attempts per attempt event: (rows / all, half-even to 4 places) × 100."""
    per_event = (_plays(spark, tables_dir).where(F.col("event").isin(ATTEMPTS))
                 .groupBy("event").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy())  # at most three rows
    return per_event.withColumn("pct_of_attempts", F.bround(F.col("rows") / total, 4) * 100)


def shot_samples(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, candidates) distinct blocked and missed shots each, uniform and repeatable."""
    candidates = (_plays(spark, tables_dir).where(F.col("event").isin("Blocked Shot", "Missed Shot"))
                  .select("play_id", "event", "x", "y").dropDuplicates(["play_id"]))
    return sample_exact(candidates, n, ["event"], "play_id", seed)


def shot_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the shot-type quality checks, as numbers and as percent of attempts."""
    plays = _plays(spark, tables_dir)
    attempt = F.col("event").isin(ATTEMPTS)
    no_type = F.col("secondaryType").isNull()
    counts = plays.agg(
        F.count_if(attempt).alias("attempts"),
        F.count_if(attempt & no_type).alias("attempts_without_type"),
        F.count_if(F.col("event").isin("Missed Shot", "Blocked Shot") & ~no_type).alias("missed_or_blocked_with_type"),
        F.count_if((F.col("event") == "Goal") & no_type).alias("goals_without_type"))
    rules = ["attempts", "attempts_without_type", "missed_or_blocked_with_type", "goals_without_type"]
    long_form = counts.selectExpr("attempts AS __all",
                                  f"stack(4, {', '.join(f'{chr(39)}{r}{chr(39)}, {r}' for r in rules)}) AS (rule, rows)")
    return long_form.select("rule", "rows", F.try_divide(F.col("rows") * F.lit(100.0),
                                                         F.col("__all").cast("double")).alias("pct_of_attempts"))


def play_event_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event names, and distinct shot types among attempts; null is a value."""
    plays = _plays(spark, tables_dir)
    events = plays.select(F.lit("event").alias("column_name"), F.col("event").alias("value")).distinct()
    types = (plays.where(F.col("event").isin(ATTEMPTS))
             .select(F.lit("secondaryType").alias("column_name"), F.col("secondaryType").alias("value")).distinct())
    return events.unionByName(types)


def goal_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals of every team in every game by three sources, and whether they agree.

    The goal that decides a shootout counts in the result but is no play, so the winner may have one play fewer.
    """
    keys = ["game_id", "team_id"]
    results = (read_table(spark, tables_dir, "game_results").dropDuplicates(["game_id", "HoA"]).groupBy(*keys)
               .agg(F.sum("goals").alias("result_goals"),
                    F.max((F.col("won") & (F.col("settled_in") == "SO")).cast("int")).alias("shootout")))
    skaters = (read_table(spark, tables_dir, "skater_games").dropDuplicates(["game_id", "player_id"]).groupBy(*keys)
               .agg(F.sum("goals").alias("skater_goals")))
    plays = _plays(spark, tables_dir)
    goals = (plays.where("event = 'Goal'").select("game_id", F.col("team_id_for").alias("team_id"), "play_id").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("goal_plays")))
    played = plays.select("game_id").distinct().withColumn("played", F.lit(0))
    sides = [df.where(F.col("game_id").isNotNull() & F.col("team_id").isNotNull()) for df in (results, skaters, goals)]
    joined = sides[0].join(sides[1], keys, "full").join(sides[2], keys, "full").join(played, "game_id", "left")
    play_goals = F.coalesce("goal_plays", "played").cast("bigint")
    agree = (F.col("skater_goals") == F.col("result_goals")) & (
        (play_goals == F.col("result_goals")) | (F.col("shootout") == 1) & (play_goals == F.col("result_goals") - 1))
    return joined.select(*keys, "result_goals", "skater_goals", play_goals.alias("play_goals"),
                         F.coalesce(agree, F.lit(False)).alias("consistent"))


GOAL_RECONCILIATION_SQL = """
WITH r AS (SELECT game_id, team_id, sum(goals) AS g, bool_or(won AND settled_in = 'SO') AS so
    FROM (SELECT DISTINCT ON (game_id, HoA) * FROM game_results) GROUP BY ALL),
s AS (SELECT game_id, team_id, sum(goals) AS g FROM (SELECT DISTINCT ON (game_id, player_id) * FROM skater_games) GROUP BY ALL),
p AS (SELECT game_id, team_id_for AS team_id, count(DISTINCT play_id) AS g FROM plays WHERE event = 'Goal' GROUP BY ALL),
k AS (SELECT game_id, team_id FROM r UNION SELECT game_id, team_id FROM s UNION SELECT game_id, team_id FROM p),
j AS (SELECT k.*, r.g AS rg, s.g AS sg, r.so,
    CASE WHEN k.game_id IN (SELECT game_id FROM plays) THEN coalesce(p.g, 0) END AS pg
    FROM k LEFT JOIN r USING (game_id, team_id) LEFT JOIN s USING (game_id, team_id) LEFT JOIN p USING (game_id, team_id))
SELECT game_id, team_id, CAST(rg AS BIGINT) AS result_goals, CAST(sg AS BIGINT) AS skater_goals, pg AS play_goals,
  coalesce(sg = rg AND (pg = rg OR (so AND pg = rg - 1)), false) AS consistent
FROM j WHERE game_id IS NOT NULL AND team_id IS NOT NULL"""


GAME_TABLES = ("plays", "skater_games", "game_results")


def extract_games(spark: SparkSession, tables_dir: str, output_dir: str, cutoff: int = 2016999999) -> DataFrame:
    """Save every row with game_id > cutoff of plays, skater_games and game_results as new tables.

    The same cutoff applies to all three, and the filter is pushed into each scan. A new extract takes the place of an
    earlier one in ``output_dir`` once it is complete (see ``sources.snapshots``). Returns the rows written per table,
    read back from the extracts.
    """
    counts = []
    for table in GAME_TABLES:
        path = os.path.join(output_dir, f"{table}_after_{cutoff}")
        extract = write_snapshot(read_table(spark, tables_dir, table).where(F.col("game_id") > cutoff), path)
        counts.append((table, extract.count()))
    return spark.createDataFrame(counts, "table_name STRING, rows BIGINT")


def game_extracts(spark: SparkSession, tables_dir: str, cutoff: int = 2016999999) -> DataFrame:
    """Extract the games after the cutoff into the shared folder, in place of an earlier extract; rows per table."""
    return extract_games(spark, tables_dir, shared_dir(spark, "game-extracts"), cutoff)


# ---------------------------------------------------------------- skaters

def _career_totals(spark: SparkSession, tables_dir: str, measures: Sequence[str]) -> DataFrame:
    """Per registered player: sums of the measures (0 when all null).

    Box scores are summed per player first (map-side partial aggregation), so only one row per
    player meets the register in the join.
    """
    sums = (read_table(spark, tables_dir, "skater_games").groupBy("player_id")
            .agg(*[F.sum(m).alias(m) for m in measures]))
    players = read_table(spark, tables_dir, "players").select("player_id", "firstName", "lastName", "primaryPosition")
    return players.join(sums, "player_id").select(
        "player_id", "firstName", "lastName", "primaryPosition",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def player_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career totals of every skater measure per player, ranked by time on ice."""
    totals = _career_totals(spark, tables_dir, SKATER_MEASURES).withColumn("__neg_toi", -F.col("timeOnIce"))
    ranked = positions_within(totals, [], ["__neg_toi", "player_id"], name="rank")
    return ranked.select("player_id", "firstName", "lastName", "primaryPosition", *SKATER_MEASURES,
                         F.col("rank").cast("int").alias("rank"))


def takeaway_ratio_leaders(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The k players with the highest career takeaways / giveaways (giveaways 0 left out)."""
    totals = _career_totals(spark, tables_dir, ["takeaways", "giveaways"]).where(F.col("giveaways") != 0)
    return (totals.select("player_id", "firstName", "lastName", "takeaways", "giveaways",
                          (F.col("takeaways") / F.col("giveaways")).alias("t_g_ratio"))
            .orderBy(F.desc("t_g_ratio"), F.asc("player_id")).limit(k))


def team_power_play_leaders(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k teams whose skaters average the most power-play goals per game appearance."""
    skaters = read_table(spark, tables_dir, "skater_games")
    registered = skaters.join(read_table(spark, tables_dir, "players").select("player_id"), "player_id", "left_semi")
    return (registered.groupBy("team_id").agg(F.avg("powerPlayGoals").alias("mean_power_play_goals"))
            .where(F.col("mean_power_play_goals").isNotNull())
            .orderBy(F.desc("mean_power_play_goals"), F.asc("team_id")).limit(k))


def skater_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of every skater measure."""
    return describe_numeric(read_table(spark, tables_dir, "skater_games"), SKATER_MEASURES)


def skater_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact counts and approximate quartiles of every skater measure, in one pass."""
    return approx_quartiles(read_table(spark, tables_dir, "skater_games"), SKATER_MEASURES)


# ---------------------------------------------------------------- team games

def labelled_team_games(spark: SparkSession, tables_dir: str, games_table: str = "team_games",
                        results_table: str = "game_results") -> DataFrame:
    """Regular-season 'all'-situation team rows from 2010 on, joined to results with WON as 0/1."""
    games = read_table(spark, tables_dir, games_table)
    kept = games.where(~F.coalesce(F.col("season") < FIRST_SEASON, F.lit(False))
                       & ~F.coalesce(F.col("playoffGame") == 1, F.lit(False))
                       & (F.col("situation") == "all"))
    results = read_table(spark, tables_dir, results_table).select(
        F.col("game_id").alias("gameId"), F.upper("HoA").alias("home_or_away"),
        F.when(F.col("won") == F.lit(True), 1).otherwise(0).alias("WON"))
    return kept.join(results, ["gameId", "home_or_away"])


def results_duplicate_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(gameId, side, label) combinations occurring more than once after the results join."""
    return duplicate_keys(labelled_team_games(spark, tables_dir), ["gameId", "home_or_away", "WON"])


def paired_ratio(for_col: str, against_col: str):
    """for / (for + against); 0.5 when both are 0; null when either is null."""
    f, a = F.col(for_col), F.col(against_col)
    return (F.when(f.isNull() | a.isNull(), F.lit(None).cast("double"))
            .when(f + a == 0, F.lit(0.5)).otherwise(f / (f + a)))


def game_rows(spark: SparkSession, tables_dir: str, games_table: str = "team_games",
              results_table: str = "game_results") -> DataFrame:
    """Labelled game rows without ambiguous games, with the For/Against pairs turned into ratios."""
    labelled = labelled_team_games(spark, tables_dir, games_table, results_table)
    ambiguous = duplicate_keys(labelled, ["gameId", "home_or_away", "WON"]).select("gameId").distinct()
    clean = labelled.join(ambiguous, "gameId", "left_anti")
    return clean.select("team", "season", "gameId",
                        F.when(F.col("home_or_away") == "HOME", 1).otherwise(0).alias("home_or_away"),
                        "WON", "xGoalsPercentage", "corsiPercentage",
                        *[paired_ratio(f"{s}For", f"{s}Against").alias(f"{s}Ratio") for s in STEMS])


def min_max_scale(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """(x − min) / (max − min) with min and max from ``fit_on`` (default ``df``); constant columns give null."""
    source = fit_on if fit_on is not None else df
    stats = source.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                       *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    scaled = {}
    for i, c in enumerate(cols):
        lo, hi = stats[f"lo_{i}"], stats[f"hi_{i}"]
        if lo is None:
            scaled[c] = F.lit(None).cast("double")
        else:
            scaled[c] = F.try_divide(F.col(c) - F.lit(float(lo)), F.lit(float(hi) - float(lo)))
    return df.withColumns(scaled)


def game_feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r between every pair of same-game measures."""
    return pairwise_correlation(game_rows(spark, tables_dir), GAME_MEASURES, "col_a", "col_b")


def win_target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-game measures ranked by signed correlation with winning (nulls last, ties by name)."""
    rows = game_rows(spark, tables_dir)
    r = rows.agg(*[F.corr(F.col(m), F.col("WON").cast("double")).alias(m) for m in GAME_MEASURES])
    entries = ", ".join(f"'{m}', nanvl(`{m}`, CAST(NULL AS DOUBLE))" for m in GAME_MEASURES)
    long_form = r.selectExpr(f"stack({len(GAME_MEASURES)}, {entries}) AS (feature, r)")
    # One row per measure: the ranking window covers a table of fixed, small size.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("r"), F.asc("feature")))
    return long_form.withColumn("rank", rank.cast("int"))


def pregame_features(spark: SparkSession, tables_dir: str, lengths: Sequence[int] = WINDOW_LENGTHS) -> DataFrame:
    """Recent form per team and game: scaled trailing means of every measure and of WON.

    Measures are min-max scaled over all game rows; ``<measure>Prev<n>`` is the mean of the team's
    previous n games of the same season (null unless all n exist); rows with any null are dropped and
    the trailing means are min-max scaled again over the remaining rows.
    """
    rows = game_rows(spark, tables_dir)
    scaled = min_max_scale(rows, GAME_MEASURES)
    by, order = ["season", "team"], ["gameId"]
    prev_cols = [(f"{m}Prev{n}", trailing_mean(m, n, by, order)) for m in [*GAME_MEASURES, "WON"] for n in lengths]
    # The trailing table is written out before the null filter: planning a filter on 80 window
    # columns over the full lineage makes the optimizer's constraint inference explode.
    trailing = materialize(scaled.select("team", "home_or_away", "gameId", "season", "WON",
                                         *[expr.alias(name) for name, expr in prev_cols]))
    complete = trailing.na.drop()
    return min_max_scale(complete, [name for name, _ in prev_cols])


def recent_form(rows: DataFrame, by: Sequence[str], lengths: Sequence[int]) -> DataFrame:
    """``<measure>Prev<n>``: means of every measure and of WON over the previous n games of the same ``by``.

    Games with too few earlier ones, or a null measure in the last of them, are left out.
    """
    means = {f"{m}Prev{n}": trailing_mean(m, n, by, ["gameId"]) for m in ["WON", *GAME_MEASURES] for n in lengths}
    trailing = materialize(rows.select("gameId", "home_or_away", "season", "team", "WON",
                                       *[mean.alias(name) for name, mean in means.items()]))
    return trailing.na.drop(subset=list(means))


def team_form_features(spark: SparkSession, tables_dir: str, lengths: Sequence[int] = (1, 3)) -> DataFrame:
    """Recent form of every team before each game of its full seasons, carried over from one season to the next.

    ``<measure>Prev<n>`` is the mean of the team's previous n games, scaled to 0-1 over the result; a constant column
    is null. Games with too few earlier ones, or a null measure in the last of them, are left out.
    """
    rows = game_rows(spark, tables_dir, "season_team_games", "season_results")
    form = recent_form(rows, ["team"], lengths)
    return min_max_scale(form, prev_columns(form))


def season_form(spark: SparkSession, tables_dir: str, lengths: Sequence[int] = WINDOW_LENGTHS) -> DataFrame:
    """``recent_form`` within each season, from the tables of full seasons."""
    return recent_form(game_rows(spark, tables_dir, "season_team_games", "season_results"), ["season", "team"], lengths)


def prev_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if "Prev" in c]


def season_split(spark: SparkSession, tables_dir: str, test_season: int = TEST_SEASON) -> DataFrame:
    """'train' for seasons before the test season, 'test' for it; later seasons left out."""
    split = split_by_period(pregame_features(spark, tables_dir), "season", test_season)
    return split.select("gameId", "home_or_away", "split")


def training_rows(spark: SparkSession, tables_dir: str, test_season: int = TEST_SEASON) -> DataFrame:
    return pregame_features(spark, tables_dir).where(F.col("season") < test_season)


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Stratified, unshuffled k-fold number per training row, ranked by season, team and game."""
    folds = assign_folds(training_rows(spark, tables_dir), "WON", k, ["season", "team", "gameId"])
    return folds.select("gameId", "home_or_away", "WON", "fold")


def pair_opponents(rows: DataFrame) -> DataFrame:
    """One row per complete game: a subject side with the opponent's columns prefixed ``opp_``.

    Winners ranked by season, team and game keep the subject role for the first floor(W / 2) games;
    every other game takes its losing side, which balances the labels.
    """
    sides = rows.groupBy("gameId").agg(F.count(F.lit(1)).alias("__sides"))
    complete = rows.join(sides.where(F.col("__sides") == 2).select("gameId"), "gameId", "left_semi")
    winners = complete.where(F.col("WON") == 1)
    half = winners.count() // 2
    ranked = positions_within(winners, [], ["season", "team", "gameId"], name="__rank")
    winner_subjects = ranked.where(F.col("__rank") <= half).select("gameId").withColumn("__winner_subject", F.lit(True))
    flagged = complete.join(winner_subjects, "gameId", "left")
    subject_is_winner = F.coalesce(F.col("__winner_subject"), F.lit(False))
    subjects = flagged.where(F.when(subject_is_winner, F.col("WON") == 1).otherwise(F.col("WON") == 0)).drop(
        "__winner_subject")
    opponents = complete.select("gameId", *[F.col(c).alias(f"opp_{c}") for c in complete.columns if c != "gameId"])
    return subjects.join(opponents, (subjects["gameId"] == opponents["gameId"])
                         & (subjects["home_or_away"] != opponents["opp_home_or_away"])).drop(opponents["gameId"])


def opponent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complete game: subject team, opponent team and the subject's label, balanced across labels."""
    paired = pair_opponents(pregame_features(spark, tables_dir))
    return paired.select("gameId", "season", "team", F.col("opp_team").alias("opp_team"),
                         F.col("WON").alias("label"))


def holdout_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.3, seed: int = 0) -> DataFrame:
    """Random train/test split of team box-score rows with exactly ceil(0.3 × rows) test rows."""
    results = (read_table(spark, tables_dir, "game_results").select("game_id", "HoA")
               .dropDuplicates(["game_id", "HoA"]))
    return split_random(results, test_fraction, ["game_id", "HoA"], seed).select("game_id", "HoA", "split")


_ATTEMPTS_SQL = "('Shot', 'Missed Shot', 'Blocked Shot')"

SHOT_CONVERSION_SQL = f"""
SELECT secondaryType AS secondary_type, count(*) FILTER (WHERE event = 'Goal')::BIGINT AS goals,
       count(*) FILTER (WHERE event IN {_ATTEMPTS_SQL})::BIGINT AS attempts,
       round_even(100.0 * count(*) FILTER (WHERE event = 'Goal')
                  / nullif(count(*) FILTER (WHERE event IN {_ATTEMPTS_SQL}), 0), 4) AS pct_conversion
FROM plays WHERE secondaryType IS NOT NULL GROUP BY secondaryType
HAVING count(*) FILTER (WHERE event = 'Goal') > 0"""

SHOT_TYPE_SHARE_SQL = f"""
SELECT event, count(*)::BIGINT AS "rows", round_even(count(*) / sum(count(*)) OVER (), 4) * 100 AS pct_of_attempts
FROM plays WHERE event IN {_ATTEMPTS_SQL} GROUP BY event"""

SHOT_SAMPLES_SQL = """
WITH c AS (SELECT DISTINCT play_id, event, x, y FROM plays WHERE event IN ('Blocked Shot', 'Missed Shot')),
r AS (SELECT *, row_number() OVER (PARTITION BY event ORDER BY md5('42:' || play_id), play_id) AS k FROM c)
SELECT play_id, event, x, y FROM r WHERE k <= 1000"""

SHOT_AUDIT_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE event IN {_ATTEMPTS_SQL}) AS a,
  count(*) FILTER (WHERE event IN {_ATTEMPTS_SQL} AND secondaryType IS NULL) AS b,
  count(*) FILTER (WHERE event IN ('Missed Shot', 'Blocked Shot') AND secondaryType IS NOT NULL) AS m,
  count(*) FILTER (WHERE event = 'Goal' AND secondaryType IS NULL) AS g FROM plays)
SELECT rule, n::BIGINT AS "rows", 100.0 * n / nullif(a, 0) AS pct_of_attempts
FROM c, (VALUES ('attempts', 1), ('attempts_without_type', 2), ('missed_or_blocked_with_type', 3),
                ('goals_without_type', 4)) v(rule, i), LATERAL (SELECT [a, b, m, g][i] AS n)"""

PLAY_EVENT_VALUES_SQL = f"""
SELECT DISTINCT 'event' AS column_name, event AS value FROM plays
UNION ALL SELECT DISTINCT 'secondaryType', secondaryType FROM plays WHERE event IN {_ATTEMPTS_SQL}"""

_JOINED_SQL = "(SELECT s.*, p.firstName, p.lastName, p.primaryPosition FROM skater_games s JOIN players p USING (player_id))"

PLAYER_TOTALS_SQL = f"""
WITH t AS (SELECT player_id, firstName, lastName, primaryPosition,
  {', '.join(f'coalesce(sum({m}), 0)::BIGINT AS {m}' for m in SKATER_MEASURES)}
  FROM {_JOINED_SQL} GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY timeOnIce DESC, player_id) AS INT) AS rank FROM t"""

TAKEAWAY_RATIO_LEADERS_SQL = f"""
WITH t AS (SELECT player_id, firstName, lastName, coalesce(sum(takeaways), 0)::BIGINT AS takeaways,
                  coalesce(sum(giveaways), 0)::BIGINT AS giveaways
           FROM {_JOINED_SQL} GROUP BY ALL)
SELECT *, takeaways / giveaways AS t_g_ratio FROM t WHERE giveaways <> 0
ORDER BY t_g_ratio DESC, player_id LIMIT 30"""

TEAM_POWER_PLAY_LEADERS_SQL = f"""
SELECT team_id, avg(powerPlayGoals) AS mean_power_play_goals FROM {_JOINED_SQL}
GROUP BY team_id HAVING count(powerPlayGoals) > 0 ORDER BY 2 DESC, team_id LIMIT 5"""

SKATER_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS column_name, count({m})::BIGINT AS count, avg({m}) AS mean, stddev_samp({m}) AS std, "
    f"min({m})::DOUBLE AS min, quantile_cont({m}, 0.25) AS p25, quantile_cont({m}, 0.5) AS p50, "
    f"quantile_cont({m}, 0.75) AS p75, max({m})::DOUBLE AS max FROM skater_games" for m in SKATER_MEASURES)

_LABELLED_SQL = """
labelled AS (
  SELECT t.*, CASE WHEN r.won THEN 1 ELSE 0 END AS WON
  FROM team_games t JOIN game_results r ON t.gameId = r.game_id AND t.home_or_away = upper(r.HoA)
  WHERE NOT coalesce(t.season < 2010, false) AND NOT coalesce(t.playoffGame = 1, false) AND t.situation = 'all'
)"""

RESULTS_DUPLICATE_GAMES_SQL = f"""WITH {_LABELLED_SQL}
SELECT gameId, home_or_away, WON, count(*)::BIGINT AS "rows" FROM labelled GROUP BY ALL HAVING count(*) > 1"""


def _ratio_sql(stem: str) -> str:
    f, a = f"{stem}For", f"{stem}Against"
    return (f"CASE WHEN {f} IS NULL OR {a} IS NULL THEN NULL WHEN {f} + {a} = 0 THEN 0.5 "
            f"ELSE {f} / ({f} + {a}) END AS {stem}Ratio")


_GAME_ROWS_SQL = f"""{_LABELLED_SQL},
dup AS (SELECT DISTINCT gameId FROM labelled GROUP BY gameId, home_or_away, WON HAVING count(*) > 1),
game_rows AS (
  SELECT team, season, gameId, CASE WHEN home_or_away = 'HOME' THEN 1 ELSE 0 END AS home_or_away, WON,
         xGoalsPercentage, corsiPercentage, {', '.join(_ratio_sql(s) for s in STEMS)}
  FROM labelled WHERE gameId NOT IN (SELECT gameId FROM dup))"""

GAME_FEATURE_CORRELATION_SQL = f"WITH {_GAME_ROWS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count({a} + {b}) >= 2 "
    f"AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM game_rows"
    for i, a in enumerate(GAME_MEASURES) for b in GAME_MEASURES[i + 1:])

WIN_TARGET_CORRELATION_SQL = f"WITH {_GAME_ROWS_SQL}, c AS (" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS feature, CASE WHEN var_pop({m}) > 0 AND var_pop(WON) FILTER (WHERE {m} IS NOT NULL) > 0 "
    f"THEN corr({m}, WON) END AS r FROM game_rows" for m in GAME_MEASURES) + """)
SELECT feature, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INT) AS rank FROM c"""


def _pregame_sql() -> str:
    scale = ", ".join(f"({m} - min({m}) OVER ()) / nullif(max({m}) OVER () - min({m}) OVER (), 0) AS {m}"
                      for m in GAME_MEASURES)
    prev = []
    for m in [*GAME_MEASURES, "WON"]:
        for n in WINDOW_LENGTHS:
            w = f"OVER (PARTITION BY season, team ORDER BY gameId ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
            prev.append(f"CASE WHEN count({m}) {w} = {n} THEN avg({m}) {w} END AS {m}Prev{n}")
    names = [f"{m}Prev{n}" for m in [*GAME_MEASURES, "WON"] for n in WINDOW_LENGTHS]
    rescale = ", ".join(f"({c} - min({c}) OVER ()) / nullif(max({c}) OVER () - min({c}) OVER (), 0) AS {c}"
                        for c in names)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in names)
    return f"""WITH {_GAME_ROWS_SQL},
scaled AS (SELECT team, season, gameId, home_or_away, WON, {scale} FROM game_rows),
trail AS (SELECT team, home_or_away, gameId, season, WON, {', '.join(prev)} FROM scaled),
comp AS (SELECT * FROM trail WHERE {not_null})
SELECT team, home_or_away, gameId, season, WON, {rescale} FROM comp"""


PREGAME_FEATURES_SQL = _pregame_sql()


def _team_form_sql() -> str:
    rows = _GAME_ROWS_SQL.replace("team_games t", "season_team_games t").replace("game_results r", "season_results r")
    means = {f"{m}Prev{n}": (m, n) for m in ["WON", *GAME_MEASURES] for n in (1, 3)}
    over = {n: f"(PARTITION BY team ORDER BY gameId ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)" for n in (1, 3)}
    trail = ", ".join(f"CASE WHEN count({m}) OVER {over[n]} = {n} THEN avg({m}) OVER {over[n]} END AS {c}"
                      for c, (m, n) in means.items())
    scaled = ", ".join(f"({c} - min({c}) OVER ()) / nullif(max({c}) OVER () - min({c}) OVER (), 0) AS {c}" for c in means)
    return f"""WITH {rows},
trail AS (SELECT gameId, home_or_away, season, team, WON, {trail} FROM game_rows),
complete AS (SELECT * FROM trail WHERE {' AND '.join(f'{c} IS NOT NULL' for c in means)})
SELECT gameId, home_or_away, season, team, WON, {scaled} FROM complete"""


TEAM_FORM_FEATURES_SQL = _team_form_sql()

SEASON_SPLIT_SQL = f"""WITH p AS ({PREGAME_FEATURES_SQL})
SELECT gameId, home_or_away, CASE WHEN season < 2018 THEN 'train' ELSE 'test' END AS split FROM p
WHERE season <= 2018"""

STRATIFIED_FOLDS_SQL = f"""WITH p AS ({PREGAME_FEATURES_SQL}), t AS (SELECT * FROM p WHERE season < 2018)
SELECT gameId, home_or_away, WON,
       CAST(floor((row_number() OVER (PARTITION BY WON ORDER BY season, team, gameId) - 1) * 5
                  / count(*) OVER (PARTITION BY WON)) AS INT) AS fold FROM t"""

OPPONENT_PAIRS_SQL = f"""WITH p AS ({PREGAME_FEATURES_SQL}),
c AS (SELECT * FROM p WHERE gameId IN (SELECT gameId FROM p GROUP BY gameId HAVING count(*) = 2)),
w AS (SELECT gameId, row_number() OVER (ORDER BY season, team, gameId) AS k, count(*) OVER () AS n
      FROM c WHERE WON = 1),
keepers AS (SELECT gameId FROM w WHERE k <= n // 2),
s AS (SELECT * FROM c WHERE (gameId IN (SELECT gameId FROM keepers) AND WON = 1)
                         OR (gameId NOT IN (SELECT gameId FROM keepers) AND WON = 0))
SELECT s.gameId, s.season, s.team, o.team AS opp_team, s.WON AS label
FROM s JOIN c o ON o.gameId = s.gameId AND o.home_or_away <> s.home_or_away"""

HOLDOUT_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT game_id, HoA FROM game_results),
r AS (SELECT *, row_number() OVER (ORDER BY md5('0:' || game_id || '|' || HoA), game_id || '|' || HoA) AS k,
             count(*) OVER () AS n FROM d)
SELECT game_id, HoA, CASE WHEN k <= ceil(n * 0.3) THEN 'test' ELSE 'train' END AS split FROM r"""

GAME_EXTRACTS_SQL = """
SELECT 'plays' AS table_name, count(*)::BIGINT AS "rows" FROM plays WHERE game_id > 2016999999
UNION ALL SELECT 'skater_games', count(*)::BIGINT FROM skater_games WHERE game_id > 2016999999
UNION ALL SELECT 'game_results', count(*)::BIGINT FROM game_results WHERE game_id > 2016999999"""
