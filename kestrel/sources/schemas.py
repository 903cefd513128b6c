"""Declared schemas of the raw input tables.

Jobs read with these schemas instead of inferring types, so a malformed or re-typed file fails
loudly at the scan and the planner knows the column types without sampling the data.
"""

from __future__ import annotations


TABLE_DDL = {
    "boardings": "tap_id BIGINT, service_date DATE, tap_time STRING, route INT, bus STRING, latitude DOUBLE, "
                 "longitude DOUBLE, received_at TIMESTAMP_NTZ",
    "driveways": "driveway_id BIGINT, status STRING, civic_number INT, street STRING, geo_point_2d STRING, "
                 "notes STRING",
    "neighbourhoods": "zone_id INT, name STRING, area_code STRING, population INT, geometry STRING",
    "retail_lines": "invoice_no STRING, stock_code STRING, description STRING, quantity INT, "
                    "invoice_date TIMESTAMP_NTZ, unit_price DOUBLE, customer_id BIGINT, country STRING",
    "encounters": "encounter_id BIGINT, patient_nbr BIGINT, race STRING, gender STRING, age STRING, weight STRING, "
                  "admission_type_id INT, discharge_disposition_id INT, admission_source_id INT, "
                  "time_in_hospital INT, payer_code STRING, medical_specialty STRING, num_lab_procedures INT, "
                  "num_procedures INT, num_medications INT, number_outpatient INT, number_emergency INT, "
                  "number_inpatient INT, diag_1 STRING, diag_2 STRING, diag_3 STRING, number_diagnoses INT, "
                  "max_glu_serum STRING, a1c_result STRING, metformin STRING, repaglinide STRING, "
                  "nateglinide STRING, chlorpropamide STRING, glimepiride STRING, acetohexamide STRING, "
                  "glipizide STRING, glyburide STRING, tolbutamide STRING, pioglitazone STRING, "
                  "rosiglitazone STRING, acarbose STRING, miglitol STRING, troglitazone STRING, tolazamide STRING, "
                  "examide STRING, citoglipton STRING, insulin STRING, glyburide_metformin STRING, "
                  "glipizide_metformin STRING, glimepiride_pioglitazone STRING, metformin_rosiglitazone STRING, "
                  "metformin_pioglitazone STRING, change STRING, diabetes_med STRING, readmitted STRING",
    "reviews": "review_id BIGINT, member_id STRING, product_id STRING, review_date STRING, "
               "num_helpful_feedback STRING, num_feedback STRING, rating STRING, title STRING, body STRING",
    "lexicon_lines": "polarity STRING, line_no INT, line STRING",
    "plays": "play_id STRING, game_id BIGINT, team_id_for INT, team_id_against INT, event STRING, "
             "secondaryType STRING, x DOUBLE, y DOUBLE, period INT, periodType STRING, periodTime INT, "
             "dateTime TIMESTAMP_NTZ, goals_away INT, goals_home INT, description STRING",
    "skater_games": "game_id BIGINT, player_id BIGINT, team_id INT, timeOnIce INT, assists INT, goals INT, "
                    "shots INT, hits INT, powerPlayGoals INT, powerPlayAssists INT, penaltyMinutes INT, "
                    "faceOffWins INT, faceoffTaken INT, takeaways INT, giveaways INT, shortHandedGoals INT, "
                    "shortHandedAssists INT, blocked INT, plusMinus INT, evenTimeOnIce INT, "
                    "shortHandedTimeOnIce INT, powerPlayTimeOnIce INT",
    "players": "player_id BIGINT, firstName STRING, lastName STRING, nationality STRING, birthCity STRING, "
               "primaryPosition STRING, birthDate DATE, height STRING, weight INT, shootsCatches STRING",
    "team_games": "team STRING, season INT, name STRING, gameId BIGINT, playerTeam STRING, opposingTeam STRING, "
                  "home_or_away STRING, gameDate INT, position STRING, situation STRING, iceTime DOUBLE, "
                  "playoffGame INT, xGoalsPercentage DOUBLE, corsiPercentage DOUBLE, xGoalsFor DOUBLE, "
                  "xGoalsAgainst DOUBLE, shotsOnGoalFor DOUBLE, shotsOnGoalAgainst DOUBLE, missedShotsFor DOUBLE, "
                  "missedShotsAgainst DOUBLE, blockedShotAttemptsFor DOUBLE, blockedShotAttemptsAgainst DOUBLE, "
                  "shotAttemptsFor DOUBLE, shotAttemptsAgainst DOUBLE, goalsFor DOUBLE, goalsAgainst DOUBLE, "
                  "reboundsFor DOUBLE, reboundsAgainst DOUBLE, freezeFor DOUBLE, freezeAgainst DOUBLE, "
                  "penaltiesFor DOUBLE, penaltiesAgainst DOUBLE, penaltyMinutesFor DOUBLE, "
                  "penaltyMinutesAgainst DOUBLE, faceOffsWonFor DOUBLE, faceOffsWonAgainst DOUBLE, hitsFor DOUBLE, "
                  "hitsAgainst DOUBLE, takeawaysFor DOUBLE, takeawaysAgainst DOUBLE, giveawaysFor DOUBLE, "
                  "giveawaysAgainst DOUBLE, lowDangerShotsFor DOUBLE, lowDangerShotsAgainst DOUBLE, "
                  "highDangerShotsFor DOUBLE, highDangerShotsAgainst DOUBLE",
    "game_results": "game_id BIGINT, team_id INT, HoA STRING, won BOOLEAN, settled_in STRING, head_coach STRING, "
                    "goals INT, shots INT, hits INT, pim INT, powerPlayOpportunities INT, powerPlayGoals INT, "
                    "faceOffWinPercentage DOUBLE, giveaways INT, takeaways INT",
    "season_results": "game_id BIGINT, team_id BIGINT, HoA STRING, won BOOLEAN, settled_in STRING, goals INT, shots INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}
TABLE_DDL["season_team_games"] = TABLE_DDL["team_games"]
