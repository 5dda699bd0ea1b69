-- The six league tables derived from the landed feeds, as DuckDB common
-- table expressions, for checking the Spark import against an independent
-- statement of the same rules. {season_filter} selects the seasons (for
-- example TRUE, or season IN ('2023-24')), {games_filter} the paired games
-- kept and {injuries_filter} whether injuries are imported. A query over
-- the tables follows this text directly.
WITH
gl AS (
    SELECT DISTINCT * FROM game_log
    WHERE league_id = '00' AND season_type = 'Regular Season' AND {season_filter}
),
game_groups AS (
    SELECT GAME_ID,
           count(*) AS row_count,
           count(*) FILTER (WHERE contains(MATCHUP, ' vs. ')) AS home_rows,
           count(*) FILTER (WHERE contains(MATCHUP, ' @ ')) AS away_rows
    FROM gl GROUP BY GAME_ID
),
paired_games AS (
    SELECT CAST(g.GAME_ID AS BIGINT) AS game_id,
           TRY_CAST(h.GAME_DATE AS DATE) AS game_date,
           h.season AS season,
           h.TEAM_ID AS home_team_id,
           a.TEAM_ID AS away_team_id,
           CAST(trunc(CASE WHEN isnan(h.PTS) THEN NULL ELSE h.PTS END) AS BIGINT) AS home_score,
           CAST(trunc(CASE WHEN isnan(a.PTS) THEN NULL ELSE a.PTS END) AS BIGINT) AS away_score
    FROM game_groups g
    JOIN gl h ON h.GAME_ID = g.GAME_ID AND contains(h.MATCHUP, ' vs. ')
    JOIN gl a ON a.GAME_ID = g.GAME_ID AND contains(a.MATCHUP, ' @ ')
    WHERE g.row_count = 2 AND g.home_rows = 1 AND g.away_rows = 1
),
games AS (
    SELECT * FROM paired_games WHERE {games_filter}
),
membership AS (
    SELECT gid, bool_or(f = 't3') AS t3, bool_or(f = 'a3') AS a3, bool_or(f = 't2') AS t2
    FROM (SELECT TRY_CAST(gameId AS BIGINT) AS gid, 't3' AS f FROM box_trad_v3
          UNION ALL SELECT TRY_CAST(gameId AS BIGINT), 'a3' FROM box_adv_v3
          UNION ALL SELECT TRY_CAST(GAME_ID AS BIGINT), 't2' FROM box_trad_v2)
    GROUP BY gid
),
versions AS (
    SELECT g.game_id,
           CASE WHEN m.t3 AND m.a3 THEN 'V3' WHEN m.t2 THEN 'V2' WHEN m.t3 THEN 'V3' END AS version
    FROM games g LEFT JOIN membership m ON m.gid = g.game_id
),
t3 AS (
    SELECT * FROM (SELECT DISTINCT *, TRY_CAST(gameId AS BIGINT) AS gid FROM box_trad_v3)
    WHERE gid IN (SELECT game_id FROM versions WHERE version = 'V3')
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY gid)
),
t2 AS (
    SELECT * FROM (SELECT DISTINCT *, TRY_CAST(GAME_ID AS BIGINT) AS gid FROM box_trad_v2)
    WHERE gid IN (SELECT game_id FROM versions WHERE version = 'V2')
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY gid)
),
t2_names AS (
    SELECT *, CASE WHEN nm <> '' THEN regexp_split_to_array(nm, '\s+') END AS tokens
    FROM (SELECT *, regexp_replace(PLAYER_NAME, '^\s+|\s+$', '', 'g') AS nm FROM t2)
),
unified AS (
    SELECT gid AS game_id, row_seq, 'V3' AS version, teamId AS team_id, personId AS player_id,
           firstName AS first_name, familyName AS last_name, position, minutes AS minutes_text,
           CAST(trunc(coalesce(CASE WHEN isnan(points) THEN NULL ELSE points END, 0)) AS BIGINT) AS points,
           CAST(trunc(coalesce(CASE WHEN isnan(reboundsTotal) THEN NULL ELSE reboundsTotal END, 0)) AS BIGINT) AS rebounds,
           CAST(trunc(coalesce(CASE WHEN isnan(assists) THEN NULL ELSE assists END, 0)) AS BIGINT) AS assists,
           CAST(trunc(coalesce(CASE WHEN isnan(steals) THEN NULL ELSE steals END, 0)) AS BIGINT) AS steals,
           CAST(trunc(coalesce(CASE WHEN isnan(blocks) THEN NULL ELSE blocks END, 0)) AS BIGINT) AS blocks,
           CAST(trunc(coalesce(CASE WHEN isnan(turnovers) THEN NULL ELSE turnovers END, 0)) AS BIGINT) AS turnovers,
           CAST(trunc(coalesce(CASE WHEN isnan(fieldGoalsMade) THEN NULL ELSE fieldGoalsMade END, 0)) AS BIGINT) AS field_goals_made,
           CAST(trunc(coalesce(CASE WHEN isnan(fieldGoalsAttempted) THEN NULL ELSE fieldGoalsAttempted END, 0)) AS BIGINT) AS field_goals_attempted,
           CAST(trunc(coalesce(CASE WHEN isnan(threePointersMade) THEN NULL ELSE threePointersMade END, 0)) AS BIGINT) AS three_points_made,
           CAST(trunc(coalesce(CASE WHEN isnan(threePointersAttempted) THEN NULL ELSE threePointersAttempted END, 0)) AS BIGINT) AS three_points_attempted,
           CAST(trunc(coalesce(CASE WHEN isnan(freeThrowsMade) THEN NULL ELSE freeThrowsMade END, 0)) AS BIGINT) AS free_throws_made,
           CAST(trunc(coalesce(CASE WHEN isnan(freeThrowsAttempted) THEN NULL ELSE freeThrowsAttempted END, 0)) AS BIGINT) AS free_throws_attempted
    FROM t3
    UNION ALL
    SELECT gid, row_seq, 'V2', TEAM_ID, PLAYER_ID,
           tokens[1], CASE WHEN tokens IS NOT NULL THEN array_to_string(tokens[2:], ' ') END,
           'Unknown', MIN,
           CAST(trunc(coalesce(CASE WHEN isnan(PTS) THEN NULL ELSE PTS END, 0)) AS BIGINT),
           CAST(trunc(coalesce(CASE WHEN isnan(REB) THEN NULL ELSE REB END, 0)) AS BIGINT),
           CAST(trunc(coalesce(CASE WHEN isnan(AST) THEN NULL ELSE AST END, 0)) AS BIGINT),
           CAST(trunc(coalesce(CASE WHEN isnan(STL) THEN NULL ELSE STL END, 0)) AS BIGINT),
           CAST(trunc(coalesce(CASE WHEN isnan(BLK) THEN NULL ELSE BLK END, 0)) AS BIGINT),
           CAST(trunc(coalesce(CASE WHEN isnan("TO") THEN NULL ELSE "TO" END, 0)) AS BIGINT),
           CAST(trunc(coalesce(CASE WHEN isnan(FGM) THEN NULL ELSE FGM END, 0)) AS BIGINT),
           CAST(trunc(coalesce(CASE WHEN isnan(FGA) THEN NULL ELSE FGA END, 0)) AS BIGINT),
           CAST(trunc(coalesce(CASE WHEN isnan(FG3M) THEN NULL ELSE FG3M END, 0)) AS BIGINT),
           CAST(trunc(coalesce(CASE WHEN isnan(FG3A) THEN NULL ELSE FG3A END, 0)) AS BIGINT),
           CAST(trunc(coalesce(CASE WHEN isnan(FTM) THEN NULL ELSE FTM END, 0)) AS BIGINT),
           CAST(trunc(coalesce(CASE WHEN isnan(FTA) THEN NULL ELSE FTA END, 0)) AS BIGINT)
    FROM t2_names
),
minute_texts AS (
    SELECT t,
           regexp_extract(t, '^PT([^M]*)M', 1) AS iso_m,
           regexp_extract(t, '^PT[^M]*M(.*)$', 1) AS after_m,
           split_part(t, ':', 1) AS colon_m,
           substr(t, strpos(t, ':') + 1) AS colon_s
    FROM (SELECT minutes AS t FROM box_trad_v3 UNION SELECT MIN FROM box_trad_v2)
),
minute_values AS (
    SELECT t,
        CASE
        WHEN t IS NULL THEN 0.0
        WHEN starts_with(t, 'PT') AND contains(t, 'M') THEN
            CASE WHEN regexp_matches(iso_m, '^\s*[+-]?[0-9]+\s*$')
                  AND regexp_matches(iso_s, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                 THEN CAST(printf('%.2f', CAST(trim(iso_m) AS BIGINT) + CAST(trim(iso_s) AS DOUBLE) / 60.0) AS DOUBLE)
                 ELSE 0.0 END
        WHEN NOT contains(t, ':') THEN
            CASE WHEN regexp_matches(t, '^\s*[+-]?[nN][aA][nN]\s*$') THEN NULL
                 WHEN regexp_matches(t, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                 THEN CAST(trim(t) AS DOUBLE)
                 ELSE 0.0 END
        ELSE
            CASE WHEN regexp_matches(colon_m, '^\s*[+-]?[0-9]+\s*$') AND regexp_matches(colon_s, '^\s*[+-]?[0-9]+\s*$')
                 THEN CAST(printf('%.2f', CAST(trim(colon_m) AS BIGINT) + CAST(trim(colon_s) AS BIGINT) / 60.0) AS DOUBLE)
            END
        END AS minutes_played
    FROM (SELECT *, CASE WHEN contains(after_m, 'S') THEN split_part(after_m, 'S', 1) ELSE '0' END AS iso_s
          FROM minute_texts)
),
lines AS (
    SELECT row_number() OVER (ORDER BY g.game_date DESC NULLS LAST, u.game_id, u.row_seq) AS stat_id,
           u.*, mv.minutes_played, g.game_date, g.season
    FROM unified u
    JOIN games g ON g.game_id = u.game_id
    LEFT JOIN minute_values mv ON mv.t IS NOT DISTINCT FROM u.minutes_text
    WHERE u.player_id IS NOT NULL AND u.minutes_text IS NOT NULL
      AND regexp_replace(u.minutes_text, '^\s+|\s+$', '', 'g') NOT IN ('', '0', '0:00', 'PT00M00.00S')
),
player_game_stats AS (
    SELECT stat_id, game_id, player_id, minutes_played, points, rebounds, assists, steals, blocks,
           turnovers, field_goals_made, field_goals_attempted, three_points_made,
           three_points_attempted, free_throws_made, free_throws_attempted
    FROM lines
),
players AS (
    SELECT player_id, r.team_id, r.first_name, r.last_name, r.position,
           CAST(NULL AS BIGINT) AS height_inches,
           CAST(NULL AS BIGINT) AS weight_lbs
    FROM (SELECT player_id,
                 arg_min({'team_id': team_id, 'first_name': first_name, 'last_name': last_name,
                          'position': position}, stat_id) AS r
          FROM lines GROUP BY player_id)
),
a3 AS (
    SELECT gid, personId AS player_id, 'V3' AS version,
           arg_max(coalesce(CASE WHEN isnan(usagePercentage) THEN NULL ELSE usagePercentage END, 0), row_seq) AS usage_rate,
           arg_max(coalesce(CASE WHEN isnan(trueShootingPercentage) THEN NULL ELSE trueShootingPercentage END, 0), row_seq) AS true_shooting_pct,
           arg_max(coalesce(CASE WHEN isnan(PIE) THEN NULL ELSE PIE END, 0), row_seq) AS player_efficiency_rating,
           arg_max(coalesce(CASE WHEN isnan(offensiveRating) THEN NULL ELSE offensiveRating END, 0), row_seq) AS offensive_rating,
           arg_max(coalesce(CASE WHEN isnan(defensiveRating) THEN NULL ELSE defensiveRating END, 0), row_seq) AS defensive_rating
    FROM (SELECT * FROM (SELECT DISTINCT *, TRY_CAST(gameId AS BIGINT) AS gid FROM box_adv_v3)
          WHERE gid IN (SELECT game_id FROM versions WHERE version = 'V3')
          QUALIFY landed_at = max(landed_at) OVER (PARTITION BY gid))
    WHERE personId IS NOT NULL
    GROUP BY gid, personId
),
a2 AS (
    SELECT gid, PLAYER_ID AS player_id, 'V2' AS version,
           arg_max(coalesce(CASE WHEN isnan(USG_PCT) THEN NULL ELSE USG_PCT END, 0), row_seq),
           arg_max(coalesce(CASE WHEN isnan(TS_PCT) THEN NULL ELSE TS_PCT END, 0), row_seq),
           arg_max(coalesce(CASE WHEN isnan(PIE) THEN NULL ELSE PIE END, 0), row_seq),
           arg_max(coalesce(CASE WHEN isnan(OFF_RATING) THEN NULL ELSE OFF_RATING END, 0), row_seq),
           arg_max(coalesce(CASE WHEN isnan(DEF_RATING) THEN NULL ELSE DEF_RATING END, 0), row_seq)
    FROM (SELECT * FROM (SELECT DISTINCT *, TRY_CAST(GAME_ID AS BIGINT) AS gid FROM box_adv_v2)
          WHERE gid IN (SELECT game_id FROM versions WHERE version = 'V2')
          QUALIFY landed_at = max(landed_at) OVER (PARTITION BY gid))
    WHERE PLAYER_ID IS NOT NULL
    GROUP BY gid, PLAYER_ID
),
matched AS (
    SELECT l.stat_id, l.game_id, l.player_id, m.usage_rate, m.true_shooting_pct,
           m.player_efficiency_rating, m.offensive_rating, m.defensive_rating, l.season
    FROM lines l
    JOIN (SELECT * FROM a3 UNION ALL SELECT * FROM a2) m
      ON m.gid = l.game_id AND m.player_id = l.player_id AND m.version = l.version
),
metric_sums AS (
    -- Exact sums: each double splits into a 2^-20 grid part and a 2^-72
    -- grid remainder, both summed as integers.
    SELECT player_id, season, min(stat_id) AS first_stat_id, CAST(count(*) AS HUGEINT) AS n,
           sum(CAST(round(usage_rate * 1048576.0) AS HUGEINT)) * 4503599627370496
             + sum(CAST((usage_rate - round(usage_rate * 1048576.0) / 1048576.0) * 4722366482869645213696.0 AS HUGEINT)) AS usage_rate_n,
           sum(CAST(round(true_shooting_pct * 1048576.0) AS HUGEINT)) * 4503599627370496
             + sum(CAST((true_shooting_pct - round(true_shooting_pct * 1048576.0) / 1048576.0) * 4722366482869645213696.0 AS HUGEINT)) AS true_shooting_pct_n,
           sum(CAST(round(player_efficiency_rating * 1048576.0) AS HUGEINT)) * 4503599627370496
             + sum(CAST((player_efficiency_rating - round(player_efficiency_rating * 1048576.0) / 1048576.0) * 4722366482869645213696.0 AS HUGEINT)) AS player_efficiency_rating_n,
           sum(CAST(round(offensive_rating * 1048576.0) AS HUGEINT)) * 4503599627370496
             + sum(CAST((offensive_rating - round(offensive_rating * 1048576.0) / 1048576.0) * 4722366482869645213696.0 AS HUGEINT)) AS offensive_rating_n,
           sum(CAST(round(defensive_rating * 1048576.0) AS HUGEINT)) * 4503599627370496
             + sum(CAST((defensive_rating - round(defensive_rating * 1048576.0) / 1048576.0) * 4722366482869645213696.0 AS HUGEINT)) AS defensive_rating_n
    FROM matched GROUP BY player_id, season
),
metric_floors AS (
    SELECT *,
           CAST(floor(CAST(usage_rate_n AS DOUBLE) / (n * 4722366482869645213696.0) * 1000) AS HUGEINT) AS usage_rate_k,
           CAST(floor(CAST(true_shooting_pct_n AS DOUBLE) / (n * 4722366482869645213696.0) * 1000) AS HUGEINT) AS true_shooting_pct_k,
           CAST(floor(CAST(player_efficiency_rating_n AS DOUBLE) / (n * 4722366482869645213696.0) * 1000) AS HUGEINT) AS player_efficiency_rating_k,
           CAST(floor(CAST(offensive_rating_n AS DOUBLE) / (n * 4722366482869645213696.0) * 10) AS HUGEINT) AS offensive_rating_k,
           CAST(floor(CAST(defensive_rating_n AS DOUBLE) / (n * 4722366482869645213696.0) * 10) AS HUGEINT) AS defensive_rating_k
    FROM metric_sums
),
advanced_player_metrics AS (
    SELECT row_number() OVER (ORDER BY first_stat_id) AS metric_id, player_id, season,
           CAST(CASE WHEN usage_rate_n * 2000 > (2 * usage_rate_k + 1) * n * 4722366482869645213696 THEN usage_rate_k + 1
                     WHEN usage_rate_n * 2000 < (2 * usage_rate_k + 1) * n * 4722366482869645213696 THEN usage_rate_k
                     WHEN usage_rate_k % 2 = 0 THEN usage_rate_k ELSE usage_rate_k + 1 END AS DOUBLE) / 1000.0 AS usage_rate,
           CAST(CASE WHEN true_shooting_pct_n * 2000 > (2 * true_shooting_pct_k + 1) * n * 4722366482869645213696 THEN true_shooting_pct_k + 1
                     WHEN true_shooting_pct_n * 2000 < (2 * true_shooting_pct_k + 1) * n * 4722366482869645213696 THEN true_shooting_pct_k
                     WHEN true_shooting_pct_k % 2 = 0 THEN true_shooting_pct_k ELSE true_shooting_pct_k + 1 END AS DOUBLE) / 1000.0 AS true_shooting_pct,
           CAST(CASE WHEN player_efficiency_rating_n * 2000 > (2 * player_efficiency_rating_k + 1) * n * 4722366482869645213696 THEN player_efficiency_rating_k + 1
                     WHEN player_efficiency_rating_n * 2000 < (2 * player_efficiency_rating_k + 1) * n * 4722366482869645213696 THEN player_efficiency_rating_k
                     WHEN player_efficiency_rating_k % 2 = 0 THEN player_efficiency_rating_k ELSE player_efficiency_rating_k + 1 END AS DOUBLE) / 1000.0 AS player_efficiency_rating,
           CAST(CASE WHEN offensive_rating_n * 20 > (2 * offensive_rating_k + 1) * n * 4722366482869645213696 THEN offensive_rating_k + 1
                     WHEN offensive_rating_n * 20 < (2 * offensive_rating_k + 1) * n * 4722366482869645213696 THEN offensive_rating_k
                     WHEN offensive_rating_k % 2 = 0 THEN offensive_rating_k ELSE offensive_rating_k + 1 END AS DOUBLE) / 10.0 AS offensive_rating,
           CAST(CASE WHEN defensive_rating_n * 20 > (2 * defensive_rating_k + 1) * n * 4722366482869645213696 THEN defensive_rating_k + 1
                     WHEN defensive_rating_n * 20 < (2 * defensive_rating_k + 1) * n * 4722366482869645213696 THEN defensive_rating_k
                     WHEN defensive_rating_k % 2 = 0 THEN defensive_rating_k ELSE defensive_rating_k + 1 END AS DOUBLE) / 10.0 AS defensive_rating
    FROM metric_floors
),
teams AS (
    SELECT t.id AS team_id, t.abbreviation, t.full_name AS team_name,
           coalesce(d.conference, 'Unknown') AS conference, coalesce(d.division, 'Unknown') AS division
    FROM (SELECT DISTINCT * FROM team_feed) t
    LEFT JOIN division_lookup d ON d.abbreviation = t.abbreviation
),
typed_injuries AS (
    SELECT injury_id, player_id,
           CASE WHEN regexp_matches(report_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(report_date AS DATE) END AS report_date,
           nullif(status, '') AS status,
           nullif(description, '') AS description,
           CASE WHEN regexp_matches(expected_return_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(expected_return_date AS DATE) END AS expected_return_date
    FROM (SELECT DISTINCT * FROM injury_reports)
),
injuries AS (
    SELECT * FROM typed_injuries WHERE {injuries_filter} AND player_id IN (SELECT player_id FROM players)
)
