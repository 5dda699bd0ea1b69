"""Build landed-feed DataFrames from a few hand-written rows.

The values are made up for the tests; any column not given is NULL.
"""

from datetime import datetime, timezone

from courtline import schemas
from courtline.sources.feeds import Feeds

T0 = datetime(2024, 1, 1, 12, 0, tzinfo=timezone.utc)


def at(hours: float) -> datetime:
    from datetime import timedelta
    return T0 + timedelta(hours=hours)


def frame(spark, feed: str, rows: list[dict]):
    schema = schemas.FEEDS[feed]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def game_rows(game_id: str, home: int, away: int, home_pts, away_pts, date="2024-01-05",
              season="2023-24", seq=0, landed=0.0, season_type="Regular Season"):
    base = dict(GAME_ID=game_id, SEASON_ID="22023", GAME_DATE=date, WL="W", MIN=240.0,
                league_id="00", season=season, season_type=season_type, landed_at=at(landed))
    return [
        dict(base, TEAM_ID=home, TEAM_ABBREVIATION="HOM", TEAM_NAME="Home", MATCHUP="HOM vs. AWY",
             PTS=home_pts, row_seq=seq),
        dict(base, TEAM_ID=away, TEAM_ABBREVIATION="AWY", TEAM_NAME="Away", MATCHUP="AWY @ HOM",
             PTS=away_pts, row_seq=seq + 1),
    ]


def feeds(spark, **tables):
    frames = {name: frame(spark, name, tables.get(name, [])) for name in schemas.FEEDS}
    return Feeds.of_frames(spark, frames)
