"""Quarantine and refresh against a plain restatement of their rules."""

import collections

import duckdb
import pytest

from courtline import schemas
from courtline.plans import quarantine
from courtline.plans.incremental import GAME_FEEDS
from courtline.plans.league import league_tables_sql
from courtline.plans.refresh import LeagueRefresh
from feedrows import at, feeds, game_rows


def held_back(landing):
    """{(table, id text): cause} of the league tables in ``landing``, row by row."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in schemas.FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{landing}/{name}.parquet'")
    held, rows = {}, {}
    for name, schema in schemas.LEAGUE_TABLES.items():
        columns = schema.fieldNames()
        rows[name] = [dict(zip(columns, r)) for r in
                      con.execute(f"{league_tables_sql(None)} SELECT {', '.join(columns)} FROM {name}").fetchall()]
        keys = [k for table, k in schemas.UNIQUE_KEYS if table == name]
        seen = {k: collections.Counter(tuple(r[c] for c in k) for r in rows[name]) for k in keys}
        for r in rows[name]:
            own = any(r[c] is None or r[c] != r[c] for c in columns if (name, c) not in schemas.NULLABLE)
            own |= any(None not in (v := tuple(r[c] for c in k)) and seen[k][v] > 1 for k in keys)
            own |= any(r[c] is not None and r[c] not in values for table, c, _, values in schemas.DOMAINS if table == name)
            own |= name == "games" and r["home_team_id"] == r["away_team_id"]
            parent = False
            for child, column, table, key in schemas.FOREIGN_KEYS:
                if child == name and r[column] is not None:
                    found = [p for p in rows[table + ":by"].get(r[column], [])]
                    own |= not found
                    parent |= any(p["held"] for p in found)
            r["held"] = own or parent
            if r["held"]:
                row = (name, str(r[columns[0]]))
                held[row] = "check" if own or held.get(row) == "check" else "parent"
        rows[name + ":by"] = collections.defaultdict(list)
        for r in rows[name]:
            rows[name + ":by"][r[columns[0]]].append(r)
    return held


@pytest.fixture(scope="module")
def landing(data_dir):
    return str(data_dir / "sf0.001")


def test_runs_add_up_and_later_rows_mend_earlier_ones(spark, tmp_path):
    """Made-up games: the second one gets its score, and the first one a new one, a day later."""
    team = lambda i, name: dict(id=i, full_name=name, abbreviation=name, nickname=name, city=name, state=name, year_founded=1950)
    player = lambda game, points, landed: dict(
        gameId=game, teamId=1, personId=7, firstName="Ann", familyName="Example", position="G", minutes="PT20M00.00S",
        points=points, row_seq=0, landed_at=at(landed))
    landed = dict(
        team_feed=[team(1, "HOM"), team(2, "AWY")],
        division_lookup=[dict(abbreviation=a, conference="East", division="North") for a in ("HOM", "AWY")])
    first = game_rows("0022300001", 1, 2, 101.0, 99.0) + game_rows("0022300002", 1, 2, None, 90.0, seq=2)[1:]
    later = game_rows("0022300002", 1, 2, 95.0, 90.0, seq=2, landed=24)[:1]
    boxes = [player("0022300001", 10.0, 0), player("0022300001", 12.0, 24), player("0022300002", 8.0, 1)]
    job = LeagueRefresh(spark, str(tmp_path))
    changes = job.run(feeds(spark, **landed, game_log=first, box_trad_v3=boxes), until=int(at(12).timestamp() * 1e6))
    assert dict((c[0], c[1:]) for c in changes)["games"] == (1, 0, 0)
    whole = feeds(spark, **landed, game_log=first + later, box_trad_v3=boxes)
    changes = dict((c[0], c[1:]) for c in job.run(whole))
    assert changes["games"] == (1, 0, 0) and changes["player_game_stats"] == (1, 1, 0)
    assert {(r.game_id, r.points) for r in job.tables()["player_game_stats"].collect()} == {(22300001, 12), (22300002, 8)}
    assert job.run(whole) == []
    counts = {r.table_name: tuple(r)[1:] for r in quarantine.row_counts(job.tables(), job.held()).collect()}
    assert counts["games"] == (2, 0) and counts["teams"] == (2, 0)


def test_refreshed_results_are_worked_out_once(spark, tmp_path):
    """Games, played rows and advanced rows come from shared steps, which are stored."""
    landed = feeds(spark, game_log=game_rows("0022300001", 1, 2, 101.0, 99.0))
    results = LeagueRefresh(spark, str(tmp_path))._results({name: landed.table(name) for name in GAME_FEEDS})
    assert results["games"].count() == 1
    for name in ("games", "lines"):
        plan = results[name]._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" not in plan and "Join" not in plan
