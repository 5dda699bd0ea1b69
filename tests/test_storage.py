"""Publishing all six tables or none, CSV loading by header name, checked
appends and clustered layout, on small made-up tables."""

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from courtline import schemas
from courtline.plans import storage


def _tables(spark, conference="East"):
    rows = {
        "teams": [(1, "AAA", "A Team", conference, "North"), (2, "BBB", "B, Team", "West", "South")],
        "players": [(10, 1, "Ann", "Lee", "G", 80, None)],
        "games": [(100, date(2024, 1, 1), "2023-24", 1, 2, 90, 80)],
        "player_game_stats": [(1, 100, 10, 30.5) + (1,) * 12],
        "injuries": [(500, 10, date(2024, 1, 2), "Out", 'Knee "sprain"', None)],
        "advanced_player_metrics": [(1, 10, "2023-24", 0.2, 0.5, 0.1, 110.0, 105.0)],
    }
    return {n: spark.createDataFrame(rows[n], schemas.LEAGUE_TABLES[n]) for n in schemas.LEAGUE_TABLES}


def test_refused_publish_keeps_previous_tables(spark):
    with tempfile.TemporaryDirectory() as tmp:
        first = storage.gate_and_publish(_tables(spark), f"{tmp}/league", f"{tmp}/stage1")
        assert all(p for *_, p in first)
        version = storage.current_version(spark, f"{tmp}/league")
        refused = storage.gate_and_publish(_tables(spark, conference="Unknown"), f"{tmp}/league", f"{tmp}/stage2")
        assert not any(p for *_, p in refused)
        assert dict((n, v) for n, _, v, _ in refused)["teams"] == 1
        assert storage.current_version(spark, f"{tmp}/league") == version
        current = storage.read_published(spark, f"{tmp}/league")
        assert current["teams"].filter("conference = 'Unknown'").count() == 0


def test_csv_round_trip_binds_by_header(spark):
    with tempfile.TemporaryDirectory() as tmp:
        tables = _tables(spark)
        for name, df in tables.items():
            storage.write_csv_table(df.select(*reversed(df.columns)), f"{tmp}/csv/{name}.csv")
        result = {r.table_name: r for r in storage.csv_load_all(spark, f"{tmp}/csv", f"{tmp}/out", f"{tmp}/stage").collect()}
        assert all(r.loaded and r.violations == 0 for r in result.values())
        loaded = storage.read_published(spark, f"{tmp}/out")
        assert sorted(tuple(r) for r in loaded["teams"].collect()) == sorted(tuple(r) for r in tables["teams"].collect())
        assert loaded["injuries"].first().description == 'Knee "sprain"'


def test_csv_header_only_and_unknown_column(spark):
    with tempfile.TemporaryDirectory() as tmp:
        with open(f"{tmp}/games.csv", "w") as fh:
            fh.write("away_score,game_id,game_date,season,home_team_id,away_team_id,home_score\n")
        df, bad = storage.read_csv_table(spark, f"{tmp}/games.csv", "games")
        assert df.count() == 0 and bad.count() == 0
        with open(f"{tmp}/teams.csv", "w") as fh:
            fh.write("team_id,abbreviation,team_name,conference,division,extra\n1,A,B,East,N,x\n")
        with pytest.raises(ValueError):
            storage.read_csv_table(spark, f"{tmp}/teams.csv", "teams")
        with open(f"{tmp}/players.csv", "w") as fh:
            fh.write("player_id,team_id,first_name,last_name,position,height_inches\n7,1,A,,G,tall\n")
        df, bad = storage.read_csv_table(spark, f"{tmp}/players.csv", "players")
        row = df.first()
        assert (row.last_name, row.height_inches, row.weight_lbs) == (None, None, None)
        assert [tuple(r) for r in bad.collect()] == [("players", "cast:height_inches", "7")]


def test_append_refuses_whole_batch(spark):
    with tempfile.TemporaryDirectory() as tmp:
        t = _tables(spark)
        storage.write_clustered(t["games"], "games", f"{tmp}/games")
        new = spark.createDataFrame([(101, date(2024, 1, 2), "2024-25", 2, 1, 70, 71)], schemas.GAMES)
        table, n = storage.table_append(f"{tmp}/games", new, "games", {"teams": t["teams"]})
        assert n == 1 and table.count() == 2
        dup = spark.createDataFrame([(101, date(2024, 1, 3), "2024-25", 2, 1, 1, 2),
                                     (102, date(2024, 1, 3), "2024-25", 2, 1, 1, 2)], schemas.GAMES)
        with pytest.raises(storage.AppendRefused):
            storage.table_append(f"{tmp}/games", dup, "games", {"teams": t["teams"]})
        orphan = spark.createDataFrame([(103, date(2024, 1, 3), "2024-25", 9, 1, 1, 2)], schemas.GAMES)
        with pytest.raises(storage.AppendRefused):
            storage.table_append(f"{tmp}/games", orphan, "games", {"teams": t["teams"]})
        itself = spark.createDataFrame([(104, date(2024, 1, 3), "2024-25", 1, 1, 1, 2)], schemas.GAMES)
        with pytest.raises(storage.AppendRefused, match="plays itself"):
            storage.table_append(f"{tmp}/games", itself, "games", {"teams": t["teams"]})
        assert spark.read.parquet(f"{tmp}/games").count() == 2
        empty = spark.createDataFrame([], schemas.GAMES)
        assert storage.table_append(f"{tmp}/games", empty, "games", {"teams": t["teams"]})[1] == 0


def test_clustered_write_reads_back_same_rows(spark):
    with tempfile.TemporaryDirectory() as tmp:
        t = _tables(spark)
        result = {r.table_name: (r.layout_keys, r.rows_written) for r in storage.clustered_write(t, tmp).collect()}
        assert result["player_game_stats"] == ("player_id,game_id", 1)
        assert result["advanced_player_metrics"] == ("offensive_rating desc", 1)
        back = spark.read.parquet(f"{tmp}/teams")
        assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in t["teams"].collect())


def test_create_tables_publishes_empty_typed_tables(spark):
    with tempfile.TemporaryDirectory() as tmp:
        storage.gate_and_publish(_tables(spark), f"{tmp}/league", f"{tmp}/stage")
        tables = storage.create_tables(spark, f"{tmp}/league")
        assert set(tables) == set(schemas.LEAGUE_TABLES)
        for name, df in tables.items():
            assert df.count() == 0
            assert df.schema.fieldNames() == schemas.LEAGUE_TABLES[name].fieldNames()


def test_backfill_skips_published_seasons_and_retries_refused_ones(spark, data_dir, monkeypatch, tmp_path):
    from types import SimpleNamespace

    from courtline.plans import imports
    from courtline.sources.feeds import Feeds

    feeds, tried, refused = Feeds(spark, str(data_dir / "sf0.001")), [], {"2022-23"}
    monkeypatch.setattr(imports, "season_values", lambda feeds: ["2022-23", "2023-24"])
    monkeypatch.setattr(imports, "build_league", lambda *args, **more: SimpleNamespace(tables=dict))

    def publish(tables, target, staging):
        season = target.rpartition("=")[2]
        tried.append(season)
        return [("games", 1, int(season in refused), season not in refused)]

    monkeypatch.setattr(imports, "gate_and_publish", publish)
    run = lambda: {r.season: r.published for r in imports.history_backfill(feeds, f"{tmp_path}/out", f"{tmp_path}/stage").collect()}
    assert run() == {"2022-23": False, "2023-24": True}
    refused.clear()
    assert run() == {"2022-23": True, "2023-24": True}
    assert tried == ["2022-23", "2023-24", "2022-23"]


def test_backfill_builds_seasons_side_by_side(spark, data_dir, monkeypatch, tmp_path):
    from threading import Barrier
    from types import SimpleNamespace

    from courtline.plans import imports
    from courtline.sources.feeds import Feeds

    both = Barrier(2, timeout=60)  # fails unless two seasons wait at once
    monkeypatch.setattr(imports, "season_values", lambda feeds: ["2022-23", "2023-24"])
    monkeypatch.setattr(imports, "build_league", lambda *args, **more: both.wait() + 1 and SimpleNamespace(tables=dict))
    monkeypatch.setattr(imports, "gate_and_publish", lambda tables, target, staging: [("games", 1, 0, True)])
    rows = imports.history_backfill(Feeds(spark, str(data_dir / "sf0.001")), f"{tmp_path}/out", f"{tmp_path}/stage").collect()
    assert [(r.season, r.published) for r in rows] == [("2022-23", True), ("2023-24", True)]


def test_csv_fields_written_by_another_program(spark, tmp_path):
    import csv

    text = ['Knee "sprain", left', " padded ", "two\nlines"]
    with open(tmp_path / "injuries.csv", "w", newline="") as file:
        out = csv.writer(file)
        out.writerow(["description", "injury_id"])
        out.writerows([t, i] for i, t in enumerate(text))
    rows, bad = storage.read_csv_table(spark, str(tmp_path / "injuries.csv"), "injuries", multi_line=True)
    assert [r.description for r in rows.orderBy("injury_id").collect()] == text
    assert bad.count() == 0


def test_files_that_land_beside_and_inside_a_feed_are_read(spark, tmp_path):
    from courtline.plans import league
    from courtline.sources.feeds import read_feed, read_feed_stream

    row = spark.createDataFrame([("AAA", "East", "Atlantic")], "abbreviation string, conference string, division string")
    keys = set()
    for path in ("division_lookup.parquet", "division_lookup.parquet", "division_lookup-002.parquet"):
        row.write.mode("append").parquet(f"{tmp_path}/{path}")
        keys.add(league._fingerprint(spark, str(tmp_path), {}))
    assert len(keys) == 3
    assert read_feed(spark, str(tmp_path), "division_lookup").count() == 3
    query = read_feed_stream(spark, str(tmp_path), "division_lookup").writeStream.format("memory") \
        .queryName("landed_lookup").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("landed_lookup").count() == 3


def test_append_checks_every_key_and_allowed_values(spark, tmp_path):
    t = _tables(spark)
    for table, change, reason in (
            ("player_game_stats", {"stat_id": F.lit(99).cast("long")}, "key already stored"),
            ("injuries", {"injury_id": F.lit(99).cast("long"), "status": F.lit("Unknown")}, "domain:status")):
        storage.write_clustered(t[table], table, f"{tmp_path}/{table}")
        with pytest.raises(storage.AppendRefused, match=reason):
            storage.table_append(f"{tmp_path}/{table}", t[table].withColumns(change), table, t)
        assert spark.read.parquet(f"{tmp_path}/{table}").count() == 1


def test_rows_of_one_date_are_split_over_files_in_key_order(spark, tmp_path):
    games = spark.range(20000).select(
        F.col("id").alias("game_id"), F.lit(date(2024, 1, 1)).alias("game_date"), F.lit("2023-24").alias("season"),
        *(F.lit(n).alias(c) for n, c in enumerate(("home_team_id", "away_team_id", "home_score", "away_score"))))
    storage.write_clustered(games, "games", f"{tmp_path}/games", partitions=4)
    files = spark.read.parquet(f"{tmp_path}/games").groupBy(F.input_file_name()).agg(
        F.min("game_id").alias("a"), F.max("game_id").alias("b"), F.count("*").alias("n")).orderBy("a").collect()
    assert len(files) == 4 and all(r.b - r.a + 1 == r.n for r in files)


def test_reports_read_published_tables(spark, tmp_path):
    from courtline import jobs

    storage.gate_and_publish(_tables(spark), f"{tmp_path}/league", f"{tmp_path}/stage")
    row = jobs.top_scoring(spark, f"{tmp_path}/league").first()
    assert (row.points, "Lee" in str(row)) == (1, True)


def test_feeds_split_by_season_hold_that_seasons_games(spark, tmp_path):
    from courtline.plans.imports import split_by_season
    from feedrows import feeds, game_rows

    landed = feeds(spark, game_log=game_rows("0022300001", 1, 2, 9.0, 8.0) + game_rows("0022400001", 1, 2, 9.0, 8.0, season="2024-25"),
                   box_trad_v3=[dict(gameId=g, personId=p, row_seq=p) for p, g in enumerate(
                       ("0022300001", "0022400001", "0022400001", "0029900001", None))])
    of_season = split_by_season(landed, str(tmp_path))
    found = {s: sorted(r.personId for r in of_season(s).box_trad_v3.collect()) for s in ("2023-24", "2024-25", "1999-00")}
    assert found == {"2023-24": [0], "2024-25": [1, 2], "1999-00": []}
    assert of_season("2023-24").box_trad_v3.columns == landed.box_trad_v3.columns
    assert of_season("2023-24").box_adv_v2.count() == 0
