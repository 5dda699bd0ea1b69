"""Streams and incremental runs end with the batch import's rows, whatever
the arrival batches; late rows withdraw games; reruns change nothing."""

import collections
import tempfile

import pytest
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import games as games_ops
from courtline.plans.incremental import FACT_SCHEMA, IncrementalImport
from courtline.plans.league import build_league
from courtline.sources.feeds import Feeds
from courtline.streaming import jobs as streams
from feedrows import at, frame, game_rows

GAME_FEEDS = ("game_log", "box_trad_v3", "box_trad_v2", "box_adv_v3", "box_adv_v2")


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _land_in_pieces(spark, source: Feeds, folder: str, feeds, pieces: int):
    """Write each feed as several files cut by landing time, oldest first."""
    for name in feeds:
        df = source.table(name)
        bounds = df.select(F.percentile_approx(F.unix_micros("landed_at"),
                                               [i / pieces for i in range(1, pieces)], 1000)).first()[0]
        edges = [None] + list(bounds) + [None]
        for i in range(pieces):
            part = df
            if edges[i] is not None:
                part = part.filter(F.unix_micros("landed_at") > edges[i])
            if edges[i + 1] is not None:
                part = part.filter(F.unix_micros("landed_at") <= edges[i + 1])
            part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging-{name}-{i}")
            only = spark.read.parquet(f"{folder}/staging-{name}-{i}")
            only.write.mode("overwrite").parquet(f"{folder}/land/{name}-{i:03d}")
    return f"{folder}/land"


def _flatten(spark, folder):
    """Stream sources read files directly under a folder; move part files up."""
    import glob
    import os
    import shutil
    for d in sorted(glob.glob(f"{folder}/*-[0-9][0-9][0-9]")):
        name = os.path.basename(d)
        for k, f in enumerate(sorted(glob.glob(f"{d}/part-*.parquet"))):
            shutil.copy(f, f"{folder}/{name}-{k}.parquet")


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def test_stream_batches_are_not_held_in_memory(spark, monkeypatch, tmp_path):
    """A first batch holds all that has landed, however much that is."""
    held = []
    frame(spark, "game_log", game_rows("0022300001", 1, 2, 100.0, 90.0)).write.parquet(str(tmp_path / "land/game_log.parquet"))
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: held.append(df) or df)
    games = streams.stream_games(spark, str(tmp_path / "land"), str(tmp_path / "out"))
    assert games.count() == 1 and not held


def test_stream_games_equals_batch_with_late_withdrawal(spark):
    with tempfile.TemporaryDirectory() as tmp:
        first = game_rows("0022300001", 1, 2, 100.0, 90.0, seq=0, landed=1) + \
            game_rows("0022300002", 3, 4, 80.0, 81.0, seq=2, landed=1)
        late = [dict(game_rows("0022300001", 5, 6, 1.0, 1.0, seq=9, landed=900)[0], MATCHUP="EEE vs. FFF")]
        repeat = first[:1]
        frame(spark, "game_log", first).coalesce(1).write.parquet(f"{tmp}/a")
        frame(spark, "game_log", repeat + late).coalesce(1).write.parquet(f"{tmp}/b")
        import glob
        import os
        import shutil
        os.makedirs(f"{tmp}/land")
        shutil.copy(glob.glob(f"{tmp}/a/part-*.parquet")[0], f"{tmp}/land/game_log-001.parquet")
        out = f"{tmp}/out"
        after_first = streams.stream_games(spark, f"{tmp}/land", out, max_files_per_trigger=1)
        assert sorted(r.game_id for r in after_first.collect()) == [22300001, 22300002]
        shutil.copy(glob.glob(f"{tmp}/b/part-*.parquet")[0], f"{tmp}/land/game_log-002.parquet")
        after_late = streams.stream_games(spark, f"{tmp}/land", out, max_files_per_trigger=1)
        assert sorted(r.game_id for r in after_late.collect()) == [22300002]
        again = streams.stream_games(spark, f"{tmp}/land", out, max_files_per_trigger=1)
        assert _bag(again) == _bag(after_late)
    with tempfile.TemporaryDirectory() as tmp2:
        import os
        import shutil
        os.makedirs(f"{tmp2}/land")
        shutil.copy(_one(spark, first, f"{tmp2}/a"), f"{tmp2}/land/game_log-001.parquet")
        rec_out = f"{tmp2}/records"
        early = streams.stream_team_records(spark, f"{tmp2}/land", rec_out, max_files_per_trigger=1)
        assert sorted((r.team_id, r.games, r.wins) for r in early.collect()) == [(1, 1, 1), (2, 1, 0), (3, 1, 0), (4, 1, 1)]
        shutil.copy(_one(spark, repeat + late, f"{tmp2}/b"), f"{tmp2}/land/game_log-002.parquet")
        records = streams.stream_team_records(spark, f"{tmp2}/land", rec_out, max_files_per_trigger=1)
        assert sorted((r.team_id, r.games) for r in records.collect()) == [(3, 1), (4, 1)]


def _one(spark, rows, path):
    import glob
    frame(spark, "game_log", rows).coalesce(1).write.parquet(path)
    return glob.glob(f"{path}/part-*.parquet")[0]


def test_stream_player_lines_equals_batch(spark, small):
    source = Feeds(spark, small)
    with tempfile.TemporaryDirectory() as tmp:
        land = _land_in_pieces(spark, source, tmp, GAME_FEEDS, 3)
        _flatten(spark, land)
        got = streams.stream_player_lines(spark, land, f"{tmp}/out", max_files_per_trigger=2)
        want = build_league(source, seasons=None, include_injuries=False).player_game_stats \
            .select(*FACT_SCHEMA.fieldNames())
        assert _bag(got) == _bag(want)


def test_incremental_runs_equal_full_import(spark, small):
    source = Feeds(spark, small)
    with tempfile.TemporaryDirectory() as tmp:
        job = IncrementalImport(spark, f"{tmp}/store", games_ops.DEFAULT_SEASONS)
        from datetime import datetime, timezone
        for day in ("2020-06-30", "2023-12-31", "2024-06-30"):
            bound = int(datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp() * 1_000_000)
            job.run(source, until=bound)
        job.run(source)
        got = _bag(job.table())
        want = _bag(build_league(source, seasons=games_ops.DEFAULT_SEASONS, include_injuries=False)
                    .player_game_stats.select(*FACT_SCHEMA.fieldNames()))
        assert got == want
        assert job.run(source) == 0
        assert _bag(job.table()) == want


def test_stopped_streams_go_on_with_late_and_repeated_rows(spark, tmp_path):
    """Made-up injury reports: a late one with an older date, and a repeated one."""
    from courtline import jobs

    def report(i, player, day, status, hour):
        return dict(injury_id=str(i), player_id=str(player), report_date=day, status=status, landed_at=at(hour))

    def land(name, rows):
        types = {f.name: f.dataType for f in schemas.FEEDS["injury_reports"]}
        text = spark.createDataFrame([{k: v for k, v in r.items()} for r in rows])
        text.select(*(F.col(c).cast(types[c]) for c in text.columns)).coalesce(1) \
            .write.parquet(f"{tmp_path}/land/injury_reports-{name}.parquet")

    for feed in streams.ALL_FEEDS:
        spark.createDataFrame([], schemas.FEEDS[feed]).write.parquet(f"{tmp_path}/land/{feed}.parquet")
    run = lambda job: getattr(jobs, job)(spark, f"{tmp_path}/land", out=f"{tmp_path}/{job}").collect()
    status = lambda: {r.player_id: (r.injury_id, r.status) for r in run("stream_injury_status")}
    landed = lambda: {(r.landed_hour, r.row_count) for r in run("stream_landing_monitor") if r.feed == "injury_reports"}
    first = [report(1, 7, "2024-01-05", "Out", 0), report(2, 8, "2024-01-05", "Out", 0)]
    land("001", first)
    assert status() == {7: (1, "Out"), 8: (2, "Out")}
    before = landed()
    assert [n for _, n in before] == [2]
    land("002", [first[0], report(3, 7, "2024-01-01", "Questionable", 1), report(4, 8, "2024-01-06", "Questionable", 1)])
    assert status() == {7: (1, "Out"), 8: (4, "Questionable")}
    assert sorted(n for _, n in landed()) == [2, 3]


def test_touched_games_read_only_their_buckets(spark, tmp_path):
    from courtline.plans.upsert import BUCKET, GameChangeLog

    log = GameChangeLog(spark, str(tmp_path))  # made-up games
    log.land("game_log", spark.createDataFrame([], schemas.FEEDS["game_log"]).unionByName(
        spark.range(1, 200).select(F.col("id").cast("string").alias("GAME_ID")), allowMissingColumns=True), 1)
    touched = spark.createDataFrame([(7,)], "game_id long").withColumn(BUCKET, F.pmod(F.xxhash64("game_id"), F.lit(64)).cast("int"))
    rows = log.landed_for("game_log", touched, 1, [touched.first()[BUCKET]])
    assert [r.GAME_ID for r in rows.collect()] == ["7"]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bucket" in plan.split("PartitionFilters")[1].split("]")[0]
