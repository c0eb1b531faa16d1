"""Profile history, songs of one session and recommendations on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import permutations
from random import Random

from starload.plans import listening
from starload.plans.recommend import found_share, recommend_songs
from tests.feeds import listen_log

BASE = 1704067200000


def at(seconds: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)


def test_a_profile_that_comes_back_starts_a_new_version(spark):
    levels = ["free", "free", "paid", "free", None]
    log = listen_log(spark, *({"source_file": f"f{9 - k}", "ts": BASE + k * 7_200_000, "userId": "5", "level": v}
                              for k, v in enumerate(levels)))
    got = sorted((r.valid_from, r.valid_to, r.level) for r in listening.dim_users_history(log).collect())
    hours = [at(k * 7200) for k in (0, 2, 3, 4)]
    assert got == [*zip(hours, hours[1:], ("free", "paid", "free")), (hours[3], None, None)]


def test_plays_end_before_the_next_moment_and_run_past_midnight(spark):
    day = 86400
    log = listen_log(spark, *({"line_no": k, "ts": BASE + s * 1000, "userId": str(k), "length": length}
                              for k, (s, length) in enumerate([(0, 10.9), (10, 5.0), (12, 0.5), (14, None), (day - 5, 10.0), (day + 2, 1.0)])))
    got = sorted(tuple(r) for r in listening.peak_concurrent_plays(log).collect())
    assert got == [(at(0).date(), 1, at(0)), (at(day).date(), 2, at(day + 2))]


def test_long_sessions_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(listening, "BLOCK", 4)
    rng = Random(3)
    sessions = {k: {f"S{n}" for n in rng.sample(range(40), (2, 9, 30)[k % 3])} for k in range(12)}
    rows = [(k, s) for k, songs in sessions.items() for s in songs] * 2 + [(None, "S1"), (3, None)]
    counts = Counter(p for songs in sessions.values() for p in permutations(songs, 2))
    want = set()
    for song in {a for a, _ in counts}:
        best = sorted((-n, b) for (a, b), n in counts.items() if a == song)[:10]
        want |= {(song, rank, b, -n) for rank, (n, b) in enumerate(best, start=1)}
    got = listening.songs_played_together(spark.createDataFrame(rows, "session_id int, song_id string")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_recommended_songs_are_new_and_found_more_often_than_by_chance(spark):
    # Two made-up groups of listeners, each with its own songs.
    rng = Random(5)
    rows = [(u, f"S{u % 2}x{s}", at(rng.randrange(10 ** 6))) for u in range(1, 61) for s in rng.sample(range(25), 12)]
    rows += [(61, f"S{g}x{s}", at(s)) for g in (0, 1) for s in range(25) if (g, s) > (0, 2)]     # knows all but three
    plays = spark.createDataFrame(rows + [(0, "S0x1", at(0)), (7, None, at(0))], "user_id int, song_id string, start_time timestamp_ntz")
    known = {(u, s) for u, s, _ in rows}
    lists = {}
    for r in sorted(recommend_songs(plays).collect()):
        assert (r.user_id, r.song_id) not in known
        lists.setdefault(r.user_id, []).append(r)
    assert {u: len(v) for u, v in lists.items()} == {u: 10 for u in range(1, 61)} | {61: 3}
    for v in lists.values():
        assert [r["rank"] for r in v] == list(range(1, len(v) + 1)) and len({r.song_id for r in v}) == len(v)
        assert all(a.score >= b.score for a, b in zip(v, v[1:]))
    share = found_share(plays).first()
    assert share.n_listeners == 61 and share.found > 2 * share.by_chance
    assert recommend_songs(plays.where("false")).count() == 0


def test_short_and_long_sessions_count_alike_and_short_ones_are_not_joined(spark, monkeypatch):
    monkeypatch.setattr(listening, "BLOCK", 2)
    sessions = {1: "abcde", 2: "ab", 3: "bc", 4: "a"}
    fact = spark.createDataFrame([(n, song) for n, songs in sessions.items() for song in songs], "session_id int, song_id string")
    together = listening.songs_played_together(fact)
    found = {(r.song_id, r.other_song_id): r.n_sessions for r in together.collect()}
    assert found == {(a, b): sum(a in s and b in s for s in sessions.values()) for a in "abcde" for b in "abcde" if a != b}
    assert "Union" in together._jdf.queryExecution().optimizedPlan().toString()
