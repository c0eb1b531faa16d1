"""The committed table store and keyed writes, including the original unit-test cases."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators.audit import check_primary_key
from starload.operators.dedup import drop_null_keys
from starload.operators.writes import new_keys, upsert_columns
from starload.plans import loads, star
from starload.schemas import TableSpec
from starload.sources.warehouse import TableStore
from tests.feeds import listen_log, song_feed

KEYED = {"t": TableSpec("t", T.StructType([T.StructField("id", T.IntegerType()),
                                           T.StructField("foo", T.StringType()),
                                           T.StructField("bar", T.StringType())]), ("id",))}


def test_rows_missing_any_part_of_a_key_are_dropped(spark):
    plays = listen_log(spark, {"line_no": 1}, {"line_no": 2, "ts": None}, {"line_no": 3, "userId": None},
                       {"line_no": 4, "ts": None, "userId": None})
    kept = drop_null_keys(plays, ["ts", "userId"]).collect()
    assert [r.line_no for r in kept] == [1]
    assert sorted(r.line_no for r in drop_null_keys(plays, ["userId"]).collect()) == [1, 2]


def test_only_new_composite_keys_are_appended_and_stored_rows_stay(spark, scratch_dir):
    spec = TableSpec("seats", T._parse_datatype_string("hall string, seat int, guest string"), ("hall", "seat"))
    store = TableStore(spark, scratch_dir, {"seats": spec})
    store.create(["seats"])
    store.append("seats", spark.createDataFrame([("north", 4, "Ida"), ("south", 4, "Bo")], spec.schema))
    batch = spark.createDataFrame([("north", 4, "Max"), ("north", 5, "Una"), ("east", 4, None)], spec.schema)
    assert store.append("seats", new_keys(batch, store.read("seats"), ["hall", "seat"])) == 2
    assert {tuple(r) for r in store.read("seats").collect()} == {
        ("north", 4, "Ida"), ("south", 4, "Bo"), ("north", 5, "Una"), ("east", 4, None)}
    assert store.append("seats", batch.where("false")) == 0


def test_repeated_insert_keeps_one_row_and_stored_wins(spark, scratch_dir):
    songs = song_feed(spark, {"artist_id": "AR1", "artist_name": "First"})
    store = TableStore(spark, scratch_dir)
    loads.load_catalog(store, songs)
    loads.load_catalog(store, song_feed(spark, {"artist_id": "AR1", "artist_name": "Changed"}))
    rows = store.read("artists").where(F.col("artist_id") == "AR1").collect()
    assert len(rows) == 1 and rows[0].name == "First"


def test_artist_key_is_unique_even_when_empty(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.create(["artists"])
    audit = check_primary_key(store.read("artists"), ["artist_id"], "artists").first()
    assert (audit.n_rows, audit.n_keys, audit.n_null_keys, audit.n_duplicate_keys) == (0, 0, 0, 0)


def test_uncommitted_files_are_invisible(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, KEYED)
    store.create(["t"])
    store.append("t", spark.createDataFrame([(1, "a", "b")], "id int, foo string, bar string"))
    cid, _ = store.stage("t", spark.createDataFrame([(2, "x", "y")], "id int, foo string, bar string"))
    assert store.count("t") == 1
    store.commit([("t", cid, "append", 1)])
    assert TableStore(spark, scratch_dir, KEYED).count("t") == 2


def test_replace_switches_only_after_write(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, KEYED)
    store.create(["t"])
    store.append("t", spark.createDataFrame([(1, "a", "b")], "id int, foo string, bar string"))
    store.replace("t", store.read("t").withColumn("foo", F.lit("z")))
    assert [r.foo for r in store.read("t").collect()] == ["z"]


def test_upsert_replaces_only_level_even_with_null(spark):
    stored = spark.createDataFrame([(1, "Ann", "Lee", "F", "free"), (2, "Bo", "Ng", "M", "paid")],
                                   "user_id int, first_name string, last_name string, "
                                   "gender string, level string")
    batch = spark.createDataFrame([(1, "Anna", "Li", "F", None), (3, "Cy", "Oh", None, "free")],
                                  stored.schema)
    out = {r.user_id: r for r in upsert_columns(stored, batch, ["user_id"], ["level"]).collect()}
    assert (out[1].first_name, out[1].last_name, out[1].level) == ("Ann", "Lee", None)
    assert out[2].level == "paid" and out[3].first_name == "Cy"
    again = upsert_columns(spark.createDataFrame(list(out.values()), stored.schema), batch,
                           ["user_id"], ["level"])
    assert sorted(again.collect()) == sorted(out.values())


def test_log_load_replay_inserts_nothing(spark, scratch_dir):
    songs = song_feed(spark, {})
    log = listen_log(spark, {"line_no": 1}, {"line_no": 2, "ts": 1704067200001, "userId": ""})
    store = TableStore(spark, scratch_dir)
    loads.load_catalog(store, songs)
    first = loads.load_log(store, log)
    again = loads.load_log(store, log)
    assert first == {"time": 2, "users": 1, "songplays": 1}
    assert again == {"time": 0, "users": 0, "songplays": 0}
    assert store.read("songplays").first().song_id == "SO1"


def test_run_etl_is_repeatable(spark, scratch_dir):
    songs = song_feed(spark, {})
    log = listen_log(spark, {"line_no": 1})
    store = TableStore(spark, scratch_dir)
    assert loads.run_etl(store, songs, log) == loads.run_etl(store, songs, log)
    assert store.count("songs") == 1 and store.count("songplays") == 1


def test_checked_append_refuses_dirty_batches(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.create(["songs"])
    store.append("songs", star.dim_songs(song_feed(spark, {"song_id": "SO1"})))
    schema = "song_id string, title string, artist_id string, year int, duration double"
    dirty = spark.createDataFrame([("SO1", "t", "A", 1, 1.0), (None, "t", "A", 1, 1.0),
                                   ("SO2", "t", "A", 1, 1.0), ("SO2", "t", "A", 1, 1.0)], schema)
    result = loads.append_checked(store, dirty)
    assert (result["n_batch"], result["n_null_keys"], result["n_repeated_keys"],
            result["n_stored_keys"], result["n_appended"]) == (4, 1, 1, 1, 0)
    assert store.count("songs") == 1
    clean_batch = spark.createDataFrame([("SO3", "t", "A", 1, 1.0)], schema)
    assert loads.append_checked(store, clean_batch)["n_appended"] == 1
    assert store.count("songs") == 2


def test_create_star_schema_lists_columns_and_empties(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    loads.run_etl(store, song_feed(spark, {}), listen_log(spark, {}))
    listing = loads.create_star_schema(store).collect()
    assert len(listing) == 8 + 5 + 5 + 5 + 7
    assert all(store.count(t) == 0 for t in ("songs", "artists", "time", "users", "songplays"))
    keys = {(r.table_name, r.column_name) for r in listing if r.is_key}
    assert keys == {("songplays", "start_time"), ("songplays", "user_id"), ("users", "user_id"),
                    ("songs", "song_id"), ("artists", "artist_id"), ("time", "start_time")}


def test_last_batch_load_updates_level_and_counts(spark, scratch_dir):
    songs = song_feed(spark, {})
    store = TableStore(spark, scratch_dir)
    loads.load_catalog(store, songs)
    loads.load_log(store, listen_log(spark, {"line_no": 1, "level": "free"}), level_policy="last_batch")
    later = listen_log(spark, {"source_file": "log_data/2024/01/2024-01-02-events-a.json",
                               "line_no": 1, "ts": 1704153600000, "level": "paid"},
                       {"source_file": "log_data/2024/01/2024-01-02-events-a.json",
                        "line_no": 2, "ts": 1704153600001, "userId": "9"})
    inserted = loads.load_log(store, later, level_policy="last_batch")
    assert inserted["users"] == 1
    assert store.count("users") == 2 == store.read("users").count()
    assert {r.user_id: r.level for r in store.read("users").collect()} == {7: "paid", 9: "free"}
