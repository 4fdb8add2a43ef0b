"""Discovered artists, unified names and podcast plays."""

from archive_builders import Tables, entry
from builders import make_plays
from earshot.operators.discoveries import yearly_discoveries
from earshot.operators.names import unify_names
from earshot.plans import jobs
from earshot.plans.podcasts import import_podcasts


def test_discoveries(spark):
    plays = make_plays(spark, [
        ("2020-01-01T00:00:00Z", "t", "T", "Ann", 60000), ("2020-02-01T00:00:00Z", "t", None, "Bob", 119999), ("2021-01-01T00:00:00Z", "t", "T", "Ann", 600000),
        ("2021-01-01T00:00:00Z", "t", "T", "ann", -90000), ("2021-01-01T00:00:00Z", "t", "T", None, 5), ("2022-01-01T00:00:00Z", "t", "T", "Bob", 5), (None, "t", "T", "Cy", 5)])
    assert [tuple(r) for r in yearly_discoveries(plays).orderBy("year").collect()] == [
        (1, 2020, 2, 2, 2, "Ann"), (1, 2021, 2, 1, -1, "ann"), (1, 2022, 1, 0, 0, None)]


def test_discoveries_add_up(spark, odd_root):
    rows = jobs.yearly_discoveries(spark, odd_root).collect()
    heard = jobs.review_years(spark, odd_root)
    assert rows and {r.listener_id for r in heard.collect()} >= {r.listener_id for r in rows}
    firsts = {}
    for r in sorted(rows, key=lambda r: r.year):
        firsts.setdefault(r.listener_id, r)
    assert all(r.new_artists == r.artists for r in firsts.values())


def test_names(spark):
    ts = "2020-01-01T00:00:00Z"
    plays = make_plays(spark, [
        (ts, "a", "T", "Straße é", 1), (ts, "a", "T", " STRASSE　 É", 1), (ts, "a", "T", " STRASSE　 É", 1), (ts, "b", None, "Bob", 1),
        (ts, "b", None, "bob", 1), (ts, "c", None, None, 1), (ts, "a", None, None, 1), (ts, "d", None, None, 1), (ts, "e", "X", "", 1), (ts, "e", "X", " ", 1)])
    plays = plays.selectExpr("* except (album_name)", "if(play_id in (6, 7, 8), null, album_name) as album_name")
    once = unify_names(plays)
    got = {r.play_id: (r.track_name, r.artist_name, r.album_name) for r in once.collect()}
    strasse = ("T", " STRASSE　 É", "album")
    assert got == {1: strasse, 2: strasse, 3: strasse, 4: (None, "Bob", "album"), 5: (None, "Bob", "album"), 6: (None,) * 3, 7: strasse, 8: (None,) * 3,
                   9: ("X", "", "album"), 10: ("X", "", "album")}
    assert once.exceptAll(unify_names(once)).count() == 0 and set(once.columns) == set(plays.columns)


def podcast(uri, ms, **more):
    """A made-up podcast play."""
    return entry("2020-01-01T00:00:00Z", None, ms, None, None, spotify_episode_uri=uri, episode_name="One", episode_show_name="Show", **more)


def test_podcasts(spark, tmp_path):
    body = [podcast("e1", 5), podcast("e1", 5, episode_name_later="x"), podcast("", 5), podcast(7, 5), entry("2020-01-01T00:00:00Z", "u", 5), 3, podcast("e2", None, skipped="true")]
    root = Tables().directory(1, 1, [("a.json", body), ("b.json", [dict(podcast("e1", 5), episode_name="Two")])]).directory(2, 2, [("a.json", body)], mode="other").write(spark)
    want = [(1, "e1", "One", "Show", 5, False), (1, "e2", "One", "Show", 0, True)]
    for _ in range(2):  # the second import adds nothing
        got = import_podcasts(spark, root, str(tmp_path / "store"))
        assert sorted(tuple(r) for r in got.select("listener_id", "episode_uri", "episode_name", "show_name", "ms_played", "skipped").collect()) == want


def test_podcasts_are_entries_that_the_music_import_skips(spark, odd_root):
    skipped = jobs.import_rejects(spark, odd_root).filter("reason = 'missing_track_uri' and get_json_object(entry, '$.spotify_episode_uri') <> ''").count()
    found = jobs.import_podcasts(spark, odd_root)
    assert 0 <= found.count() <= skipped and found.select("listener_id", "hash").distinct().count() == found.count()
