"""Tables that change together, whenever a job stops."""

import pytest

from immostar.plans import jobs
from immostar.plans import listings as L
from immostar.sources.catalog import Warehouse
from immostar.sources.listings import read_clean_listings
from immostar.sources.releases import Draft, ReleaseConflict, Releases


def test_releases_replace_or_add(spark, tmp_path):
    releases = Releases(spark, str(tmp_path / "set"))
    assert releases.newest() == 0 and releases.tables() == {}
    for number, adding, expected in ((1, False, [0, 1]), (2, True, [0, 0, 1, 1]), (3, False, [0, 1])):
        draft = releases.draft()
        assert draft.write("a", spark.range(2)).count() == 2
        draft.write("b", spark.range(0))
        if adding:
            draft.leave_out("b")
        assert draft.publish(adding) == number == releases.newest()
        assert sorted(r.id for r in releases.tables()["a"].collect()) == expected
        assert releases.tables()["b"].columns == ["id"] and len(releases.parts()["b"]) == 1
        releases.register("set_of_tables")
        assert spark.table("set_of_tables.a").count() == len(expected)


def test_two_jobs_cannot_publish_over_each_other(spark, tmp_path):
    releases = Releases(spark, str(tmp_path / "set"))
    one, two = releases.draft(), releases.draft()
    for draft, n in ((one, 1), (two, 2)):
        draft.write("a", spark.range(n))
    one.publish()
    with pytest.raises(ReleaseConflict):
        two.publish()
    assert releases.tables()["a"].count() == 1


class Stopped(Exception):
    pass


def test_a_stop_between_any_two_steps_leaves_the_old_star(spark, sf0001, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"), tag="stopped_star")
    feat = L.listing_features(read_clean_listings(spark, sf0001))
    jobs.publish_star(feat.where("prix > 500000"), wh)
    contents = lambda: {name: sorted(map(str, rows.collect())) for name, rows in jobs.star_releases(wh).tables().items()}
    before, write, publish = contents(), Draft.write, Draft.publish
    assert set(before) == set(jobs.STAR_TABLES)
    written = []
    for stop_at in range(6):
        written.clear()

        def step(act, draft, *args):
            if len(written) == stop_at:
                raise Stopped
            written.append(args[0] if args else "release")
            return act(draft, *args)

        monkeypatch.setattr(Draft, "write", lambda *args: step(write, *args))
        monkeypatch.setattr(Draft, "publish", lambda *args: step(publish, *args))
        with pytest.raises(Stopped):
            jobs.publish_star(feat, wh)
        assert contents() == before
    monkeypatch.undo()
    jobs.publish_star(feat, wh)
    assert written == list(jobs.STAR_TABLES)  # each once
    assert len(contents()["fact_annonces"]) == feat.count()
