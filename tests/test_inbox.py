"""Reports made up for the tests, delivered into inbox folders."""

import datetime as dt

import pytest
from vitrina.streaming import jobs as streams


def deliver(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def names(root):
    return sorted(str(p.relative_to(root)) for p in root.rglob("*") if p.is_file() and not p.name.endswith(".crc"))


def weekly(*lines):
    return "\n".join(["﻿Период: 06.07.2026 - 12.07.2026", "SKU;CampaignID;Показы;Клики;Расход", *lines])


def test_stream_restarts_between_deliveries(spark, tmp_path, monkeypatch):
    inbox, archive = tmp_path / "inbox", tmp_path / "archive"
    head = "advert_id,date,app_type,nm_id,name,views,clicks,atbs,orders,sum,sum_price,fetched_at"
    run = lambda: streams.stream_inbox_upsert(spark, str(inbox), str(tmp_path / "sink"), str(tmp_path / "checkpoint"), str(archive))
    deliver(inbox / "shop_1" / "a b.csv", f"{head}\n5,2026-07-01,1,3,n,10,,,,1.5,,2026-07-02T00:00:00\n5,,1,3,n,10,,,,1.5,,2026-07-02T00:00:00")
    deliver(inbox / "other" / "a.csv", f"{head}\n6,2026-07-01,1,3,n,10,,,,1.5,,2026-07-02T00:00:00")
    with monkeypatch.context() as failing, pytest.raises(OSError):
        failing.setattr(streams, "archive_loaded", lambda *_: (_ for _ in ()).throw(OSError()))
        run()
    deliver(inbox / "shop_1" / "b.csv", f"{head}\n5,2026-07-01,1,3,n,20,,,,1.5,,2026-07-03T00:00:00\n5,2026-08-01,1,3,n,1,,,,1.5,,2026-07-03T00:00:00")
    for _ in range(2):
        assert sorted((r.client_id, r.date.month, r.views) for r in run().collect()) == [("1", 7, 20), ("1", 8, 1)]
        assert names(inbox) == ["other/a.csv"] and names(archive) == ["shop_1/a b.csv", "shop_1/b.csv"]


def test_only_new_batches_move(spark, tmp_path):
    """Files are moved by their batch: what comes later under a name that was read before isn't archived unread."""
    inbox, archive = tmp_path / "in box_9", tmp_path / "archive"
    text = "advert_id,date,app_type,nm_id,name,views,clicks,atbs,orders,sum,sum_price,fetched_at\n5,2026-07-01,1,3,n,10,,,,1.5,,2026-07-02T00:00:00"
    run = lambda: streams.stream_inbox_upsert(spark, str(inbox), str(tmp_path / "sink"), str(tmp_path / "checkpoint"), str(archive)).count()
    for i in range(40):
        deliver(inbox / "shop_1" / f"a {i}.csv", text)
    # A checksum as some writers leave it beside their file.
    deliver(inbox / "shop_1" / ".a 0.csv.crc", "")
    assert run() == 1 and len(names(archive)) == 40 and not list((inbox / "shop_1").iterdir())
    deliver(inbox / "shop_1" / "a 1.csv", text)
    deliver(inbox / "shop_1" / "b.csv", text)
    deliver(inbox / "shop_1" / "b.txt", text)
    deliver(inbox / "c.csv", text)
    assert run() == 1 and names(inbox) == ["c.csv", "shop_1/a 1.csv", "shop_1/b.txt"] and len(names(archive)) == 41
