"""Test stored records and counts under repeated, out-of-order and interrupted updates."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from milepost.plans.cleaned_store import CleanedStore
from tests.records import make_accidents_table, make_delivery, make_feed_table
from tests.support import collect_rows

KEYS = ["state", "city", "severity"]


def test_refresh_reimputes_existing_records_with_updated_fill_values(spark, tmp_path):
    cities = ["Old", "Old", "New", None, None, None]
    store = CleanedStore(spark, str(tmp_path))
    store.create(make_accidents_table(spark, *({"city": city} for city in cities)))
    deliveries = [
        {"id": "A-0", "city": "New"},
        {"id": "A-2", "city": "New"},
        {"id": "B"},
    ]
    feed_df = make_feed_table(
        spark, *(make_delivery(n, day=1, **row) for n, row in enumerate(deliveries))
    )
    refilled = dict.fromkeys(["A-3", "A-4", "A-5"], "refilled")
    assert (
        dict(collect_rows(store.refresh(feed_df)))
        == {"A-0": "revised", "B": "added"} | refilled
    )
    actual = collect_rows(store.read().orderBy("id"), "city")
    assert actual == list(zip(["New", "Old", "New", "New", "New", "New", "Alder"]))
