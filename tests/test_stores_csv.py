"""Store CSV with a display header: quoting, blanks, Unicode and header checks."""

from __future__ import annotations

import pytest

from storepulse.sources.stores_csv import csv_field, read_stores_csv

# Made-up store names covering quotes, commas, line breaks, outer blanks and nulls.
STORES = [
    ("S01", "North Gate"), ("S02", 'Say "Hi", Inc'), ("S03", "two\nlines"), ("S04", "  outer  "),
    ("S05", "Große Straße"), ("S06", None), ("S07", ""), ("S08", ".Dot <x> & y"),
]


def test_csv_round_trip(spark, tmp_path):
    path = tmp_path / "stores.csv"
    text = "Store ID,Store Name\n" + "".join(f"{csv_field(a)},{csv_field(b)}\n" for a, b in STORES)
    path.write_text(text, encoding="utf-8")
    got = sorted(tuple(r) for r in read_stores_csv(spark, str(path)).collect())
    expected = sorted((a, b) for a, b in STORES)
    assert got == expected


def test_headers_that_normalise_alike_are_rejected(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("Store ID,store id\nS01,x\n", encoding="utf-8")
    with pytest.raises(ValueError):
        read_stores_csv(spark, str(path))
