"""Bar CSV files: an exact round trip, quoted fields, line places and bad lines."""

import datetime

import pytest

from seriesworks.plans import bars
from seriesworks.sources import bars as src
from seriesworks.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir


def test_no_symbols_means_no_rows(spark):
    raw = read_table(spark, data_dir("sf0.001"), "quote_bars")
    assert src.only_symbols(raw, []).count() == 0 and src.only_symbols(raw, None).count() == raw.count()
    assert SCHEMAS["quote_bars"] == raw.schema and bars.CLEAN_SCHEMA.names == src.BAR_COLUMNS
