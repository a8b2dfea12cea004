"""Tests for reading directories of catalogue files in full and by byte range."""

import csv
import io
import random

import pytest
from shelfledger.sources.csv_ranges import get_end_quote_states, read_range
from shelfledger.sources.tables import PRODUCTS
from tests.builders import values

COLUMNS = ["product_id", "brand", "product", "category", "url"]
HEADER = ",".join(COLUMNS) + "\n"


@pytest.mark.parametrize(
    "records",
    ['5" tube,"a\nb"\nc,"d""\n""",e"f\n"g"h"\nlast', '"never\nclosed,\nx', "\n\n"],
)
def test_reads_each_record_exactly_once_for_any_range_size(records):
    content = f'\ufeff\r\n"h\n1",h2\n{records}'.encode()
    for range_size in range(1, len(content) + 1):
        file = io.BytesIO(content)
        is_quoted = False
        actual = ""
        for start in range(0, len(content), range_size):
            header, _, range_records = read_range(
                file, start, start + range_size, is_quoted
            ).partition("h2\n")
            assert header == '"h\n1",' and not range_records.startswith(
                ('b"', '"""', "closed", "x")
            )
            actual += range_records
            is_quoted = get_end_quote_states(file, start, start + range_size)[is_quoted]
        assert actual == records
