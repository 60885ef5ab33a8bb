"""Test that pages are decoded in bounded slices regardless of batch size, using synthetic pages."""

import pyarrow as pa

from macropanel.sources.html_tables import _SLICE_BYTES, _extract_table_batches
from tests.support.builders import make_price_page


def test_large_batch_is_decoded_in_bounded_slices():
    pages = [make_price_page([[f"{n:04d}", "9" * 4000]]) for n in range(1000)]
    batches = list(
        _extract_table_batches(
            "results_box", [pa.record_batch({"no": range(1000), "html": pages})]
        )
    )
    assert max(map(len, batches)) <= _SLICE_BYTES // 4000
    result = pa.Table.from_batches(batches)
    assert result["no"].to_pylist() == list(range(1000))
    assert result["cells"].to_pylist() == [
        [f"{n:04d}", "9" * 4000] for n in range(1000)
    ]


def test_rows_are_preserved_for_oversized_and_null_pages():
    text = "9" * (2 * _SLICE_BYTES)
    batch = pa.record_batch(
        {"no": range(3), "html": [None, make_price_page([["mon", text]]), None]}
    )
    result = pa.Table.from_batches(
        _extract_table_batches("results_box", [batch.slice(0, 0), batch])
    )
    assert result["cells"].to_pylist() == [None, ["mon", text], None]
