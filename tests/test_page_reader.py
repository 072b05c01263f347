"""Test that identical pages are parsed once per task, even across batches."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from macrofeeds.operators import html, markup
from macrofeeds.operators.selectors import ByTag, Elements


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(("max_bytes", "n_parses"), [(1 << 20, 3), (0, 5)])
def test_cache_avoids_reparsing_without_changing_results(
    monkeypatch, max_bytes, n_parses
):
    parsed_pages = []
    monkeypatch.setattr(
        html, "parse", lambda page: parsed_pages.append(page) or markup.parse(page)
    )
    monkeypatch.setattr(html, "MAX_REMEMBERED_BYTES", max_bytes)
    paragraphs = Elements(ByTag("p"))
    result_type = to_arrow_type(StructType.fromDDL(f"paragraphs {paragraphs.schema}"))
    extractor = html.CachingPageExtractor({"paragraphs": paragraphs}, result_type)
    for texts in (["a", "b", "a"], [None], [], ["c", None, "b"], ["a"]):
        rows = extractor.select(
            pa.array([text and f"<p>{text}" for text in texts], pa.string())
        )
        assert [
            row and row["paragraphs"][0]["text"] for row in rows.to_pylist()
        ] == texts
    assert len(parsed_pages) == n_parses
