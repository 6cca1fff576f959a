import pytest

from tests.compare import duck, rows_equal
from riskloom.plans import disclosures


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_boilerplate_matches_reference_sql(spark, request, which):
    # The small tables hold few tickers, so a low threshold gives rows to compare.
    path = request.getfixturevalue(which)
    df = disclosures.boilerplate_sentences(spark, path, min_tickers=2)
    cols, expected = duck(path, disclosures.boilerplate_sentences_sql(2))
    assert df.columns == cols
    got = df.collect()
    assert len(got) > 0
    rows_equal(got, expected)
