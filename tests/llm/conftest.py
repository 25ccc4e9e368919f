"""Small tables that the tests of the text operators share."""

import pytest

from tests.conftest import spark  # the session fixture of the other tests


@pytest.fixture
def docs(spark):
    """Makes a documents table of (doc_id, text) rows, with a column whose name clashes with results."""

    def make(rows):
        rows = [(i, t, "en", "s", None if t is None else len(t), "x") for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")

    return make
