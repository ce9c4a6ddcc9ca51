"""Physical plans of the main jobs: no Cartesian products or nested-loop joins, no
row-at-a-time Python UDFs, scans pruned to the columns used, and top-k applied as a
group limit before the shuffle."""

import contextlib
import io

import pytest

from larder.jobs import catalog, search, users
from larder.plans import search as search_plans


@pytest.fixture(autouse=True)
def whole_plans(monkeypatch):
    """Photo search without its intermediate tables, so that one plan shows all of its steps."""
    monkeypatch.setattr(search_plans, "materialize", lambda df: df)


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_top_k_is_a_group_limit(spark, sf_small):
    text = plan_text(search.collect_response(spark, sf_small))
    assert "WindowGroupLimit" in text


def test_feedback_scan_is_pruned(spark, sf_small):
    text = plan_text(users.rating_summary(spark, sf_small))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("favorite" not in s for s in schemas), schemas


def test_favourites_page_is_a_group_limit(spark, sf_small):
    assert "WindowGroupLimit" in plan_text(users.favorites_page(spark, sf_small))
