"""Tests for the on-disk lifecycle of a job's intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse
from shelfwise.plans.tables import RULE_STAGES, DerivedTables


def any_file_exists(file_uris: list[str]) -> bool:
    return any(Path(urlparse(uri).path).exists() for uri in file_uris)


def test_fusion_reads_materialized_candidates_without_recomputing_search(
    spark, awkward_dir, capsys
):
    tables = DerivedTables(spark, awkward_dir, reused=RULE_STAGES)
    fused_df = tables.rule_recommender().candidates(tables.customers)
    fused_df.explain()
    assert (
        "InArrow" not in capsys.readouterr().out
        and fused_df.filter("source_list LIKE '%recency%'").count()
    )
