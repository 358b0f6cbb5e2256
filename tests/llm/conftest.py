import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CLASHING_COLUMNS, create_corpus_df, edge_case_rows


@pytest.fixture(scope="session")
def odd(spark):
    """Return the edge-case corpus, with extra columns whose names collide with those the operators use."""
    return create_corpus_df(spark, edge_case_rows()).withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS}
    )


@pytest.fixture(scope="session")
def odd_texts():
    return [row[:2] for row in edge_case_rows()]


@pytest.fixture(scope="session")
def empty(spark):
    return create_corpus_df(spark, [])


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    """Return (doc_id, text) pairs from the medium-sized sample dataset."""
    documents_df = spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet")
    return [tuple(row) for row in documents_df.select("doc_id", "text").collect()]


@pytest.fixture
def uses_python(capsys):
    def has_python_node(df) -> bool:
        df.explain()
        plan = capsys.readouterr().out
        return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))

    return has_python_node
