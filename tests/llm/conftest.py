import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    def make(texts, first=0, **more):
        rows = [(first + i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in more)]))

    return make
