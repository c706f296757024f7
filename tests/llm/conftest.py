import pyarrow.parquet as pq
import pytest

from duebook.operators.spread import SMALL_GROUP_ROWS_CONF
from tests.builders import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use fewer shuffle partitions and split only larger groups, as these jobs have many stages."""
    with settings(
        spark, {SMALL_GROUP_ROWS_CONF: "30", "spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture(scope="package")
def sample_texts(sample) -> dict[int, str]:
    documents = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))
