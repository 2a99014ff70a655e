import os

import hypothesis
import pytest

from starsift import schemas
from starsift.models.word_weights import word_weight_model
from starsift.session import build_session
from tests import odd_tables
from tests.support import make_df

# Each example runs a Spark job over a whole list of values, so a few examples are enough.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("starsift-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(tables_root):
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def small_data_dir(tables_root):
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def lexicon(spark):
    return make_df(spark, schemas.LEXICON, odd_tables.LEXICON)


@pytest.fixture(scope="session")
def word_forms(spark):
    return make_df(spark, schemas.WORD_FORMS, odd_tables.WORD_FORMS)


@pytest.fixture(scope="session")
def weights(spark):
    return make_df(spark, schemas.MODEL_WEIGHTS, odd_tables.MODEL_WEIGHTS)


@pytest.fixture(scope="session")
def model(weights):
    return word_weight_model(weights)
