"""Session-scoped fixtures that share one main-text extraction model across tests."""

import pytest

from liftline.llm import extraction, jobs
from liftline.sources.workspace import Workspace


@pytest.fixture(scope="session")
def extractor_dir(spark, small_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("extractor")
    jobs.page_texts(spark, small_dir, str(out_dir))
    return str(out_dir / jobs.EXTRACTOR_FOLDER)


@pytest.fixture(scope="session")
def extractor(spark, extractor_dir):
    return extraction.load_extractor(Workspace.open(spark, extractor_dir))
