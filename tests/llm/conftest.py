import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_set):
    return data_set("sf0.01")
