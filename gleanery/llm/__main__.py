"""CLI for the corpus queries: `python -m gleanery.llm QUERY DATA_DIR [options]`."""

from gleanery import cli
from gleanery.llm import queries

if __name__ == "__main__":
    cli.main(queries=cli.get_module_queries(queries))
