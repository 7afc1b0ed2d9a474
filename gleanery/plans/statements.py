"""DuckDB reference SQL used to validate the results of some queries.

Each statement is stored in a `sql` directory next to its query. It reads the input tables through
views of the same names and extends a WITH clause of data-cleaning CTEs shared by that directory.
"""

from importlib.resources import files


def _read_sql(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text("utf-8")


FUEL_VIEWS = _read_sql("gleanery.plans.fuel", "price_views")
EQUITY_VIEWS = _read_sql("gleanery.plans", "quote_views")


def load_fuel_sql(name: str) -> str:
    return FUEL_VIEWS + _read_sql("gleanery.plans.fuel", name)


def load_equity_sql(name: str) -> str:
    return EQUITY_VIEWS + _read_sql("gleanery.plans", name)
