"""Ready-made jobs over a folder of tables.

Each job takes ``(spark, root)``, where ``root`` is a folder holding one Parquet dataset per
table, and returns a lazy DataFrame. Where a job's result can be stated in plain SQL, the
statement sits in ``plans/sql/<job>.sql`` and is used to cross-check the Spark plan.
"""

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement that states the result of job ``name``."""
    return resources.files("landframe.plans").joinpath("sql", f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    folder = resources.files("landframe.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
