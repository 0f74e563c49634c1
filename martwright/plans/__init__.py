"""Named jobs: each reads a folder of source tables and returns its result DataFrame.

Every job has the signature ``job(spark, source_dir) -> DataFrame``. Jobs that write
tables put them in a fresh run folder under the shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back from storage.
Where a job's result can also be stated as plain SQL, the statement sits next to the
job as ``<job>.sql`` (see ``result_sql``) and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def _sql_file(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def result_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns, over tables named as the sources.

    A statement whose first line is ``-- uses: <fragment>`` continues the common table
    expressions of that fragment (shared steps such as the clean web events).
    """
    text = _sql_file(name)
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses: "):
        return _sql_file(first[len("-- uses: "):].strip()) + "\n" + rest
    return text


def result_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
