"""Plain DuckDB SQL that states what the queries return, with no regard for scale; the tests compare the two.

A file may select from the dataset's tables and from any other file by its name. A file named after a query
states all of its result; the others state a part of one, or a step that several share.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """The names of all statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """A statement that can run on its own: the named one, after all that it selects from."""
    known, steps = set(names()), {}

    def include(step: str) -> None:
        text = files(__name__).joinpath(f"{step}.sql").read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if source in known and source not in steps:
                include(source)
        steps[step] = f"{step} AS MATERIALIZED (\n{text})"

    include(name)
    return "WITH " + ",\n".join(steps.values()) + f"\nSELECT * FROM {name}"
