"""Reference SQL for the queries plain SQL can state, one ``.sql`` file per query.

The statements run over views named after the tables; those that use
``airport_dimension`` expect it registered as a view from its own statement.
They exist to cross-check the Spark jobs with an independent engine.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    folder = resources.files("contrail.plans") / "sql"
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }


def self_contained(name: str) -> str:
    """The statement with the airport dimension inlined, needing only the table views."""
    sql = statements()
    body = sql[name].strip().rstrip(";")
    if name == "airport_dimension" or "airport_dimension" not in body:
        return body
    dim = sql["airport_dimension"].strip().rstrip(";")
    return f"WITH airport_dimension AS ({dim}) SELECT * FROM ({body})"
