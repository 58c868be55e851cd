"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote a column name as an identifier, since ABIs use reserved words such as ``from``."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or a typed null for ``None``."""
    if text is None:
        return "string(NULL)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Spark interprets the body rather than inlining it. Wrapping a rarely taken branch this way
    keeps generated methods below the JVM's size limit for JIT compilation.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
