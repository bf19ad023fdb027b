"""Identifier and string literal quoting for DDL statements, which cannot be parameterized."""


def quote_identifiers(*names: str, separator: str = ", ") -> str:
    """Quote SQL identifiers with backticks and join them with `separator`."""
    return separator.join("`" + name.replace("`", "``") + "`" for name in names)


def quote_string_literal(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
