"""Building blocks of the reference SQL that states what each job returns.

The texts are DuckDB SQL over the same tables registered as views under their
table names. They are written independently of the Spark code (simple CASE
lookups instead of slot numbers, scalar SQL instead of DataFrame operators) so
that comparing both catches mistakes in either. Job modules combine these
pieces into top-level constants named for what they compute.
"""

from __future__ import annotations

from lakeshape.functions.text import MISSING_TOKENS
from lakeshape.schema import CLEAN_ATTRIBUTES, EVENT_COLUMNS, FIXED_COLUMNS, MONEY_COLUMNS, SMALLINT_COLUMNS

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def q(name: str) -> str:
    return '"' + name + '"'


def norm_name(expr: str) -> str:
    return f"replace(lower({expr}), ' ', '_')"


def norm_attr(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR {expr} = '' OR {expr} IN ({_TOKENS}) THEN NULL ELSE {norm_name(expr)} END"


def rules_cte(table: str = "event_rules", where: str = "") -> str:
    """Normalised rules: event_description, event_category, a1..a10."""
    attrs = ",\n    ".join(f"{norm_attr(f'attribute{n}')} AS a{n}" for n in range(1, 11))
    cond = f"WHERE {where}" if where else ""
    return (f"SELECT event_description, {norm_name('event_category')} AS event_category,\n    {attrs}\n"
            f"  FROM {table} {cond}")


def legacy_smallint(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d*)\\s*$') "
            f"THEN TRY_CAST(regexp_extract({expr}, '^\\s*([+-]?)', 1) || '0' || "
            f"regexp_extract({expr}, '^\\s*[+-]?(\\d*)', 1) AS SMALLINT) END")


def exact_decimal(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*$') "
            f"THEN TRY_CAST(trim({expr}, ' \t\n\r\f') AS DECIMAL(18,2)) END")


def attribute_value(attr: str, rule: str = "r", event: str = "e") -> str:
    whens = " ".join(f"WHEN {rule}.a{n} THEN {event}.event_attr{n}" for n in range(1, 11))
    return f"CASE '{attr}' {whens} END"


def reshape_select(events: str, rules: str = "rules", join: str = "JOIN", keep: tuple[str, ...] = ()) -> str:
    """Reshaped text rows of ``events`` joined to the normalised ``rules`` CTE."""
    cols = [f"e.id", "e.event_descr", "r.event_category"]
    cols += [f"{attribute_value(a)} AS {a}" for a in CLEAN_ATTRIBUTES]
    cols += [f"e.{q(c)}" for c in FIXED_COLUMNS]
    cols += [f"e.{q(c)}" for c in keep]
    body = ",\n    ".join(cols)
    return f"SELECT {body}\n  FROM {events} e {join} {rules} r ON e.event_descr = r.event_description"


def clean_select(shaped: str, decimal_money: bool = False, keep: tuple[str, ...] = ()) -> str:
    """Cast and fill the reshaped rows of CTE ``shaped`` into the clean layout."""
    cols = []
    for c in ["id", "event_descr", "event_category", *CLEAN_ATTRIBUTES, *FIXED_COLUMNS]:
        if decimal_money and c in MONEY_COLUMNS:
            cols.append(f"coalesce({exact_decimal(q(c))}, 0.00::DECIMAL(18,2)) AS {q(c)}")
        elif c in SMALLINT_COLUMNS:
            cols.append(f"coalesce({legacy_smallint(q(c))}, 0::SMALLINT) AS {q(c)}")
        else:
            cols.append(f"coalesce({q(c)}, '') AS {q(c)}")
    cols += [q(c) for c in keep]
    return "SELECT " + ",\n    ".join(cols) + f"\n  FROM {shaped}"


def clean_sql(events: str, decimal_money: bool = False, keep: tuple[str, ...] = (),
              rules_table: str = "event_rules", rules_where: str = "") -> str:
    return (f"WITH rules AS ({rules_cte(rules_table, rules_where)}),\n"
            f"shaped AS ({reshape_select(events, keep=keep)})\n"
            f"{clean_select('shaped', decimal_money, keep)}")


EVENT_COLUMN_LIST = ", ".join(q(c) for c in EVENT_COLUMNS)
