"""Reference SQL texts.

Several operators carry a plain-SQL statement of what they return, written
for an embedded SQL engine over the same tables registered as views under
their own names.  The tests run those statements and compare them with the
Spark operators.  Parameters are written ``${name}`` and filled in by
:func:`render`.
"""

from __future__ import annotations

import string


def render(sql: str, **params: object) -> str:
    """Fill ``${name}`` placeholders; every placeholder must be given."""
    return string.Template(sql).substitute({k: str(v) for k, v in params.items()})
