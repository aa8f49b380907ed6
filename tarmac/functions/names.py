"""Column-name rewriting."""

from __future__ import annotations

import re
from collections.abc import Iterable


def camel_case(name: str) -> str:
    """Lower-case a name, split it on single spaces or underscores and capitalise later words.

    ``Case Number`` → ``caseNumber``, ``fbi_code`` → ``fbiCode``, ``ID`` → ``id``.
    Other punctuation stays where it is.
    """
    words = re.split(r"[ _]", name.lower())
    return words[0] + "".join(w[:1].upper() + w[1:] for w in words[1:])


def camel_case_names(names: Iterable[str]) -> list[str]:
    """Camel-case every name; two names mapping to one is an error."""
    names = list(names)
    out = [camel_case(n) for n in names]
    seen: dict[str, str] = {}
    for old, new in zip(names, out):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return out
